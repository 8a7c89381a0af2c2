"""Preparing text corpora for training language models: tokens, duplicates, languages, secrets, mixes."""
