"""Incremental metrics state and the streaming ingest of monthly exports."""
