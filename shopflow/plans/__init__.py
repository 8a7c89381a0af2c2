"""Stages of the job and named reports over a data folder."""
