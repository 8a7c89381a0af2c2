"""Readers and writers: CSV exports, Parquet tables and the metrics document."""
