"""Readers and writers: Parquet tables, quoted CSV exports and topic records."""
