"""Readers and writers: the Parquet tables, CSV landing lines, CSV exports."""
