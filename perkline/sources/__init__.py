"""Readers and writers: Parquet tables, raw CSV export lines, CSV folders."""
