"""Readers and writers: parquet tables, tab-separated play logs and CSV reports."""
