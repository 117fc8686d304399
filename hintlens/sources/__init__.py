"""Readers and writers: Parquet tables, nested logs, uploaded files and reports."""
