"""Readers and writers: Parquet tables, CSV folders, workbooks, CSV exports."""
