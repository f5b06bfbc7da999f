"""Readers and writers: Parquet tables, CSV exports, catalog files, skip ledgers."""
