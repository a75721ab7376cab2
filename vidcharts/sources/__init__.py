"""Readers: Parquet tables, delivered CSV files, ranked TSV exports and file lines."""
