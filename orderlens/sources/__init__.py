"""Readers and writers for CSV exports, Parquet datasets, catalog tables and relational databases."""
