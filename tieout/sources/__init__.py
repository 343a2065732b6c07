"""Readers and writers for Parquet tables, relational databases, delimited files and stored results."""
