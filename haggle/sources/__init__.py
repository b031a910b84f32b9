"""Readers and writers for Parquet tables, CSV feeds, delivered files and relational databases."""
