"""Readers and writers for Parquet, raw CSV and JSON files, and relational databases."""
