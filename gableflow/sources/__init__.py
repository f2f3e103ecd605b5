"""Readers for Parquet tables, CSV and text files, file streams and databases."""
