"""Readers for directories of CSV files and for landed Parquet tables."""
