"""Readers and writers for CSV extracts, Parquet table stores and incremental tables."""
