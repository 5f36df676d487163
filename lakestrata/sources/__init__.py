"""Declared raw schemas, file readers and writers, and versioned Parquet tables."""
