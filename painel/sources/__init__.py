"""Readers and writers: Parquet inputs, CSV dialects and stored catalog tables."""
