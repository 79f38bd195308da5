"""Readers and writers for input feeds and job outputs: JSON Lines, CSV, Parquet and keyed tables."""
