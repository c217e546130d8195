"""Readers and writers for Parquet datasets, CSV, text, URLs and incrementally loaded tables."""
