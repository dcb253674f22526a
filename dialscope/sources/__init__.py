"""Readers and writers for dialer exports, CSV files, Parquet directories and catalog tables."""
