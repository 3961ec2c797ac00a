"""Readers and writers: landed Parquet tables, CSV and XML feeds, bundles
of named tables and partitioned slices."""
