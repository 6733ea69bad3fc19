"""Data I/O: schemas, Parquet datasets, CSV lookups, catalog tables and scratch tables."""
