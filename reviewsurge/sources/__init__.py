"""Readers and writers for input tables, CSV, Parquet layouts, workspaces and upsert tables."""
