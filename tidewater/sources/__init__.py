"""Readers and writers: Parquet tables, CSV, text lines, zip archives."""

from tidewater.sources.tables import read_table, write_table

__all__ = ["read_table", "write_table"]
