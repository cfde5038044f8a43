"""Readers and writers: raw tables, CSV exports and the layered lake."""

from emporium.sources.raw import bind_to_schema, read_raw, read_raw_tables
from emporium.sources.lake import Lake

__all__ = ["bind_to_schema", "read_raw", "read_raw_tables", "Lake"]
