"""Readers: Parquet tables with declared schemas, header CSV with placeholder
tokens, and folders of zipped CSV archives."""

from kestrel.sources.tables import SCHEMAS, read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"]
