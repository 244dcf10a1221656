"""Readers for the raw marketplace export."""

from orderlens.sources.tables import TableBundle, ingest_raw_tables, load_tables, table_path

__all__ = ["TableBundle", "ingest_raw_tables", "load_tables", "table_path"]
