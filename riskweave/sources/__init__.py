"""Readers and writers: tables with declared schemas and headed CSV folders."""

from riskweave.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
