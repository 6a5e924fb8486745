"""Readers: stored tables, uploaded files and workbooks, and synthetic sales lines."""

from tabreport.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
