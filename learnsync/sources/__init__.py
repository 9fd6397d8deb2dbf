"""Typed scans of the landed tables and of the JSON documents they carry."""

from learnsync.sources.tables import TABLE_NAMES, SyncTables, load_tables, read_table

__all__ = ["TABLE_NAMES", "SyncTables", "load_tables", "read_table"]
