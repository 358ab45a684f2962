"""Typed scans, CSV load and export, table writes, layout and profiling."""

from shoplens.sources.tables import SCHEMAS, ShopTables, read_table

__all__ = ["SCHEMAS", "ShopTables", "read_table"]
