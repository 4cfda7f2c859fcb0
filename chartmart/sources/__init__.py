"""Readers for the raw inputs: Parquet tables, landed JSON files and JDBC tables."""

from chartmart.sources.tables import RawTables, load_raw_tables

__all__ = ["RawTables", "load_raw_tables"]
