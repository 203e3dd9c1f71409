"""Readers for the operational tables and loaders into columnar snapshots."""

from fleetreport.sources.tables import TABLE_NAMES, Tables, load_tables

__all__ = ["TABLE_NAMES", "Tables", "load_tables"]
