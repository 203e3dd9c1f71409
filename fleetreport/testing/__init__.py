"""Helpers for comparing query results with reference SQL run in DuckDB."""
