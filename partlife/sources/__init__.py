"""Typed readers and writers for the raw source tables and derived tables."""

from partlife.sources.tables import SCHEMAS, SOURCE_TABLES, read_source, read_sources

__all__ = ["SCHEMAS", "SOURCE_TABLES", "read_source", "read_sources"]
