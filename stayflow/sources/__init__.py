"""Typed reads, declared schemas and atomically published table versions."""

from stayflow.sources.schemas import SCHEMAS, REQUIRED_COLUMNS
from stayflow.sources.tables import Tables, read_table, load_tables

__all__ = ["SCHEMAS", "REQUIRED_COLUMNS", "Tables", "read_table", "load_tables"]
