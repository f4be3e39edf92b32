"""Scans and sinks: declared-schema table readers, route text, stored API payloads."""

from roadcast.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
