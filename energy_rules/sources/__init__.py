"""Readers and writers for the stored telemetry tables."""

from energy_rules.sources.tables import (
    SchemaMismatchError,
    read_table,
    read_named_table,
    stream_named_table,
    table_path,
)

__all__ = [
    "SchemaMismatchError",
    "read_table",
    "read_named_table",
    "stream_named_table",
    "table_path",
]
