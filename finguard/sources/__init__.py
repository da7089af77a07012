"""Typed table reads and the sinks that write derived tables."""

from finguard.sources.tables import (
    add_missing_columns,
    append_rows,
    insert_if_absent,
    read_table,
    replace_table,
    table_path,
    update_from,
    upsert,
)

__all__ = [
    "add_missing_columns",
    "append_rows",
    "insert_if_absent",
    "read_table",
    "replace_table",
    "table_path",
    "update_from",
    "upsert",
]
