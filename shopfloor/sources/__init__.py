"""Typed loads of the raw tables, and publishing of results."""

from shopfloor.sources.keyed import keyed_table, upsert_table
from shopfloor.sources.publish import dataset_namespace, publish_table
from shopfloor.sources.schemas import RAW_SCHEMAS
from shopfloor.sources.tables import (
    SchemaMismatch,
    load_typed,
    table_path,
    typed_rows,
)

__all__ = [
    "RAW_SCHEMAS",
    "SchemaMismatch",
    "dataset_namespace",
    "keyed_table",
    "load_typed",
    "publish_table",
    "table_path",
    "typed_rows",
    "upsert_table",
]
