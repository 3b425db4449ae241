"""Typed loads of the raw tables.

A raw table is one Parquet file (or folder) named ``<table>.parquet`` under a
base folder.  ``load_typed`` reads it with the declared schema and refuses a
file whose stored types differ, so a wrong export fails loudly at the scan
instead of producing silently coerced values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.sources.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not have the declared column names and types."""


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def _fields(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` unless ``found`` has the declared names and types."""
    if _fields(found) != _fields(declared):
        raise SchemaMismatch(
            f"{name}: stored schema {found.simpleString()} "
            f"does not match declared {declared.simpleString()}"
        )


def load_typed(
    spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read raw table ``name`` under ``base_dir`` with its declared schema.

    Only the Parquet footers are read to check types; the data itself is
    scanned lazily, so column pruning and filter pushdown still apply.
    """
    declared = schema if schema is not None else RAW_SCHEMAS[name]
    path = table_path(base_dir, name)
    check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def typed_rows(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Literal rows of raw table ``name``, given as text, cast to its schema.

    Each value is written as SQL literal text ('1', '2021-01-01',
    '2020-01-01 18:05:02', '8.50') or None, the way seed scripts insert
    rows.  The casts are strict: text that does not fit its declared type
    fails the load instead of becoming NULL.  Meant for small dimensions and
    fixtures; large tables are read from files.
    """
    declared = RAW_SCHEMAS[name]
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in declared.fields])
    text = spark.createDataFrame(rows, as_text)

    def strict(field: T.StructField):
        raw = F.col(field.name)
        value = raw.try_cast(field.dataType)
        bad = raw.isNotNull() & value.isNull()
        message = F.concat(F.lit(f"{name}.{field.name}: cannot read "), raw)
        return F.when(bad, F.raise_error(message)).otherwise(value).alias(field.name)

    return text.select(*[strict(f) for f in declared.fields])
