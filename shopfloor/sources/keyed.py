"""Tables that are updated by key, at the cost of what changes.

An update writes its rows as a new version beside the earlier ones; nothing is
rewritten. A reader takes each key's latest row. Versions are of three kinds:
``whole`` has every row, ``merged`` all changes since the last whole one, and
``change`` the rows of one update. Changes are merged once there are
``MOST_CHANGES``, and made whole once they have grown to a quarter of the table.

A version counts when Spark has marked it complete. An update that was cut short
leaves the table as it was and is written over by the next one. Versions that
are no longer read stay until someone deletes them, so running queries keep
their files.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.sources.publish import table_location

MOST_CHANGES = 32
#: A table is written whole again when its changes have one row for so many of its own.
WHOLE_SHARE = 4
#: Number of a row's update, and whether the row was taken away by it.
VERSION, GONE = "_version", "_gone"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def _versions(spark: SparkSession, location: str) -> list[tuple[int, str]]:
    """Number and kind of the complete versions that are needed to read the table."""
    if not _exists(spark, f"{location}/*"):
        return []
    files = spark.read.schema(f"{VERSION} int").parquet(f"{location}/*").inputFiles()
    found = sorted({(int(m[1]), m[2]) for m in (re.search(r"/(\d+)-(\w+)/[^/]+$", file) for file in files) if m})
    # Only the last one can be incomplete: an update writes over what was cut short.
    if found and not _exists(spark, f"{_folder(location, found[-1:])}/_SUCCESS"):
        found.pop()
    if not found:
        return []
    whole = max(number for number, kind in found if kind == "whole")
    merged = max((number for number, kind in found if kind == "merged" and number > whole), default=whole)
    return [(n, kind) for n, kind in found if n == whole or n == merged or n > merged]


def _folder(location: str, versions: list[tuple[int, str]]) -> str:
    names = [f"{number:010d}-{kind}" for number, kind in versions]
    return f"{location}/{names[0] if len(names) == 1 else '{' + ','.join(names) + '}'}"


def _query(location: str, versions: list[tuple[int, str]], keys: list[str], columns: list[str], gone: bool = False) -> str:
    """SQL for the table's rows; with ``gone``, for the latest of its changes alone."""
    rows, key = ", ".join(f"`{c}`" for c in columns), ", ".join(f"`{k}`" for k in keys)
    whole = f"parquet.`{_folder(location, versions[:1])}`"
    if len(versions) == 1:
        return f"SELECT {rows} FROM {whole}"
    latest = (
        f"SELECT latest.* FROM (SELECT max_by(struct({rows}, {GONE}), {VERSION}) AS latest "
        f"FROM parquet.`{_folder(location, versions[1:])}` GROUP BY {key})"
    )
    if gone:
        return latest
    same = " AND ".join(f"w.`{k}` <=> c.`{k}`" for k in keys)
    return (
        f"WITH changes AS ({latest}) SELECT {rows} FROM {whole} w LEFT ANTI JOIN changes c ON {same} "
        f"UNION ALL SELECT {rows} FROM changes WHERE NOT {GONE}"
    )


def keyed_table(spark: SparkSession, name: str, namespace: str, keys: list[str], columns: list[str]) -> DataFrame | None:
    """The table's current rows, or ``None`` if it has never been written.

    They are also published as view ``namespace.name``.
    """
    location = table_location(spark, namespace, name)
    versions = _versions(spark, location)
    if not versions:
        return None
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS {_query(location, versions, keys, columns)}")
    return spark.table(f"`{namespace}`.`{name}`")


def upsert_table(
    batch: DataFrame,
    name: str,
    namespace: str,
    keys: list[str],
    gone: Column | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Merge ``batch`` into table ``namespace.name`` keyed by ``keys``.

    Rows of the batch replace stored rows with the same key; where ``gone``
    holds, the stored row goes. Rows with other keys stay. The batch must hold
    at most one row per key, and merging the same batch again changes nothing.
    The table has the given ``columns`` of the batch, by default all.
    """
    spark, columns = batch.sparkSession, columns or batch.columns
    location = table_location(spark, namespace, name)
    versions = _versions(spark, location)

    def write(rows: DataFrame, kind: str) -> None:
        number = versions[-1][0] + 1 if versions else 0
        version = rows.withColumn(VERSION, F.lit(number))
        version.write.mode("overwrite").parquet(_folder(location, [(number, kind)]))
        versions.append((number, kind))

    left = F.lit(False) if gone is None else F.coalesce(gone, F.lit(False))
    if not versions:
        write(batch.where(~left).select(*columns), "whole")
    else:
        write(batch.select(*columns, left.alias(GONE)), "change")
        changed, whole = (spark.read.parquet(_folder(location, v)).count() for v in (versions[1:], versions[:1]))
        if changed * WHOLE_SHARE >= whole:
            write(spark.sql(_query(location, versions, keys, columns)), "whole")
        elif len(versions) > MOST_CHANGES:
            write(spark.sql(_query(location, versions, keys, columns, gone=True)), "merged")
    return keyed_table(spark, name, namespace, keys, columns)
