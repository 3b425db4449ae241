"""Publishing results as tables that replace earlier versions.

Published tables live in a catalog namespace (database) in the session's
warehouse, written as Parquet at an explicit location so that a table written
by an earlier session is found again and replaced, not duplicated.  On a
cluster the warehouse is shared storage; nothing here uses machine-local
folders.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

def dataset_namespace(base_dir: str, prefix: str = "shop") -> str:
    """A catalog namespace for the tables derived from one input folder.

    Results derived from different input folders never share a table, so an
    upsert into ``members_dim`` of one data set cannot pick up another's rows.
    """
    real = base_dir.rstrip("/") if "://" in base_dir else os.path.realpath(base_dir)
    stem = re.sub(r"[^0-9a-zA-Z]+", "_", real.rsplit("/", 1)[-1]).strip("_").lower()
    digest = hashlib.sha1(real.encode()).hexdigest()[:8]
    return f"{prefix}_{stem}_{digest}" if stem else f"{prefix}_{digest}"


def ensure_namespace(spark: SparkSession, namespace: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    return namespace


def table_location(spark: SparkSession, namespace: str, name: str) -> str:
    ensure_namespace(spark, namespace)
    root = spark.catalog.getDatabase(namespace).locationUri.rstrip("/")
    return f"{root}/{name}"


def publish_table(
    df: DataFrame,
    name: str,
    namespace: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as table ``namespace.name``, replacing any earlier version.

    The write is a plain overwrite of the table's location, so publishing the
    same input twice leaves the same table.  Returns the published table.
    """
    spark = df.sparkSession
    location = table_location(spark, namespace, name)
    writer = df.write.mode("overwrite").format("parquet").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(f"`{namespace}`.`{name}`")
    return spark.table(f"`{namespace}`.`{name}`")
