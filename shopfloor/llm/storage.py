"""Intermediate tables on storage that every executor shares, and intermediate columns."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, or one under the warehouse where none is set."""
    named = spark.conf.get("spark.checkpoint.dir", None)
    return named or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid4().hex}"


def unused(frame: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``frame`` has it."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def materialised(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written once as Parquet in the shared folder and read back.

    This cuts the lineage: a lost executor costs a read, not a recomputation.
    The reader knows the table's size, so Spark can choose its joins by it.
    """
    spark = frame.sparkSession
    path = new_folder(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
