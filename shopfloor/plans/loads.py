"""Loading jobs: typed copies of every raw table, and the members dimension.

Scale notes.  Each typed copy is a straight scan-and-write (no shuffle).  The
report counts rows and distinct rows of each copy with one aggregation per
table: grouping by every column gives the distinct rows, and summing their
counts gives all rows, so each table is shuffled once, with copies collapsed
before the shuffle.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.sources import (
    RAW_SCHEMAS,
    dataset_namespace,
    load_typed,
    publish_table,
    upsert_table,
)


#: The tables of the four businesses' original exports; price and rating lists came later.
REPORTED_TABLES = tuple(
    name for name in RAW_SCHEMAS if name not in ("pizza_prices", "runner_rates", "delivery_ratings")
)


def row_counts(df: DataFrame, table_name: str) -> DataFrame:
    """table_name, row_count (all rows), distinct_rows (NULLs compare equal)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(F.lit(table_name).alias("table_name"), "row_count", "distinct_rows")


def load_raw_tables(
    spark: SparkSession,
    base_dir: str,
    namespace: str,
    names: tuple[str, ...] = REPORTED_TABLES,
    parallel_writes: int = 8,
) -> DataFrame:
    """Write a typed copy of each raw table into ``namespace`` and report counts.

    Every table is read with its declared schema; a stored type that differs
    fails the load before anything is written.  Raw files are only read.  The
    copies are independent Spark jobs, submitted from ``parallel_writes``
    driver threads so that small tables do not wait behind large ones.
    """
    typed = {name: load_typed(spark, base_dir, name) for name in names}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        futures = {
            name: pool.submit(publish_table, df, name, namespace) for name, df in typed.items()
        }
        published = {name: f.result() for name, f in futures.items()}
    reports = [row_counts(published[name], name) for name in names]
    return reduce(DataFrame.unionByName, reports)


RAW_LOAD_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows FROM {name}"
    for name in REPORTED_TABLES
)


def member_batch(members: DataFrame) -> DataFrame:
    """Incoming member rows, one per customer (a customer's rows are copies)."""
    return members.select("customer_id", "join_date").dropDuplicates()


MEMBERS_DIMENSION_SQL = "SELECT DISTINCT customer_id, join_date FROM members"


def raw_load_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the twelve raw tables into the ``raw`` namespace of this data set."""
    return load_raw_tables(spark, base_dir, dataset_namespace(base_dir, prefix="raw"))


def members_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the members table into the ``members_dim`` dimension."""
    batch = member_batch(load_typed(spark, base_dir, "members"))
    return upsert_table(batch, "members_dim", dataset_namespace(base_dir), ["customer_id"])
