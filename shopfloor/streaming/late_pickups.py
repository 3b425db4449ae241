"""Orders that no runner picked up in time, while orders and deliveries stream in.

Both inputs are read as one stream of facts about orders, so it makes no
difference which arrives first or how late. An order is on the list from the
start and leaves it once a pickup in time is known. Whether it is late yet is a
question to the clock alone: a reader sees it as soon as its time is up, without
any new row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions import wallclock_time
from shopfloor.plans.cleaning import DELIVERIES_TYPED_SQL
from shopfloor.sources import dataset_namespace, table_path
from shopfloor.streaming.runner import read_stream, run_into_table

#: Minutes in which an order should be picked up.
MINUTES = 30
OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType(), True),
        T.StructField("order_time", T.TimestampNTZType(), True),
        T.StructField("pickup_time", T.TimestampNTZType(), True),
    ]
)


def pickups(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per order the time it was placed and picked up, as far as known."""
    never = F.lit(None).cast("timestamp_ntz")
    placed = lines.select("order_id", "order_time", never.alias("pickup_time"))
    taken = deliveries.select("order_id", never.alias("order_time"), wallclock_time("pickup_time").alias("pickup_time"))
    times = placed.unionByName(taken).groupBy("order_id")
    return times.agg(F.min("order_time").alias("order_time"), F.max("pickup_time").alias("pickup_time"))


def _due(minutes: int) -> Column:
    return F.col("order_time") + F.expr(f"INTERVAL {minutes} MINUTE")


def late_at(orders: DataFrame, now: Column, minutes: int = MINUTES) -> DataFrame:
    """The orders of the table whose time is up at wall-clock time ``now``."""
    return orders.where(_due(minutes) < now)


def run_late_pickups_stream(
    spark: SparkSession,
    lines: str,
    deliveries: str,
    namespace: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    minutes: int = MINUTES,
) -> DataFrame:
    """Consume order-line and delivery files into ``namespace.late_pickups``.

    The table has the orders picked up too late, and all that were not picked up
    yet: once the streams have ended, those are late too. :func:`late_at` tells
    which are late at some moment before.
    """
    times = pickups(
        read_stream(spark, lines, "customer_orders", max_files_per_trigger),
        read_stream(spark, deliveries, "runner_orders", max_files_per_trigger),
    )
    gone = F.col("order_time").isNull() | F.coalesce(F.col("pickup_time") <= _due(minutes), F.lit(False))
    return run_into_table(times, "late_pickups", namespace, ["order_id"], OUTPUT_SCHEMA, checkpoint, gone)


LATE_PICKUPS_SQL = f"""
WITH o AS (SELECT order_id, MIN(order_time) AS order_time FROM customer_orders GROUP BY order_id)
SELECT o.order_id, o.order_time, t.pickup_time
FROM o LEFT JOIN ({DELIVERIES_TYPED_SQL}) t ON o.order_id = t.order_id
WHERE t.pickup_time IS NULL OR t.pickup_time > o.order_time + INTERVAL {MINUTES} MINUTE
"""


def late_pickups_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = (table_path(base_dir, name) for name in ("customer_orders", "runner_orders"))
    return run_late_pickups_stream(spark, *paths, dataset_namespace(base_dir))
