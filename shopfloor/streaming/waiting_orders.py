"""Orders still waiting for a runner, kept current as orders and deliveries stream in.

Both inputs are read as one stream of facts about orders: a line adds a pizza, a
delivery row takes the order off the list.  They are combined per order, so it
makes no difference which arrives first or how late.  The state is one small row
per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.sources import dataset_namespace, table_path
from shopfloor.streaming.runner import read_stream, run_into_table

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType(), True),
        T.StructField("order_time", T.TimestampNTZType(), True),
        T.StructField("pizzas", T.LongType(), True),
    ]
)


def order_progress(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per order: its earliest time, number of pizzas, and whether a runner has it."""
    placed = lines.select("order_id", "order_time", F.lit(1).alias("pizza"), F.lit(False).alias("sent"))
    sent = deliveries.select(
        "order_id", F.lit(None).cast("timestamp_ntz").alias("order_time"), F.lit(0).alias("pizza"), F.lit(True).alias("sent")
    )
    return (
        placed.unionByName(sent)
        .groupBy("order_id")
        .agg(
            F.min("order_time").alias("order_time"),
            F.sum("pizza").alias("pizzas"),
            F.max("sent").alias("dispatched"),
        )
    )


WAITING_ORDERS_SQL = """
SELECT order_id, MIN(order_time) AS order_time, COUNT(*) AS pizzas
FROM customer_orders c
WHERE NOT EXISTS (SELECT 1 FROM runner_orders r WHERE r.order_id = c.order_id)
GROUP BY order_id
"""


def run_waiting_orders_stream(
    spark: SparkSession,
    lines: str,
    deliveries: str,
    namespace: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume order-line and delivery files; returns the waiting orders.

    They are kept in table ``namespace.waiting_orders``. With each batch, orders
    with new lines come in and orders that a runner has leave it.
    """
    progress = order_progress(
        read_stream(spark, lines, "customer_orders", max_files_per_trigger),
        read_stream(spark, deliveries, "runner_orders", max_files_per_trigger),
    )
    gone = F.col("dispatched") | (F.col("pizzas") == 0)
    return run_into_table(progress, "waiting_orders", namespace, ["order_id"], OUTPUT_SCHEMA, checkpoint, gone)


def waiting_orders_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = (table_path(base_dir, name) for name in ("customer_orders", "runner_orders"))
    return run_waiting_orders_stream(spark, *paths, dataset_namespace(base_dir))
