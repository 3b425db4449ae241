"""Pizzas ordered per clock hour, kept current as order lines stream in.

Lines arrive in load order; some orders arrive hours to days after later
ones.  Every line counts however late, so the aggregation has no watermark: its
state is one small row per clock hour, under 9,000 for a year of orders.

Hours are wall-clock: they are computed on the TIMESTAMP_NTZ value, so session
time zones and daylight-saving gaps move nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions import hour_floor
from shopfloor.sources import dataset_namespace, table_path
from shopfloor.streaming.runner import read_stream, run_into_table

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampNTZType(), True),
        T.StructField("items", T.LongType(), True),
    ]
)


def hourly_order_volume(lines: DataFrame) -> DataFrame:
    """Order lines per wall-clock hour, of a table or a stream."""
    return lines.groupBy(hour_floor("order_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("items")
    )


HOURLY_ORDER_VOLUME_SQL = """
SELECT date_trunc('hour', order_time) AS hour_start, COUNT(*) AS items
FROM customer_orders GROUP BY 1
"""


def run_order_volume_stream(
    spark: SparkSession,
    source: str,
    namespace: str,
    table: str = "order_volume_hourly",
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume order-line files at ``source`` into ``namespace.table``."""
    lines = read_stream(spark, source, "customer_orders", max_files_per_trigger)
    return run_into_table(
        hourly_order_volume(lines),
        table,
        namespace,
        ["hour_start"],
        OUTPUT_SCHEMA,
        checkpoint,
    )


def order_volume_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_order_volume_stream(
        spark, table_path(base_dir, "customer_orders"), dataset_namespace(base_dir)
    )
