"""Each subscriber's current plan, kept current from the plan-change stream.

The current plan is the plan of the customer's row with the latest start
date, so the state per customer is a single (start_date, plan_id) maximum:
a late row with an older date never replaces it and an exact repeat changes
nothing.  State grows with customers, not with rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.sources import dataset_namespace, table_path
from shopfloor.streaming.runner import read_stream, run_into_table

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("plan_id", T.IntegerType(), True),
        T.StructField("since", T.DateType(), True),
    ]
)


def current_plans(subs: DataFrame) -> DataFrame:
    """Plan of each customer's latest row, and that row's start date."""
    latest = subs.groupBy("customer_id").agg(F.max(F.struct("start_date", "plan_id")).alias("_l"))
    return latest.select(
        "customer_id", F.col("_l.plan_id").alias("plan_id"), F.col("_l.start_date").alias("since")
    )


CURRENT_PLANS_SQL = """
SELECT customer_id, arg_max(plan_id, start_date) AS plan_id, MAX(start_date) AS since
FROM subscriptions GROUP BY customer_id
"""


def run_current_plan_stream(
    spark: SparkSession,
    source: str,
    namespace: str,
    table: str = "current_plans",
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume plan-change files at ``source`` into ``namespace.table``."""
    subs = read_stream(spark, source, "subscriptions", max_files_per_trigger)
    return run_into_table(
        current_plans(subs), table, namespace, ["customer_id"], OUTPUT_SCHEMA, checkpoint
    )


def current_plan_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_current_plan_stream(
        spark, table_path(base_dir, "subscriptions"), dataset_namespace(base_dir)
    )
