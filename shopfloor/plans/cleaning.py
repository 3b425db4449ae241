"""Cleaning and typing of the delivery service's raw exports.

``customer_orders`` spells "no modifier" as NULL, '', 'null', 'NULL', 'Null'
or ' null'.  ``runner_orders`` exports every value as text with units glued
on ('12.3km', '25mins') and spells a missing value NULL, '', 'null' or
'NULL'.  The cleanups keep every row and every type and only turn text
spellings of null into real NULLs; the typed view reads numbers and times and
sets aside values that cannot be read.

All of it is projection: each cleanup runs inside the scan's stage with no
shuffle, and is published so that later jobs can scan the clean columns with
filter pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import (
    is_present,
    leading_decimal,
    leading_integer,
    null_spelling_to_null,
    wallclock_time,
)
from shopfloor.sources import dataset_namespace, keyed_table, load_typed, publish_table, upsert_table

ORDER_MODIFIERS = ("exclusions", "extras")
DELIVERY_TEXT = ("pickup_time", "distance", "duration", "cancellation")


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """Order lines with text spellings of null in the modifiers made NULL.

    '' stays '' (an empty modifier), junk such as 'none' stays as stored.
    Applying it twice gives the same rows.
    """
    return lines.withColumns({c: null_spelling_to_null(c) for c in ORDER_MODIFIERS})


def clean_deliveries(deliveries: DataFrame) -> DataFrame:
    """Delivery rows with text spellings of null made NULL; all stay text."""
    return deliveries.withColumns({c: null_spelling_to_null(c) for c in DELIVERY_TEXT})


def _null_spelling_sql(c: str) -> str:
    return f"CASE WHEN lower(trim({c})) = 'null' THEN NULL ELSE {c} END AS {c}"


ORDER_LINES_CLEAN_SQL = f"""
SELECT order_id, customer_id, pizza_id, {_null_spelling_sql('exclusions')},
       {_null_spelling_sql('extras')}, order_time
FROM customer_orders
"""

DELIVERIES_CLEAN_SQL = f"""
SELECT order_id, runner_id, {_null_spelling_sql('pickup_time')}, {_null_spelling_sql('distance')},
       {_null_spelling_sql('duration')}, {_null_spelling_sql('cancellation')}
FROM runner_orders
"""


def deliveries_once(deliveries: DataFrame) -> DataFrame:
    """One row per order: re-sent delivery rows are identical copies.

    Deduplicating whole rows (rather than keeping the first row per order)
    keeps the aggregation hash-based even with text columns, and copies
    collapse before the shuffle.
    """
    return deliveries.dropDuplicates()


def type_deliveries(deliveries: DataFrame) -> DataFrame:
    """One typed row per order: wall-clock pickup, kilometres, minutes.

    Values that are missing or cannot be read become NULL; a cancellation
    is NULL when missing and otherwise kept as stored.
    """
    return _typed(deliveries_once(deliveries))


def _typed(deliveries: DataFrame) -> DataFrame:
    return deliveries.select(
        "order_id",
        "runner_id",
        wallclock_time("pickup_time").alias("pickup_time"),
        leading_decimal("distance").alias("distance_km"),
        leading_integer("duration").alias("duration_minutes"),
        F.when(is_present("cancellation"), F.col("cancellation")).alias("cancellation"),
    )


def _with_reason(deliveries: DataFrame) -> DataFrame:
    """Deliveries once each, with the comma list of columns that hold something but can't be read."""
    failures = [
        F.when(is_present("pickup_time") & wallclock_time("pickup_time").isNull(), "pickup_time"),
        F.when(is_present("distance") & leading_decimal("distance").isNull(), "distance"),
        F.when(is_present("duration") & leading_integer("duration").isNull(), "duration"),
    ]
    return deliveries_once(deliveries).withColumn("reason", F.concat_ws(",", *failures))


def unreadable_deliveries(deliveries: DataFrame) -> DataFrame:
    """Delivery rows with a pickup, distance or duration present but unreadable, and the ``reason``."""
    return _with_reason(deliveries).where("reason != ''")


_MISSING_SQL = "({c} IS NULL OR trim({c}) = '' OR lower(trim({c})) = 'null')"


def missing_sql(c: str) -> str:
    return _MISSING_SQL.format(c=c)


PICKUP_SQL = (
    "CASE WHEN regexp_matches(trim({c}), "
    "'^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
    "THEN try_cast(trim({c}) AS TIMESTAMP) END"
)
KM_SQL = "try_cast(nullif(regexp_extract(trim({c}), '^([0-9]+([.][0-9]+)?)', 1), '') AS DOUBLE)"
MINUTES_SQL = "try_cast(nullif(regexp_extract(trim({c}), '^([0-9]+)', 1), '') AS INTEGER)"

DELIVERIES_TYPED_SQL = f"""
SELECT order_id, runner_id,
       {PICKUP_SQL.format(c='pickup_time')} AS pickup_time,
       {KM_SQL.format(c='distance')} AS distance_km,
       {MINUTES_SQL.format(c='duration')} AS duration_minutes,
       CASE WHEN {missing_sql('cancellation')} THEN NULL ELSE cancellation END AS cancellation
FROM (SELECT DISTINCT * FROM runner_orders)
"""


# --------------------------------------------------------------------------
# jobs


def orders_cleanup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the cleaned order lines as ``customer_orders_clean``."""
    lines = load_typed(spark, base_dir, "customer_orders")
    return publish_table(
        clean_order_lines(lines), "customer_orders_clean", dataset_namespace(base_dir)
    )


def deliveries_cleanup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the cleaned delivery rows as ``runner_orders_clean``."""
    deliveries = load_typed(spark, base_dir, "runner_orders")
    return publish_table(
        clean_deliveries(deliveries), "runner_orders_clean", dataset_namespace(base_dir)
    )


def deliveries_typed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert typed deliveries into ``deliveries_typed`` keyed by order_id.

    Rows with unreadable values are also kept in ``deliveries_quarantine`` for
    review; their orders stay in the typed table with NULL in the unreadable
    columns.
    """
    return load_deliveries(load_typed(spark, base_dir, "runner_orders"), dataset_namespace(base_dir))


def load_deliveries(deliveries: DataFrame, namespace: str) -> DataFrame:
    """Merge a batch of delivery rows into the typed table and the quarantine.

    An order leaves the quarantine only when a readable row for it arrives.
    """
    spark, keys, name = deliveries.sparkSession, ["order_id"], "deliveries_quarantine"
    once = _with_reason(deliveries).persist()
    known = keyed_table(spark, name, namespace, keys, once.columns)
    checked = once.where("reason != ''")
    if known is not None:
        readable = once.where("reason = ''").join(known.select(*keys), keys, "left_semi")
        checked = checked.unionByName(readable)
    upsert_table(checked, name, namespace, keys, gone=F.col("reason") == "")
    typed = upsert_table(_typed(once), "deliveries_typed", namespace, keys)
    once.unpersist()
    return typed
