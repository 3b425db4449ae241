"""What differs between two versions of a table.

Rows are compared as a whole and counted, in any order. Each version is first
reduced to digests, one for each of many buckets of rows. Rows travel between
machines only where the digests of a bucket differ, so comparing two nearly equal
tables costs little more than reading them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.plans.cleaning import ORDER_LINES_CLEAN_SQL, orders_cleanup_job
from shopfloor.sources import load_typed

#: Buckets of rows with a digest each.
BUCKETS = 1 << 16


def _digests(rows: DataFrame) -> DataFrame:
    """Number of rows and sums of two halves of their hashes, for each bucket."""
    halves = F.col("hash").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("hash", 32)
    return rows.groupBy("bucket").agg(F.count("*").alias("rows"), *(F.sum(half).alias(f"half{n}") for n, half in enumerate(halves)))


def table_changes(before: DataFrame, after: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Rows that two versions of a table hold in different numbers.

    ``change`` is ``removed`` if ``before`` has more of a row and ``added`` if
    ``after`` has, ``copies`` how many more. NULL equals NULL, and text is
    compared exactly. Both versions have the same columns.
    """
    columns = before.columns
    hashed = [
        version.select(*columns, F.lit(sign).alias("sign"), F.xxhash64(*columns).alias("hash")).withColumn(
            "bucket", F.pmod(F.xxhash64("hash"), F.lit(buckets))
        )
        for version, sign in ((before, -1), (after, 1))
    ]
    digests = _digests(hashed[0]).unionByName(_digests(hashed[1]))
    same = F.struct("rows", "half0", "half1")
    differing = digests.groupBy("bucket").agg(F.count("*").alias("versions"), F.min(same).alias("low"), F.max(same).alias("high"))
    differing = differing.where("versions = 1 or low != high").select("bucket")
    counted = (
        hashed[0].unionByName(hashed[1])
        .join(differing, "bucket", "left_semi")
        .groupBy(*columns)
        .agg(F.sum("sign").alias("more"))
        .where("more != 0")
    )
    change = F.when(F.col("more") < 0, "removed").otherwise("added")
    return counted.select(change.alias("change"), *columns, F.abs("more").alias("copies"))


ORDER_LINE_CHANGES_SQL = f"""
SELECT CASE WHEN SUM(n) < 0 THEN 'removed' ELSE 'added' END AS change, order_id, customer_id, pizza_id,
       exclusions, extras, order_time, CAST(abs(SUM(n)) AS BIGINT) AS copies
FROM (SELECT *, -1 AS n FROM customer_orders UNION ALL SELECT *, 1 FROM ({ORDER_LINES_CLEAN_SQL}))
GROUP BY order_id, customer_id, pizza_id, exclusions, extras, order_time HAVING SUM(n) <> 0
"""


def order_line_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What cleaning the order lines changed."""
    return table_changes(load_typed(spark, base_dir, "customer_orders"), orders_cleanup_job(spark, base_dir))
