"""Bank node allocation analyses: nodes, regions and how long customers stay.

``customer_nodes`` is an allocation log: a row puts a customer on a node of a
region from ``start_date`` until their next row.  Repeated rows are late
copies.  A *stay* runs from a customer's arrival on a node until their
arrival on a different (region, node); a row on the same node continues the
current stay.  The last stay of each customer is still open.

Scale notes.  Copies are removed first with a whole-row deduplication (rows
sharing a customer and start date are copies).  A customer then has at most one
row per day, so the per-customer windows that find stay boundaries hold at most
one row per day of history however busy a customer is.  Percentiles are exact and held per region as
value counts of whole days, which stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.plans.accounts import CLOSING_BALANCES_MONTHLY_SQL, closing_balances
from shopfloor.sources import dataset_namespace, load_typed, publish_table

PERCENTILES = (0.5, 0.8, 0.95)


def allocations(nodes: DataFrame) -> DataFrame:
    """One row per customer and start date.

    Rows sharing a customer and start date are copies, so whole rows are
    deduplicated. They are dealt out by customer first, which the windows over
    a customer's history reuse.
    """
    return nodes.repartition("customer_id").dropDuplicates()


def node_stays(nodes: DataFrame) -> DataFrame:
    """One row per stay: customer, region, node, start, end (NULL when open), days."""
    by_customer = Window.partitionBy("customer_id").orderBy("start_date")
    rows = allocations(nodes)
    moved = (
        F.lag("region_id").over(by_customer).isNull()
        | (F.lag("region_id").over(by_customer) != F.col("region_id"))
        | (F.lag("node_id").over(by_customer) != F.col("node_id"))
    )
    starts = rows.withColumn("_starts", moved).where(F.col("_starts"))
    with_end = starts.withColumn("end_date", F.lead("start_date").over(by_customer))
    return with_end.select(
        "customer_id",
        "region_id",
        "region_name",
        "node_id",
        "start_date",
        "end_date",
        F.datediff("end_date", "start_date").alias("days"),
    )


NODE_STAYS_SQL = """
WITH a AS (SELECT DISTINCT ON (customer_id, start_date) * FROM customer_nodes),
f AS (SELECT *, lag(region_id) OVER w AS pr, lag(node_id) OVER w AS pn
      FROM a WINDOW w AS (PARTITION BY customer_id ORDER BY start_date)),
s AS (SELECT * FROM f WHERE pr IS NULL OR pr <> region_id OR pn <> node_id)
SELECT customer_id, region_id, region_name, node_id, start_date,
       lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS end_date,
       CAST(lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) - start_date
            AS INTEGER) AS days
FROM s
"""


def closed_stays(nodes: DataFrame) -> DataFrame:
    return node_stays(nodes).where(F.col("end_date").isNotNull())


def unique_nodes(nodes: DataFrame) -> DataFrame:
    """Distinct node numbers, and distinct (region, node) pairs."""
    pairs = nodes.select("region_id", "node_id").distinct()
    return pairs.agg(
        F.count_distinct("node_id").alias("node_ids"),
        F.count(F.lit(1)).alias("regional_nodes"),
    )


UNIQUE_NODES_SQL = """
SELECT COUNT(DISTINCT node_id) AS node_ids,
       COUNT(DISTINCT (region_id, node_id)) AS regional_nodes
FROM customer_nodes
"""


def nodes_per_region(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("region_id", "region_name").agg(
        F.count_distinct("node_id").alias("nodes")
    )


NODES_PER_REGION_SQL = """
SELECT region_id, region_name, COUNT(DISTINCT node_id) AS nodes
FROM customer_nodes GROUP BY region_id, region_name
"""


def customers_per_region(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("region_id", "region_name").agg(
        F.count_distinct("customer_id").alias("customers")
    )


CUSTOMERS_PER_REGION_SQL = """
SELECT region_id, region_name, COUNT(DISTINCT customer_id) AS customers
FROM customer_nodes GROUP BY region_id, region_name
"""


def reallocation_days(nodes: DataFrame) -> DataFrame:
    """Mean length in days of closed stays."""
    return closed_stays(nodes).agg(F.avg("days").alias("avg_days"))


_CLOSED_SQL = f"WITH st AS ({NODE_STAYS_SQL}) "
REALLOCATION_DAYS_SQL = (
    _CLOSED_SQL + "SELECT AVG(days)::DOUBLE AS avg_days FROM st WHERE end_date IS NOT NULL"
)


def reallocation_percentiles(nodes: DataFrame, percentiles=PERCENTILES) -> DataFrame:
    """Exact, linearly interpolated percentiles of stay length per region."""
    values = F.percentile(F.col("days").cast("double"), list(percentiles))
    stats = closed_stays(nodes).groupBy("region_id", "region_name").agg(values.alias("_p"))
    return stats.select(
        "region_id",
        "region_name",
        *[F.col("_p")[i].alias(_pname(p)) for i, p in enumerate(percentiles)],
    )


def _pname(p: float) -> str:
    return f"p{round(p * 100)}"


REALLOCATION_PERCENTILES_SQL = _CLOSED_SQL + """
SELECT region_id, region_name,
       quantile_cont(days::DOUBLE, 0.5) AS p50,
       quantile_cont(days::DOUBLE, 0.8) AS p80,
       quantile_cont(days::DOUBLE, 0.95) AS p95
FROM st WHERE end_date IS NOT NULL GROUP BY region_id, region_name
"""


def reallocation_percentiles_approx(
    nodes: DataFrame, percentiles=PERCENTILES, accuracy: int = 1000
) -> DataFrame:
    """Approximate percentiles of stay length per region.

    Uses a mergeable quantile sketch; the rank error is at most
    ``1 / accuracy`` (0.001 by default).
    """
    values = F.percentile_approx("days", list(percentiles), accuracy)
    stats = closed_stays(nodes).groupBy("region_id", "region_name").agg(values.alias("_p"))
    return stats.select(
        "region_id",
        "region_name",
        *[F.col("_p")[i].cast("double").alias(_pname(p)) for i, p in enumerate(percentiles)],
    )


# --------------------------------------------------------------------------
# jobs


def _nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_typed(spark, base_dir, "customer_nodes")


def node_stays_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the stays as table ``node_stays``."""
    return publish_table(node_stays(_nodes(spark, base_dir)), "node_stays", dataset_namespace(base_dir))


def unique_nodes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unique_nodes(_nodes(spark, base_dir))


def nodes_per_region_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return nodes_per_region(_nodes(spark, base_dir))


def customers_per_region_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers_per_region(_nodes(spark, base_dir))


def reallocation_days_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reallocation_days(_nodes(spark, base_dir))


def reallocation_percentiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reallocation_percentiles(_nodes(spark, base_dir))


def reallocation_percentiles_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reallocation_percentiles_approx(_nodes(spark, base_dir))


def node_storage_monthly(txns: DataFrame, nodes: DataFrame) -> DataFrame:
    """Customers and storage units per month and node that holds their data at month end.

    Units are positive closing balances. A balance lies on the node to which the
    customer was last allocated by the month's last day; region and node are
    NULL if there was none.
    """
    by_customer = Window.partitionBy("customer_id").orderBy("start_date")
    held = allocations(nodes).select(
        F.col("customer_id").alias("_customer"),
        "region_id",
        "node_id",
        "start_date",
        F.lead("start_date").over(by_customer).alias("next_date"),
    )
    balances = closing_balances(txns, "month").where("balance > 0")
    month_end = F.last_day("month")
    there = (
        (F.col("customer_id") == F.col("_customer"))
        & (month_end >= F.col("start_date"))
        & (F.col("next_date").isNull() | (month_end < F.col("next_date")))
    )
    return (
        balances.join(held, there, "left")
        .groupBy("month", "region_id", "node_id")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("balance").cast("decimal(22,2)").alias("units"))
    )


NODE_STORAGE_MONTHLY_SQL = f"""
WITH b AS ({CLOSING_BALANCES_MONTHLY_SQL}),
a AS (SELECT DISTINCT ON (customer_id, start_date) * FROM customer_nodes)
SELECT b.month, a.region_id, a.node_id, COUNT(*) AS customers, CAST(SUM(b.balance) AS DECIMAL(22,2)) AS units
FROM b LEFT JOIN a ON a.customer_id = b.customer_id
 AND a.start_date = (SELECT MAX(start_date) FROM customer_nodes n
                     WHERE n.customer_id = b.customer_id AND n.start_date <= last_day(b.month))
WHERE b.balance > 0
GROUP BY b.month, a.region_id, a.node_id
"""


def node_storage_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return node_storage_monthly(
        load_typed(spark, base_dir, "customer_transactions"), load_typed(spark, base_dir, "customer_nodes")
    )
