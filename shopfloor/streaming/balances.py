"""Running account balances, kept current as transactions stream in.

Double postings (exact repeated rows) count once even when the repeat arrives
much later, so the stream deduplicates on the whole row with state that
remembers every row seen.  That state is partitioned by the row's hash across
the shuffle partitions; for long-lived streams use the RocksDB state store
provider so it lives on local disk and in the checkpoint rather than in
memory.  The per-account totals are a second stateful aggregation with one
small state row per account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.plans.accounts import MONEY, postings
from shopfloor.sources import dataset_namespace, table_path
from shopfloor.streaming.runner import read_stream, run_into_table

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("txns", T.LongType(), True),
        T.StructField("balance", T.DecimalType(22, 2), True),
        T.StructField("last_txn_date", T.DateType(), True),
    ]
)


def _totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("signed").cast(MONEY).alias("balance"),
        F.max("txn_date").alias("last_txn_date"),
    )


def account_balances(txns: DataFrame) -> DataFrame:
    """Distinct rows, signed balance and last date per account.

    The same plan serves a batch table and a stream; on a stream the
    whole-row deduplication in ``postings`` is stateful across micro-batches.
    """
    return _totals(postings(txns))


def run_balance_stream(
    spark: SparkSession,
    source: str,
    namespace: str,
    table: str = "account_balances",
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume transaction files at ``source`` into ``namespace.table``."""
    txns = read_stream(spark, source, "customer_transactions", max_files_per_trigger)
    return run_into_table(
        account_balances(txns), table, namespace, ["customer_id"], OUTPUT_SCHEMA, checkpoint
    )


def balance_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_balance_stream(
        spark, table_path(base_dir, "customer_transactions"), dataset_namespace(base_dir)
    )


BALANCES_SQL = """
WITH p AS (
  SELECT customer_id, txn_date,
         CASE WHEN lower(trim(txn_type)) = 'deposit' THEN coalesce(txn_amount, 0)
              WHEN lower(trim(txn_type)) IN ('withdrawal', 'purchase') THEN -coalesce(txn_amount, 0)
              ELSE 0 END AS signed
  FROM (SELECT DISTINCT * FROM customer_transactions))
SELECT customer_id, COUNT(*) AS txns, CAST(SUM(signed) AS DECIMAL(22,2)) AS balance,
       MAX(txn_date) AS last_txn_date
FROM p GROUP BY customer_id
"""
