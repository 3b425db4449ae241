"""Alerts for accounts that stay below zero, while transactions stream in.

An account's state is its net movement per day. With each micro-batch, the
overdrafts of the accounts it touches are worked out again, so late rows correct
earlier alerts. An overdraft that nothing has ended yet gets its alert at once,
dated ahead: it falls due on its day without another transaction.

Accounts are followed in groups: calling Python for each account would take far
longer than its sums.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopfloor.plans.accounts import CLOSING_BALANCES_DAILY_SQL, postings
from shopfloor.sources import dataset_namespace, load_typed, table_path
from shopfloor.streaming.runner import read_stream, run_into_table

#: Days below zero that raise an alert.
DAYS = 30
#: Groups of accounts. With millions of accounts, one has some hundreds of them.
GROUPS = 4096
OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("since", T.DateType(), True),
        T.StructField("alert_date", T.DateType(), True),
        T.StructField("balance", T.DecimalType(22, 2), True),
    ]
)


def overdrafts(nets: dict[int, int], days: int) -> dict[int, int]:
    """First day of each overdraft of ``days`` or more, and the balance when its alert falls due.

    ``nets`` has the net movement of each day with transactions. An overdraft
    that goes on after the last of them counts as long enough.
    """
    found, since, balance = {}, None, 0
    for day in sorted(nets):
        if since is not None and day >= since + days:
            found.setdefault(since, balance)
        balance += nets[day]
        if balance >= 0:
            since = None
        elif since is None:
            since = day
    if since is not None:
        found.setdefault(since, balance)
    return found


def overdraft_alerts(txns: DataFrame, days: int = DAYS) -> DataFrame:
    """Changed alerts with each micro-batch; ``gone`` where late rows have taken one back."""

    def follow(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        accounts = json.loads(state.get[0]) if state.exists else {}
        moved: dict[str, list[tuple[int, int]]] = {}
        for frame in rows:
            for account, day, cents in zip(frame["account"].tolist(), frame["day"].tolist(), frame["cents"].tolist()):
                moved.setdefault(account, []).append((day, cents))
        changed = []
        for account, movements in moved.items():
            nets = {int(day): net for day, net in accounts.get(account, {}).items()}
            known = overdrafts(nets, days)
            for day, cents in movements:
                nets[day] = nets.get(day, 0) + cents
            accounts[account] = nets
            now = overdrafts(nets, days)
            changed += [(account, since, cents, False) for since, cents in now.items() if known.get(since) != cents]
            changed += [(account, since, cents, True) for since, cents in known.items() if since not in now]
        state.update((json.dumps(accounts),))
        yield pd.DataFrame(changed, columns=["account", "day", "cents", "gone"])

    moved = postings(txns).where("txn_date is not null").select(
        F.pmod(F.xxhash64("customer_id"), F.lit(GROUPS)).alias("accounts"),
        F.coalesce(F.col("customer_id").cast("string"), F.lit("none")).alias("account"),
        F.unix_date("txn_date").alias("day"),
        (F.col("signed") * 100).cast("bigint").alias("cents"),
    )
    alerts = moved.groupBy("accounts").applyInPandasWithState(
        follow,
        "account string, day int, cents long, gone boolean",
        "nets string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return alerts.select(
        F.col("account").try_cast("bigint").alias("customer_id"),
        F.date_from_unix_date("day").alias("since"),
        F.date_from_unix_date(F.col("day") + days - 1).alias("alert_date"),
        (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(22,2)").alias("balance"),
        "gone",
    )


def due(alerts: DataFrame, day: Column) -> DataFrame:
    """The alerts raised up to ``day``."""
    return alerts.where(F.col("alert_date") <= day)


def run_overdraft_stream(
    spark: SparkSession,
    source: str,
    namespace: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume transaction files at ``source`` into ``namespace.overdraft_alerts``.

    The table also has alerts of days to come; see :func:`due`.
    """
    alerts = overdraft_alerts(read_stream(spark, source, "customer_transactions", max_files_per_trigger))
    keys = ["customer_id", "since"]
    return run_into_table(alerts, "overdraft_alerts", namespace, keys, OUTPUT_SCHEMA, checkpoint, F.col("gone"), "append")


OVERDRAWN_ACCOUNTS_SQL = f"""
WITH b AS (SELECT customer_id, day, balance,
                  day - CAST(row_number() OVER (PARTITION BY customer_id, balance < 0 ORDER BY day) AS INTEGER) AS run
           FROM ({CLOSING_BALANCES_DAILY_SQL})),
n AS (SELECT *, row_number() OVER (PARTITION BY customer_id, run ORDER BY day) AS days FROM b WHERE balance < 0)
SELECT customer_id, CAST(day - {DAYS - 1} AS DATE) AS since, day AS alert_date, balance FROM n WHERE days = {DAYS}
"""


def overdrawn_accounts_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts up to the day of the last transaction."""
    last = load_typed(spark, base_dir, "customer_transactions").agg(F.max("txn_date")).first()[0]
    alerts = run_overdraft_stream(spark, table_path(base_dir, "customer_transactions"), dataset_namespace(base_dir))
    return due(alerts, F.lit(last).cast("date"))
