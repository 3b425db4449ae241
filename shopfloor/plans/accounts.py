"""Bank account analyses: transaction summaries, balances and storage demand.

``customer_transactions`` is a ledger of deposits, withdrawals and purchases.
Exact repeated rows are double postings and count once.  Types are trimmed
and lower-cased.  Deposits add their amount; withdrawals and purchases
subtract it; a NULL amount counts 0.

Scale notes.  Double postings are removed by a full-row deduplication whose
partial aggregation collapses copies before the shuffle.  Balances first sum
each customer's movements per period, so the per-customer running-sum window
holds one row per active period, not one per transaction: a busy account
costs no more than a quiet one.  Quiet periods are generated after the
window and copy the balance of the last active period.  The last period
of the table is a scalar subquery evaluated once by Spark, never collected.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.sources import dataset_namespace, load_typed, publish_table

MONEY = "decimal(22,2)"
DEPOSIT = "deposit"
DEBITS = ("withdrawal", "purchase")


def postings(txns: DataFrame) -> DataFrame:
    """Distinct ledger rows with the type normalised and a signed amount."""
    kind = F.lower(F.trim("txn_type"))
    amount = F.coalesce(F.col("txn_amount"), F.lit(0).cast("decimal(12,2)"))
    signed = (
        F.when(kind == DEPOSIT, amount)
        .when(kind.isin(*DEBITS), -amount)
        .otherwise(F.lit(0).cast("decimal(12,2)"))
    )
    return txns.dropDuplicates().select(
        "customer_id", "txn_date", kind.alias("txn_type"), "txn_amount", signed.alias("signed")
    )


def transaction_summary(txns: DataFrame) -> DataFrame:
    """Count, customers and amount per transaction type."""
    return (
        postings(txns)
        .groupBy("txn_type")
        .agg(
            F.count(F.lit(1)).alias("txns"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("txn_amount").cast(MONEY).alias("amount"),
        )
    )


_POSTINGS_SQL = """
SELECT customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount,
       CASE WHEN lower(trim(txn_type)) = 'deposit' THEN coalesce(txn_amount, 0)
            WHEN lower(trim(txn_type)) IN ('withdrawal', 'purchase') THEN -coalesce(txn_amount, 0)
            ELSE 0 END AS signed
FROM (SELECT DISTINCT * FROM customer_transactions)
"""

TRANSACTION_SUMMARY_SQL = f"""
WITH p AS ({_POSTINGS_SQL})
SELECT txn_type, COUNT(*) AS txns, COUNT(DISTINCT customer_id) AS customers,
       CAST(SUM(txn_amount) AS DECIMAL(22,2)) AS amount
FROM p GROUP BY txn_type
"""


def monthly_transactions(txns: DataFrame) -> DataFrame:
    """Count, customers and amount per month and transaction type."""
    return (
        postings(txns)
        .groupBy(F.trunc("txn_date", "month").alias("month"), "txn_type")
        .agg(
            F.count(F.lit(1)).alias("txns"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("txn_amount").cast(MONEY).alias("amount"),
        )
    )


MONTHLY_TRANSACTIONS_SQL = f"""
WITH p AS ({_POSTINGS_SQL})
SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, txn_type, COUNT(*) AS txns,
       COUNT(DISTINCT customer_id) AS customers, CAST(SUM(txn_amount) AS DECIMAL(22,2)) AS amount
FROM p GROUP BY 1, 2
"""


def closing_balances(txns: DataFrame, grain: str = "month") -> DataFrame:
    """Net movement and closing balance per customer and period.

    ``grain`` is 'month' (column ``month``, its first day) or 'day' (column
    ``day``).  Every period from the customer's first through the table's
    last is present; quiet periods have net 0 and carry the balance.

    The running balance is a window over the customer's *active* periods
    only; each active period then emits itself and the quiet periods up to
    the customer's next active one (or the table's last period), all closing
    at its balance.  So the calendar spine needs no join and no second
    window, and the window holds one row per active period of a customer.
    """
    if grain == "month":
        period, step, name = F.trunc("txn_date", "month"), "1 month", "month"
    elif grain == "day":
        period, step, name = F.col("txn_date"), "1 day", "day"
    else:
        raise ValueError(f"grain must be 'month' or 'day', not {grain!r}")
    last_period = txns.agg(F.max(period)).scalar()
    net = postings(txns).groupBy("customer_id", period.alias("_active")).agg(
        F.sum("signed").cast(MONEY).alias("_net")
    )
    by_customer = Window.partitionBy("customer_id").orderBy("_active")
    to_date = by_customer.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = net.select(
        "customer_id",
        "_active",
        "_net",
        F.sum("_net").over(to_date).cast(MONEY).alias("_balance"),
        F.lead("_active").over(by_customer).alias("_next"),
    )
    period_before_next = (
        F.add_months("_next", -1) if grain == "month" else F.date_sub("_next", 1)
    )
    covered_until = F.coalesce(period_before_next, last_period)
    spread = active.select(
        "customer_id",
        "_active",
        "_net",
        "_balance",
        F.explode(F.sequence("_active", covered_until, F.expr(f"INTERVAL {step}"))).alias(name),
    )
    movement = F.when(F.col(name) == F.col("_active"), F.col("_net")).otherwise(
        F.lit(0).cast(MONEY)
    )
    return spread.select(
        "customer_id", name, movement.alias("net"), F.col("_balance").alias("balance")
    )


_BALANCES_SQL = """
WITH p AS ({postings}),
n AS (SELECT customer_id, {period} AS {name}, SUM(signed) AS net FROM p GROUP BY 1, 2),
f AS (SELECT customer_id, MIN({name}) AS first FROM n GROUP BY 1),
s AS (SELECT f.customer_id, CAST(g.generate_series AS DATE) AS {name}
      FROM f, generate_series(f.first, (SELECT MAX({name}) FROM n), INTERVAL {step}) g)
SELECT s.customer_id, s.{name}, CAST(coalesce(n.net, 0) AS DECIMAL(22,2)) AS net,
       CAST(SUM(coalesce(n.net, 0)) OVER (PARTITION BY s.customer_id ORDER BY s.{name})
            AS DECIMAL(22,2)) AS balance
FROM s LEFT JOIN n ON s.customer_id = n.customer_id AND s.{name} = n.{name}
"""
CLOSING_BALANCES_MONTHLY_SQL = _BALANCES_SQL.format(
    postings=_POSTINGS_SQL,
    period="CAST(date_trunc('month', txn_date) AS DATE)",
    name="month",
    step="1 MONTH",
)
CLOSING_BALANCES_DAILY_SQL = _BALANCES_SQL.format(
    postings=_POSTINGS_SQL, period="txn_date", name="day", step="1 DAY"
)


def storage_demand(balances: DataFrame, units_per_currency: float = 1.0) -> DataFrame:
    """Storage units per month: positive closing balances summed, times a rate."""
    positive = F.greatest(F.col("balance"), F.lit(0).cast(MONEY))
    total = F.sum(positive)
    if units_per_currency != 1:
        total = total * F.lit(units_per_currency)
    return balances.groupBy("month").agg(total.cast(MONEY).alias("units"))


STORAGE_DEMAND_SQL = f"""
WITH b AS ({CLOSING_BALANCES_MONTHLY_SQL})
SELECT month, CAST(SUM(greatest(balance, 0)) AS DECIMAL(22,2)) AS units FROM b GROUP BY month
"""


def storage_demand_forecast(demand: DataFrame, horizon_months: int = 6) -> DataFrame:
    """Monthly storage demand history and a linear-trend forecast.

    An ordinary least-squares line of units on the month number is fitted to
    the history (``regr_slope`` / ``regr_intercept``) and extended
    ``horizon_months`` past the last month, never below zero.  Output: month, units (double),
    forecast (false for history rows, true for projected ones).

    The fit is one global aggregate over the monthly series, which has one
    row per month of history; the history rides along in the same aggregate,
    so the demand is computed once.
    """
    month_number = F.year("month") * 12 + F.month("month")
    units = F.col("units").cast("double")
    fit = demand.agg(
        F.regr_slope(units, month_number).alias("slope"),
        F.regr_intercept(units, month_number).alias("intercept"),
        F.max("month").alias("last"),
        F.collect_list(F.struct("month", units.alias("units"))).alias("history"),
    )
    last_number = F.year("last") * 12 + F.month("last")
    projected = F.transform(
        F.sequence(F.lit(1), F.lit(horizon_months)),
        lambda k: F.struct(
            F.add_months(F.col("last"), k).alias("month"),
            F.greatest(F.col("intercept") + F.col("slope") * (last_number + k), F.lit(0.0)).alias("units"),
            F.lit(True).alias("forecast"),
        ),
    )
    observed = F.transform(
        F.col("history"),
        lambda h: F.struct(
            h["month"].alias("month"), h["units"].alias("units"), F.lit(False).alias("forecast")
        ),
    )
    rows = fit.where(F.col("last").isNotNull()).select(
        F.explode(F.concat(observed, projected)).alias("r")
    )
    return rows.select("r.month", "r.units", "r.forecast")


def active_savers_monthly(txns: DataFrame) -> DataFrame:
    """Per month, customers with more than one deposit and at least one
    purchase or withdrawal in that month (double postings once)."""
    kind = F.col("txn_type")
    per_customer = (
        postings(txns)
        .groupBy(F.trunc("txn_date", "month").alias("month"), "customer_id")
        .agg(
            F.count(F.when(kind == DEPOSIT, 1)).alias("deposits"),
            F.count(F.when(kind.isin(*DEBITS), 1)).alias("debits"),
        )
    )
    return (
        per_customer.where((F.col("deposits") > 1) & (F.col("debits") >= 1))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


ACTIVE_SAVERS_MONTHLY_SQL = f"""
WITH p AS ({_POSTINGS_SQL}),
c AS (SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, customer_id,
             COUNT(*) FILTER (WHERE txn_type = 'deposit') AS deposits,
             COUNT(*) FILTER (WHERE txn_type IN ('withdrawal', 'purchase')) AS debits
      FROM p GROUP BY 1, 2)
SELECT month, COUNT(*) AS customers FROM c WHERE deposits > 1 AND debits >= 1 GROUP BY month
"""


GROWTH_THRESHOLD = "0.05"


def balance_growth_share(txns: DataFrame, threshold: str = GROWTH_THRESHOLD) -> DataFrame:
    """How many customers grew their closing balance by more than ``threshold``.

    Among customers whose closing balance in their first month is positive,
    ``growing`` counts those whose closing balance in the table's last month
    exceeds it by more than the threshold (5% by default; exact decimal
    arithmetic).  The first balance is the first month's net movement and the
    last one the sum of all, so quiet months play no part.  One row: customers, growing, share (NULL with no eligible
    customer).
    """
    factor = F.lit(Decimal(1) + Decimal(threshold))
    monthly = postings(txns).groupBy("customer_id", F.trunc("txn_date", "month").alias("month")).agg(
        F.sum("signed").cast(MONEY).alias("net")
    )
    per_customer = monthly.groupBy("customer_id").agg(
        F.min_by("net", "month").alias("first_balance"), F.sum("net").cast(MONEY).alias("last_balance")
    )
    eligible = per_customer.where(F.col("first_balance") > 0)
    counts = eligible.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("last_balance") > F.col("first_balance") * factor, 1)).alias("growing"),
    )
    return counts.withColumn(
        "share", F.try_divide(F.col("growing").cast("double"), F.col("customers").cast("double"))
    )


BALANCE_GROWTH_SHARE_SQL = f"""
WITH b AS ({CLOSING_BALANCES_MONTHLY_SQL}),
p AS (SELECT customer_id, arg_min(balance, month) AS first_balance,
             arg_max(balance, month) AS last_balance
      FROM b GROUP BY customer_id),
e AS (SELECT * FROM p WHERE first_balance > 0)
SELECT COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE last_balance > first_balance * 1.05) AS growing,
       CASE WHEN COUNT(*) > 0
            THEN (COUNT(*) FILTER (WHERE last_balance > first_balance * 1.05))::DOUBLE / COUNT(*)
       END AS share
FROM e
"""


# --------------------------------------------------------------------------
# jobs


def _txns(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_typed(spark, base_dir, "customer_transactions")


def transaction_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return transaction_summary(_txns(spark, base_dir))


def monthly_transactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_transactions(_txns(spark, base_dir))


def closing_balances_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish monthly balances as table ``closing_balances_monthly``."""
    balances = closing_balances(_txns(spark, base_dir), "month")
    return publish_table(balances, "closing_balances_monthly", dataset_namespace(base_dir))


def closing_balances_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish daily balances as table ``closing_balances_daily``."""
    balances = closing_balances(_txns(spark, base_dir), "day")
    return publish_table(balances, "closing_balances_daily", dataset_namespace(base_dir))


def storage_demand_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return storage_demand(closing_balances(_txns(spark, base_dir), "month"))


def storage_demand_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    demand = storage_demand(closing_balances(_txns(spark, base_dir), "month"))
    return storage_demand_forecast(demand)


def active_savers_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return active_savers_monthly(_txns(spark, base_dir))


def balance_growth_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return balance_growth_share(_txns(spark, base_dir))


def bank_customer_growth(txns: DataFrame) -> DataFrame:
    """New and total customers per month, a customer joining with their first transaction.

    Months without a new customer are listed. The running total is a window over
    the monthly series, which has one row per month of history.
    """
    month = F.trunc("txn_date", "month")
    span = txns.agg(F.min(month).alias("first"), F.max(month).alias("last")).where("first is not null")
    months = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    joined = txns.groupBy("customer_id").agg(F.min(month).alias("month")).groupBy("month").count()
    in_order = Window.orderBy("month")
    series = months.join(joined, "month", "left").select(
        "month",
        F.coalesce("count", F.lit(0)).alias("new_customers"),
        F.sum(F.coalesce("count", F.lit(0))).over(in_order).alias("total_customers"),
    )
    growth = F.col("new_customers") / F.lag("total_customers").over(in_order)
    return series.withColumn("growth", growth)


BANK_CUSTOMER_GROWTH_SQL = """
WITH f AS (SELECT customer_id, date_trunc('month', MIN(txn_date)) AS m
           FROM customer_transactions GROUP BY customer_id),
s AS (SELECT g.generate_series AS m FROM generate_series(
        (SELECT date_trunc('month', MIN(txn_date)) FROM customer_transactions)::TIMESTAMP,
        (SELECT MAX(txn_date) FROM customer_transactions)::TIMESTAMP, INTERVAL 1 MONTH) g),
n AS (SELECT s.m, COUNT(f.customer_id) AS new_customers FROM s LEFT JOIN f ON s.m = f.m GROUP BY s.m),
t AS (SELECT m, new_customers, CAST(SUM(new_customers) OVER (ORDER BY m) AS BIGINT) AS total_customers FROM n)
SELECT CAST(m AS DATE) AS month, new_customers, total_customers,
       new_customers / lag(total_customers) OVER (ORDER BY m) AS growth
FROM t
"""


def bank_customer_growth_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bank_customer_growth(load_typed(spark, base_dir, "customer_transactions"))


def storage_options_monthly(txns: DataFrame, average_days: int = 30) -> DataFrame:
    """Storage needed per month if allowances follow closing, average or highest balances.

    Each column sums one figure per customer at one unit per currency unit,
    leaving out figures below 0: ``closing_units`` the balance at the month's end,
    ``average_units`` the mean over the ``average_days`` days up to it, and
    ``peak_units`` the highest balance of a day in the month. A balance is 0 before
    a customer's first transaction and stays as it is after the last.

    Balances are kept as stretches of days between transactions, and each stretch
    is met with the months it touches, so no row per customer and day is made.
    """
    if average_days < 1:
        raise ValueError(f"average_days must be at least 1, not {average_days}")
    table_end = txns.agg(F.last_day(F.max("txn_date"))).scalar()
    by_day = Window.partitionBy("customer_id").orderBy("txn_date")
    stretches = (
        postings(txns)
        .groupBy("customer_id", "txn_date")
        .agg(F.sum("signed").alias("net"))
        .select(
            "customer_id",
            F.col("txn_date").alias("since"),
            F.coalesce(F.date_sub(F.lead("txn_date").over(by_day), 1), table_end).alias("until"),
            F.sum("net").over(by_day).cast(MONEY).alias("balance"),
        )
    )
    # the days averaged for a month may begin before it, by more the shorter the month is
    last_touched = F.least(F.date_add("until", max(0, average_days - 28)), table_end)
    month_end, balance = F.last_day("month"), F.col("balance")
    averaged = F.date_diff(F.least("until", month_end), F.greatest("since", F.date_sub(month_end, average_days - 1))) + 1
    figures = (
        stretches.withColumn(
            "month", F.explode(F.sequence(F.trunc("since", "month"), F.trunc(last_touched, "month"), F.expr("INTERVAL 1 MONTH")))
        )
        .groupBy("month", "customer_id")
        .agg(
            F.sum(F.when(F.col("until") >= month_end, balance)).alias("closing"),
            F.sum(balance * F.greatest(averaged, F.lit(0))).alias("balance_days"),
            F.max(F.when(F.col("until") >= F.col("month"), balance)).alias("peak"),
        )
    )

    def total(figure: str) -> F.Column:
        return F.sum(F.greatest(figure, F.lit(0)))

    return figures.groupBy("month").agg(
        total("closing").cast(MONEY).alias("closing_units"),
        (total("balance_days").cast("double") / average_days).alias("average_units"),
        total("peak").cast(MONEY).alias("peak_units"),
    )


STORAGE_OPTIONS_MONTHLY_SQL = f"""
WITH p AS ({_POSTINGS_SQL}),
n AS (SELECT customer_id, txn_date AS day, SUM(signed) AS net FROM p GROUP BY 1, 2),
d AS (SELECT CAST(g.generate_series AS DATE) AS day FROM generate_series(
        (SELECT date_trunc('month', MIN(day)) - INTERVAL 31 DAY FROM n)::TIMESTAMP,
        (SELECT last_day(MAX(day)) FROM n)::TIMESTAMP, INTERVAL 1 DAY) g),
b AS (SELECT c.customer_id, d.day, CAST(date_trunc('month', d.day) AS DATE) AS month,
             SUM(coalesce(net, 0)) OVER (PARTITION BY c.customer_id ORDER BY d.day) AS balance
      FROM (SELECT DISTINCT customer_id FROM n) c CROSS JOIN d
      LEFT JOIN n ON n.customer_id = c.customer_id AND n.day = d.day),
a AS (SELECT *, SUM(balance) OVER (PARTITION BY customer_id ORDER BY day ROWS 29 PRECEDING) AS last30 FROM b),
f AS (SELECT month, customer_id, MAX(balance) AS peak, MAX(balance) FILTER (WHERE day = last_day(day)) AS closing,
             MAX(last30) FILTER (WHERE day = last_day(day)) AS last30
      FROM a WHERE month >= (SELECT date_trunc('month', MIN(day)) FROM n) GROUP BY 1, 2)
SELECT month, CAST(SUM(greatest(closing, 0)) AS DECIMAL(22,2)) AS closing_units,
       CAST(SUM(greatest(last30, 0)) AS DOUBLE) / 30 AS average_units,
       CAST(SUM(greatest(peak, 0)) AS DECIMAL(22,2)) AS peak_units
FROM f GROUP BY month
"""


def storage_options_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly storage under three ways to set allowances."""
    return storage_options_monthly(_txns(spark, base_dir))
