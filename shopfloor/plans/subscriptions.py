"""Video subscription analyses: plan periods, plan mix, transitions, payments.

``subscriptions`` is a change log: a row starts a plan for a customer on
``start_date`` and the plan holds until the customer's next row.  Exact
repeats occur and rows arrive out of date order.  ``plans`` is a fixed, tiny
dimension (trial, monthly, yearly, cancelled).

Scale notes.  Copies are removed with a whole-row deduplication (rows sharing
a customer and start date are copies); a customer then has at most one row per day, so per-customer
windows hold at most one row per day of history.  Month-end snapshots are
produced by tagging each period with the month ends it covers (at most one
row per period and month of the reporting range) instead of pairing every
customer with every month end.  Payment schedules are generated per period
and bounded by the billing horizon.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.sources import dataset_namespace, load_typed, publish_table

PLAN_MIX_DATE = dt.date(2020, 12, 31)
SNAPSHOT_FIRST_MONTH = dt.date(2020, 1, 1)
SNAPSHOT_LAST_MONTH = dt.date(2021, 12, 1)
BILLING_THROUGH = dt.date(2021, 12, 31)
# Months between charges for each paying plan: 1 and 2 monthly, 3 yearly.
CADENCE_MONTHS = {1: 1, 2: 1, 3: 12}


def plan_changes(subs: DataFrame) -> DataFrame:
    """One row per customer and start date (rows sharing both are copies).

    The rows are dealt out by customer first, which the windows over a
    customer's history reuse.
    """
    return subs.select("customer_id", "plan_id", "start_date").repartition("customer_id").dropDuplicates()


def plan_lookup(plans: DataFrame) -> DataFrame:
    return plans.select("plan_id", "plan_name", "price")


def periods(subs: DataFrame) -> DataFrame:
    """customer_id, plan_id, start_date, end_date (next row's start, or NULL)."""
    by_customer = Window.partitionBy("customer_id").orderBy("start_date")
    return plan_changes(subs).withColumn("end_date", F.lead("start_date").over(by_customer))


def subscription_periods(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Each customer's plan history as half-open periods with plan and price."""
    return periods(subs).join(plan_lookup(plans), "plan_id", "left").select(
        "customer_id", "plan_id", "plan_name", "price", "start_date", "end_date"
    )


_PERIODS_SQL = """
SELECT customer_id, plan_id, start_date,
       lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS end_date
FROM (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions)
"""
SUBSCRIPTION_PERIODS_SQL = f"""
SELECT p.customer_id, p.plan_id, pl.plan_name, pl.price, p.start_date, p.end_date
FROM ({_PERIODS_SQL}) p LEFT JOIN plans pl ON p.plan_id = pl.plan_id
"""


def plan_mix(subs: DataFrame, plans: DataFrame, as_of: dt.date = PLAN_MIX_DATE) -> DataFrame:
    """Customers per plan in force on ``as_of``, with each plan's share."""
    current = (
        plan_changes(subs)
        .where(F.col("start_date") <= F.lit(as_of))
        .groupBy("customer_id")
        .agg(F.max_by("plan_id", "start_date").alias("plan_id"))
    )
    per_plan = current.groupBy("plan_id").agg(F.count(F.lit(1)).alias("customers"))
    # One row per plan: the grand total is a window over that small result.
    total = F.sum("customers").over(Window.partitionBy())
    return per_plan.join(plan_lookup(plans), "plan_id", "left").select(
        "plan_id",
        "plan_name",
        "customers",
        (F.col("customers").cast("double") / total).alias("share"),
    )


PLAN_MIX_SQL = """
WITH c AS (SELECT customer_id, arg_max(plan_id, start_date) AS plan_id
           FROM (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions)
           WHERE start_date <= DATE '2020-12-31' GROUP BY customer_id),
k AS (SELECT plan_id, COUNT(*) AS customers FROM c GROUP BY plan_id)
SELECT k.plan_id, p.plan_name, k.customers,
       k.customers::DOUBLE / (SELECT SUM(customers) FROM k) AS share
FROM k LEFT JOIN plans p ON k.plan_id = p.plan_id
"""


def plan_mix_monthly(
    subs: DataFrame,
    first_month: dt.date = SNAPSHOT_FIRST_MONTH,
    last_month: dt.date = SNAPSHOT_LAST_MONTH,
) -> DataFrame:
    """Customers per plan in force at each month end from ``first_month`` to
    ``last_month`` (both given by any day of the month)."""
    lo = F.trunc(F.lit(first_month), "month")
    hi = F.trunc(F.lit(last_month), "month")
    p = periods(subs)
    span_from = F.greatest(F.trunc("start_date", "month"), lo)
    span_to = F.least(F.trunc(F.coalesce("end_date", F.last_day(hi)), "month"), hi)
    covered = p.where(span_from <= span_to).select(
        "customer_id",
        "plan_id",
        "start_date",
        "end_date",
        F.explode(F.sequence(span_from, span_to, F.expr("INTERVAL 1 MONTH"))).alias("_month"),
    )
    month_end = F.last_day("_month")
    in_force = (month_end >= F.col("start_date")) & (
        F.col("end_date").isNull() | (month_end < F.col("end_date"))
    )
    return (
        covered.where(in_force)
        .groupBy(month_end.alias("month_end"), "plan_id")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


PLAN_MIX_MONTHLY_SQL = f"""
WITH p AS ({_PERIODS_SQL}),
m AS (SELECT CAST(last_day(CAST(g.generate_series AS DATE)) AS DATE) AS month_end
      FROM generate_series(DATE '2020-01-01', DATE '2021-12-01', INTERVAL 1 MONTH) g)
SELECT m.month_end, p.plan_id, COUNT(*) AS customers
FROM m JOIN p ON p.start_date <= m.month_end AND (p.end_date IS NULL OR m.month_end < p.end_date)
GROUP BY m.month_end, p.plan_id
"""


def plan_transitions(subs: DataFrame) -> DataFrame:
    """Moves between consecutive plans: counts, share out of each plan, mean days."""
    by_customer = Window.partitionBy("customer_id").orderBy("start_date")
    moves = (
        plan_changes(subs)
        .select(
            F.col("plan_id").alias("from_plan_id"),
            F.lead("plan_id").over(by_customer).alias("to_plan_id"),
            F.datediff(F.lead("start_date").over(by_customer), F.col("start_date")).alias("days"),
        )
        .where(F.col("days").isNotNull())
    )
    pairs = moves.groupBy("from_plan_id", "to_plan_id").agg(
        F.count(F.lit(1)).alias("moves"), F.avg("days").alias("avg_days")
    )
    out_of = Window.partitionBy("from_plan_id")
    return pairs.select(
        "from_plan_id",
        "to_plan_id",
        "moves",
        (F.col("moves").cast("double") / F.sum("moves").over(out_of)).alias("share"),
        "avg_days",
    )


PLAN_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
m AS (SELECT plan_id AS from_plan_id,
             lead(plan_id) OVER w AS to_plan_id,
             lead(start_date) OVER w - start_date AS days
      FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY start_date)),
k AS (SELECT from_plan_id, to_plan_id, COUNT(*) AS moves, AVG(days)::DOUBLE AS avg_days
      FROM m WHERE days IS NOT NULL GROUP BY 1, 2)
SELECT from_plan_id, to_plan_id, moves,
       moves::DOUBLE / SUM(moves) OVER (PARTITION BY from_plan_id) AS share, avg_days
FROM k
"""


def subscription_payments(
    subs: DataFrame,
    plans: DataFrame,
    through: dt.date = BILLING_THROUGH,
    cadence_months: dict[int, int] | None = None,
) -> DataFrame:
    """Every charge due under paid plans up to ``through``, without proration.

    Charge n of a period falls n cadences after the period start (calendar
    months, clamped to the month's last day) and is due strictly before the
    period ends.  ``payment_order`` numbers a customer's charges by date.
    """
    cadence_months = CADENCE_MONTHS if cadence_months is None else cadence_months
    cadence = F.create_map(*[F.lit(x) for kv in cadence_months.items() for x in kv])
    paid = periods(subs).withColumn("_cadence", cadence[F.col("plan_id")]).where(
        F.col("_cadence").isNotNull() & (F.col("start_date") <= F.lit(through))
    )
    last_day = F.least(
        F.coalesce(F.date_sub("end_date", 1), F.lit(through)), F.lit(through)
    )
    max_charges = F.floor(F.months_between(last_day, F.col("start_date")) / F.col("_cadence"))
    charges = paid.where(last_day >= F.col("start_date")).select(
        "customer_id",
        "plan_id",
        "start_date",
        "end_date",
        "_cadence",
        F.explode(F.sequence(F.lit(0), max_charges.cast("int") + 1)).alias("_n"),
    )
    payment_date = F.add_months("start_date", F.col("_n") * F.col("_cadence"))
    due = charges.select(
        "customer_id", "plan_id", "end_date", payment_date.alias("payment_date")
    ).where(
        (F.col("payment_date") <= F.lit(through))
        & (F.col("end_date").isNull() | (F.col("payment_date") < F.col("end_date")))
    )
    by_customer = Window.partitionBy("customer_id").orderBy("payment_date")
    return due.join(plan_lookup(plans), "plan_id", "left").select(
        "customer_id",
        "plan_id",
        "plan_name",
        "payment_date",
        F.col("price").alias("amount"),
        F.row_number().over(by_customer).alias("payment_order"),
    )


SUBSCRIPTION_PAYMENTS_SQL = f"""
WITH p AS ({_PERIODS_SQL}),
c AS (SELECT p.*, CASE p.plan_id WHEN 1 THEN 1 WHEN 2 THEN 1 WHEN 3 THEN 12 END AS cadence
      FROM p WHERE p.plan_id IN (1, 2, 3)),
g AS (SELECT c.customer_id, c.plan_id, c.end_date,
             CAST(c.start_date + to_months(CAST(n.generate_series * c.cadence AS INTEGER)) AS DATE)
               AS payment_date
      FROM c, generate_series(0, greatest(date_diff('month', c.start_date, DATE '2021-12-31'), 0)) n)
SELECT g.customer_id, g.plan_id, pl.plan_name, g.payment_date, pl.price AS amount,
       CAST(row_number() OVER (PARTITION BY g.customer_id ORDER BY g.payment_date) AS INTEGER)
         AS payment_order
FROM g LEFT JOIN plans pl ON g.plan_id = pl.plan_id
WHERE g.payment_date <= DATE '2021-12-31' AND (g.end_date IS NULL OR g.payment_date < g.end_date)
"""


def subscription_revenue_monthly(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Charges, customers charged and revenue per month of payment and plan.

    A yearly charge counts in full in its month; charges without a known price
    add nothing.
    """
    month = F.trunc("payment_date", "month").alias("month")
    per_customer = (
        subscription_payments(subs, plans)
        .groupBy(month, "plan_id", "plan_name", "customer_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
    )
    return per_customer.groupBy("month", "plan_id", "plan_name").agg(
        F.sum("payments").alias("payments"),
        F.count("customer_id").alias("customers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )


SUBSCRIPTION_REVENUE_MONTHLY_SQL = f"""
WITH pay AS ({SUBSCRIPTION_PAYMENTS_SQL})
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, plan_id, plan_name,
       COUNT(*) AS payments, COUNT(DISTINCT customer_id) AS customers,
       CAST(coalesce(SUM(amount), 0) AS DECIMAL(22,2)) AS revenue
FROM pay GROUP BY ALL
"""


def subscriber_retention(subs: DataFrame) -> DataFrame:
    """Share of each month's new paying subscribers who pay at each later month end.

    A customer's cohort is the month of their first paid plan. Every cohort has a
    row for each month through the last one of the billing range, also when
    nobody is left.
    """
    paid = F.col("plan_id").isin(*CADENCE_MONTHS)
    history = periods(subs.where(F.col("start_date") <= F.lit(BILLING_THROUGH)))
    first = F.min(F.when(paid, F.col("start_date"))).over(Window.partitionBy("customer_id"))
    plans_held = history.withColumn("cohort", F.trunc(first, "month")).where("cohort is not null")
    until = F.coalesce(F.date_sub("end_date", 1), F.lit(BILLING_THROUGH))
    months = F.sequence(F.trunc("start_date", "month"), F.trunc(until, "month"), F.expr("INTERVAL 1 MONTH"))
    retained = (
        plans_held.where(paid & (until >= F.col("start_date")))
        .select("cohort", "start_date", until.alias("until"), F.explode(months).alias("month"))
        .where(F.last_day("month").between(F.col("start_date"), F.col("until")))
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    sizes = plans_held.groupBy("cohort").agg(F.count_distinct("customer_id").alias("customers"))
    all_months = F.sequence("cohort", F.trunc(F.lit(BILLING_THROUGH), "month"), F.expr("INTERVAL 1 MONTH"))
    kept = F.coalesce("retained", F.lit(0))
    return (
        sizes.withColumn("month", F.explode(all_months))
        .join(retained, ["cohort", "month"], "left")
        .select("cohort", "month", "customers", kept.alias("retained"), (kept / F.col("customers")).alias("retention"))
    )


SUBSCRIBER_RETENTION_SQL = """
WITH s AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions
           WHERE start_date <= DATE '2021-12-31'),
c AS (SELECT customer_id, CAST(date_trunc('month', MIN(start_date)) AS DATE) AS cohort
      FROM s WHERE plan_id IN (1, 2, 3) GROUP BY 1),
m AS (SELECT c.*, CAST(g.generate_series AS DATE) AS month
      FROM c, generate_series(c.cohort, DATE '2021-12-01', INTERVAL 1 MONTH) g),
f AS (SELECT m.*, (SELECT arg_max(plan_id, start_date) FROM s
                   WHERE s.customer_id = m.customer_id AND s.start_date <= last_day(m.month)) AS plan_id
      FROM m)
SELECT cohort, month, COUNT(*) AS customers, COUNT(*) FILTER (WHERE plan_id IN (1, 2, 3)) AS retained,
       COUNT(*) FILTER (WHERE plan_id IN (1, 2, 3)) / COUNT(*) AS retention
FROM f GROUP BY cohort, month
"""


ANNUAL_PLAN_ID = 3


def annual_upgrade_days(
    subs: DataFrame, annual_plan_id: int = ANNUAL_PLAN_ID, bucket_days: int = 30
) -> DataFrame:
    """Days from joining to the first move onto the yearly plan, in buckets.

    Joining is the customer's earliest start date.  For every customer who
    ever starts the yearly plan, days = first yearly start - joining.  One row
    per bucket of ``bucket_days`` days: days_from (inclusive), days_to
    (exclusive), customers and their mean days.
    """
    per_customer = plan_changes(subs).groupBy("customer_id").agg(
        F.min("start_date").alias("joined"),
        F.min(F.when(F.col("plan_id") == annual_plan_id, F.col("start_date"))).alias("annual"),
    )
    days = F.datediff("annual", "joined")
    bucket = (F.floor(days / bucket_days) * bucket_days).cast("int")
    return (
        per_customer.where(F.col("annual").isNotNull())
        .groupBy(bucket.alias("days_from"))
        .agg(F.count(F.lit(1)).alias("customers"), F.avg(days).alias("avg_days"))
        .select(
            "days_from",
            (F.col("days_from") + bucket_days).alias("days_to"),
            "customers",
            "avg_days",
        )
    )


ANNUAL_UPGRADE_DAYS_SQL = """
WITH c AS (SELECT customer_id, MIN(start_date) AS joined,
                  MIN(start_date) FILTER (WHERE plan_id = 3) AS annual
           FROM subscriptions GROUP BY customer_id),
d AS (SELECT annual - joined AS days FROM c WHERE annual IS NOT NULL)
SELECT CAST(floor(days / 30) * 30 AS INTEGER) AS days_from,
       CAST(floor(days / 30) * 30 + 30 AS INTEGER) AS days_to,
       COUNT(*) AS customers, AVG(days)::DOUBLE AS avg_days
FROM d GROUP BY 1, 2
"""


PREMIUM_MONTHLY_ID = 2
STANDARD_MONTHLY_ID = 1
DOWNGRADE_YEAR = 2020


def downgrades(
    subs: DataFrame,
    from_plan_id: int = PREMIUM_MONTHLY_ID,
    to_plan_id: int = STANDARD_MONTHLY_ID,
    year: int = DOWNGRADE_YEAR,
) -> DataFrame:
    """Customers whose next plan after ``from_plan_id`` was ``to_plan_id``,
    with the move (the later row's start date) in ``year``.  One row."""
    by_customer = Window.partitionBy("customer_id").orderBy("start_date")
    moves = plan_changes(subs).select(
        "customer_id",
        F.col("plan_id").alias("from_plan"),
        F.lead("plan_id").over(by_customer).alias("to_plan"),
        F.lead("start_date").over(by_customer).alias("moved_on"),
    )
    chosen = moves.where(
        (F.col("from_plan") == from_plan_id)
        & (F.col("to_plan") == to_plan_id)
        & (F.year("moved_on") == year)
    )
    return chosen.agg(F.count_distinct("customer_id").alias("customers"))


DOWNGRADES_SQL = """
WITH d AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
m AS (SELECT customer_id, plan_id AS from_plan,
             lead(plan_id) OVER w AS to_plan, lead(start_date) OVER w AS moved_on
      FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY start_date))
SELECT COUNT(DISTINCT customer_id) AS customers FROM m
WHERE from_plan = 2 AND to_plan = 1 AND year(moved_on) = 2020
"""


#: Named patterns of plan histories: steps, each a set of plan ids.
JOURNEYS = {
    "returned": [{0}, {1, 2, 3}, {4}, {1, 2, 3}],
    "reconsidered": [{0}, {4}, {1, 2, 3}],
    "climbed": [{1}, {2}, {3}],
}


def plan_journeys(subs: DataFrame, patterns: dict[str, list[set[int]]] = JOURNEYS) -> DataFrame:
    """Customers whose plan history follows a pattern, and when they first completed it.

    Successive rows follow a pattern if they can be cut into one part per step,
    each with at least one row and only plans of its step. All patterns are
    followed in one pass over a history: every step is a bit of a number that is
    set while rows up to the current one reach that step.
    """
    begin, step, reaches, ends = 0, 1, {}, []
    for name, steps in patterns.items():
        if not steps:
            raise ValueError(f"pattern {name!r} has no steps")
        begin |= step
        for plans in steps:
            reaches |= {plan: reaches.get(plan, 0) | step for plan in plans}
            step <<= 1
        ends.append(step >> 1)
    if step > 1 << 63:
        raise ValueError("patterns have more than 63 steps in all")
    bits = F.create_map(*(F.lit(v).cast(t) for item in reaches.items() for v, t in zip(item, ("int", "bigint"), strict=True)))
    history = F.array_sort(F.collect_list(F.struct("start_date", "plan_id")))
    nothing = F.struct(
        F.lit(0).cast("bigint").alias("at"), F.array_repeat(F.lit(None).cast("date"), len(ends)).alias("completed")
    )

    def follow(known, row):
        onward = F.shiftleft(known["at"], 1).bitwiseAND(~begin & (1 << 63) - 1).bitwiseOR(F.lit(begin))
        at = onward.bitwiseOR(known["at"]).bitwiseAND(F.coalesce(F.element_at(bits, row["plan_id"]), F.lit(0)))
        reached = F.array(*(F.when(at.bitwiseAND(end) != 0, row["start_date"]) for end in ends))
        completed = F.zip_with(known["completed"], reached, lambda before, now: F.coalesce(before, now))
        return F.struct(at.alias("at"), completed.alias("completed"))

    names = F.array(*map(F.lit, patterns))
    return (
        plan_changes(subs)
        .groupBy("customer_id")
        .agg(F.aggregate(history, nothing, follow)["completed"].alias("completed"))
        .select("customer_id", F.inline(F.arrays_zip(names.alias("pattern"), F.col("completed").alias("completed_on"))))
        .where("completed_on is not null")
        .select("pattern", "customer_id", "completed_on")
    )


_JOURNEY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS pattern, '{''.join(f'[{"".join(map(str, sorted(step)))}]+' for step in steps)}$' AS steps"
    for name, steps in JOURNEYS.items()
)
#: Writes each history so far as text, one digit a plan, and looks for the pattern at its end.
PLAN_JOURNEYS_SQL = f"""
WITH h AS (SELECT customer_id, start_date, string_agg(CAST(plan_id AS TEXT), '') OVER (
             PARTITION BY customer_id ORDER BY start_date ROWS UNBOUNDED PRECEDING) AS plans
           FROM (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions))
SELECT pattern, customer_id, MIN(start_date) AS completed_on
FROM h, ({_JOURNEY_SQL}) p WHERE regexp_matches(plans, steps) GROUP BY pattern, customer_id
"""

# --------------------------------------------------------------------------
# jobs


def _subs(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_typed(spark, base_dir, "subscriptions")


def _plans(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_typed(spark, base_dir, "plans")


def subscription_periods_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the periods as table ``subscription_periods``."""
    result = subscription_periods(_subs(spark, base_dir), _plans(spark, base_dir))
    return publish_table(result, "subscription_periods", dataset_namespace(base_dir))


def plan_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_mix(_subs(spark, base_dir), _plans(spark, base_dir))


def plan_mix_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_mix_monthly(_subs(spark, base_dir))


def plan_transitions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_transitions(_subs(spark, base_dir))


def subscription_payments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the charges due as table ``subscription_payments``."""
    result = subscription_payments(_subs(spark, base_dir), _plans(spark, base_dir))
    return publish_table(result, "subscription_payments", dataset_namespace(base_dir))


def annual_upgrade_days_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return annual_upgrade_days(_subs(spark, base_dir))


def premium_downgrades_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return downgrades(_subs(spark, base_dir))


def subscription_revenue_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return subscription_revenue_monthly(
        load_typed(spark, base_dir, "subscriptions"), load_typed(spark, base_dir, "plans")
    )


def subscriber_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return subscriber_retention(load_typed(spark, base_dir, "subscriptions"))


def plan_journeys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_journeys(_subs(spark, base_dir))
