"""Pizza delivery analyses: volumes, deliveries, customisation and timings.

Inputs are the raw ``customer_orders`` (one row per pizza; identical lines
are separate pizzas), ``runner_orders`` (one delivery row per dispatched
order, possibly re-sent as an identical copy), ``pizza_recipes`` and
``runners``.  A delivery value is *missing* when it is NULL, blank or 'null'
in any case; an order is *delivered* when its duration is present, and
*qualifies* for distance and timing analyses when its distance is present.

Scale notes.  The two order tables are the largest; they meet on order_id,
which is never skewed (an order has a handful of lines), so the join is a
plain shuffle join on that key.  Order lines are reduced to one row per order
before joining wherever only per-order values are needed.  Delivery re-sends
(identical copies) are removed by a whole-row deduplication whose partial
aggregation runs before the shuffle.  The corporate account (a tenth of all lines) only ever appears
as a grouping key under partial aggregation, never as a join or window key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import (
    calendar_week,
    elapsed_minutes,
    is_filled,
    is_present,
    leading_decimal,
    leading_integer,
    minute_boundaries,
    month_start,
    truncated_mean,
    wallclock_time,
    weeks_from,
)
from shopfloor.plans.cleaning import (
    KM_SQL,
    MINUTES_SQL,
    PICKUP_SQL,
    clean_order_lines,
    missing_sql,
    type_deliveries,
)
from shopfloor.sources import load_typed

WEEK_ANCHOR = dt.date(2021, 1, 1)
# English day names in the order of Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


# --------------------------------------------------------------------------
# order sets


def dispatched_orders(deliveries: DataFrame) -> DataFrame:
    """order_id of every order with a delivery row (may repeat on re-sends)."""
    return deliveries.select("order_id")


def delivered_orders(deliveries: DataFrame) -> DataFrame:
    """order_id of orders whose delivery has a duration (may repeat)."""
    return deliveries.where(is_present("duration")).select("order_id")


def orders_with_distance(deliveries: DataFrame) -> DataFrame:
    """One row per order whose delivery has a distance present: order_id,
    runner_id, pickup (wall-clock, NULL if unreadable) and km (NULL if
    unreadable).

    Re-sent rows are identical, so the per-order maximum of each value is
    that value; the aggregate keeps fixed-width buffers (hash-based) and its
    output is already partitioned by order_id for the join that follows.
    """
    return (
        deliveries.where(is_present("distance"))
        .groupBy("order_id")
        .agg(
            F.max("runner_id").alias("runner_id"),
            F.max(wallclock_time("pickup_time")).alias("pickup"),
            F.max(leading_decimal("distance")).alias("km"),
        )
    )


def pizza_names(recipes: DataFrame) -> DataFrame:
    return recipes.select("pizza_id", "pizza_name")


# --------------------------------------------------------------------------
# counts


def items_ordered(deliveries: DataFrame) -> DataFrame:
    """Number of delivery rows, re-sends once, as the original query counts
    "items ordered" (it counts the delivery table)."""
    return deliveries.agg(F.count_distinct("order_id").alias("items"))


ITEMS_ORDERED_SQL = "SELECT COUNT(DISTINCT order_id) AS items FROM runner_orders"


def pizzas_ordered(lines: DataFrame) -> DataFrame:
    """Number of pizzas ordered: every order line."""
    return lines.agg(F.count(F.lit(1)).alias("items"))


PIZZAS_ORDERED_SQL = "SELECT COUNT(*) AS items FROM customer_orders"


def unique_orders(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count_distinct("order_id").alias("orders"))


UNIQUE_ORDERS_SQL = "SELECT COUNT(DISTINCT order_id) AS orders FROM customer_orders"


def runner_deliveries(deliveries: DataFrame) -> DataFrame:
    """Delivered orders per runner."""
    return (
        deliveries.where(is_present("duration"))
        .groupBy("runner_id")
        .agg(F.count_distinct("order_id").alias("delivered"))
    )


RUNNER_DELIVERIES_SQL = f"""
SELECT runner_id, COUNT(DISTINCT order_id) AS delivered
FROM runner_orders WHERE NOT {missing_sql('duration')} GROUP BY runner_id
"""


def delivered_by_pizza(lines: DataFrame, deliveries: DataFrame, recipes: DataFrame) -> DataFrame:
    """Delivered pizzas of each kind."""
    return (
        lines.join(delivered_orders(deliveries), "order_id", "left_semi")
        .join(pizza_names(recipes), "pizza_id", "inner")
        .groupBy("pizza_name")
        .agg(F.count(F.lit(1)).alias("delivered"))
    )


DELIVERED_BY_PIZZA_SQL = f"""
SELECT p.pizza_name, COUNT(*) AS delivered
FROM customer_orders c JOIN pizza_recipes p ON c.pizza_id = p.pizza_id
WHERE c.order_id IN (SELECT order_id FROM runner_orders WHERE NOT {missing_sql('duration')})
GROUP BY p.pizza_name
"""


def customer_pizza_mix(lines: DataFrame, deliveries: DataFrame, recipes: DataFrame) -> DataFrame:
    """Pizzas of each kind per customer over dispatched orders, long form."""
    return (
        lines.join(dispatched_orders(deliveries), "order_id", "left_semi")
        .join(pizza_names(recipes), "pizza_id", "inner")
        .groupBy("customer_id", "pizza_name")
        .agg(F.count(F.lit(1)).alias("ordered"))
    )


CUSTOMER_PIZZA_MIX_SQL = """
SELECT c.customer_id, p.pizza_name, COUNT(*) AS ordered
FROM customer_orders c JOIN pizza_recipes p ON c.pizza_id = p.pizza_id
WHERE c.order_id IN (SELECT order_id FROM runner_orders)
GROUP BY c.customer_id, p.pizza_name
"""


def largest_order(lines: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    """Most pizzas in one order; over delivered orders only when
    ``deliveries`` is given (the original query has no such filter)."""
    if deliveries is not None:
        lines = lines.join(delivered_orders(deliveries), "order_id", "left_semi")
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("items"))
    return per_order.agg(F.max("items").alias("max_items"))


LARGEST_ORDER_SQL = """
SELECT MAX(n) AS max_items FROM (SELECT COUNT(*) AS n FROM customer_orders GROUP BY order_id)
"""
LARGEST_DELIVERED_ORDER_SQL = f"""
SELECT MAX(n) AS max_items FROM (
  SELECT COUNT(*) AS n FROM customer_orders
  WHERE order_id IN (SELECT order_id FROM runner_orders WHERE NOT {missing_sql('duration')})
  GROUP BY order_id)
"""


# --------------------------------------------------------------------------
# customisation


def change_counts(lines: DataFrame, deliveries: DataFrame, exclusive: bool = False) -> DataFrame:
    """Delivered pizzas per customer with and without changes.

    A line is changed when exclusions or extras is neither NULL nor ''.  As
    originally written, unchanged counts lines where either is '' (so a line
    can count as both, or neither); ``exclusive=True`` makes unchanged the
    rest of the customer's delivered lines.
    """
    with_distance = deliveries.where(is_present("distance")).select("order_id")
    delivered = clean_order_lines(lines).join(with_distance, "order_id", "left_semi")
    changed = is_filled("exclusions") | is_filled("extras")
    if exclusive:
        unchanged = F.count(F.lit(1)) - F.count(F.when(changed, 1))
    else:
        blank = (F.col("exclusions") == F.lit("")) | (F.col("extras") == F.lit(""))
        unchanged = F.count(F.when(blank, 1))
    return delivered.groupBy("customer_id").agg(
        F.count(F.when(changed, 1)).alias("changed"), unchanged.alias("unchanged")
    )


_CLEAN_LINES_SQL = """
SELECT customer_id, order_id,
       CASE WHEN lower(trim(exclusions)) = 'null' THEN NULL ELSE exclusions END AS exclusions,
       CASE WHEN lower(trim(extras)) = 'null' THEN NULL ELSE extras END AS extras
FROM customer_orders
"""
_CHANGE_SQL = f"""
WITH c AS ({_CLEAN_LINES_SQL})
SELECT customer_id,
       COUNT(*) FILTER (WHERE coalesce(exclusions <> '', false) OR coalesce(extras <> '', false))
         AS changed,
       {{unchanged}} AS unchanged
FROM c WHERE order_id IN (SELECT order_id FROM runner_orders WHERE NOT {missing_sql('distance')})
GROUP BY customer_id
"""
CHANGE_COUNTS_SQL = _CHANGE_SQL.format(
    unchanged="COUNT(*) FILTER (WHERE coalesce(exclusions = '', false) "
    "OR coalesce(extras = '', false))"
)
CHANGE_COUNTS_EXCLUSIVE_SQL = _CHANGE_SQL.format(
    unchanged="COUNT(*) FILTER (WHERE NOT (coalesce(exclusions <> '', false) "
    "OR coalesce(extras <> '', false)))"
)


def fully_customised(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered pizzas with both exclusions and extras."""
    both = is_filled("exclusions") & is_filled("extras")
    return (
        clean_order_lines(lines)
        .join(delivered_orders(deliveries), "order_id", "left_semi")
        .agg(F.count(F.when(both, 1)).alias("items"))
    )


FULLY_CUSTOMISED_SQL = f"""
WITH c AS ({_CLEAN_LINES_SQL})
SELECT COUNT(*) FILTER (WHERE coalesce(exclusions <> '', false) AND coalesce(extras <> '', false))
       AS items
FROM c WHERE order_id IN (SELECT order_id FROM runner_orders WHERE NOT {missing_sql('duration')})
"""


# --------------------------------------------------------------------------
# time patterns


def hourly_volume(lines: DataFrame) -> DataFrame:
    """Pizzas ordered per wall-clock hour of the day; empty hours omitted."""
    return lines.groupBy(F.hour("order_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("items")
    )


HOURLY_VOLUME_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour, COUNT(*) AS items
FROM customer_orders GROUP BY 1
"""


def weekday_volume(lines: DataFrame) -> DataFrame:
    """Orders and pizzas per day of the week, named 'Monday' to 'Sunday'."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    weekday = F.element_at(names, F.dayofweek("order_time"))
    return lines.groupBy(weekday.alias("weekday")).agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("items")
    )


WEEKDAY_VOLUME_SQL = """
SELECT dayname(order_time) AS weekday, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS items
FROM customer_orders GROUP BY 1
"""


def weekly_signups(runners: DataFrame, anchor: dt.date | None = None) -> DataFrame:
    """Runner registrations per week.

    Without ``anchor`` weeks are calendar weeks (Sunday start, 1 January in
    week 1) and weeks of different years merge, as originally written.  With
    an anchor, weeks are counted from it.
    """
    d = F.col("registration_date")
    week = calendar_week(d) if anchor is None else weeks_from(d, anchor)
    return runners.groupBy(week.alias("week")).agg(F.count(F.lit(1)).alias("runners"))


WEEKLY_SIGNUPS_SQL = """
SELECT CAST((dayofyear(registration_date) + dayofweek(date_trunc('year', registration_date)) - 1)
            // 7 + 1 AS INTEGER) AS week,
       COUNT(*) AS runners
FROM runners GROUP BY 1
"""
WEEKLY_SIGNUPS_ANCHORED_SQL = """
SELECT CAST(floor((registration_date - DATE '2021-01-01') / 7) + 1 AS INTEGER) AS week,
       COUNT(*) AS runners
FROM runners GROUP BY 1
"""


# --------------------------------------------------------------------------
# timings and distances


def _timed_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines of qualifying orders: order_id, order_time, runner_id, pickup.

    An order qualifies when its distance is present and its pickup time
    readable."""
    picked = (
        orders_with_distance(deliveries)
        .select("order_id", "runner_id", "pickup")
        .where(F.col("pickup").isNotNull())
    )
    return lines.select("order_id", "order_time").join(picked, "order_id", "inner")


def _timed_orders(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Qualifying orders, each with its earliest order time and number of lines (``items``)."""
    return (
        _timed_lines(lines, deliveries)
        .groupBy("order_id", "runner_id", "pickup")
        .agg(F.min("order_time").alias("order_time"), F.count(F.lit(1)).alias("items"))
    )


def runner_pickup_minutes(lines: DataFrame, deliveries: DataFrame, exact: bool = False) -> DataFrame:
    """Average minutes from order to pickup per runner.

    As originally written every line of an order carries the order's
    minute-boundary count and the mean is truncated to a whole number.
    ``exact=True`` counts each order once, in elapsed seconds / 60, with a
    fractional mean.
    """
    if exact:
        minutes = elapsed_minutes("order_time", "pickup")
        return _timed_orders(lines, deliveries).groupBy("runner_id").agg(F.avg(minutes).alias("avg_minutes"))
    sums = _timed_lines(lines, deliveries).groupBy("runner_id").agg(
        F.sum(minute_boundaries("order_time", "pickup")).alias("total"), F.count(F.lit(1)).alias("count")
    )
    return sums.select("runner_id", truncated_mean("total", "count").alias("avg_minutes"))


_QUALIFYING_SQL = f"""
SELECT DISTINCT order_id, runner_id, {PICKUP_SQL.format(c='pickup_time')} AS pickup
FROM runner_orders
WHERE NOT {missing_sql('distance')} AND {PICKUP_SQL.format(c='pickup_time')} IS NOT NULL
"""
RUNNER_PICKUP_MINUTES_SQL = f"""
WITH q AS ({_QUALIFYING_SQL})
SELECT q.runner_id,
       CAST(SUM(date_diff('minute', c.order_time, q.pickup)) // COUNT(*) AS BIGINT) AS avg_minutes
FROM customer_orders c JOIN q ON c.order_id = q.order_id
GROUP BY q.runner_id
"""
RUNNER_PICKUP_MINUTES_EXACT_SQL = f"""
WITH q AS ({_QUALIFYING_SQL}),
o AS (SELECT q.runner_id, c.order_id, MIN(c.order_time) AS order_time, q.pickup
      FROM customer_orders c JOIN q ON c.order_id = q.order_id
      GROUP BY q.runner_id, c.order_id, q.pickup)
SELECT runner_id, AVG(date_diff('microsecond', order_time, pickup) / 60000000.0) AS avg_minutes
FROM o GROUP BY runner_id
"""


def prep_minutes_by_size(
    lines: DataFrame, deliveries: DataFrame, exact: bool = False
) -> DataFrame:
    """Average order-to-pickup minutes by number of pizzas in the order.

    As originally written minutes are minute boundaries crossed and the mean
    is truncated; ``exact=True`` uses elapsed minutes and a fractional mean.
    """
    if exact:
        return _timed_orders(lines, deliveries).groupBy("items").agg(
            F.avg(elapsed_minutes("order_time", "pickup")).alias("avg_minutes")
        )
    placed = (
        _timed_lines(lines, deliveries)
        .groupBy("order_id", "order_time", "pickup")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    sums = placed.groupBy("items").agg(
        F.sum(minute_boundaries("order_time", "pickup")).alias("total"),
        F.count(F.lit(1)).alias("count"),
    )
    return sums.select("items", truncated_mean("total", "count").alias("avg_minutes"))


_SIZED_SQL = f"""
WITH q AS ({_QUALIFYING_SQL}),
g AS (SELECT c.order_id, c.order_time, q.pickup, COUNT(*) AS items
      FROM customer_orders c JOIN q ON c.order_id = q.order_id
      GROUP BY c.order_id, c.order_time, q.pickup)
"""
PREP_MINUTES_BY_SIZE_SQL = _SIZED_SQL + """
SELECT items, CAST(SUM(date_diff('minute', order_time, pickup)) // COUNT(*) AS BIGINT) AS avg_minutes
FROM g GROUP BY items
"""
PREP_MINUTES_BY_SIZE_EXACT_SQL = f"""
WITH q AS ({_QUALIFYING_SQL}),
g AS (SELECT c.order_id, MIN(c.order_time) AS order_time, q.pickup, COUNT(*) AS items
      FROM customer_orders c JOIN q ON c.order_id = q.order_id
      GROUP BY c.order_id, q.pickup)
SELECT items, AVG(date_diff('microsecond', order_time, pickup) / 60000000.0) AS avg_minutes
FROM g GROUP BY items
"""


def customer_distance(lines: DataFrame, deliveries: DataFrame, grain: str = "line") -> DataFrame:
    """Average delivery distance in kilometres per customer.

    As originally written (``grain='line'``) every line carries its order's
    distance, so larger orders weigh more; ``grain='order'`` counts each
    order once.  Distances that cannot be read are ignored.
    """
    km = orders_with_distance(deliveries).select("order_id", "km")
    placed = lines.select("order_id", "customer_id").join(km, "order_id", "inner")
    if grain == "order":
        placed = placed.dropDuplicates()
    return placed.groupBy("customer_id").agg(F.avg("km").alias("avg_km"))


_KM_ORDERS_SQL = f"""
SELECT DISTINCT order_id, {KM_SQL.format(c='distance')} AS km
FROM runner_orders WHERE NOT {missing_sql('distance')}
"""
CUSTOMER_DISTANCE_SQL = f"""
WITH k AS ({_KM_ORDERS_SQL})
SELECT c.customer_id, AVG(k.km) AS avg_km
FROM customer_orders c JOIN k ON c.order_id = k.order_id
GROUP BY c.customer_id
"""
CUSTOMER_DISTANCE_PER_ORDER_SQL = f"""
WITH k AS ({_KM_ORDERS_SQL}),
o AS (SELECT DISTINCT c.customer_id, c.order_id, k.km
      FROM customer_orders c JOIN k ON c.order_id = k.order_id)
SELECT customer_id, AVG(km) AS avg_km FROM o GROUP BY customer_id
"""


# --------------------------------------------------------------------------
# runner performance and the monthly funnel


def runner_success_rate(deliveries: DataFrame) -> DataFrame:
    """Share of each runner's dispatched orders that were delivered."""
    orders = deliveries.groupBy("runner_id", "order_id").agg(F.max(is_present("duration")).alias("delivered"))
    counts = orders.groupBy("runner_id").agg(
        F.count("order_id").alias("dispatched"),
        F.count(F.when(F.col("delivered"), F.col("order_id"))).alias("delivered"),
    )
    return counts.withColumn(
        "success_rate", F.col("delivered").cast("double") / F.col("dispatched")
    )


RUNNER_SUCCESS_RATE_SQL = f"""
SELECT runner_id, COUNT(DISTINCT order_id) AS dispatched,
       COUNT(DISTINCT CASE WHEN NOT {missing_sql('duration')} THEN order_id END) AS delivered,
       COUNT(DISTINCT CASE WHEN NOT {missing_sql('duration')} THEN order_id END)::DOUBLE
         / COUNT(DISTINCT order_id) AS success_rate
FROM runner_orders GROUP BY runner_id
"""


def runner_speed(deliveries: DataFrame) -> DataFrame:
    """Average speed of each delivered order in km/h."""
    typed = deliveries.select(
        "order_id",
        "runner_id",
        leading_decimal("distance").alias("distance_km"),
        leading_integer("duration").alias("duration_minutes"),
    ).dropDuplicates()
    return typed.where(
        F.col("distance_km").isNotNull() & (F.col("duration_minutes") > 0)
    ).select(
        "order_id",
        "runner_id",
        "distance_km",
        "duration_minutes",
        (F.col("distance_km") * 60 / F.col("duration_minutes")).alias("speed_kmh"),
    )


RUNNER_SPEED_SQL = f"""
WITH t AS (
  SELECT DISTINCT order_id, runner_id, {KM_SQL.format(c='distance')} AS distance_km,
         {MINUTES_SQL.format(c='duration')} AS duration_minutes
  FROM runner_orders)
SELECT order_id, runner_id, distance_km, duration_minutes,
       distance_km * 60 / duration_minutes AS speed_kmh
FROM t WHERE distance_km IS NOT NULL AND duration_minutes > 0
"""


def delivery_time_range(deliveries: DataFrame) -> DataFrame:
    """Longest and shortest delivery duration in minutes, and their difference,
    over deliveries whose duration can be read."""
    minutes = type_deliveries(deliveries).select("duration_minutes")
    return minutes.agg(
        F.max("duration_minutes").alias("longest_minutes"),
        F.min("duration_minutes").alias("shortest_minutes"),
        (F.max("duration_minutes") - F.min("duration_minutes")).alias("range_minutes"),
    )


DELIVERY_TIME_RANGE_SQL = f"""
WITH t AS (SELECT DISTINCT order_id, {MINUTES_SQL.format(c='duration')} AS m FROM runner_orders)
SELECT MAX(m) AS longest_minutes, MIN(m) AS shortest_minutes, MAX(m) - MIN(m) AS range_minutes
FROM t
"""


def delivery_funnel_monthly(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per month of order time: orders placed, dispatched, delivered, cancelled."""
    orders = lines.groupBy("order_id").agg(month_start(F.min("order_time")).alias("month"))
    status = deliveries.groupBy("order_id").agg(
        F.lit(True).alias("dispatched"),
        F.max(is_present("duration")).alias("delivered"),
        F.max(is_present("cancellation")).alias("cancelled"),
    )
    return (
        orders.join(status, "order_id", "left")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(F.col("dispatched"), 1)).alias("dispatched"),
            F.count(F.when(F.col("delivered"), 1)).alias("delivered"),
            F.count(F.when(F.col("cancelled"), 1)).alias("cancelled"),
        )
    )


DELIVERY_FUNNEL_MONTHLY_SQL = f"""
WITH o AS (SELECT order_id, CAST(date_trunc('month', MIN(order_time)) AS DATE) AS month
           FROM customer_orders GROUP BY order_id),
d AS (SELECT DISTINCT order_id, NOT {missing_sql('duration')} AS delivered,
             NOT {missing_sql('cancellation')} AS cancelled FROM runner_orders)
SELECT o.month, COUNT(*) AS orders, COUNT(d.order_id) AS dispatched,
       COUNT(*) FILTER (WHERE d.delivered) AS delivered,
       COUNT(*) FILTER (WHERE d.cancelled) AS cancelled
FROM o LEFT JOIN d ON o.order_id = d.order_id
GROUP BY o.month
"""


def daily_customers_approx(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct customers per day, within 5% of the exact count.

    Each day's customers go into a mergeable HyperLogLog sketch (Apache
    DataSketches, 2^14 buckets by default): map tasks build partial sketches
    and only those few kilobytes per day are shuffled and merged, however many
    lines a day holds.  While a sketch holds few values it keeps their hashes
    exactly, so small days are counted exactly; large days have a relative
    standard error of about 0.8%, so 5% lies beyond six standard errors.
    """
    sketch = F.hll_sketch_agg("customer_id", lg_config_k)
    return lines.groupBy(F.to_date("order_time").alias("order_date")).agg(
        F.hll_sketch_estimate(sketch).alias("customers")
    )


# --------------------------------------------------------------------------
# jobs


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_typed(spark, base_dir, "customer_orders")


def _deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_typed(spark, base_dir, "runner_orders")


def _recipes(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_typed(spark, base_dir, "pizza_recipes")


def items_ordered_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return items_ordered(_deliveries(spark, base_dir))


def pizzas_ordered_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pizzas_ordered(_orders(spark, base_dir))


def unique_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unique_orders(_orders(spark, base_dir))


def runner_deliveries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return runner_deliveries(_deliveries(spark, base_dir))


def delivered_by_pizza_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivered_by_pizza(
        _orders(spark, base_dir), _deliveries(spark, base_dir), _recipes(spark, base_dir)
    )


def customer_pizza_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_pizza_mix(
        _orders(spark, base_dir), _deliveries(spark, base_dir), _recipes(spark, base_dir)
    )


def largest_order_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return largest_order(_orders(spark, base_dir))


def largest_delivered_order_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return largest_order(_orders(spark, base_dir), _deliveries(spark, base_dir))


def change_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_counts(_orders(spark, base_dir), _deliveries(spark, base_dir))


def change_counts_exclusive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_counts(_orders(spark, base_dir), _deliveries(spark, base_dir), exclusive=True)


def fully_customised_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fully_customised(_orders(spark, base_dir), _deliveries(spark, base_dir))


def hourly_volume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_volume(_orders(spark, base_dir))


def weekday_volume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekday_volume(_orders(spark, base_dir))


def weekly_signups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_signups(load_typed(spark, base_dir, "runners"))


def weekly_signups_anchored_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_signups(load_typed(spark, base_dir, "runners"), anchor=WEEK_ANCHOR)


def runner_pickup_minutes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return runner_pickup_minutes(_orders(spark, base_dir), _deliveries(spark, base_dir))


def runner_pickup_minutes_exact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return runner_pickup_minutes(
        _orders(spark, base_dir), _deliveries(spark, base_dir), exact=True
    )


def prep_minutes_by_size_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return prep_minutes_by_size(_orders(spark, base_dir), _deliveries(spark, base_dir))


def prep_minutes_by_size_exact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return prep_minutes_by_size(_orders(spark, base_dir), _deliveries(spark, base_dir), exact=True)


def customer_distance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_distance(_orders(spark, base_dir), _deliveries(spark, base_dir))


def customer_distance_per_order_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_distance(_orders(spark, base_dir), _deliveries(spark, base_dir), grain="order")


def runner_success_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return runner_success_rate(_deliveries(spark, base_dir))


def runner_speed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return runner_speed(_deliveries(spark, base_dir))


def delivery_funnel_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_funnel_monthly(_orders(spark, base_dir), _deliveries(spark, base_dir))


def daily_customers_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_customers_approx(_orders(spark, base_dir))


def delivery_time_range_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_time_range(_deliveries(spark, base_dir))
