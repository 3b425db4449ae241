"""Runner pay and performance: margins of delivered orders, and a scorecard per runner.

Scale notes.  Deliveries are reduced to one small row per order before they meet
order lines or ratings; all of these joins are on the order.  A busy runner is
only ever a key of partial aggregates or of a join to the runner's single rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions import hour_floor, id_list, is_present
from shopfloor.operators import rows_at_extreme
from shopfloor.plans.cleaning import DELIVERIES_TYPED_SQL, missing_sql, type_deliveries
from shopfloor.plans.delivery import RUNNER_SPEED_SQL, runner_speed
from shopfloor.sources import dataset_namespace, load_typed, publish_table

MONEY = "decimal(22,2)"
#: The number at the start of a distance, kept as exact decimal text.
KILOMETRES = r"^([0-9]+(?:[.][0-9]+)?)"


def delivery_margins(
    lines: DataFrame, deliveries: DataFrame, prices: DataFrame, rates: DataFrame
) -> DataFrame:
    """Revenue, runner pay and margin of every delivered order.

    Revenue is each pizza's price and its extra price per listed extra topping;
    pizzas without a price add nothing. Pay is distance times the runner's rate,
    rounded to cents, and NULL if either is missing, as is then the margin.
    """
    extras = F.size(id_list("extras")) * F.coalesce("extra_price", F.lit(0))
    sold = (
        lines.select("order_id", "pizza_id", "extras")
        .join(prices, "pizza_id", "left")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("pizzas"),
            F.coalesce(F.sum(F.coalesce("price", F.lit(0)) + extras), F.lit(0)).cast(MONEY).alias("revenue"),
        )
    )
    distance = F.nullif(F.regexp_extract(F.trim("distance"), KILOMETRES, 1), F.lit(""))
    delivered = (
        deliveries.where(is_present("duration"))
        .groupBy("order_id")
        .agg(F.max("runner_id").alias("runner_id"), F.max(distance.try_cast("decimal(18,6)")).alias("km"))
    )
    pay = F.round(F.col("km") * F.col("pay_per_km"), 2).cast(MONEY)
    return (
        sold.join(delivered, "order_id")
        .join(rates, "runner_id", "left")
        .select("order_id", "runner_id", "pizzas", "revenue", pay.alias("runner_pay"))
        .withColumn("margin", (F.col("revenue") - F.col("runner_pay")).cast(MONEY))
    )


DELIVERY_MARGINS_SQL = f"""
WITH d AS (SELECT DISTINCT order_id, runner_id,
             try_cast(nullif(regexp_extract(trim(distance), '^([0-9]+([.][0-9]+)?)', 1), '') AS DECIMAL(18,6)) AS km
           FROM runner_orders WHERE NOT {missing_sql('duration')}),
s AS (SELECT c.order_id, COUNT(*) AS pizzas,
             SUM(coalesce(p.price, 0) + coalesce(p.extra_price, 0)
                 * len(list_filter(string_split(coalesce(c.extras, ''), ','),
                                   lambda x: regexp_matches(trim(x), '^[0-9]+$')))) AS revenue
      FROM customer_orders c LEFT JOIN pizza_prices p ON c.pizza_id = p.pizza_id GROUP BY c.order_id)
SELECT s.order_id, d.runner_id, s.pizzas, CAST(s.revenue AS DECIMAL(22,2)) AS revenue,
       CAST(round(d.km * r.pay_per_km, 2) AS DECIMAL(22,2)) AS runner_pay,
       CAST(s.revenue - round(d.km * r.pay_per_km, 2) AS DECIMAL(22,2)) AS margin
FROM s JOIN d ON s.order_id = d.order_id LEFT JOIN runner_rates r ON d.runner_id = r.runner_id
"""


def runner_scorecard(deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Success rate, mean speed and mean customer rating of each runner.

    Ratings outside 1 to 5 and ratings of orders that were not delivered are
    ignored; re-sent rows count once.
    """
    orders = deliveries.groupBy("runner_id", "order_id").agg(F.max(is_present("duration")).alias("delivered"))
    rated = ratings.where("rating between 1 and 5").groupBy("order_id").agg(F.max("rating").alias("rating"))
    speeds = runner_speed(deliveries).select("order_id", "speed_kmh")
    rating = F.when(F.col("delivered"), F.col("rating"))
    return (
        orders.join(rated, "order_id", "left")
        .join(speeds, "order_id", "left")
        .groupBy("runner_id")
        .agg(
            F.count("order_id").alias("dispatched"),
            F.avg(F.col("delivered").cast("double")).alias("success_rate"),
            F.avg("speed_kmh").alias("avg_speed_kmh"),
            F.count(rating).alias("ratings"),
            F.avg(rating).alias("avg_rating"),
        )
    )


RUNNER_SCORECARD_SQL = f"""
WITH o AS (SELECT DISTINCT runner_id, order_id, NOT {missing_sql('duration')} AS delivered FROM runner_orders),
v AS ({RUNNER_SPEED_SQL}),
r AS (SELECT DISTINCT order_id, rating FROM delivery_ratings WHERE rating BETWEEN 1 AND 5)
SELECT o.runner_id, COUNT(*) AS dispatched, AVG(o.delivered::INT) AS success_rate,
       AVG(v.speed_kmh) AS avg_speed_kmh, COUNT(r.rating) FILTER (WHERE o.delivered) AS ratings,
       AVG(r.rating) FILTER (WHERE o.delivered) AS avg_rating
FROM o LEFT JOIN v ON o.order_id = v.order_id LEFT JOIN r ON o.order_id = r.order_id
GROUP BY o.runner_id
"""


def trips(deliveries: DataFrame) -> DataFrame:
    """``pickup_time`` and the moment when it is ``over``, for each delivery that takes any time."""
    minute = F.expr("INTERVAL 1 MINUTE")
    return (
        type_deliveries(deliveries)
        .where("pickup_time is not null and duration_minutes > 0")
        .select("pickup_time", (F.col("pickup_time") + F.col("duration_minutes") * minute).alias("over"))
    )


def delivery_peaks_daily(deliveries: DataFrame) -> DataFrame:
    """Per day, how many deliveries are under way, the most at one moment, and when first.

    A delivery is under way from its pickup until its duration has passed, that
    moment excluded. Starts and ends are first summed per second, so a day's
    running total passes over at most 86,400 rows, however many deliveries.
    """
    second = F.expr("INTERVAL 1 SECOND")
    days = F.sequence(F.to_date("pickup_time"), F.to_date(F.col("over") - second), F.expr("INTERVAL 1 DAY"))
    midnight = F.col("day").cast("timestamp_ntz")
    begins = F.struct(F.greatest("pickup_time", midnight).alias("moment"), F.lit(1).alias("change"))
    ends = F.struct(F.col("over").alias("moment"), F.lit(-1).alias("change"))
    changes = (
        trips(deliveries).withColumn("day", F.explode(days))
        .select("day", F.explode(F.array(begins, ends)).alias("at"))
        .where(F.to_date("at.moment") == F.col("day"))
        .groupBy("day", F.col("at.moment").alias("peak_time"))
        .agg(F.sum("at.change").alias("change"), F.count(F.when(F.col("at.change") > 0, 1)).alias("begun"))
    )
    day = Window.partitionBy("day")
    levels = changes.select(
        "day",
        "peak_time",
        F.sum("begun").over(day).alias("deliveries"),
        F.sum("change").over(day.orderBy("peak_time")).alias("peak"),
    )
    return (
        rows_at_extreme(levels, ["day"], "peak", largest=True)
        .groupBy("day", "deliveries", "peak")
        .agg(F.min("peak_time").alias("peak_time"))
    )


DELIVERY_PEAKS_DAILY_SQL = f"""
WITH t AS (SELECT pickup_time AS a, pickup_time + duration_minutes * INTERVAL 1 MINUTE AS b
           FROM ({DELIVERIES_TYPED_SQL}) WHERE pickup_time IS NOT NULL AND duration_minutes > 0),
d AS (SELECT t.*, CAST(g.generate_series AS DATE) AS day, greatest(a, g.generate_series) AS s
      FROM t, generate_series(date_trunc('day', a)::TIMESTAMP, b - INTERVAL 1 SECOND, INTERVAL 1 DAY) g),
n AS (SELECT m.day, m.s, COUNT(*) AS level
      FROM (SELECT DISTINCT day, s FROM d) m JOIN d ON d.day = m.day AND d.s <= m.s AND m.s < d.b
      GROUP BY m.day, m.s)
SELECT n.day, (SELECT COUNT(*) FROM d WHERE d.day = n.day) AS deliveries, MAX(level) AS peak,
       arg_max(s, (level, -epoch_us(s))) AS peak_time
FROM n GROUP BY n.day
"""


_TRIPS_SQL = f"""
SELECT pickup_time AS a, pickup_time + duration_minutes * INTERVAL 1 MINUTE AS b
FROM ({DELIVERIES_TYPED_SQL}) WHERE pickup_time IS NOT NULL AND duration_minutes > 0
"""


def load_at_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """How many deliveries are under way at the moment each order is placed.

    Every trip counts one up where it begins and one down where it ends. Trips
    are cut at full hours, so that each hour's running total stands alone: no
    order is compared with trips one by one, and a trip over midnight is in both
    days. Changes are summed by moment before they meet the orders.
    """
    second, hour = F.expr("INTERVAL 1 SECOND"), F.expr("INTERVAL 1 HOUR")
    hours = F.sequence(hour_floor("pickup_time"), hour_floor(F.col("over") - second), hour)
    begins = F.struct(F.greatest("pickup_time", "hour").alias("moment"), F.lit(1).alias("change"))
    ends = F.struct(F.col("over").alias("moment"), F.lit(-1).alias("change"))
    changes = (
        trips(deliveries)
        .withColumn("hour", F.explode(hours))
        .select("hour", F.explode(F.array(begins, ends)).alias("at"))
        .where(F.col("at.moment") < F.col("hour") + hour)
        .groupBy(F.col("at.moment").alias("order_time"))
        .agg(F.sum("at.change").alias("change"))
    )
    orders = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    # An hour's number takes far less of a shuffle than its timestamp.
    number = F.unix_date(F.to_date("order_time")) * 24 + F.hour("order_time")
    moments = orders.unionByName(changes, allowMissingColumns=True).withColumn("hour", number)
    until = Window.partitionBy("hour").orderBy("order_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        moments.withColumn("under_way", F.coalesce(F.sum("change").over(until), F.lit(0)).cast("bigint"))
        .where("order_id is not null")
        .select("order_id", "order_time", "under_way")
    )


LOAD_AT_ORDER_SQL = f"""
WITH t AS ({_TRIPS_SQL}),
o AS (SELECT order_id, MIN(order_time) AS order_time FROM customer_orders GROUP BY order_id),
m AS (SELECT order_time, COUNT(t.a) AS under_way
      FROM (SELECT DISTINCT order_time FROM o) LEFT JOIN t ON t.a <= order_time AND order_time < t.b GROUP BY order_time)
SELECT o.order_id, o.order_time, m.under_way FROM o JOIN m ON o.order_time = m.order_time
"""


def busiest_possible_runner(deliveries: DataFrame) -> DataFrame:
    """Per day, the number of deliveries, and the most that one runner could have made.

    Taking whichever possible delivery ends first is never worse than another
    choice. Of deliveries picked up in the same second only the shortest can
    matter, so a day comes down to at most 86,400 of them before they are put in
    order and walked through, however many there are.
    """
    shortest = trips(deliveries).groupBy("pickup_time").agg(F.min("over").alias("over"), F.count(F.lit(1)).alias("n"))
    ordered = F.array_sort(F.collect_list(F.struct("over", "pickup_time")))
    nothing = F.struct(F.lit(None).cast("timestamp_ntz").alias("free"), F.lit(0).cast("bigint").alias("made"))

    def take(runner, trip):
        possible = runner["free"].isNull() | (trip["pickup_time"] >= runner["free"])
        return F.when(possible, F.struct(trip["over"].alias("free"), (runner["made"] + 1).alias("made"))).otherwise(runner)

    return (
        shortest.groupBy(F.to_date("pickup_time").alias("day"))
        .agg(F.sum("n").alias("deliveries"), ordered.alias("trips"))
        .select("day", "deliveries", F.aggregate("trips", nothing, take)["made"].alias("possible"))
    )


#: Follows, from each day's first end, the delivery that then ends first.
BUSIEST_POSSIBLE_RUNNER_SQL = f"""
WITH RECURSIVE t AS ({_TRIPS_SQL}),
r(day, free, made) AS (
  SELECT CAST(a AS DATE), MIN(b), 1 FROM t GROUP BY 1
  UNION ALL
  SELECT day, free, made FROM (
    SELECT r.day, MIN(t.b) AS free, MAX(r.made) + 1 AS made
    FROM r JOIN t ON CAST(t.a AS DATE) = r.day AND t.a >= r.free GROUP BY r.day))
SELECT d.day, d.deliveries, MAX(r.made) AS possible
FROM (SELECT CAST(a AS DATE) AS day, COUNT(*) AS deliveries FROM t GROUP BY 1) d JOIN r ON r.day = d.day
GROUP BY d.day, d.deliveries
"""


def load_at_order_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_at_order(load_typed(spark, base_dir, "customer_orders"), load_typed(spark, base_dir, "runner_orders"))


def busiest_possible_runner_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return busiest_possible_runner(load_typed(spark, base_dir, "runner_orders"))


def delivery_peaks_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_peaks_daily(load_typed(spark, base_dir, "runner_orders"))


def delivery_margins_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the margins as table ``delivery_margins``."""
    names = ("customer_orders", "runner_orders", "pizza_prices", "runner_rates")
    margins = delivery_margins(*(load_typed(spark, base_dir, name) for name in names))
    return publish_table(margins, "delivery_margins", dataset_namespace(base_dir))


def runner_scorecard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return runner_scorecard(
        load_typed(spark, base_dir, "runner_orders"), load_typed(spark, base_dir, "delivery_ratings")
    )
