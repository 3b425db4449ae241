"""Restaurant loyalty analyses: spend, visits, favourites, membership and points.

Inputs are the raw ``restaurant_sales`` (one row per item bought; identical
rows are separate purchases), ``menu`` and ``members`` tables.  Customer ids
are compared exactly as stored.  A sales row whose product id is NULL or not
on the menu has no name and no price.

Scale notes.  ``menu`` is a fixed, tiny dimension that Spark broadcasts by its
size.  ``members`` grows with the data and is never forced into a
broadcast.  Queries that need per-customer ordering or a join to ``members``
first compact sales into (customer, day, product) counts: that shuffle is on
all three columns, so one very busy account is spread over its days and
products, and every later join or window sees at most one row per customer,
day and product.  Row-level outputs expand the counts back into rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.operators import (
    expand_counts,
    rows_at_extreme,
)
from shopfloor.sources import dataset_namespace, load_typed, publish_table

# The promotion and points rules of the restaurant's loyalty scheme.
POINTS_PER_CURRENCY_UNIT = 10
BONUS_MULTIPLIER = 2
BONUS_PRODUCT_ID = 1
BONUS_PRODUCT_NAME = "tonkotsu bowl"
PROMOTION_DAYS = 7
PROMOTION_MONTH_END = dt.date(2021, 1, 31)


# --------------------------------------------------------------------------
# shared building blocks


def menu_lookup(menu: DataFrame) -> DataFrame:
    """product_id, product_name, price."""
    return menu.select("product_id", "product_name", "price")


def active_members(members: DataFrame) -> DataFrame:
    """One row per member with a known join date (repeated rows collapse)."""
    return (
        members.where(F.col("join_date").isNotNull())
        .select("customer_id", "join_date")
        .dropDuplicates()
    )


def purchase_counts(sales: DataFrame) -> DataFrame:
    """Sales compacted to customer_id, order_date, product_id, n (rows bought)."""
    return sales.groupBy("customer_id", "order_date", "product_id").agg(
        F.count(F.lit(1)).alias("n")
    )


def _member_purchases(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Compacted purchases of members, with each member's join date."""
    return purchase_counts(sales).join(active_members(members), "customer_id", "inner")


# --------------------------------------------------------------------------
# spend, visits and favourites


def customer_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Total list-price spend per customer over sales of menu products."""
    return (
        sales.join(menu_lookup(menu), "product_id", "inner")
        .groupBy("customer_id")
        .agg(F.sum(F.col("price").cast("bigint")).alias("spend"))
    )


CUSTOMER_SPEND_SQL = """
SELECT s.customer_id, CAST(SUM(m.price) AS BIGINT) AS spend
FROM restaurant_sales s JOIN menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
"""


def visit_days(sales: DataFrame) -> DataFrame:
    """Distinct purchase days per customer, whatever was bought."""
    return sales.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("visit_days")
    )


VISIT_DAYS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS visit_days
FROM restaurant_sales GROUP BY customer_id
"""


def first_purchases(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Every distinct product name bought on each customer's first day.

    Names are attached map-side (unknown products keep a NULL name, so they
    still mark a visit), then one deduplication on (customer, day, name)
    compacts the sales before the per-customer first-day window.
    """
    named = sales.join(menu_lookup(menu), "product_id", "left").select(
        "customer_id", "order_date", "product_name"
    )
    return rows_at_extreme(named.distinct(), ["customer_id"], "order_date")


FIRST_PURCHASES_SQL = """
WITH f AS (SELECT customer_id, MIN(order_date) AS d FROM restaurant_sales GROUP BY customer_id)
SELECT DISTINCT s.customer_id, s.order_date, m.product_name
FROM restaurant_sales s
JOIN f ON s.customer_id = f.customer_id AND s.order_date = f.d
LEFT JOIN menu m ON s.product_id = m.product_id
"""


def _named_counts(sales: DataFrame, menu: DataFrame, keys: list[str]) -> DataFrame:
    """Sales rows counted per keys and product name (NULL for unknown ids)."""
    return (
        sales.join(menu_lookup(menu).select("product_id", "product_name"), "product_id", "left")
        .groupBy(*keys, "product_name")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )


def best_sellers(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """The most purchased product name(s) over all sales, ties kept."""
    by_product = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    counts = (
        by_product.join(menu_lookup(menu), "product_id", "left")
        .groupBy("product_name")
        .agg(F.sum("n").alias("purchases"))
    )
    return rows_at_extreme(counts, [], "purchases", largest=True).select(
        "product_name", "purchases"
    )


BEST_SELLERS_SQL = """
WITH c AS (
  SELECT m.product_name, COUNT(*) AS purchases
  FROM restaurant_sales s LEFT JOIN menu m ON s.product_id = m.product_id
  GROUP BY m.product_name)
SELECT product_name, purchases FROM c WHERE purchases = (SELECT MAX(purchases) FROM c)
"""


def favourite_products(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most purchased product name(s), ties kept."""
    counts = _named_counts(sales, menu, ["customer_id"])
    return rows_at_extreme(counts, ["customer_id"], "purchases", largest=True).select(
        "customer_id", "product_name", "purchases"
    )


FAVOURITE_PRODUCTS_SQL = """
WITH c AS (
  SELECT s.customer_id, m.product_name, COUNT(*) AS purchases
  FROM restaurant_sales s LEFT JOIN menu m ON s.product_id = m.product_id
  GROUP BY s.customer_id, m.product_name)
SELECT customer_id, product_name, purchases FROM c
WHERE purchases = (SELECT MAX(purchases) FROM c c2 WHERE c2.customer_id = c.customer_id)
"""


# --------------------------------------------------------------------------
# purchases around the join date


def _purchases_on_nearest_day(
    sales: DataFrame, members: DataFrame, menu: DataFrame, after: bool
) -> DataFrame:
    bought = _member_purchases(sales, members)
    if after:
        side = bought.where(F.col("order_date") >= F.col("join_date"))
    else:
        side = bought.where(F.col("order_date") < F.col("join_date"))
    nearest = rows_at_extreme(side, ["customer_id"], "order_date", largest=not after)
    named = nearest.join(menu_lookup(menu), "product_id", "inner")
    return expand_counts(
        named.select("customer_id", "order_date", "product_id", "product_name", "n")
    )


def first_after_joining(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Items bought on each member's first purchase day on or after joining."""
    return _purchases_on_nearest_day(sales, members, menu, after=True)


def last_before_joining(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Items bought on each member's last purchase day strictly before joining."""
    return _purchases_on_nearest_day(sales, members, menu, after=False)


_MEMBERS_SQL = "SELECT DISTINCT customer_id, join_date FROM members WHERE join_date IS NOT NULL"

FIRST_AFTER_JOINING_SQL = f"""
WITH mb AS ({_MEMBERS_SQL}),
x AS (SELECT s.* FROM restaurant_sales s JOIN mb ON s.customer_id = mb.customer_id
      WHERE s.order_date >= mb.join_date),
d AS (SELECT customer_id, MIN(order_date) AS d FROM x GROUP BY customer_id)
SELECT x.customer_id, x.order_date, x.product_id, m.product_name
FROM x JOIN d ON x.customer_id = d.customer_id AND x.order_date = d.d
JOIN menu m ON x.product_id = m.product_id
"""

LAST_BEFORE_JOINING_SQL = f"""
WITH mb AS ({_MEMBERS_SQL}),
x AS (SELECT s.* FROM restaurant_sales s JOIN mb ON s.customer_id = mb.customer_id
      WHERE s.order_date < mb.join_date),
d AS (SELECT customer_id, MAX(order_date) AS d FROM x GROUP BY customer_id)
SELECT x.customer_id, x.order_date, x.product_id, m.product_name
FROM x JOIN d ON x.customer_id = d.customer_id AND x.order_date = d.d
JOIN menu m ON x.product_id = m.product_id
"""


def pre_membership_totals(
    sales: DataFrame, members: DataFrame, menu: DataFrame, distinct_items: bool = True
) -> DataFrame:
    """Items and spend of each member before joining.

    ``distinct_items=True`` counts distinct products, as the original query
    does; ``False`` counts every item bought.
    """
    before = (
        _member_purchases(sales, members)
        .where(F.col("order_date") < F.col("join_date"))
        .join(menu_lookup(menu), "product_id", "inner")
    )
    items = (
        F.count_distinct("product_id") if distinct_items else F.sum("n").cast("bigint")
    )
    return before.groupBy("customer_id").agg(
        items.alias("items"),
        F.sum(F.col("price").cast("bigint") * F.col("n")).alias("spend"),
    )


_PRE_MEMBERSHIP_SQL = f"""
WITH mb AS ({_MEMBERS_SQL})
SELECT s.customer_id, {{items}} AS items, CAST(SUM(m.price) AS BIGINT) AS spend
FROM restaurant_sales s JOIN mb ON s.customer_id = mb.customer_id
JOIN menu m ON s.product_id = m.product_id
WHERE s.order_date < mb.join_date
GROUP BY s.customer_id
"""
PRE_MEMBERSHIP_TOTALS_SQL = _PRE_MEMBERSHIP_SQL.format(items="COUNT(DISTINCT s.product_id)")
PRE_MEMBERSHIP_TOTALS_ALL_ITEMS_SQL = _PRE_MEMBERSHIP_SQL.format(items="COUNT(*)")


# --------------------------------------------------------------------------
# points


def loyalty_points(
    sales: DataFrame,
    menu: DataFrame,
    rate: int = POINTS_PER_CURRENCY_UNIT,
    multiplier: int = BONUS_MULTIPLIER,
    bonus_product_id: int = BONUS_PRODUCT_ID,
) -> DataFrame:
    """Points of every customer: ``rate`` per currency unit, times
    ``multiplier`` for the bonus product id.  Members or not."""
    factor = F.when(F.col("product_id") == F.lit(bonus_product_id), F.lit(rate * multiplier))
    earned = F.col("price").cast("bigint") * factor.otherwise(F.lit(rate))
    return (
        sales.join(menu_lookup(menu), "product_id", "inner")
        .groupBy("customer_id")
        .agg(F.sum(earned).alias("points"))
    )


LOYALTY_POINTS_SQL = """
SELECT s.customer_id,
       CAST(SUM(m.price * CASE WHEN s.product_id = 1 THEN 20 ELSE 10 END) AS BIGINT) AS points
FROM restaurant_sales s JOIN menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
"""


def promotion_points(
    sales: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    month_end: dt.date = PROMOTION_MONTH_END,
    include_last_day: bool = False,
    days: int = PROMOTION_DAYS,
    bonus_name: str = BONUS_PRODUCT_NAME,
    rate: int = POINTS_PER_CURRENCY_UNIT,
    multiplier: int = BONUS_MULTIPLIER,
) -> DataFrame:
    """Members' points up to ``month_end`` under the first-week promotion.

    A purchase earns the multiplied rate if it is the bonus product (by exact
    name) or falls in the ``days`` days from the join date; the two never
    stack.  Purchases before joining earn the plain rate.  As originally
    written the cutoff is strict and leaves out ``month_end`` itself;
    ``include_last_day=True`` keeps it.
    """
    cutoff = F.lit(month_end)
    in_month = F.col("order_date") <= cutoff if include_last_day else F.col("order_date") < cutoff
    sales_in_month = sales.where(in_month)
    in_promotion = F.col("order_date").between(
        F.col("join_date"), F.date_add(F.col("join_date"), days - 1)
    )
    doubled = (F.col("product_name") == F.lit(bonus_name)) | in_promotion
    factor = F.when(doubled, F.lit(rate * multiplier)).otherwise(F.lit(rate))
    return (
        _member_purchases(sales_in_month, members)
        .join(menu_lookup(menu), "product_id", "inner")
        .groupBy("customer_id")
        .agg(F.sum(F.col("price").cast("bigint") * factor * F.col("n")).alias("points"))
    )


_PROMOTION_SQL = f"""
WITH mb AS ({_MEMBERS_SQL})
SELECT s.customer_id,
       CAST(SUM(m.price * CASE WHEN m.product_name = 'tonkotsu bowl'
                                 OR s.order_date BETWEEN mb.join_date AND mb.join_date + 6
                               THEN 20 ELSE 10 END) AS BIGINT) AS points
FROM restaurant_sales s JOIN mb ON s.customer_id = mb.customer_id
JOIN menu m ON s.product_id = m.product_id
WHERE s.order_date {{cmp}} DATE '2021-01-31'
GROUP BY s.customer_id
"""
PROMOTION_POINTS_SQL = _PROMOTION_SQL.format(cmp="<")
PROMOTION_POINTS_WITH_LAST_DAY_SQL = _PROMOTION_SQL.format(cmp="<=")


# --------------------------------------------------------------------------
# membership ledger


def _ledger_counts(
    sales: DataFrame, members: DataFrame, menu: DataFrame, include_non_members: bool
) -> DataFrame:
    how = "left" if include_non_members else "inner"
    flagged = (
        purchase_counts(sales)
        .join(menu_lookup(menu), "product_id", "inner")
        .join(active_members(members), "customer_id", how)
    )
    is_member = F.col("join_date").isNotNull() & (F.col("order_date") >= F.col("join_date"))
    return flagged.select(
        "customer_id",
        "order_date",
        "product_name",
        "price",
        F.when(is_member, F.lit("Y")).otherwise(F.lit("N")).alias("member"),
        "n",
    )


def _spread(counts: DataFrame) -> DataFrame:
    """Deal out counted rows by all columns, so that no task expands a busy account alone."""
    return counts.repartition(*counts.columns)


def membership_ledger(
    sales: DataFrame, members: DataFrame, menu: DataFrame, include_non_members: bool = False
) -> DataFrame:
    """A row per purchase of a menu product with price and a Y/N member flag.

    As originally written only members are listed; ``include_non_members``
    lists everyone, non-members always 'N'.
    """
    counts = _ledger_counts(sales, members, menu, include_non_members)
    return expand_counts(_spread(counts) if include_non_members else counts)


def member_purchase_ranks(
    sales: DataFrame, members: DataFrame, menu: DataFrame, include_non_members: bool = False
) -> DataFrame:
    """The membership ledger with member-period purchases ranked by date.

    ``ranking`` is the dense rank of the order date among the customer's 'Y'
    rows and NULL on 'N' rows.  The window runs over the compacted ledger,
    which holds at most one row per customer, day and product name.
    """
    counts = _ledger_counts(sales, members, menu, include_non_members)
    by_member_day = Window.partitionBy("customer_id", "member").orderBy("order_date")
    ranking = F.when(
        F.col("member") == F.lit("Y"), F.dense_rank().over(by_member_day).cast("int")
    )
    ranked = counts.select(
        "customer_id", "order_date", "product_name", "price", "member", ranking.alias("ranking"), "n"
    )
    return expand_counts(_spread(ranked) if include_non_members else ranked)


_LEDGER_SQL = f"""
WITH mb AS ({_MEMBERS_SQL}),
l AS (
  SELECT s.customer_id, s.order_date, m.product_name, m.price,
         CASE WHEN mb.join_date IS NOT NULL AND s.order_date >= mb.join_date
              THEN 'Y' ELSE 'N' END AS member
  FROM restaurant_sales s JOIN menu m ON s.product_id = m.product_id
  {{join}} JOIN mb ON s.customer_id = mb.customer_id)
"""
MEMBERSHIP_LEDGER_SQL = _LEDGER_SQL.format(join="INNER") + "SELECT * FROM l"
MEMBERSHIP_LEDGER_ALL_CUSTOMERS_SQL = _LEDGER_SQL.format(join="LEFT") + "SELECT * FROM l"
_RANKS_SELECT = """
SELECT l.*, CASE WHEN member = 'Y' THEN CAST(DENSE_RANK() OVER (
         PARTITION BY customer_id, member ORDER BY order_date) AS INTEGER) END AS ranking
FROM l
"""
MEMBER_PURCHASE_RANKS_SQL = _LEDGER_SQL.format(join="INNER") + _RANKS_SELECT
MEMBER_PURCHASE_RANKS_ALL_CUSTOMERS_SQL = _LEDGER_SQL.format(join="LEFT") + _RANKS_SELECT


def daily_revenue(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Items, distinct customers and list-price revenue per day."""
    return (
        sales.join(menu_lookup(menu), "product_id", "inner")
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum(F.col("price").cast("bigint")).alias("revenue"),
        )
    )


DAILY_REVENUE_SQL = """
SELECT s.order_date, COUNT(*) AS items, COUNT(DISTINCT s.customer_id) AS customers,
       CAST(SUM(m.price) AS BIGINT) AS revenue
FROM restaurant_sales s JOIN menu m ON s.product_id = m.product_id
GROUP BY s.order_date
"""


def membership_effect(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Members' visits and spend per day before and after joining.

    Every day of the sales period counts once for every member, on one side of
    their join date. Days are counted from the dates alone; no row is made for a
    day without a purchase.
    """
    first, last = (sales.agg(f("order_date")).scalar() for f in (F.min, F.max))
    days = F.datediff(last, first) + 1
    before = F.greatest(F.lit(0), F.least(F.datediff("join_date", first), days)).cast("long")
    member_days = active_members(members).select(
        F.explode(
            F.array(
                F.struct(F.lit("before").alias("period"), before.alias("days")),
                F.struct(F.lit("after").alias("period"), (days - before).alias("days")),
            )
        ).alias("side")
    )
    spans = member_days.groupBy("side.period").agg(F.sum("side.days").alias("member_days")).where("member_days > 0")
    period = F.when(F.col("order_date") < F.col("join_date"), "before").otherwise("after")
    by_day = (
        _member_purchases(sales.where("order_date is not null"), members)
        .join(menu_lookup(menu), "product_id", "left")
        .groupBy(period.alias("period"), "customer_id", "order_date")
        .agg(F.sum(F.col("price").cast("bigint") * F.col("n")).alias("spend"))
    )
    bought = by_day.groupBy("period").agg(F.count(F.lit(1)).alias("visits"), F.sum("spend").alias("spend"))
    totals = spans.join(bought, "period", "left").na.fill(0, ["visits", "spend"])
    return totals.select(
        "period",
        "member_days",
        "visits",
        "spend",
        (F.col("visits") / F.col("member_days")).alias("visits_per_day"),
        (F.col("spend") / F.col("member_days")).alias("spend_per_day"),
    )


MEMBERSHIP_EFFECT_SQL = f"""
WITH mb AS ({_MEMBERS_SQL}),
days AS (SELECT mb.*, CAST(g.generate_series AS DATE) AS day
         FROM mb, generate_series((SELECT MIN(order_date) FROM restaurant_sales)::TIMESTAMP,
                                  (SELECT MAX(order_date) FROM restaurant_sales)::TIMESTAMP, INTERVAL 1 DAY) g),
bought AS (SELECT s.customer_id, s.order_date, coalesce(SUM(m.price), 0) AS spend
           FROM restaurant_sales s LEFT JOIN menu m ON s.product_id = m.product_id GROUP BY 1, 2)
SELECT CASE WHEN d.day < d.join_date THEN 'before' ELSE 'after' END AS period,
       COUNT(*) AS member_days, COUNT(b.customer_id) AS visits, CAST(coalesce(SUM(b.spend), 0) AS BIGINT) AS spend,
       COUNT(b.customer_id) / COUNT(*) AS visits_per_day, coalesce(SUM(b.spend), 0) / COUNT(*) AS spend_per_day
FROM days d LEFT JOIN bought b ON d.customer_id = b.customer_id AND d.day = b.order_date
GROUP BY 1
"""


#: Log2 of the registers of a customer sketch: errors of about 0.4 %, a fifth of what is promised.
SKETCH_SIZE = 16


def revenue_levels(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Items, revenue and customers by day, month and product, with all subtotals.

    Six levels: day and product, month and product, product, day, month,
    everything; the columns that a level adds up over are NULL. Sales are read
    once, and only their sums by day and product are added up further. Customers
    are estimated from mergeable sketches, within 2 %.
    """
    daily = (
        sales.join(menu_lookup(menu), "product_id")
        .groupBy("order_date", "product_name")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum(F.coalesce("price", F.lit(0)).cast("bigint")).alias("revenue"),
            F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("seen"),
        )
        .withColumn("month", F.trunc("order_date", "month"))
    )
    month, day, product = F.col("month"), F.col("order_date"), F.col("product_name")
    levels = [[month, day, product], [month, product], [product], [month, day], [month], []]
    return daily.groupingSets(levels, month, day, product).agg(
        F.sum("items").alias("items"),
        F.sum("revenue").alias("revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("customers"),
    )


#: The same levels with exact numbers of customers.
REVENUE_LEVELS_EXACT_SQL = """
WITH s AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, order_date, product_name, customer_id, price
           FROM restaurant_sales s JOIN menu m ON s.product_id = m.product_id)
SELECT month, order_date, product_name, COUNT(*) AS items, CAST(coalesce(SUM(price), 0) AS BIGINT) AS revenue,
       COUNT(DISTINCT customer_id) AS customers
FROM s GROUP BY GROUPING SETS ((month, order_date, product_name), (month, product_name), (product_name),
                               (month, order_date), (month), ())
HAVING COUNT(*) > 0
"""

# --------------------------------------------------------------------------
# jobs: load the raw tables under ``base_dir`` and run one analysis


def _load(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [load_typed(spark, base_dir, n) for n in names]


def customer_spend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sales, menu = _load(spark, base_dir, "restaurant_sales", "menu")
    return customer_spend(sales, menu)


def visit_days_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (sales,) = _load(spark, base_dir, "restaurant_sales")
    return visit_days(sales)


def first_purchases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sales, menu = _load(spark, base_dir, "restaurant_sales", "menu")
    return first_purchases(sales, menu)


def best_sellers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sales, menu = _load(spark, base_dir, "restaurant_sales", "menu")
    return best_sellers(sales, menu)


def favourite_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sales, menu = _load(spark, base_dir, "restaurant_sales", "menu")
    return favourite_products(sales, menu)


def first_after_joining_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_after_joining(*_load(spark, base_dir, "restaurant_sales", "members", "menu"))


def last_before_joining_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return last_before_joining(*_load(spark, base_dir, "restaurant_sales", "members", "menu"))


def pre_membership_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pre_membership_totals(*_load(spark, base_dir, "restaurant_sales", "members", "menu"))


def pre_membership_all_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = _load(spark, base_dir, "restaurant_sales", "members", "menu")
    return pre_membership_totals(*tables, distinct_items=False)


def loyalty_points_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sales, menu = _load(spark, base_dir, "restaurant_sales", "menu")
    return loyalty_points(sales, menu)


def promotion_points_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return promotion_points(*_load(spark, base_dir, "restaurant_sales", "members", "menu"))


def promotion_points_with_last_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = _load(spark, base_dir, "restaurant_sales", "members", "menu")
    return promotion_points(*tables, include_last_day=True)


def membership_ledger_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return membership_ledger(*_load(spark, base_dir, "restaurant_sales", "members", "menu"))


def membership_ledger_publish_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the ledger of all customers as table ``membership_ledger``."""
    tables = _load(spark, base_dir, "restaurant_sales", "members", "menu")
    ledger = membership_ledger(*tables, include_non_members=True)
    return publish_table(ledger, "membership_ledger", dataset_namespace(base_dir))


def member_purchase_ranks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return member_purchase_ranks(*_load(spark, base_dir, "restaurant_sales", "members", "menu"))


def member_purchase_ranks_publish_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the ranked ledger of all customers as ``member_purchase_ranks``."""
    tables = _load(spark, base_dir, "restaurant_sales", "members", "menu")
    ranked = member_purchase_ranks(*tables, include_non_members=True)
    return publish_table(ranked, "member_purchase_ranks", dataset_namespace(base_dir))


def daily_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sales, menu = _load(spark, base_dir, "restaurant_sales", "menu")
    return daily_revenue(sales, menu)


def membership_effect_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return membership_effect(*_load(spark, base_dir, "restaurant_sales", "members", "menu"))


def revenue_levels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_levels(load_typed(spark, base_dir, "restaurant_sales"), load_typed(spark, base_dir, "menu"))
