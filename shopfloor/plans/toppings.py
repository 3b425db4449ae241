"""Toppings: recipes, modifiers and the portions used in delivered pizzas.

Recipes, exclusions and extras are comma lists of topping ids held as text.
Lists are read with :func:`shopfloor.functions.id_list`: pieces are trimmed,
whole numbers are ids, anything else is ignored.

Scale notes.  Order lines carry only a few distinct (pizza, exclusions,
extras) combinations, so lines are first counted per combination (partial
aggregation before the shuffle) and the lists are parsed and exploded once per
combination, not once per line.  Recipes and toppings are fixed, tiny tables
that Spark broadcasts by their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions import id_list
from shopfloor.plans.cleaning import missing_sql
from shopfloor.plans.delivery import delivered_orders
from shopfloor.sources import dataset_namespace, load_typed, publish_table


def topping_names(toppings: DataFrame) -> DataFrame:
    return toppings.select("topping_id", "topping_name")


def recipe_toppings(recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """One row per pizza and standard topping, with both names."""
    listed = recipes.select(
        "pizza_id", "pizza_name", F.explode(F.array_distinct(id_list("toppings"))).alias("topping_id")
    )
    return listed.join(topping_names(toppings), "topping_id", "left").select(
        "pizza_id", "pizza_name", "topping_id", "topping_name"
    )


# The same id-list reading in SQL: split on commas, trim pieces, keep whole numbers.
_IDS_SQL = (
    "list_transform(list_filter(list_transform(string_split(coalesce({c}, ''), ','), lambda x: trim(x)),"
    " lambda x: regexp_matches(x, '^[0-9]+$')), lambda x: try_cast(x AS INTEGER))"
)

RECIPE_TOPPINGS_SQL = f"""
WITH r AS (SELECT DISTINCT pizza_id, pizza_name, unnest({_IDS_SQL.format(c='toppings')}) AS topping_id
           FROM pizza_recipes)
SELECT r.pizza_id, r.pizza_name, r.topping_id, t.topping_name
FROM r LEFT JOIN pizza_toppings t ON r.topping_id = t.topping_id
WHERE r.topping_id IS NOT NULL
"""


def modifier_frequency(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """How often each topping is excluded from or added to ordered pizzas."""
    values = lines.select(
        F.expr("stack(2, 'exclusion', exclusions, 'extra', extras) AS (kind, value)")
    )
    counted = values.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("n"))
    uses = (
        counted.select("kind", "n", F.explode(id_list("value")).alias("topping_id"))
        .groupBy("kind", "topping_id")
        .agg(F.sum("n").alias("uses"))
    )
    return uses.join(topping_names(toppings), "topping_id", "left").select(
        "kind", "topping_id", "topping_name", "uses"
    )


MODIFIER_FREQUENCY_SQL = f"""
WITH m AS (
  SELECT 'exclusion' AS kind, unnest({_IDS_SQL.format(c='exclusions')}) AS topping_id
  FROM customer_orders
  UNION ALL
  SELECT 'extra' AS kind, unnest({_IDS_SQL.format(c='extras')}) AS topping_id
  FROM customer_orders)
SELECT m.kind, m.topping_id, t.topping_name, COUNT(*) AS uses
FROM m LEFT JOIN pizza_toppings t ON m.topping_id = t.topping_id
WHERE m.topping_id IS NOT NULL
GROUP BY m.kind, m.topping_id, t.topping_name
"""


def topping_usage(
    lines: DataFrame, deliveries: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Portions of each topping in delivered pizzas.

    Each delivered line uses its recipe's distinct toppings less every
    excluded id, plus one portion per listed extra (even if the recipe has it
    or the extra repeats).
    """
    combos = (
        lines.join(delivered_orders(deliveries), "order_id", "left_semi")
        .groupBy("pizza_id", "exclusions", "extras")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    recipe_ids = recipes.select("pizza_id", F.array_distinct(id_list("toppings")).alias("recipe"))
    with_recipe = combos.join(recipe_ids, "pizza_id", "left")
    portions = F.concat(
        F.array_except(F.coalesce(F.col("recipe"), F.array().cast("array<int>")), id_list("exclusions")),
        id_list("extras"),
    )
    used = (
        with_recipe.select("n", F.explode(portions).alias("topping_id"))
        .groupBy("topping_id")
        .agg(F.sum("n").alias("portions"))
        .where(F.col("portions") > 0)
    )
    return used.join(topping_names(toppings), "topping_id", "left").select(
        "topping_id", "topping_name", "portions"
    )


TOPPING_USAGE_SQL = f"""
WITH d AS (
  SELECT c.* FROM customer_orders c
  WHERE c.order_id IN (SELECT order_id FROM runner_orders WHERE NOT {missing_sql('duration')})),
r AS (SELECT pizza_id, list_distinct({_IDS_SQL.format(c='toppings')}) AS recipe FROM pizza_recipes),
l AS (
  SELECT coalesce(r.recipe, []) AS recipe,
         {_IDS_SQL.format(c='d.exclusions')} AS excl,
         {_IDS_SQL.format(c='d.extras')} AS extra
  FROM d LEFT JOIN r ON d.pizza_id = r.pizza_id),
u AS (
  SELECT unnest(list_filter(recipe, lambda x: NOT list_contains(excl, x))) AS topping_id FROM l
  UNION ALL
  SELECT unnest(extra) AS topping_id FROM l)
SELECT u.topping_id, t.topping_name, COUNT(*) AS portions
FROM u LEFT JOIN pizza_toppings t ON u.topping_id = t.topping_id
WHERE u.topping_id IS NOT NULL
GROUP BY u.topping_id, t.topping_name
"""


def order_item_labels(lines: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """A readable label for every order line.

    Format: '<pizza> - Exclude <names> - Extra <names>', the parts present
    only when the line lists known toppings there.  Names follow the order
    listed, each topping once.  Unknown topping ids are left out; a line with
    an unknown pizza gets a NULL label.  One row per line, identical lines
    repeated.

    The names come from two small maps, so the lines are labelled where they
    are read, without a shuffle.
    """

    def names(table: DataFrame, key: str, name: str) -> F.Column:
        """The whole of a fixed table as one map."""
        pairs = table.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(name).alias(name))
        return pairs.agg(F.map_from_entries(F.collect_list(F.struct(key, name)))).scalar()

    def section(title: str, column: str) -> F.Column:
        known = F.transform(F.array_distinct(id_list(column)), lambda i: F.element_at("_toppings", i))
        listed = F.array_join(F.filter(known, lambda n: n.isNotNull()), ", ")
        return F.when(F.length(listed) > 0, F.concat(F.lit(f" - {title} "), listed)).otherwise("")

    pizza = F.element_at("_pizzas", F.col("pizza_id"))
    label = F.concat(pizza, section("Exclude", "exclusions"), section("Extra", "extras"))
    return (
        lines.withColumn("_toppings", names(toppings, "topping_id", "topping_name"))
        .withColumn("_pizzas", names(recipes, "pizza_id", "pizza_name"))
        .select("order_id", "customer_id", "pizza_id", label.alias("label"))
    )


#: A product is left out of a day's summary below this share of the day's order lines.
LEAST_SHARE = 0.0005
PRODUCT = ["pizza_id", "exclusions", "extras"]


def _ids(c: str) -> Column:
    """The distinct ids of a list in ascending order, as text."""
    return F.array_join(F.array_sort(F.array_distinct(id_list(c))), ",").alias(c)


def daily_product_summaries(lines: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Per day, how often its commonest products were ordered.

    A product is a pizza with its changes, however they were written. Rare
    products of a day are left out, so a day has at most ``1 / least_share``
    rows. Sums over any days are too low by at most that share of their lines;
    ``lines`` on each row has the day's number of lines.
    """
    day = F.to_date("order_time").alias("day")
    written = lines.where("pizza_id is not null").groupBy(day, *PRODUCT).agg(F.count(F.lit(1)).alias("pizzas"))
    counts = written.groupBy("day", "pizza_id", *map(_ids, PRODUCT[1:])).agg(F.sum("pizzas").alias("pizzas"))
    days = written.groupBy("day").agg(F.sum("pizzas").alias("lines"))
    return counts.join(days, "day").where(F.col("pizzas") >= least_share * F.col("lines"))


def top_products(summaries: DataFrame, period: Column, count: int = 20) -> DataFrame:
    """The ``count`` products ordered most in each period, from the days' summaries alone."""
    sums = summaries.groupBy(period.alias("month"), *PRODUCT).agg(F.sum("pizzas").alias("pizzas"))
    order = Window.partitionBy("month").orderBy(F.desc("pizzas"), *PRODUCT)
    return sums.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count).drop("place")


def top_products_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the days' summaries, and take the top products of each month and of all time from them."""
    summaries = daily_product_summaries(load_typed(spark, base_dir, "customer_orders"))
    summaries = publish_table(summaries, "daily_product_summaries", dataset_namespace(base_dir))
    return top_products(summaries, F.trunc("day", "month")).unionByName(top_products(summaries, F.lit(None).cast("date")))


def recipe_toppings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return recipe_toppings(
        load_typed(spark, base_dir, "pizza_recipes"), load_typed(spark, base_dir, "pizza_toppings")
    )


def modifier_frequency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return modifier_frequency(
        load_typed(spark, base_dir, "customer_orders"),
        load_typed(spark, base_dir, "pizza_toppings"),
    )


def topping_usage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return topping_usage(
        load_typed(spark, base_dir, "customer_orders"),
        load_typed(spark, base_dir, "runner_orders"),
        load_typed(spark, base_dir, "pizza_recipes"),
        load_typed(spark, base_dir, "pizza_toppings"),
    )


def order_item_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_item_labels(
        load_typed(spark, base_dir, "customer_orders"),
        load_typed(spark, base_dir, "pizza_recipes"),
        load_typed(spark, base_dir, "pizza_toppings"),
    )
