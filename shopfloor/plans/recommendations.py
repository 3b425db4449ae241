"""Menu items that a restaurant customer hasn't bought but similar customers buy.

Scale notes.  A customer's items are one row of numbers, scored in place against
the menu, so customers are never multiplied by pairs of items in a shuffle. A
set is never longer than the menu, and the table of likenesses, sent to every
task in blocks, has the menu squared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.sources import load_typed

#: Recommendations per customer.
TOP = 3
#: Scores that agree to this many decimals are ties.
SCORE_DECIMALS = 9
#: Products that a customer is scored against at once.
BLOCK = 256


def _likeness(customers: DataFrame) -> DataFrame:
    """How alike two items are: their common buyers over the geometric mean of their buyers."""
    together = (
        customers.select("basket", F.explode("basket").alias("item"))
        .select("item", F.explode("basket").alias("other"))
        .groupBy("item", "other")
        .agg(F.count("*").cast("double").alias("both"))
    )
    buyers = together.where("item = other").select("item", F.col("both").alias("buyers"))
    others = buyers.select(F.col("item").alias("other"), F.col("buyers").alias("other_buyers"))
    return (
        together.where("item != other")
        .join(buyers, "item")
        .join(others, "other")
        .select("item", "other", (F.col("both") / F.sqrt(F.col("buyers") * F.col("other_buyers"))).alias("likeness"))
    )


def _blocks(products: DataFrame, likeness: DataFrame) -> DataFrame:
    """Rows of up to ``BLOCK`` products, each with its likeness to every item in order of number."""
    others = products.select(F.col("item").alias("other"), "product_name")
    in_order = F.array_sort(F.collect_list(F.struct("item", F.coalesce("likeness", F.lit(0.0)).alias("likeness"))))
    return (
        products.select("item")
        .crossJoin(others)
        .join(likeness, ["item", "other"], "left")
        .groupBy("other", "product_name")
        .agg(in_order["likeness"].alias("likeness"))
        .groupBy(F.floor(F.col("other") / BLOCK))
        .agg(F.collect_list(F.struct("other", "product_name", "likeness")).alias("products"))
        .select("products")
    )


def _best(basket: Column, products: Column, top: int) -> Column:
    """The ``top`` products by score that aren't in the basket."""

    def score(product: Column) -> Column:
        return F.aggregate(basket, F.lit(0.0), lambda total, item: total + F.element_at(product["likeness"], item))

    new = F.filter(products, lambda product: ~F.array_contains(basket, product["other"]))
    scored = F.transform(new, lambda product: F.struct(product["product_name"].alias("product_name"), score(product).alias("score")))
    order = F.transform(
        F.filter(scored, lambda product: product["score"] > 0),
        lambda product: F.struct(
            (-F.round(product["score"], SCORE_DECIMALS)).alias("order"),
            product["product_name"].alias("product_name"),
            product["score"].alias("score"),
        ),
    )
    return F.slice(F.array_sort(order), 1, top)


def menu_recommendations(sales: DataFrame, menu: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` items by score that each customer never bought: customer_id, rank, product_name, score.

    An item's score is the sum of its likeness to each item that the customer
    bought. Ties go to the name that comes first. How often a customer bought an
    item doesn't matter, and ids with the same name are one item. Sales of
    unknown products don't count.
    """
    products = (
        menu.select("product_name")
        .where("product_name is not null")
        .distinct()
        .withColumn("item", F.row_number().over(Window.orderBy("product_name")))
    )
    items = menu.select("product_id", "product_name").join(products, "product_name").select("product_id", "item").distinct()
    customers = (
        sales.select("customer_id", "product_id")
        .distinct()
        .join(items, "product_id")
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_set("item")).alias("basket"))
    )
    best_first = Window.partitionBy("customer_id").orderBy("order", "product_name")
    return (
        customers.crossJoin(F.broadcast(_blocks(products, _likeness(customers))))
        .select("customer_id", F.inline(_best(F.col("basket"), F.col("products"), top)))
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= top)
        .select("customer_id", "rank", "product_name", "score")
    )


MENU_RECOMMENDATIONS_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, product_name FROM restaurant_sales JOIN menu USING (product_id)),
n AS (SELECT product_name, COUNT(*) AS buyers FROM b GROUP BY 1),
l AS (SELECT x.product_name AS item, y.product_name, COUNT(*) / sqrt(any_value(nx.buyers) * any_value(ny.buyers)) AS likeness
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_name <> y.product_name
      JOIN n nx ON nx.product_name = x.product_name JOIN n ny ON ny.product_name = y.product_name GROUP BY 1, 2),
s AS (SELECT b.customer_id, l.product_name, SUM(likeness) AS score FROM b JOIN l ON l.item = b.product_name GROUP BY 1, 2),
r AS (SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY round(score, {SCORE_DECIMALS}) DESC, product_name) AS INT) AS rank,
             product_name, score
      FROM s ANTI JOIN b USING (customer_id, product_name))
SELECT * FROM r WHERE rank <= {TOP}
"""


def menu_recommendations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three menu items for each restaurant customer to try."""
    return menu_recommendations(load_typed(spark, base_dir, "restaurant_sales"), load_typed(spark, base_dir, "menu"))
