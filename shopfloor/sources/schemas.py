"""Declared schemas of the raw tables.

Every column is nullable: the raw exports enforce no keys and no NOT NULL
constraints, so cleaning and keys are the jobs' business, not the loader's.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STRING = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
DATE = T.DateType()
WALLCLOCK = T.TimestampNTZType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    # restaurant loyalty
    "menu": _schema(("product_id", INT), ("product_name", STRING), ("price", INT)),
    "members": _schema(("customer_id", STRING), ("join_date", DATE)),
    "restaurant_sales": _schema(
        ("customer_id", STRING), ("order_date", DATE), ("product_id", INT)
    ),
    # pizza delivery
    "pizza_recipes": _schema(
        ("pizza_id", INT), ("pizza_name", STRING), ("toppings", STRING)
    ),
    "pizza_toppings": _schema(("topping_id", INT), ("topping_name", STRING)),
    "runners": _schema(("runner_id", LONG), ("registration_date", DATE)),
    "pizza_prices": _schema(
        ("pizza_id", INT), ("price", T.DecimalType(5, 2)), ("extra_price", T.DecimalType(5, 2))
    ),
    "runner_rates": _schema(("runner_id", LONG), ("pay_per_km", T.DecimalType(5, 2))),
    "delivery_ratings": _schema(("order_id", LONG), ("rating", INT)),
    "customer_orders": _schema(
        ("order_id", LONG),
        ("customer_id", LONG),
        ("pizza_id", INT),
        ("exclusions", STRING),
        ("extras", STRING),
        ("order_time", WALLCLOCK),
    ),
    "runner_orders": _schema(
        ("order_id", LONG),
        ("runner_id", LONG),
        ("pickup_time", STRING),
        ("distance", STRING),
        ("duration", STRING),
        ("cancellation", STRING),
    ),
    # video subscriptions
    "plans": _schema(("plan_id", INT), ("plan_name", STRING), ("price", T.DecimalType(5, 2))),
    "subscriptions": _schema(("customer_id", LONG), ("plan_id", INT), ("start_date", DATE)),
    # digital bank
    "customer_nodes": _schema(
        ("customer_id", LONG),
        ("region_id", INT),
        ("region_name", STRING),
        ("node_id", INT),
        ("start_date", DATE),
    ),
    "customer_transactions": _schema(
        ("customer_id", LONG),
        ("txn_date", DATE),
        ("txn_type", STRING),
        ("txn_amount", T.DecimalType(12, 2)),
    ),
}
