"""Delivery, cleaning and topping analyses against their reference SQL."""

import pytest

from shopfloor.plans import cleaning as C
from shopfloor.plans import delivery as D
from shopfloor.plans import toppings as T
from tests.conftest import data_dir
from tests.oracle import check_against_sql

CASES = {
    "orders_cleanup": (C.orders_cleanup_job, C.ORDER_LINES_CLEAN_SQL),
    "deliveries_cleanup": (C.deliveries_cleanup_job, C.DELIVERIES_CLEAN_SQL),
    "deliveries_typed": (C.deliveries_typed_job, C.DELIVERIES_TYPED_SQL),
    "items_ordered": (D.items_ordered_job, D.ITEMS_ORDERED_SQL),
    "pizzas_ordered": (D.pizzas_ordered_job, D.PIZZAS_ORDERED_SQL),
    "unique_orders": (D.unique_orders_job, D.UNIQUE_ORDERS_SQL),
    "runner_deliveries": (D.runner_deliveries_job, D.RUNNER_DELIVERIES_SQL),
    "delivered_by_pizza": (D.delivered_by_pizza_job, D.DELIVERED_BY_PIZZA_SQL),
    "customer_pizza_mix": (D.customer_pizza_mix_job, D.CUSTOMER_PIZZA_MIX_SQL),
    "largest_order": (D.largest_order_job, D.LARGEST_ORDER_SQL),
    "largest_delivered_order": (D.largest_delivered_order_job, D.LARGEST_DELIVERED_ORDER_SQL),
    "change_counts": (D.change_counts_job, D.CHANGE_COUNTS_SQL),
    "change_counts_exclusive": (D.change_counts_exclusive_job, D.CHANGE_COUNTS_EXCLUSIVE_SQL),
    "fully_customised": (D.fully_customised_job, D.FULLY_CUSTOMISED_SQL),
    "hourly_volume": (D.hourly_volume_job, D.HOURLY_VOLUME_SQL),
    "weekday_volume": (D.weekday_volume_job, D.WEEKDAY_VOLUME_SQL),
    "weekly_signups": (D.weekly_signups_job, D.WEEKLY_SIGNUPS_SQL),
    "weekly_signups_anchored": (D.weekly_signups_anchored_job, D.WEEKLY_SIGNUPS_ANCHORED_SQL),
    "runner_pickup_minutes": (D.runner_pickup_minutes_job, D.RUNNER_PICKUP_MINUTES_SQL),
    "runner_pickup_minutes_exact": (
        D.runner_pickup_minutes_exact_job,
        D.RUNNER_PICKUP_MINUTES_EXACT_SQL,
    ),
    "prep_minutes_by_size": (D.prep_minutes_by_size_job, D.PREP_MINUTES_BY_SIZE_SQL),
    "prep_minutes_by_size_exact": (
        D.prep_minutes_by_size_exact_job,
        D.PREP_MINUTES_BY_SIZE_EXACT_SQL,
    ),
    "customer_distance": (D.customer_distance_job, D.CUSTOMER_DISTANCE_SQL),
    "customer_distance_per_order": (
        D.customer_distance_per_order_job,
        D.CUSTOMER_DISTANCE_PER_ORDER_SQL,
    ),
    "runner_success_rate": (D.runner_success_rate_job, D.RUNNER_SUCCESS_RATE_SQL),
    "runner_speed": (D.runner_speed_job, D.RUNNER_SPEED_SQL),
    "delivery_funnel_monthly": (D.delivery_funnel_monthly_job, D.DELIVERY_FUNNEL_MONTHLY_SQL),
    "delivery_time_range": (D.delivery_time_range_job, D.DELIVERY_TIME_RANGE_SQL),
    "recipe_toppings": (T.recipe_toppings_job, T.RECIPE_TOPPINGS_SQL),
    "modifier_frequency": (T.modifier_frequency_job, T.MODIFIER_FREQUENCY_SQL),
    "topping_usage": (T.topping_usage_job, T.TOPPING_USAGE_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, dataset):
    job, sql = CASES[name]
    check_against_sql(spark, job, sql, data_dir(dataset), f"{name}@{dataset}")
