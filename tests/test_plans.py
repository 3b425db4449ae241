"""Physical plan checks: built-in expressions only, no pair explosions,
filters and projections reaching the scans, no task with a busy account alone."""

import inspect

import pytest
from pyspark.sql import functions as F

from shopfloor.plans import accounts, cleaning, delivery, loyalty, nodes, subscriptions, toppings
from shopfloor.sources import load_typed
from tests.conftest import data_dir

FORBIDDEN = (
    "BatchEvalPython",
    "ArrowEvalPython",
    "FlatMapGroupsInPandas",
    "MapInPandas",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)

PUBLISHED_PLANS = {
    "membership_ledger_all": lambda s, b: loyalty.membership_ledger(
        *[load_typed(s, b, n) for n in ("restaurant_sales", "members", "menu")],
        include_non_members=True,
    ),
    "member_purchase_ranks_all": lambda s, b: loyalty.member_purchase_ranks(
        *[load_typed(s, b, n) for n in ("restaurant_sales", "members", "menu")],
        include_non_members=True,
    ),
    "clean_order_lines": lambda s, b: cleaning.clean_order_lines(load_typed(s, b, "customer_orders")),
    "clean_deliveries": lambda s, b: cleaning.clean_deliveries(load_typed(s, b, "runner_orders")),
    "type_deliveries": lambda s, b: cleaning.type_deliveries(load_typed(s, b, "runner_orders")),
    "node_stays": lambda s, b: nodes.node_stays(load_typed(s, b, "customer_nodes")),
    "balances_daily": lambda s, b: accounts.closing_balances(
        load_typed(s, b, "customer_transactions"), "day"
    ),
    "subscription_periods": lambda s, b: subscriptions.subscription_periods(
        load_typed(s, b, "subscriptions"), load_typed(s, b, "plans")
    ),
    "subscription_payments": lambda s, b: subscriptions.subscription_payments(
        load_typed(s, b, "subscriptions"), load_typed(s, b, "plans")
    ),
}


def _lazy_jobs():
    jobs = {}
    for module in (loyalty, delivery, toppings, nodes, accounts, subscriptions):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                source = inspect.getsource(fn)
                if "publish_table" not in source and "upsert_table" not in source:
                    jobs[name] = fn
    jobs.update(PUBLISHED_PLANS)
    return jobs


JOBS = _lazy_jobs()


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_or_pair_explosion(spark, name):
    plan = plan_of(JOBS[name](spark, data_dir("sf0.01")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_fixed_menu_is_broadcast_and_columns_pruned(spark):
    plan = plan_of(loyalty.customer_spend_job(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<customer_id:string,product_id:int>" in plan


def test_promotion_cutoff_reaches_the_scan(spark):
    plan = plan_of(loyalty.promotion_points_job(spark, data_dir("sf0.01")))
    assert "LessThan(order_date,2021-01-31)" in plan


def test_nearest_day_is_limited_before_the_shuffle(spark):
    plan = plan_of(loyalty.first_after_joining_job(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_sales_are_compacted_before_the_member_join(spark):
    plan = plan_of(loyalty.membership_ledger_job(spark, data_dir("sf0.01")))
    assert "partial_count" in plan


def test_order_lines_are_labelled_without_a_shuffle(spark):
    plan = plan_of(toppings.order_item_labels_job(spark, data_dir("sf0.01")))
    outside_subqueries = [line for line in plan.splitlines() if not line.lstrip().startswith(":")]
    assert "Exchange" not in "".join(outside_subqueries)


def test_published_ledgers_spread_a_busy_account(spark):
    """With broadcasts off, no task expands most of the walk-in guest's purchases."""
    tables = [load_typed(spark, data_dir("sf0.01"), n) for n in ("restaurant_sales", "members", "menu")]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for query in (loyalty.membership_ledger, loyalty.member_purchase_ranks):
            guest = query(*tables, include_non_members=True).where("customer_id = 'C000000000'")
            tasks = [r["count"] for r in guest.groupBy(F.spark_partition_id()).count().collect()]
            assert max(tasks) < 0.5 * sum(tasks)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
