"""Loads, schedules, journeys, changes and levels, on made-up rows with answers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopfloor.plans import changes, loyalty, runners, subscriptions, toppings
from shopfloor.sources import RAW_SCHEMAS
from shopfloor.streaming import late_pickups, overdrafts, shifts
from tests.conftest import data_dir, duck_for


def _at(day, time):
    return dt.datetime.fromisoformat(f"2021-03-{day:02d} {time}")


@pytest.fixture(scope="module")
def deliveries(spark):
    """Trips around midnight, one sent twice, one without a duration and one of 0 minutes."""
    trips = [(1, 1, "23:50:00", "30 min"), (1, 1, "23:50:00", "30 min"), (2, 1, "23:55:30", "5min"), (3, 1, "22:00:00", "110")]
    trips += [(4, 1, "23:50:00", None), (5, 1, "23:50:00", "0"), (6, 2, "00:20:00", "10 mins"), (7, 2, "00:25:00", "2")]
    rows = [(order, 1, f"2021-03-{day:02d} {time}", "1km", minutes, None) for order, day, time, minutes in trips]
    return spark.createDataFrame(rows, RAW_SCHEMAS["runner_orders"])


def test_load_at_order(spark, deliveries):
    moments = {1: _at(1, "23:49:59"), 2: _at(1, "23:50:00"), 3: _at(1, "23:59:00"), 4: _at(2, "00:00:00"), 5: _at(2, "00:00:30"), 6: _at(2, "00:20:00"), 7: _at(5, "12:00:00"), 8: None}
    lines = [(order, 1, 1, None, None, moment) for order, moment in moments.items()]
    lines.append((7, 1, 1, None, None, _at(6, "12:00:00")))
    orders = spark.createDataFrame(lines, RAW_SCHEMAS["customer_orders"])
    found = {r.order_id: (r.order_time, r.under_way) for r in runners.load_at_order(orders, deliveries).collect()}
    assert found == dict(zip(moments, zip(moments.values(), (1, 1, 2, 2, 1, 1, 0, 0)), strict=True))
    plan = runners.load_at_order(orders, deliveries)._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "keys=[hour" not in plan, "a moment's hour follows from it and needn't be shuffled with it"


def test_busiest_possible_runner(deliveries):
    found = sorted(map(tuple, runners.busiest_possible_runner(deliveries).collect()))
    assert found == [(dt.date(2021, 3, 1), 3, 2), (dt.date(2021, 3, 2), 2, 1)]


def test_plan_journeys(spark):
    histories = {1: "0124123", 2: "04", 3: "0411", 4: "12031", 5: "10123", 6: "0", 7: "9"}
    rows = [(c, int(plan), dt.date(2021, 1, day)) for c, plans in histories.items() for day, plan in enumerate(plans, 1)]
    subs = spark.createDataFrame(rows[::-1] + rows[:4], RAW_SCHEMAS["subscriptions"])
    found = {(r.pattern, r.customer_id): r.completed_on.day for r in subscriptions.plan_journeys(subs).collect()}
    assert found == {("returned", 1): 5, ("climbed", 1): 7, ("reconsidered", 3): 3, ("climbed", 5): 5}
    for wrong in ({"none": []}, {"long": [{1}] * 64}):
        with pytest.raises(ValueError):
            subscriptions.plan_journeys(subs, wrong)
    assert subscriptions.plan_journeys(subs, {"longest": [{1}] * 63}).collect() == []


def test_table_changes(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, ""), (None, "x")], "k long, v string")
    after = spark.createDataFrame([(1, "a"), (2, None), (3, None), (None, "x"), (4, "b"), (4, "b")], "k long, v string")
    want = {("removed", 1, "a", 1), ("removed", 3, "", 1), ("added", 3, None, 1), ("added", 4, "b", 2)}
    for buckets in (1, 1 << 16):
        assert set(map(tuple, changes.table_changes(before, after, buckets).collect())) == want
    swap = {"removed": "added", "added": "removed"}
    assert set(map(tuple, changes.table_changes(after, before).collect())) == {(swap[c], *rest) for c, *rest in want}
    assert changes.table_changes(before, before).collect() == []


def test_revenue_levels(spark):
    menu = spark.createDataFrame([(1, "soup", 5), (2, "soup", 7), (3, "tea", None)], RAW_SCHEMAS["menu"])
    day, later = dt.date(2021, 1, 31), dt.date(2021, 2, 1)
    bought = [("A", day, 1), ("A", day, 1), ("B", day, 2), ("A", later, 3), ("C", later, 9), ("C", later, None)]
    sales = spark.createDataFrame(bought, RAW_SCHEMAS["restaurant_sales"])
    january, february = dt.date(2021, 1, 1), dt.date(2021, 2, 1)
    soup, tea = (3, 17, 2), (1, 0, 1)
    assert set(map(tuple, loyalty.revenue_levels(sales, menu).collect())) == {
        (january, day, "soup", *soup), (january, None, "soup", *soup), (None, None, "soup", *soup), (january, day, None, *soup),
        (january, None, None, *soup), (february, later, "tea", *tea), (february, None, "tea", *tea), (None, None, "tea", *tea),
        (february, later, None, *tea), (february, None, None, *tea), (None, None, None, 4, 17, 2),
    }
    assert loyalty.revenue_levels(sales.limit(0), menu).collect() == []


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_customers_of_all_levels_within_two_percent(spark, dataset):
    want = {tuple(r[:3]): r[3:] for r in duck_for(data_dir(dataset)).sql(loyalty.REVENUE_LEVELS_EXACT_SQL).fetchall()}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in loyalty.revenue_levels_job(spark, data_dir(dataset)).collect()}
    assert found.keys() == want.keys()
    for level, (items, revenue, customers) in found.items():
        assert (items, revenue) == want[level][:2] and abs(customers - want[level][2]) <= 0.02 * want[level][2]


def test_top_products_within_their_error(spark):
    """Against exact counts of made-up orders: few common products, very many rare ones, lists written in many ways."""
    lines = spark.range(60_000).select(
        F.col("id").alias("order_id"),
        F.col("id").alias("customer_id"),
        F.when(F.col("id") % 50 == 0, None).otherwise(F.sqrt("id") % 7).cast("int").alias("pizza_id"),
        F.when(F.col("id") % 3 == 0, F.lit(" 2,1, 2")).when(F.col("id") % 3 == 1, "1,2").otherwise((F.col("id") % 5000).cast("string")).alias("exclusions"),
        F.when(F.col("id") % 2 == 0, "null").alias("extras"),
        (F.lit(_at(1, "00:00:00")).cast("timestamp_ntz") + (F.col("id") % 60) * F.expr("INTERVAL 1 DAY")).alias("order_time"),
    )
    exact = lines.where("pizza_id is not null").toPandas()
    exact["exclusions"] = exact["exclusions"].str.replace(" 2,1, 2", "1,2")
    exact["month"] = exact["order_time"].dt.strftime("%Y-%m-01")
    summaries = toppings.daily_product_summaries(lines)
    for period, rows in [*exact.groupby("month"), (None, exact)]:
        month = F.trunc("day", "month") if period else F.lit(None).cast("date")
        found = [r for r in toppings.top_products(summaries, month, 5).collect() if str(r.month) == str(period)]
        counts = rows.groupby(["pizza_id", "exclusions"]).size()
        got = {(r.pizza_id, r.exclusions): r.pizzas for r in found}
        assert len(got) == 5 and all(abs(counts[key] - n) <= 0.001 * len(rows) for key, n in got.items())
        assert counts.drop(list(got)).max() <= min(counts[key] for key in got) + 0.002 * len(rows)


def test_late_pickups_are_known_without_a_new_row(spark):
    orders = spark.createDataFrame([(1, _at(1, "12:00:00"), None)], late_pickups.OUTPUT_SCHEMA)
    for time, late in (("12:30:00", 0), ("12:30:01", 1)):
        assert late_pickups.late_at(orders, F.lit(_at(1, time)).cast("timestamp_ntz")).count() == late


def test_shifts_join_when_a_late_row_fills_the_gap():
    hour = 3600
    known = shifts.merged_shifts([[0, 0, 1], [5 * hour, 5 * hour, 1]], 3 * hour)
    assert len(known) == 2
    assert shifts.merged_shifts([*known, [2 * hour, 2 * hour, 1]], 3 * hour) == [[0, 5 * hour, 3]]
    assert shifts.merged_shifts([[0, 0, 1], [3 * hour + 1, 3 * hour + 1, 1]], 3 * hour) == [[0, 0, 1], [3 * hour + 1, 3 * hour + 1, 1]]


def test_overdrafts():
    assert overdrafts.overdrafts({0: -5, 10: -1, 29: -1, 30: 100}, 30) == {0: -7}
    assert overdrafts.overdrafts({0: -5, 29: 5}, 30) == {}
    assert overdrafts.overdrafts({0: 5, 3: -6, 4: 1, 9: -2}, 30) == {9: -2}
    assert overdrafts.overdrafts({0: -5, 40: 5, 41: -1, 90: -1}, 30) == {0: -5, 41: -1}
