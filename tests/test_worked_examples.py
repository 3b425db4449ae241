"""Small worked examples of every business, with hand-computed answers.

The loyalty menu prices are the only ones consistent with the spend totals
76, 74 and 36; the members' join dates are chosen to sit on boundaries.
The node allocations are a small history made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from shopfloor.plans import delivery as D
from shopfloor.plans import loyalty as L
from shopfloor.plans import nodes as N
from shopfloor.plans import subscriptions as S
from shopfloor.plans import toppings as T
from shopfloor.sources import RAW_SCHEMAS
from tests.compare import assert_same_rows


def d(month, day, year=2021):
    return dt.date(year, month, day)


def rows(df):
    return [tuple(r) for r in df.collect()]


# --------------------------------------------------------------------------
# loyalty


@pytest.fixture(scope="module")
def loyalty_tables(spark):
    bought = {
        "A": [(d(1, 1), 1), (d(1, 1), 2), (d(1, 7), 2), (d(1, 10), 3), (d(1, 11), 3), (d(1, 11), 3)],
        "B": [(d(1, 1), 2), (d(1, 2), 2), (d(1, 4), 1), (d(1, 11), 1), (d(1, 16), 3), (d(2, 1), 3)],
        "C": [(d(1, 1), 3), (d(1, 1), 3), (d(1, 7), 3)],
    }
    sales = spark.createDataFrame(
        [(c, day, p) for c, items in bought.items() for day, p in items],
        RAW_SCHEMAS["restaurant_sales"],
    )
    menu = spark.createDataFrame(
        [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)], RAW_SCHEMAS["menu"]
    )
    members = spark.createDataFrame([("A", d(1, 7)), ("B", d(1, 10))], RAW_SCHEMAS["members"])
    return sales, members, menu


def test_customer_spend_matches_recorded_output(loyalty_tables):
    sales, _, menu = loyalty_tables
    assert_same_rows(rows(L.customer_spend(sales, menu)), [("A", 76), ("B", 74), ("C", 36)])


def test_visit_days(loyalty_tables):
    sales, _, _ = loyalty_tables
    assert_same_rows(rows(L.visit_days(sales)), [("B", 6), ("A", 4), ("C", 2)])


def test_first_purchases_keep_same_day_ties(loyalty_tables):
    sales, _, menu = loyalty_tables
    expected = [("A", d(1, 1), "sushi"), ("A", d(1, 1), "curry"), ("B", d(1, 1), "curry"), ("C", d(1, 1), "ramen")]
    assert_same_rows(rows(L.first_purchases(sales, menu)), expected)


def test_best_sellers_and_favourites(loyalty_tables):
    sales, _, menu = loyalty_tables
    assert_same_rows(rows(L.best_sellers(sales, menu)), [("ramen", 8)])
    expected = [
        ("A", "ramen", 3),
        ("B", "sushi", 2),
        ("B", "curry", 2),
        ("B", "ramen", 2),
        ("C", "ramen", 3),
    ]
    assert_same_rows(rows(L.favourite_products(sales, menu)), expected)


def test_purchases_around_joining(loyalty_tables):
    sales, members, menu = loyalty_tables
    assert_same_rows(
        rows(L.first_after_joining(sales, members, menu)),
        [("A", d(1, 7), 2, "curry"), ("B", d(1, 11), 1, "sushi")],
    )
    assert_same_rows(
        rows(L.last_before_joining(sales, members, menu)),
        [("A", d(1, 1), 1, "sushi"), ("A", d(1, 1), 2, "curry"), ("B", d(1, 4), 1, "sushi")],
    )


def test_pre_membership_totals_both_forms(loyalty_tables):
    sales, members, menu = loyalty_tables
    assert_same_rows(rows(L.pre_membership_totals(sales, members, menu)), [("B", 2, 40), ("A", 2, 25)])
    assert_same_rows(
        rows(L.pre_membership_totals(sales, members, menu, distinct_items=False)),
        [("B", 3, 40), ("A", 2, 25)],
    )


def test_points(loyalty_tables):
    sales, members, menu = loyalty_tables
    assert_same_rows(
        rows(L.loyalty_points(sales, menu)), [("B", 940), ("A", 860), ("C", 360)]
    )
    assert_same_rows(
        rows(L.promotion_points(sales, members, menu, bonus_name="sushi")),
        [("A", 1370), ("B", 940)],
    )


def test_membership_ledger_and_ranks(loyalty_tables):
    sales, members, menu = loyalty_tables
    ledger = rows(L.membership_ledger(sales, members, menu))
    assert len(ledger) == 12
    flags = {(c, m): 0 for c in "AB" for m in "YN"}
    for customer, _, _, _, member in ledger:
        flags[(customer, member)] += 1
    assert flags == {("A", "N"): 2, ("A", "Y"): 4, ("B", "N"): 3, ("B", "Y"): 3}
    everyone = rows(L.membership_ledger(sales, members, menu, include_non_members=True))
    assert len(everyone) == 15
    assert sum(1 for r in everyone if r[0] == "C" and r[4] == "N") == 3
    ranked = rows(L.member_purchase_ranks(sales, members, menu, include_non_members=True))
    ranks = sorted((r[0], r[1], r[5]) for r in ranked if r[4] == "Y")
    assert [r[2] for r in ranks if r[0] == "A"] == [1, 2, 3, 3]
    assert [r[2] for r in ranks if r[0] == "B"] == [1, 2, 3]
    assert all(r[5] is None for r in ranked if r[4] == "N")


# --------------------------------------------------------------------------
# delivery


def t(day, hms):
    h, m, s = (int(x) for x in hms.split(":"))
    return dt.datetime(2020, 1, day, h, m, s)


@pytest.fixture(scope="module")
def delivery_tables(spark):
    lines = spark.createDataFrame(
        [
            (1, 101, 1, "", "", t(1, "18:05:02")),
            (2, 101, 1, "", "", t(1, "19:00:52")),
            (3, 102, 1, "", "", t(2, "23:51:23")),
            (3, 102, 2, "", None, t(2, "23:51:23")),
            (4, 103, 1, "4", "", t(4, "13:23:46")),
            (4, 103, 1, "4", "", t(4, "13:23:46")),
            (4, 103, 2, "4", "", t(4, "13:23:46")),
            (5, 104, 1, "null", "1", t(8, "21:00:29")),
            (6, 101, 2, "null", "null", t(8, "21:03:13")),
            (7, 105, 2, "null", "1", t(8, "21:20:29")),
            (8, 102, 1, "null", "null", t(9, "23:54:33")),
            (9, 103, 1, "4", "1, 5", t(10, "11:22:59")),
            (10, 104, 1, "null", "null", t(11, "18:34:49")),
            (10, 104, 1, "2, 6", "1, 4", t(11, "18:34:49")),
        ],
        RAW_SCHEMAS["customer_orders"],
    )
    deliveries = spark.createDataFrame(
        [
            (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
            (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
            (3, 1, "2020-01-03 00:12:37", "13.4km", "20 mins", None),
            (4, 2, "2020-01-04 13:53:03", "23.4", "40", None),
            (5, 3, "2020-01-08 21:10:57", "10", "15", None),
            (6, 3, "null", "null", "null", "Restaurant Cancellation"),
            (7, 2, "2020-01-08 21:30:45", "25km", "25mins", "null"),
            (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", "null"),
            (9, 2, "null", "null", "null", "Customer Cancellation"),
            (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", "null"),
        ],
        RAW_SCHEMAS["runner_orders"],
    )
    recipes = spark.createDataFrame(
        [(1, "Meatlovers", "1, 2, 3, 4, 5, 6, 8, 10"), (2, "Vegetarian", "4, 6, 7, 9, 11, 12")],
        RAW_SCHEMAS["pizza_recipes"],
    )
    names = ["Bacon", "BBQ Sauce", "Beef", "Cheese", "Chicken", "Mushrooms", "Onions",
             "Pepperoni", "Peppers", "Salami", "Tomatoes", "Tomato Sauce"]
    toppings = spark.createDataFrame(list(enumerate(names, start=1)), RAW_SCHEMAS["pizza_toppings"])
    runners = spark.createDataFrame(
        [(1, d(1, 1)), (2, d(1, 3)), (3, d(1, 8)), (4, d(1, 15))], RAW_SCHEMAS["runners"]
    )
    return lines, deliveries, recipes, toppings, runners


def test_counts(delivery_tables):
    lines, deliveries, recipes, _, _ = delivery_tables
    assert rows(D.items_ordered(deliveries)) == [(10,)]
    assert rows(D.pizzas_ordered(lines)) == [(14,)]
    assert rows(D.unique_orders(lines)) == [(10,)]
    assert_same_rows(rows(D.runner_deliveries(deliveries)), [(1, 4), (2, 3), (3, 1)])
    assert_same_rows(
        rows(D.delivered_by_pizza(lines, deliveries, recipes)), [("Meatlovers", 9), ("Vegetarian", 3)]
    )
    mix = [(101, "Meatlovers", 2), (102, "Meatlovers", 2), (103, "Meatlovers", 3), (104, "Meatlovers", 3),
           (101, "Vegetarian", 1), (102, "Vegetarian", 1), (103, "Vegetarian", 1), (105, "Vegetarian", 1)]
    assert_same_rows(rows(D.customer_pizza_mix(lines, deliveries, recipes)), mix)
    assert rows(D.largest_order(lines)) == [(3,)]
    assert rows(D.largest_order(lines, deliveries)) == [(3,)]


def test_change_counts_both_forms(delivery_tables):
    lines, deliveries, _, _, _ = delivery_tables
    assert_same_rows(
        rows(D.change_counts(lines, deliveries)),
        [(101, 0, 2), (102, 0, 2), (103, 3, 3), (104, 2, 0), (105, 1, 0)],
    )
    assert_same_rows(
        rows(D.change_counts(lines, deliveries, exclusive=True)),
        [(101, 0, 2), (102, 0, 3), (103, 3, 0), (104, 2, 1), (105, 1, 0)],
    )
    assert rows(D.fully_customised(lines, deliveries)) == [(1,)]


def test_time_patterns(delivery_tables):
    lines, _, _, _, runners = delivery_tables
    assert_same_rows(
        rows(D.hourly_volume(lines)), [(11, 1), (13, 3), (18, 3), (19, 1), (21, 3), (23, 3)]
    )
    assert_same_rows(
        rows(D.weekday_volume(lines)),
        [("Wednesday", 5, 5), ("Thursday", 2, 3), ("Friday", 1, 1), ("Saturday", 2, 5)],
    )
    assert_same_rows(rows(D.weekly_signups(runners)), [(1, 1), (2, 2), (3, 1)])
    assert_same_rows(rows(D.weekly_signups(runners, anchor=d(1, 1))), [(1, 2), (2, 1), (3, 1)])


def test_timings_both_forms(delivery_tables):
    lines, deliveries, _, _, _ = delivery_tables
    assert_same_rows(rows(D.runner_pickup_minutes(lines, deliveries)), [(3, 10), (1, 15), (2, 24)])
    exact = dict(rows(D.runner_pickup_minutes(lines, deliveries, exact=True)))
    assert exact == pytest.approx({3: 628 / 60, 1: 3439 / 240, 2: 3602 / 180})
    assert_same_rows(rows(D.prep_minutes_by_size(lines, deliveries)), [(1, 12), (2, 18), (3, 30)])
    sized = dict(rows(D.prep_minutes_by_size(lines, deliveries, exact=True)))
    assert sized == pytest.approx({1: 3707 / 300, 2: 2205 / 120, 3: 1757 / 60})


def test_distances_both_forms(delivery_tables):
    lines, deliveries, _, _, _ = delivery_tables
    by_line = dict(rows(D.customer_distance(lines, deliveries)))
    assert by_line == pytest.approx({105: 25.0, 103: 23.4, 101: 20.0, 102: 50.2 / 3, 104: 10.0})
    by_order = dict(rows(D.customer_distance(lines, deliveries, grain="order")))
    assert by_order[102] == pytest.approx(18.4)


def test_typed_deliveries_sum_and_cleanups(delivery_tables):
    from shopfloor.plans import cleaning as C

    lines, deliveries, _, _, _ = delivery_tables
    typed = rows(C.type_deliveries(deliveries))
    assert sum(r[3] for r in typed if r[3] is not None) == pytest.approx(145.2)
    assert sum(r[4] for r in typed if r[4] is not None) == 184
    cleaned = rows(C.clean_order_lines(lines))
    assert sum(r[3] is None for r in cleaned) == 5
    assert sum(r[4] is None for r in cleaned) == 4
    assert rows(C.clean_order_lines(C.clean_order_lines(lines))) == cleaned
    cleaned_deliveries = rows(C.clean_deliveries(deliveries))
    assert sum(r[5] is None for r in cleaned_deliveries) == 6
    assert sum(r[5] == "" for r in cleaned_deliveries) == 2


def test_recipe_and_usage(delivery_tables):
    lines, deliveries, recipes, toppings, _ = delivery_tables
    listed = rows(T.recipe_toppings(recipes, toppings))
    assert sorted(r[2] for r in listed if r[0] == 1) == [1, 2, 3, 4, 5, 6, 8, 10]
    assert sorted(r[2] for r in listed if r[0] == 2) == [4, 6, 7, 9, 11, 12]
    usage = {r[0]: r[2] for r in rows(T.topping_usage(lines, deliveries, recipes, toppings))}
    # 9 delivered Meatlovers, 3 Vegetarian; three exclusions of 4, one each of 2 and 6;
    # extras 1 (orders 5, 7, 10) and 4 (order 10).
    assert usage[1] == 9 + 3
    assert usage[4] == 12 - 3 + 1
    assert usage[2] == 9 - 1
    assert usage[12] == 3
    freq = {(r[0], r[1]): r[3] for r in rows(T.modifier_frequency(lines, toppings))}
    assert freq[("exclusion", 4)] == 4
    assert freq[("extra", 1)] == 4


# --------------------------------------------------------------------------
# nodes and subscriptions


def test_node_stays_and_percentiles(spark):
    north, south = (1, "north"), (2, "south")
    alloc = [
        (1, north, 1, 1), (1, north, 1, 6), (1, north, 2, 11), (1, north, 1, 31),
        (2, north, 2, 1), (2, north, 3, 31),
        (3, south, 1, 1), (3, south, 2, 5),
        (4, south, 1, 1),
    ]
    nodes = spark.createDataFrame(
        [(c, r[0], r[1], n, d(1, day, 2020)) for c, r, n, day in alloc],
        RAW_SCHEMAS["customer_nodes"],
    )
    assert rows(N.unique_nodes(nodes)) == [(3, 5)]
    assert_same_rows(rows(N.nodes_per_region(nodes)), [(1, "north", 3), (2, "south", 2)])
    assert_same_rows(rows(N.customers_per_region(nodes)), [(1, "north", 2), (2, "south", 2)])
    assert rows(N.reallocation_days(nodes)) == [(16.0,)]
    assert_same_rows(
        rows(N.reallocation_percentiles(nodes)),
        [(1, "north", 20.0, 26.0, 29.0), (2, "south", 4.0, 4.0, 4.0)],
    )


def test_payments_follow_the_plan_history(spark):
    plans = spark.createDataFrame(
        [(0, "trial", Decimal("0.00")), (1, "basic monthly", Decimal("9.90")),
         (2, "pro monthly", Decimal("19.90")), (3, "pro annual", Decimal("199.00")),
         (4, "churn", None)],
        RAW_SCHEMAS["plans"],
    )
    history = {
        1: [(0, d(8, 1, 2020)), (1, d(8, 8, 2020))],
        2: [(0, d(9, 20, 2020)), (3, d(9, 27, 2020))],
        6: [(0, d(12, 23, 2020)), (1, d(12, 30, 2020)), (4, d(2, 26, 2021))],
        11: [(0, d(11, 19, 2020)), (4, d(11, 26, 2020))],
        19: [(0, d(6, 22, 2020)), (2, d(6, 29, 2020)), (3, d(8, 29, 2020))],
    }
    subs = spark.createDataFrame(
        [(c, p, day) for c, h in history.items() for p, day in h], RAW_SCHEMAS["subscriptions"]
    )
    paid = rows(S.subscription_payments(subs, plans))
    by_customer = {}
    for customer, plan, _, day, amount, order in paid:
        by_customer.setdefault(customer, []).append((order, plan, day, amount))
    assert len(by_customer[1]) == 17
    assert [r[2] for r in sorted(by_customer[2])] == [d(9, 27, 2020), d(9, 27, 2021)]
    assert [r[2] for r in sorted(by_customer[6])] == [d(12, 30, 2020), d(1, 30, 2021)]
    assert 11 not in by_customer
    assert [(r[1], r[2]) for r in sorted(by_customer[19])] == [
        (2, d(6, 29, 2020)), (2, d(7, 29, 2020)), (3, d(8, 29, 2020)), (3, d(8, 29, 2021))
    ]
    assert [r[0] for r in sorted(by_customer[1])] == list(range(1, 18))
    periods = rows(S.subscription_periods(subs, plans))
    assert len(periods) == 12
    assert sum(1 for r in periods if r[5] is None) == 5


def test_an_order_with_two_times_counts_once(spark):
    """The earliest time counts, and both lines belong to the one order."""
    lines = spark.createDataFrame(
        [(1, 7, 1, None, None, dt.datetime(2021, 1, 1, 10, minute)) for minute in (0, 6)],
        RAW_SCHEMAS["customer_orders"],
    )
    deliveries = spark.createDataFrame(
        [(1, 5, "2021-01-01 10:20:00", "3km", "9 min", None)], RAW_SCHEMAS["runner_orders"]
    )
    assert rows(D.runner_pickup_minutes(lines, deliveries, exact=True)) == [(5, 20.0)]
    assert rows(D.prep_minutes_by_size(lines, deliveries, exact=True)) == [(2, 20.0)]
