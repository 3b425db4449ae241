"""Laws that relate queries to each other, and boundary cases on small rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopfloor.plans import accounts, cleaning, delivery, loyalty, subscriptions
from shopfloor.sources import RAW_SCHEMAS, load_typed
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_spend_is_additive_over_row_splits(spark):
    base = data_dir("odd")
    sales, menu = load_typed(spark, base, "restaurant_sales"), load_typed(spark, base, "menu")
    whole = dict(rows(loyalty.customer_spend(sales, menu)))
    parts = sales.randomSplit([0.3, 0.7], seed=3)
    summed = {}
    for part in parts:
        for customer, spend in rows(loyalty.customer_spend(part, menu)):
            if spend is not None:
                summed[customer] = summed.get(customer, 0) + spend
    assert {k: v for k, v in whole.items() if v is not None} == summed
    reshuffled = dict(rows(loyalty.customer_spend(sales.repartition(37), menu)))
    assert reshuffled == whole


def test_revenue_and_spend_agree(spark):
    base = data_dir("odd")
    revenue = sum(r[3] or 0 for r in rows(loyalty.daily_revenue_job(spark, base)))
    spend = sum(r[1] or 0 for r in rows(loyalty.customer_spend_job(spark, base)))
    assert revenue == spend


def test_intended_forms_bound_the_written_ones(spark):
    base = data_dir("odd")
    written = {r[0]: r for r in rows(loyalty.pre_membership_totals_job(spark, base))}
    intended = {r[0]: r for r in rows(loyalty.pre_membership_all_items_job(spark, base))}
    assert written.keys() == intended.keys()
    for c in written:
        assert intended[c][1] >= written[c][1] and intended[c][2] == written[c][2]
    strict = dict(rows(loyalty.promotion_points_job(spark, base)))
    inclusive = dict(rows(loyalty.promotion_points_with_last_day_job(spark, base)))
    for c, points in strict.items():
        assert (inclusive[c] or 0) >= (points or 0)


def test_volumes_and_changes_add_up(spark):
    base = data_dir("odd")
    lines = load_typed(spark, base, "customer_orders")
    total = lines.count()
    assert sum(r[1] for r in rows(delivery.hourly_volume(lines))) == total
    deliveries = load_typed(spark, base, "runner_orders")
    exclusive = {r[0]: r[1] + r[2] for r in rows(delivery.change_counts(lines, deliveries, True))}
    with_distance = deliveries.where(~F.col("distance").isNull() & (F.lower(F.trim("distance")) != "null") & (F.trim("distance") != ""))
    delivered_lines = dict(
        rows(lines.join(with_distance.select("order_id"), "order_id", "left_semi").groupBy("customer_id").count())
    )
    assert exclusive == delivered_lines
    for month, orders, dispatched, delivered, cancelled in rows(delivery.delivery_funnel_monthly(lines, deliveries)):
        assert delivered <= dispatched <= orders and cancelled <= dispatched


def test_periods_neither_overlap_nor_leave_gaps(spark):
    base = data_dir("odd")
    periods = rows(subscriptions.subscription_periods_job(spark, base))
    by_customer = {}
    for customer, _, _, _, start, end in periods:
        by_customer.setdefault(customer, []).append((start, end))
    for spans in by_customer.values():
        spans.sort()
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 == s2 and s1 < e1
        assert spans[-1][1] is None


def test_shares_sum_to_one(spark):
    base = data_dir("odd")
    assert abs(sum(r[3] for r in rows(subscriptions.plan_mix_job(spark, base))) - 1) < 1e-9
    out_of = {}
    for frm, _, _, share, _ in rows(subscriptions.plan_transitions_job(spark, base)):
        out_of[frm] = out_of.get(frm, 0) + share
    assert all(abs(v - 1) < 1e-9 for v in out_of.values())


def test_promotion_window_and_month_end_boundaries(spark):
    # Made-up sales around a join date of 10 January 2021.
    d = dt.date
    sales = spark.createDataFrame(
        [("M", d(2021, 1, 9), 2), ("M", d(2021, 1, 10), 2), ("M", d(2021, 1, 16), 2),
         ("M", d(2021, 1, 17), 2), ("M", d(2021, 1, 31), 2), ("M", d(2021, 1, 17), 1)],
        RAW_SCHEMAS["restaurant_sales"],
    )
    menu = spark.createDataFrame([(1, "bonus bowl", 10), (2, "plain", 1)], RAW_SCHEMAS["menu"])
    members = spark.createDataFrame([("M", d(2021, 1, 10))], RAW_SCHEMAS["members"])
    strict = rows(loyalty.promotion_points(sales, members, menu, bonus_name="bonus bowl"))
    # 9th plain 10, 10th and 16th doubled 20 + 20, 17th plain 10, bonus on 17th 200.
    assert strict == [("M", 260)]
    inclusive = rows(
        loyalty.promotion_points(sales, members, menu, bonus_name="bonus bowl", include_last_day=True)
    )
    assert inclusive == [("M", 270)]


def test_billing_from_the_31st_clamps_to_month_end(spark):
    d = dt.date
    subs = spark.createDataFrame(
        [(7, 0, d(2021, 1, 24)), (7, 1, d(2021, 1, 31)), (7, 4, d(2021, 5, 15))],
        RAW_SCHEMAS["subscriptions"],
    )
    plans = spark.createDataFrame(
        [(0, "trial", Decimal("0.00")), (1, "monthly", Decimal("8.50")), (4, "cancelled", None)],
        RAW_SCHEMAS["plans"],
    )
    dates = [r[3] for r in sorted(rows(subscriptions.subscription_payments(subs, plans)), key=lambda r: r[5])]
    assert dates == [d(2021, 1, 31), d(2021, 2, 28), d(2021, 3, 31), d(2021, 4, 30)]


def test_early_pickups_and_unreadable_values(spark):
    # Made-up delivery rows: an early pickup, unreadable text and odd units.
    lines = spark.createDataFrame(
        [(1, 5, 1, None, None, dt.datetime(2021, 3, 1, 12, 0, 30)),
         (2, 5, 1, None, None, dt.datetime(2021, 3, 1, 12, 0, 0))],
        RAW_SCHEMAS["customer_orders"],
    )
    deliveries = spark.createDataFrame(
        [(1, 9, "2021-03-01 11:58:10", "7 kms", "25 minute", " null"),
         (2, 9, "soon", "approx. far", "n/a", "Kitchen closed early ")],
        RAW_SCHEMAS["runner_orders"],
    )
    assert rows(delivery.runner_pickup_minutes(lines, deliveries)) == [(9, -2)]
    typed = {r[0]: r for r in rows(cleaning.type_deliveries(deliveries))}
    assert typed[1][2:] == (dt.datetime(2021, 3, 1, 11, 58, 10), 7.0, 25, None)
    assert typed[2][2:] == (None, None, None, "Kitchen closed early ")
    quarantined = rows(cleaning.unreadable_deliveries(deliveries))
    assert [(r[0], r[-1]) for r in quarantined] == [(2, "pickup_time,distance,duration")]


def test_quiet_months_carry_the_balance(spark):
    d = dt.date
    txns = spark.createDataFrame(
        [(1, d(2020, 1, 5), "Deposit ", Decimal("100.00")),
         (1, d(2020, 1, 5), "Deposit ", Decimal("100.00")),
         (1, d(2020, 3, 2), "purchase", Decimal("150.00")),
         (2, d(2020, 4, 9), "deposit", None)],
        RAW_SCHEMAS["customer_transactions"],
    )
    got = rows(accounts.closing_balances(txns, "month"))
    expected = [
        (1, d(2020, 1, 1), Decimal("100.00"), Decimal("100.00")),
        (1, d(2020, 2, 1), Decimal("0.00"), Decimal("100.00")),
        (1, d(2020, 3, 1), Decimal("-150.00"), Decimal("-50.00")),
        (1, d(2020, 4, 1), Decimal("0.00"), Decimal("-50.00")),
        (2, d(2020, 4, 1), Decimal("0.00"), Decimal("0.00")),
    ]
    assert_same_rows(got, expected)
    demand = rows(accounts.storage_demand(accounts.closing_balances(txns, "month")))
    assert_same_rows(
        demand,
        [(d(2020, 1, 1), Decimal("100.00")), (d(2020, 2, 1), Decimal("100.00")),
         (d(2020, 3, 1), Decimal("0.00")), (d(2020, 4, 1), Decimal("0.00"))],
    )


def test_order_item_labels_match_a_direct_reading(spark):
    from shopfloor.plans import toppings

    base = data_dir("odd")
    lines = load_typed(spark, base, "customer_orders")
    recipes = load_typed(spark, base, "pizza_recipes")
    tops = load_typed(spark, base, "pizza_toppings")
    names = dict(rows(tops))
    pizzas = {r[0]: r[1] for r in rows(recipes)}

    def ids(text):
        seen = []
        for piece in (text or "").split(","):
            piece = piece.strip()
            if piece.isdigit() and piece.isascii() and int(piece) not in seen:
                seen.append(int(piece))
        return [names[i] for i in seen if i in names]

    def label(pizza_id, excl, extra):
        if pizza_id not in pizzas:
            return None
        text = pizzas[pizza_id]
        if ids(excl):
            text += " - Exclude " + ", ".join(ids(excl))
        if ids(extra):
            text += " - Extra " + ", ".join(ids(extra))
        return text

    expected = [(r[0], r[1], r[2], label(r[2], r[3], r[4])) for r in rows(lines)]
    got = rows(toppings.order_item_labels(lines, recipes, tops))
    assert_same_rows(got, expected, "labels")


def test_expanding_counts_is_exact_around_chunk_edges(spark):
    from shopfloor.operators import expand_counts

    counts = spark.createDataFrame(
        [("a", 1), ("b", 7), ("c", 8), ("d", 9), ("e", 0), ("f", 17)], "k string, n long"
    )
    got = {}
    for (k,) in expand_counts(counts, "n", chunk=8).collect():
        got[k] = got.get(k, 0) + 1
    assert got == {"a": 1, "b": 7, "c": 8, "d": 9, "f": 17}


def test_balance_growth_boundary(spark):
    d = dt.date
    # Made-up ledgers: exactly +5% (not growth), +5.01 (growth), and a
    # customer whose first month closes negative (not eligible).
    txns = spark.createDataFrame(
        [(1, d(2020, 1, 3), "deposit", Decimal("100.00")), (1, d(2020, 6, 3), "deposit", Decimal("5.00")),
         (2, d(2020, 1, 3), "deposit", Decimal("100.00")), (2, d(2020, 6, 3), "deposit", Decimal("5.01")),
         (3, d(2020, 1, 3), "purchase", Decimal("10.00")), (3, d(2020, 6, 3), "deposit", Decimal("90.00"))],
        RAW_SCHEMAS["customer_transactions"],
    )
    assert rows(accounts.balance_growth_share(txns)) == [(2, 1, 0.5)]
