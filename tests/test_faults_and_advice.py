"""Fault reports, recommendations, shareable samples and storage options."""

import datetime as dt
from collections import Counter
from decimal import Decimal
from math import ceil, sqrt

import pytest

from shopfloor.plans import accounts, faults, recommendations, sharing
from shopfloor.sources import RAW_SCHEMAS, load_typed, table_path
from tests.conftest import data_dir
from tests.oracle import check_against_sql

QUERIES = [
    (faults.data_quality_report_job, faults.DATA_QUALITY_REPORT_SQL),
    (recommendations.menu_recommendations_job, recommendations.MENU_RECOMMENDATIONS_SQL),
    (accounts.storage_options_monthly_job, accounts.STORAGE_OPTIONS_MONTHLY_SQL),
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("no-rows"))
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(table_path(base, name))
    return base


@pytest.mark.parametrize("size", ["sf0.01", "odd", "empty"])
@pytest.mark.parametrize("job,sql", QUERIES, ids=[job.__name__ for job, _ in QUERIES])
def test_matches_sql(spark, empty_dir, job, sql, size):
    base = empty_dir if size == "empty" else data_dir(size)
    check_against_sql(spark, job, sql, base, f"{job.__name__}@{size}")


def _sales(spark, rows):
    return spark.createDataFrame([(c, dt.date(2021, 1, day), p) for c, day, p in rows], RAW_SCHEMAS["restaurant_sales"])


def test_faults_are_counted_by_row(spark):
    recipes = [(1, " NULL ", "1, 2"), (1, " NULL ", "1, 2"), (1, " null ", None), (2, "Plain", "")]
    found = faults.missing_and_repeated(spark.createDataFrame(recipes, RAW_SCHEMAS["pizza_recipes"]), "pizza_recipes")
    want = {("pizza_name", "missing", 3), ("toppings", "missing", 2), (None, "repeated", 1)}
    assert {tuple(row)[1:] for row in found.collect()} == want
    ids = spark.createDataFrame([(1,), (1,), (2,), (None,), (3,)], "k int")
    known = spark.createDataFrame([(2,), (2,), (None,)], "k int")
    assert [tuple(r) for r in faults.unknown_ids(ids, "t", "k", known).collect()] == [("t", "k", "unknown", 3)]


def test_recommendations_by_hand(spark):
    menu = spark.createDataFrame([(1, "tea", 2), (2, "rice", 3), (3, "soup", 4), (4, "soup", 6), (5, "cake", 5)], RAW_SCHEMAS["menu"])
    bought = {"a": [1, 1, 2], "b": [1, 3], "c": [2, 4, 9], "d": [5], "e": [1]}
    sales = _sales(spark, [(c, 1, p) for c, products in bought.items() for p in products])
    found = {(r.customer_id, r.rank): (r.product_name, r.score) for r in recommendations.menu_recommendations(sales, menu).collect()}
    tea_rice, tea_soup, rice_soup = 1 / sqrt(6), 1 / sqrt(6), 1 / 2
    want = {
        ("a", 1): ("soup", tea_soup + rice_soup),
        ("b", 1): ("rice", tea_rice + rice_soup),
        ("c", 1): ("tea", tea_rice + tea_soup),
        ("e", 1): ("rice", tea_rice),  # a tie: the earlier name first
        ("e", 2): ("soup", tea_soup),
    }
    assert {key: name for key, (name, _) in found.items()} == {key: name for key, (name, _) in want.items()}
    assert all(found[key][1] == pytest.approx(score) for key, (_, score) in want.items())


def test_recommendations_in_blocks_of_products(spark, monkeypatch):
    sales, menu = (load_typed(spark, data_dir("sf0.01"), name) for name in ("restaurant_sales", "menu"))

    def found():
        rows = recommendations.menu_recommendations(sales, menu).collect()
        return {(r.customer_id, r.rank): (r.product_name, round(r.score, 9)) for r in rows}

    whole = found()
    monkeypatch.setattr(recommendations, "BLOCK", 5)
    assert whole and found() == whole


def test_recommendations_do_not_shuffle_sets_of_items(spark, capsys):
    menu = spark.createDataFrame([(1, "tea", 2), (2, "rice", 3)], RAW_SCHEMAS["menu"])
    recommendations.menu_recommendations(_sales(spark, [("a", 1, 1), ("b", 1, 2)]), menu).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(customer_id" in plan
    assert "hashpartitioning(basket" not in plan


def _by_alias(sample):
    purchases = {}
    for row in sample.collect():
        purchases.setdefault(row.customer_alias, Counter())[row.order_date, row.product_id] += 1
    return purchases


def test_sample_holds_whole_customers_under_aliases(spark):
    sales = load_typed(spark, data_dir("sf0.01"), "restaurant_sales")
    customers = {}
    for row in sales.collect():
        customers.setdefault(row.customer_id, Counter())[row.order_date, row.product_id] += 1
    sample = sharing.shareable_sales_sample(sales, "made up for this test")
    found = _by_alias(sample)
    assert sample.columns == ["customer_alias", "order_date", "product_id"]
    assert len(found) == ceil(len(customers) / 10)
    assert not set(found) & set(customers)
    pool = Counter(frozenset(rows.items()) for rows in customers.values())
    assert not Counter(frozenset(rows.items()) for rows in found.values()) - pool
    assert _by_alias(sharing.shareable_sales_sample(sales.orderBy("product_id").repartition(5), "made up for this test")) == found
    assert not set(_by_alias(sharing.shareable_sales_sample(sales, "another one"))) & set(found)


def test_sample_sizes_are_exact_and_the_secret_stays_out_of_plans(spark):
    sales = _sales(spark, [(f"c{n}", 1, None) for n in range(30)] + [("c0", 1, None)])
    for share, count in (("0.1", 3), ("0.11", 4), ("1", 30), ("0", 0)):
        assert len(_by_alias(sharing.shareable_sales_sample(sales, "plain text", share))) == count
    plan = sharing.shareable_sales_sample(sales, "plain text")._jdf.queryExecution().toString()
    assert "plain text" not in plan and b"plain text".hex() not in plan.lower()
    with pytest.raises(ValueError):
        sharing.shareable_sales_sample(sales, "")


def test_published_sample_repeats_within_a_session(spark):
    first = _by_alias(sharing.shareable_sales_sample_job(spark, data_dir("odd")))
    assert first and _by_alias(sharing.shareable_sales_sample_job(spark, data_dir("odd"))) == first


def test_storage_options_by_hand(spark):
    rows = [
        (1, dt.date(2021, 1, 31), "deposit", Decimal(300)),
        (1, dt.date(2021, 2, 28), "withdrawal", Decimal(330)),
        (2, dt.date(2021, 2, 27), " Deposit", Decimal(60)),
        (2, dt.date(2021, 2, 27), " Deposit", Decimal(60)),  # posted twice
        (3, dt.date(2021, 1, 5), "purchase", Decimal(10)),
    ]
    txns = spark.createDataFrame(rows, RAW_SCHEMAS["customer_transactions"])
    found = {r.month.month: tuple(r)[1:] for r in accounts.storage_options_monthly(txns).collect()}
    assert found[1] == (300, pytest.approx(300 / 30), 300)
    # the 30 days to 28 February begin on 30 January: 28 days at 300 and one at -30
    assert found[2] == (60, pytest.approx((28 * 300 - 30) / 30 + 2 * 60 / 30), 360)
