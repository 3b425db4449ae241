"""Loyalty analyses against their reference SQL on generated and odd data."""

import pytest

from shopfloor.plans import loyalty as L
from tests.conftest import data_dir
from tests.oracle import check_against_sql

CASES = {
    "customer_spend": (L.customer_spend_job, L.CUSTOMER_SPEND_SQL),
    "visit_days": (L.visit_days_job, L.VISIT_DAYS_SQL),
    "first_purchases": (L.first_purchases_job, L.FIRST_PURCHASES_SQL),
    "best_sellers": (L.best_sellers_job, L.BEST_SELLERS_SQL),
    "favourite_products": (L.favourite_products_job, L.FAVOURITE_PRODUCTS_SQL),
    "first_after_joining": (L.first_after_joining_job, L.FIRST_AFTER_JOINING_SQL),
    "last_before_joining": (L.last_before_joining_job, L.LAST_BEFORE_JOINING_SQL),
    "pre_membership_totals": (L.pre_membership_totals_job, L.PRE_MEMBERSHIP_TOTALS_SQL),
    "pre_membership_all_items": (
        L.pre_membership_all_items_job,
        L.PRE_MEMBERSHIP_TOTALS_ALL_ITEMS_SQL,
    ),
    "loyalty_points": (L.loyalty_points_job, L.LOYALTY_POINTS_SQL),
    "promotion_points": (L.promotion_points_job, L.PROMOTION_POINTS_SQL),
    "promotion_points_last_day": (
        L.promotion_points_with_last_day_job,
        L.PROMOTION_POINTS_WITH_LAST_DAY_SQL,
    ),
    "membership_ledger": (L.membership_ledger_job, L.MEMBERSHIP_LEDGER_SQL),
    "membership_ledger_all": (
        L.membership_ledger_publish_job,
        L.MEMBERSHIP_LEDGER_ALL_CUSTOMERS_SQL,
    ),
    "member_purchase_ranks": (L.member_purchase_ranks_job, L.MEMBER_PURCHASE_RANKS_SQL),
    "member_purchase_ranks_all": (
        L.member_purchase_ranks_publish_job,
        L.MEMBER_PURCHASE_RANKS_ALL_CUSTOMERS_SQL,
    ),
    "daily_revenue": (L.daily_revenue_job, L.DAILY_REVENUE_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, dataset):
    job, sql = CASES[name]
    check_against_sql(spark, job, sql, data_dir(dataset), f"{name}@{dataset}")
