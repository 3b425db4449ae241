"""Queries on revenue, retention, growth and runners, against their SQL."""

import pytest

from shopfloor.plans import accounts, changes, loyalty, nodes, runners, subscriptions
from tests.conftest import data_dir
from tests.oracle import check_against_sql

QUERIES = [
    (accounts.bank_customer_growth_job, accounts.BANK_CUSTOMER_GROWTH_SQL),
    (loyalty.membership_effect_job, loyalty.MEMBERSHIP_EFFECT_SQL),
    (runners.delivery_margins_job, runners.DELIVERY_MARGINS_SQL),
    (accounts.balance_growth_share_job, accounts.BALANCE_GROWTH_SHARE_SQL),
    (nodes.node_storage_monthly_job, nodes.NODE_STORAGE_MONTHLY_SQL),
    (runners.delivery_peaks_daily_job, runners.DELIVERY_PEAKS_DAILY_SQL),
    (runners.runner_scorecard_job, runners.RUNNER_SCORECARD_SQL),
    (subscriptions.subscriber_retention_job, subscriptions.SUBSCRIBER_RETENTION_SQL),
    (subscriptions.subscription_revenue_monthly_job, subscriptions.SUBSCRIPTION_REVENUE_MONTHLY_SQL),
    (runners.load_at_order_job, runners.LOAD_AT_ORDER_SQL),
    (runners.busiest_possible_runner_job, runners.BUSIEST_POSSIBLE_RUNNER_SQL),
    (subscriptions.plan_journeys_job, subscriptions.PLAN_JOURNEYS_SQL),
    (changes.order_line_changes_job, changes.ORDER_LINE_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[job.__name__ for job, _ in QUERIES])
def test_matches_sql(spark, job, sql):
    check_against_sql(spark, job, sql, data_dir("sf0.01"), job.__name__)
