"""Bank and subscription analyses against their reference SQL."""

import pytest

from shopfloor.plans import accounts as A
from shopfloor.plans import nodes as N
from shopfloor.plans import subscriptions as S
from tests.conftest import data_dir
from tests.oracle import check_against_sql

CASES = {
    "node_stays": (N.node_stays_job, N.NODE_STAYS_SQL),
    "unique_nodes": (N.unique_nodes_job, N.UNIQUE_NODES_SQL),
    "nodes_per_region": (N.nodes_per_region_job, N.NODES_PER_REGION_SQL),
    "customers_per_region": (N.customers_per_region_job, N.CUSTOMERS_PER_REGION_SQL),
    "reallocation_days": (N.reallocation_days_job, N.REALLOCATION_DAYS_SQL),
    "reallocation_percentiles": (N.reallocation_percentiles_job, N.REALLOCATION_PERCENTILES_SQL),
    "transaction_summary": (A.transaction_summary_job, A.TRANSACTION_SUMMARY_SQL),
    "monthly_transactions": (A.monthly_transactions_job, A.MONTHLY_TRANSACTIONS_SQL),
    "closing_balances_monthly": (A.closing_balances_monthly_job, A.CLOSING_BALANCES_MONTHLY_SQL),
    "closing_balances_daily": (A.closing_balances_daily_job, A.CLOSING_BALANCES_DAILY_SQL),
    "storage_demand": (A.storage_demand_job, A.STORAGE_DEMAND_SQL),
    "subscription_periods": (S.subscription_periods_job, S.SUBSCRIPTION_PERIODS_SQL),
    "plan_mix": (S.plan_mix_job, S.PLAN_MIX_SQL),
    "plan_mix_monthly": (S.plan_mix_monthly_job, S.PLAN_MIX_MONTHLY_SQL),
    "plan_transitions": (S.plan_transitions_job, S.PLAN_TRANSITIONS_SQL),
    "subscription_payments": (S.subscription_payments_job, S.SUBSCRIPTION_PAYMENTS_SQL),
    "active_savers_monthly": (A.active_savers_monthly_job, A.ACTIVE_SAVERS_MONTHLY_SQL),
    "annual_upgrade_days": (S.annual_upgrade_days_job, S.ANNUAL_UPGRADE_DAYS_SQL),
    "premium_downgrades": (S.premium_downgrades_job, S.DOWNGRADES_SQL),
    "balance_growth_share": (A.balance_growth_share_job, A.BALANCE_GROWTH_SHARE_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, dataset):
    job, sql = CASES[name]
    check_against_sql(spark, job, sql, data_dir(dataset), f"{name}@{dataset}")
