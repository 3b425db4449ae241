"""Empty tables and session time zones."""

import pytest

from shopfloor.plans import cleaning, delivery
from shopfloor.sources import RAW_SCHEMAS, table_path
from shopfloor.streaming import order_volume
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.oracle import check_against_sql
from tests.test_bank_subscription_oracle import CASES as BANK_CASES
from tests.test_delivery_oracle import CASES as DELIVERY_CASES
from tests.test_loyalty_oracle import CASES as LOYALTY_CASES

ALL_CASES = {**LOYALTY_CASES, **DELIVERY_CASES, **BANK_CASES}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("empty-tables"))
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(table_path(base, name))
    return base


@pytest.mark.parametrize("name", sorted(ALL_CASES))
def test_empty_tables(spark, empty_dir, name):
    job, sql = ALL_CASES[name]
    check_against_sql(spark, job, sql, empty_dir, f"{name}@empty")


TIME_JOBS = {
    "hourly_volume": delivery.hourly_volume_job,
    "weekday_volume": delivery.weekday_volume_job,
    "runner_pickup_minutes": delivery.runner_pickup_minutes_job,
    "runner_pickup_minutes_exact": delivery.runner_pickup_minutes_exact_job,
    "delivery_funnel_monthly": delivery.delivery_funnel_monthly_job,
    "daily_customers_approx": delivery.daily_customers_approx_job,
    "deliveries_typed": lambda s, b: cleaning.type_deliveries(
        s.read.parquet(table_path(b, "runner_orders"))
    ),
    "hourly_order_volume": lambda s, b: order_volume.hourly_order_volume(
        s.read.parquet(table_path(b, "customer_orders"))
    ),
}


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata", "Australia/Lord_Howe"])
@pytest.mark.parametrize("name", sorted(TIME_JOBS))
def test_results_do_not_move_with_session_time_zone(spark, name, zone):
    base = data_dir("sf0.01")
    job = TIME_JOBS[name]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [tuple(r) for r in job(spark, base).collect()]
        spark.conf.set("spark.sql.session.timeZone", zone)
        shifted = [tuple(r) for r in job(spark, base).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(shifted, utc, f"{name} in {zone}")
