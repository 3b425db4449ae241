"""Queries whose results are bounded, not exact: sketches and the forecast."""

import datetime as dt
import decimal

import numpy as np
import pytest

from shopfloor.plans import accounts, delivery, nodes
from tests.conftest import data_dir, duck_for


def _duck(base, sql):
    con = duck_for(base)
    try:
        return con.sql(sql).fetchall()
    finally:
        con.close()


def _exact_percentile(values, p):
    v = np.sort(np.asarray(values, dtype=float))
    p = min(max(p, 0.0), 1.0)
    return float(np.quantile(v, p, method="linear"))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_percentiles_within_rank_error(spark, dataset):
    base = data_dir(dataset)
    stays = _duck(
        base,
        f"WITH st AS ({nodes.NODE_STAYS_SQL}) SELECT region_id, days FROM st "
        "WHERE end_date IS NOT NULL",
    )
    by_region = {}
    for region, days in stays:
        by_region.setdefault(region, []).append(days)
    result = {r["region_id"]: r for r in nodes.reallocation_percentiles_approx_job(spark, base).collect()}
    assert set(result) == set(by_region)
    for region, values in by_region.items():
        for p, col in [(0.5, "p50"), (0.8, "p80"), (0.95, "p95")]:
            got = result[region][col]
            assert _exact_percentile(values, p - 0.01) <= got <= _exact_percentile(values, p + 0.01)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_daily_customers_within_five_percent(spark, dataset):
    base = data_dir(dataset)
    exact = dict(
        _duck(
            base,
            "SELECT CAST(order_time AS DATE), COUNT(DISTINCT customer_id) "
            "FROM customer_orders GROUP BY 1",
        )
    )
    got = {r["order_date"]: r["customers"] for r in delivery.daily_customers_approx_job(spark, base).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_daily_customers_on_a_large_day(spark):
    # A made-up day with 200,000 distinct customers, each ordering twice.
    from pyspark.sql import functions as F

    lines = spark.range(400_000).select(
        (F.col("id") % 200_000).alias("customer_id"),
        F.expr("TIMESTAMP_NTZ '2021-03-01 12:00:00'").alias("order_time"),
    )
    (row,) = delivery.daily_customers_approx(lines).collect()
    assert abs(row["customers"] - 200_000) <= 0.05 * 200_000


def test_forecast_recovers_a_linear_trend(spark):
    months = [dt.date(2020, m, 1) for m in range(1, 13)]
    # A made-up demand series on an exact line: 1000 + 250 per month.
    demand = spark.createDataFrame(
        [(m, decimal.Decimal(1000 + 250 * i)) for i, m in enumerate(months)],
        "month date, units decimal(22,2)",
    )
    rows = accounts.storage_demand_forecast(demand, horizon_months=3).collect()
    projected = {r["month"]: r["units"] for r in rows if r["forecast"]}
    assert projected == pytest.approx(
        {dt.date(2021, 1, 1): 4000.0, dt.date(2021, 2, 1): 4250.0, dt.date(2021, 3, 1): 4500.0}
    )
    history = {r["month"]: r["units"] for r in rows if not r["forecast"]}
    assert len(history) == 12


def test_forecast_matches_numpy_fit(spark):
    base = data_dir("sf0.01")
    demand = accounts.storage_demand_job(spark, base)
    hist = sorted((r["month"], float(r["units"])) for r in demand.collect())
    x = np.array([(m.year - hist[0][0].year) * 12 + m.month - hist[0][0].month for m, _ in hist], float)
    y = np.array([u for _, u in hist])
    slope, intercept = np.polyfit(x, y, 1)
    rows = accounts.storage_demand_forecast_job(spark, base).collect()
    projected = sorted((r["month"], r["units"]) for r in rows if r["forecast"])
    assert len(projected) == 6
    for k, (month, units) in enumerate(projected, start=1):
        assert units == pytest.approx(intercept + slope * (x[-1] + k), rel=1e-9)


def test_forecast_never_falls_below_zero(spark):
    falling = [(dt.date(2020, m, 1), decimal.Decimal(700 - 200 * m)) for m in (1, 2, 3)]
    demand = spark.createDataFrame(falling, "month date, units decimal(22,2)")
    projected = [r["units"] for r in accounts.storage_demand_forecast(demand).collect() if r["forecast"]]
    assert len(projected) == 6 and set(projected) == {0.0}
