"""Typed loads, upserts and the streaming jobs."""

import datetime as dt
import os
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopfloor.plans import cleaning, loads
from shopfloor.sources import RAW_SCHEMAS, SchemaMismatch, keyed, keyed_table, load_typed, publish, table_path, upsert_table
from shopfloor.streaming import balances, current_plan, late_pickups, order_volume, overdrafts, shifts, waiting_orders
from shopfloor.streaming.runner import run_batches
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for
from tests.oracle import check_against_sql


def _sql_rows(base_dir, sql):
    con = duck_for(base_dir)
    try:
        return con.sql(sql).fetchall()
    finally:
        con.close()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_raw_load_report(spark, dataset):
    check_against_sql(
        spark, loads.raw_load_report_job, loads.RAW_LOAD_REPORT_SQL, data_dir(dataset), dataset
    )


def test_load_rejects_wrong_types(spark, tmp_path):
    # A members file whose join_date is stored as text, made up for the test.
    bad = tmp_path / "members.parquet"
    spark.createDataFrame([("C1", "2021-01-01")], "customer_id string, join_date string").write.parquet(
        str(bad)
    )
    with pytest.raises(SchemaMismatch):
        load_typed(spark, str(tmp_path), "members")


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_members_upsert_is_idempotent(spark, dataset):
    base = data_dir(dataset)
    first = [tuple(r) for r in loads.members_upsert_job(spark, base).collect()]
    second = [tuple(r) for r in loads.members_upsert_job(spark, base).collect()]
    expected = _sql_rows(base, loads.MEMBERS_DIMENSION_SQL)
    assert_same_rows(first, expected, "first merge")
    assert_same_rows(second, expected, "second merge")


def test_members_upsert_in_split_batches(spark, tmp_path):
    members = loads.member_batch(load_typed(spark, data_dir("sf0.01"), "members"))
    a, b = members.randomSplit([0.5, 0.5], seed=7)
    ns = "split_batches_test"
    upsert_table(a, "members_dim", ns, ["customer_id"])
    upsert_table(b, "members_dim", ns, ["customer_id"])
    merged = upsert_table(a, "members_dim", ns, ["customer_id"])
    expected = _sql_rows(data_dir("sf0.01"), loads.MEMBERS_DIMENSION_SQL)
    assert_same_rows([tuple(r) for r in merged.collect()], expected, "split merge")


def _split_into_parts(src: str, dest: str, parts: int) -> list[str]:
    """Copy a Parquet file into ``parts`` files in file order."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    names = []
    for i in range(parts):
        name = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


STREAMS = {
    "order_volume": (
        "customer_orders",
        order_volume.run_order_volume_stream,
        order_volume.HOURLY_ORDER_VOLUME_SQL,
    ),
    "balances": ("customer_transactions", balances.run_balance_stream, balances.BALANCES_SQL),
    "current_plan": (
        "subscriptions",
        current_plan.run_current_plan_stream,
        current_plan.CURRENT_PLANS_SQL,
    ),
    "shifts": ("runner_orders", shifts.run_runner_shifts_stream, shifts.RUNNER_SHIFTS_SQL),
}


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_resumes_and_matches_batch(spark, tmp_path, name):
    table, run, sql = STREAMS[name]
    base = data_dir("sf0.01")
    staged = tmp_path / "staged"
    parts = _split_into_parts(table_path(base, table), str(staged), 6)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    checkpoint = str(tmp_path / "checkpoint")
    ns = f"stream_{name}"
    for p in parts[:3]:
        os.rename(p, incoming / os.path.basename(p))
    run(spark, str(incoming), ns, checkpoint=checkpoint, max_files_per_trigger=1)
    # Restart: the rest arrives after a stop; nothing is lost or counted twice.
    for p in parts[3:]:
        os.rename(p, incoming / os.path.basename(p))
    result = run(spark, str(incoming), ns, checkpoint=checkpoint, max_files_per_trigger=1)
    expected = _sql_rows(base, sql)
    assert_same_rows([tuple(r) for r in result.collect()], expected, name)
    again = run(spark, str(incoming), ns, checkpoint=checkpoint, max_files_per_trigger=1)
    assert_same_rows([tuple(r) for r in again.collect()], expected, name + " rerun")


@pytest.mark.parametrize(
    "job,sql",
    [
        (order_volume.order_volume_stream_job, order_volume.HOURLY_ORDER_VOLUME_SQL),
        (balances.balance_stream_job, balances.BALANCES_SQL),
        (current_plan.current_plan_stream_job, current_plan.CURRENT_PLANS_SQL),
        (shifts.runner_shifts_stream_job, shifts.RUNNER_SHIFTS_SQL),
        (overdrafts.overdrawn_accounts_stream_job, overdrafts.OVERDRAWN_ACCOUNTS_SQL),
        (late_pickups.late_pickups_stream_job, late_pickups.LATE_PICKUPS_SQL),
    ],
)
def test_stream_jobs_on_whole_tables(spark, job, sql):
    check_against_sql(spark, job, sql, data_dir("odd"), job.__name__)


def test_waiting_orders_resume_and_match_batch(spark, tmp_path):
    """Deliveries and lines arrive in pieces, with a stop in between."""
    base = data_dir("sf0.01")
    sources = []
    for table in ("runner_orders", "customer_orders"):
        staged, incoming = tmp_path / f"{table}-staged", tmp_path / table
        incoming.mkdir()
        sources.append((_split_into_parts(table_path(base, table), str(staged), 4), incoming))
    for step in (slice(0, 2), slice(2, 4), slice(4, 4)):
        for parts, incoming in sources:
            for part in parts[step]:
                os.rename(part, incoming / os.path.basename(part))
        result = waiting_orders.run_waiting_orders_stream(
            spark, str(sources[1][1]), str(sources[0][1]), "waiting_test", str(tmp_path / "c"), max_files_per_trigger=1
        )
        seen = [pq.read_table(incoming) for _, incoming in sources]
        dispatched = set(seen[0]["order_id"].to_pylist())
        waiting = {order for order in seen[1]["order_id"].to_pylist() if order not in dispatched}
        table = spark.table("waiting_test.waiting_orders")
        assert sorted(row.order_id for row in table.collect()) == sorted(waiting)
    expected = _sql_rows(base, waiting_orders.WAITING_ORDERS_SQL)
    assert_same_rows([tuple(r) for r in result.collect()], expected, "waiting orders")


def test_literal_rows_take_declared_types(spark):
    import datetime as dt
    from decimal import Decimal

    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    from shopfloor.sources import typed_rows

    plans = typed_rows(spark, "plans", [("0", "trial", "0.00"), ("3", "pro annual", "199.00"), ("4", "churn", None)])
    assert [tuple(r) for r in plans.collect()] == [
        (0, "trial", Decimal("0.00")), (3, "pro annual", Decimal("199.00")), (4, "churn", None)
    ]
    lines = typed_rows(spark, "customer_orders", [("1", "101", "1", "", "", "2020-01-01 18:05:02")])
    assert lines.first()["order_time"] == dt.datetime(2020, 1, 1, 18, 5, 2)
    with pytest.raises((PySparkException, Py4JJavaError)):
        typed_rows(spark, "runners", [("x", "2021-01-01")]).collect()


def _table(spark, rows):
    return spark.createDataFrame(rows, "k long, v long")


def test_update_cut_short_leaves_the_table_as_it_was(spark):
    ns, name = "recovery_test", "totals"
    upsert_table(_table(spark, [(1, 10), (2, 20)]), name, ns, ["k"])
    location = publish.table_location(spark, ns, name)
    # Rows of an update that never finished: there is no mark that it is complete.
    partial = f"{location}/0000000001-change"
    _table(spark, [(2, 99)]).withColumns({"_gone": F.lit(False), "_version": F.lit(1)}).write.parquet(partial)
    Path(partial.removeprefix("file:"), "_SUCCESS").unlink()
    table = keyed_table(spark, name, ns, ["k"], ["k", "v"])
    assert sorted(map(tuple, table.collect())) == [(1, 10), (2, 20)]
    for _ in range(2):
        result = upsert_table(_table(spark, [(4, 40)]), name, ns, ["k"])
        assert sorted(map(tuple, result.collect())) == [(1, 10), (2, 20), (4, 40)]


def test_small_updates_leave_earlier_files_alone(spark, monkeypatch):
    """Many small updates with removals and a null key: never more than a few versions are read."""
    monkeypatch.setattr(keyed, "MOST_CHANGES", 3)
    ns, name = "append_test", "totals"
    upsert_table(_table(spark, [(k, 0) for k in range(400)]), name, ns, ["k"])
    folder = Path(publish.table_location(spark, ns, name).removeprefix("file:"))
    before = {f: f.stat().st_mtime_ns for f in folder.rglob("*.parquet")}
    want = {k: 0 for k in range(400)}
    for n in range(1, 12):
        rows = [(n, n), (n + 1, -n), (None, n)]
        result = upsert_table(_table(spark, rows), name, ns, ["k"], gone=F.col("v") < 0)
        want |= dict(rows[::2])
        want.pop(n + 1, None)
        assert dict(map(tuple, result.collect())) == want
        assert result.count() == len(want) and len(keyed._versions(spark, str(folder))) <= 5
    assert before.items() <= {f: f.stat().st_mtime_ns for f in folder.rglob("*.parquet")}.items()
    assert not list(folder.glob("*[1-9]-whole"))
    # As many changes as a quarter of the rows: the table is written whole again.
    upsert_table(_table(spark, [(k, 7) for k in range(100)]), name, ns, ["k"])
    assert [kind for _, kind in keyed._versions(spark, str(folder))] == ["whole"]
    assert spark.table(f"{ns}.{name}").where("v = 7").count() == 100


def test_quarantine_keeps_orders_until_they_are_readable(spark):
    ns = "quarantine_test"
    columns = "order_id long, runner_id long, pickup_time string, distance string, duration string, cancellation string"

    def load(*rows):
        cleaning.load_deliveries(spark.createDataFrame(rows, columns), ns)
        return sorted(r.order_id for r in spark.table(f"{ns}.deliveries_quarantine").collect())

    good = ("2021-01-01 10:00:00", "5km", "10 min", None)
    assert load((1, 1, "soon", *good[1:]), (2, 1, *good)) == [1]
    assert load((3, 1, *good)) == [1]
    assert load((1, 1, *good), (4, 1, good[0], "far", *good[2:])) == [4]


def test_every_late_line_counts(spark, tmp_path):
    """Lines read one file at a time, most of them days behind, give the batch result."""
    base = data_dir("odd")
    _split_into_parts(table_path(base, "customer_orders"), str(tmp_path / "in"), 5)
    result = order_volume.run_order_volume_stream(
        spark, str(tmp_path / "in"), "late_lines_test", checkpoint=str(tmp_path / "c"), max_files_per_trigger=1
    )
    expected = _sql_rows(base, order_volume.HOURLY_ORDER_VOLUME_SQL)
    assert_same_rows([tuple(r) for r in result.collect()], expected, "late lines")


def test_empty_table_has_no_rows_in_the_report(spark):
    empty = spark.createDataFrame([], "k long, v long")
    assert tuple(loads.row_counts(empty, "t").first()) == ("t", 0, 0)


def test_batches_are_worked_out_once(spark, tmp_path):
    spark.range(100).repartition(4).write.parquet(str(tmp_path / "in"))
    calls, seen = spark.sparkContext.accumulator(0), []

    def counted(number):
        calls.add(1)
        return number

    numbers = spark.readStream.schema("id long").parquet(str(tmp_path / "in")).select(F.udf(counted, "long")("id").alias("id"))
    run_batches(numbers, lambda batch: seen.extend(row.id for row in batch.collect()), str(tmp_path / "checkpoint"), "append")
    assert sorted(seen) == list(range(100))
    assert calls.value == 100


def test_updated_totals_are_worked_out_once(spark, tmp_path):
    """Calls are counted in a file, which also has those of tasks that Spark ends early."""
    spark.range(100).repartition(4).write.parquet(str(tmp_path / "in"))
    calls, seen = tmp_path / "calls", []

    def counted(number):
        with open(calls, "ab") as file:
            file.write(b".")
        return number

    totals = spark.readStream.schema("id long").parquet(str(tmp_path / "in")).groupBy("id").count()
    totals = totals.select(F.udf(counted, "long")("id").alias("id"))
    run_batches(totals, lambda batch: seen.extend(row.id for row in batch.collect()), str(tmp_path / "checkpoint"))
    assert sorted(seen) == list(range(100))
    assert calls.stat().st_size == 100


def test_balances_bear_files_that_change_nothing(spark, tmp_path):
    """A file without rows before there is a table, and later one that only repeats earlier rows."""
    posted = [(1, dt.date(2020, 1, 1), "deposit", Decimal(5)), (None, None, None, None), (1, dt.date(2020, 1, 2), "purchase", None)]
    want = {(1, 2, Decimal(5), dt.date(2020, 1, 2)), (None, 1, Decimal(0), None)}
    for rows, found in (([], set()), (posted, want), (posted[:2], want), ([], want)):
        spark.createDataFrame(rows, RAW_SCHEMAS["customer_transactions"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        table = balances.run_balance_stream(spark, str(tmp_path / "in"), "unchanged_test", checkpoint=str(tmp_path / "checkpoint"))
        assert set(map(tuple, table.collect())) == found


def test_overdrafts_of_accounts_in_one_group(spark, tmp_path, monkeypatch):
    """A late deposit takes back one account's alert and leaves the others alone."""
    monkeypatch.setattr(overdrafts, "GROUPS", 1)
    start, schema = dt.date(2020, 1, 1), RAW_SCHEMAS["customer_transactions"]
    files = [[(1, start, "purchase", 5), (2, start, "purchase", 7), (3, start, "deposit", 1)], [(1, start, "deposit", 9)]]
    for rows in files:
        typed = [(account, day, kind, Decimal(amount)) for account, day, kind, amount in rows]
        spark.createDataFrame(typed, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        alerts = overdrafts.run_overdraft_stream(spark, str(tmp_path / "in"), "one_group", str(tmp_path / "checkpoint"))
        found = {row.customer_id: (row.since, row.balance) for row in alerts.collect()}
        assert found == {a: (start, Decimal(-b)) for a, b in ((1, 5), (2, 7)) if a == 2 or rows is files[0]}
