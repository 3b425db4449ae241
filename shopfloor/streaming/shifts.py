"""Runners' shifts, while deliveries stream in.

Pickups of a runner that follow each other within some hours are a shift. A
runner's state is the list of shifts so far. A late row may lengthen one, or fill
the gap between two and make them one; shifts are never torn apart. A busy
runner's state grows with days worked, not with deliveries.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopfloor.functions import wallclock_micros, wallclock_time
from shopfloor.plans.cleaning import DELIVERIES_TYPED_SQL
from shopfloor.sources import dataset_namespace, table_path
from shopfloor.streaming.runner import read_stream, run_into_table

#: Hours without a pickup after which a shift is over.
HOURS = 3
OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("runner_id", T.LongType(), True),
        T.StructField("first_pickup", T.TimestampNTZType(), True),
        T.StructField("last_pickup", T.TimestampNTZType(), True),
        T.StructField("deliveries", T.LongType(), True),
    ]
)


def merged_shifts(shifts: list[list[int]], gap: int) -> list[list[int]]:
    """Shifts (first and last second, deliveries) in order, joined where at most ``gap`` seconds lie between."""
    found: list[list[int]] = []
    for first, last, count in sorted(shifts):
        if found and first - found[-1][1] <= gap:
            found[-1][1] = max(found[-1][1], last)
            found[-1][2] += count
        else:
            found.append([first, last, count])
    return found


def runner_shifts(deliveries: DataFrame, hours: int = HOURS) -> DataFrame:
    """Changed shifts with each micro-batch; ``gone`` where one was joined to an earlier one.

    Re-sent rows count once, however late they arrive: the stream remembers
    which orders it has seen.
    """

    def follow(key: tuple, pickups: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = json.loads(state.get[0]) if state.exists else []
        new = [[int(second), int(second), 1] for rows in pickups for second in rows["second"]]
        now = merged_shifts(known + new, hours * 3600)
        state.update((json.dumps(now),))
        firsts = {shift[0] for shift in now}
        changed = [(*key, *shift, False) for shift in now if shift not in known]
        changed += [(*key, *shift, True) for shift in known if shift[0] not in firsts]
        yield pd.DataFrame(changed, columns=["runner_id", "first", "last", "deliveries", "gone"])

    seconds = deliveries.dropDuplicates(["order_id"]).select(
        "runner_id", (wallclock_micros(wallclock_time("pickup_time")) / 1_000_000).cast("bigint").alias("second")
    )
    shifts = seconds.where("second is not null").groupBy("runner_id").applyInPandasWithState(
        follow,
        "runner_id long, first long, last long, deliveries long, gone boolean",
        "shifts string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    start, second = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), F.expr("INTERVAL 1 SECOND")
    times = ((start + F.col(name) * second).alias(f"{name}_pickup") for name in ("first", "last"))
    return shifts.select("runner_id", *times, "deliveries", "gone")


def run_runner_shifts_stream(
    spark: SparkSession,
    source: str,
    namespace: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume delivery files at ``source`` into ``namespace.runner_shifts``."""
    shifts = runner_shifts(read_stream(spark, source, "runner_orders", max_files_per_trigger))
    keys = ["runner_id", "first_pickup"]
    return run_into_table(shifts, "runner_shifts", namespace, keys, OUTPUT_SCHEMA, checkpoint, F.col("gone"), "append")


RUNNER_SHIFTS_SQL = f"""
WITH p AS (SELECT runner_id, order_id, pickup_time,
                  lag(pickup_time) OVER (PARTITION BY runner_id ORDER BY pickup_time, order_id) AS before
           FROM ({DELIVERIES_TYPED_SQL}) WHERE pickup_time IS NOT NULL),
s AS (SELECT *, SUM(CASE WHEN pickup_time <= before + INTERVAL {HOURS} HOUR THEN 0 ELSE 1 END)
                OVER (PARTITION BY runner_id ORDER BY pickup_time, order_id ROWS UNBOUNDED PRECEDING) AS shift FROM p)
SELECT runner_id, MIN(pickup_time) AS first_pickup, MAX(pickup_time) AS last_pickup, COUNT(*) AS deliveries
FROM s GROUP BY runner_id, shift
"""


def runner_shifts_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_runner_shifts_stream(spark, table_path(base_dir, "runner_orders"), dataset_namespace(base_dir))
