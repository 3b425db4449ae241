"""Date and wall-clock time expressions.

Order times are wall-clock values (TIMESTAMP_NTZ).  Nothing here casts them to
session-zone timestamps, so results do not move with the session time zone or
across daylight-saving gaps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_week(d: ColumnOrName) -> Column:
    """Week of the year with weeks starting on Sunday; 1 January is in week 1.

    Week 2 starts on the first Sunday after 1 January.  Numbers run 1 to 54.
    This is not ISO ``weekofyear``, which puts some early January days in
    week 52 or 53 of the previous year.
    """
    d = _col(d)
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))  # Sunday is 1
    return ((F.dayofyear(d) + jan1_weekday - 2) / 7).cast("int") + 1


def weeks_from(d: ColumnOrName, anchor: dt.date) -> Column:
    """Week counted from ``anchor``: days 0-6 after it are week 1.

    Dates before the anchor give week 0 or negative weeks (floor rounds down).
    """
    days = F.datediff(_col(d), F.lit(anchor))
    return (F.floor(days / 7) + 1).cast("int")


def hour_floor(t: ColumnOrName) -> Column:
    """A wall-clock time truncated to its hour, still wall-clock."""
    t = _col(t)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def wallclock_micros(t: ColumnOrName) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock time, as digits.

    Built from the calendar day and the time-of-day fields, so no session
    time zone is involved.  (``timestamp_diff`` and ``unix_micros`` would
    first turn the wall-clock value into an instant in the session zone,
    which shifts values inside daylight-saving changes.)
    """
    t = _col(t)
    days = F.unix_date(F.to_date(t)).cast("bigint")
    whole_seconds = (F.hour(t) * 3600 + F.minute(t) * 60).cast("bigint")
    seconds = F.extract(F.lit("SECOND"), t)  # seconds with microsecond fraction
    return (
        days * F.lit(86_400_000_000)
        + whole_seconds * F.lit(1_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def _minute_index(t: ColumnOrName) -> Column:
    return F.floor(wallclock_micros(t) / F.lit(60_000_000))


def minute_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (negative if earlier).

    08:00:50 to 08:03:10 crosses 3 boundaries although only 2 minutes and 20
    seconds pass.
    """
    return _minute_index(end) - _minute_index(start)


def elapsed_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Exact elapsed wall-clock minutes, fractional, negative if ``end`` is earlier."""
    return (wallclock_micros(end) - wallclock_micros(start)) / F.lit(60_000_000.0)


def month_start(d: ColumnOrName) -> Column:
    return F.trunc(_col(d), "month")


def truncated_mean(total: str, count: str) -> Column:
    """Integer ``total / count`` truncated toward zero, by column names."""
    return F.expr(f"CAST(`{total}` AS BIGINT) div CAST(`{count}` AS BIGINT)")
