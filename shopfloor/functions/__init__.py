"""Column expressions shared by the analyses."""

from shopfloor.functions.dates import (
    calendar_week,
    elapsed_minutes,
    hour_floor,
    minute_boundaries,
    month_start,
    truncated_mean,
    wallclock_micros,
    weeks_from,
)
from shopfloor.functions.text import (
    id_list,
    is_filled,
    is_missing,
    is_null_spelling,
    is_present,
    leading_decimal,
    leading_integer,
    null_spelling_to_null,
    wallclock_time,
)

__all__ = [
    "calendar_week",
    "elapsed_minutes",
    "hour_floor",
    "id_list",
    "is_filled",
    "is_missing",
    "is_null_spelling",
    "is_present",
    "leading_decimal",
    "leading_integer",
    "minute_boundaries",
    "month_start",
    "null_spelling_to_null",
    "truncated_mean",
    "wallclock_micros",
    "wallclock_time",
    "weeks_from",
]
