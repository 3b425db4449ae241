"""Order-insensitive comparison of query results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

FLOAT_DIGITS = 9


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, FLOAT_DIGITS) + 0.0
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if hasattr(v, "item") and not isinstance(v, (dt.date, dt.datetime)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(actual, expected, context: str = "") -> None:
    a = normalise(actual)
    e = normalise(expected)
    if a == e:
        return
    extra = [r for r in a if r not in e][:5]
    missing = [r for r in e if r not in a][:5]
    raise AssertionError(
        f"{context}: {len(a)} rows vs {len(e)} expected; "
        f"unexpected {extra}; missing {missing}"
    )
