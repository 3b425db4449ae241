"""Column expressions for the text columns of raw exports.

Exports spell "no value" several ways (NULL, '', 'null', 'NULL', ' null'),
glue units onto numbers ('12.3km', '25mins') and store id lists as comma
separated text.  These helpers read such columns with built-in expressions
only, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A number at the start of the text: digits, optionally a point and digits.
LEADING_DECIMAL = r"^([0-9]+([.][0-9]+)?)"
# A whole number at the start of the text.
LEADING_INTEGER = r"^([0-9]+)"
# A wall-clock time written as YYYY-MM-DD HH:MM:SS.
WALLCLOCK_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_spelling(c: ColumnOrName) -> Column:
    """True where the text is 'null' in any case once surrounding spaces go."""
    return F.lower(F.trim(_col(c))) == F.lit("null")


def null_spelling_to_null(c: ColumnOrName) -> Column:
    """Turn text spellings of null into a real NULL; keep every other value.

    '' is kept: an empty modifier is not the same as a missing one.
    """
    c = _col(c)
    return F.when(is_null_spelling(c), F.lit(None).cast("string")).otherwise(c)


def is_missing(c: ColumnOrName) -> Column:
    """True where the value is NULL, blank, or 'null' in any case (trimmed)."""
    t = F.lower(F.trim(_col(c)))
    return F.coalesce((t == F.lit("")) | (t == F.lit("null")), F.lit(True))


def is_present(c: ColumnOrName) -> Column:
    return ~is_missing(c)


def is_filled(c: ColumnOrName) -> Column:
    """True where the value is neither NULL nor ''; junk text counts as filled."""
    return F.coalesce(_col(c) != F.lit(""), F.lit(False))


def leading_decimal(c: ColumnOrName, dtype: str = "double") -> Column:
    """The number at the start of the trimmed text, whatever unit follows.

    '12.3km', '12.3 km', '12KM' and '7 kms' give 12.3, 12.3, 12 and 7;
    missing or non-numeric text gives NULL.
    """
    digits = F.regexp_extract(F.trim(_col(c)), LEADING_DECIMAL, 1)
    return F.when(digits != F.lit(""), digits.try_cast(dtype))


def leading_integer(c: ColumnOrName, dtype: str = "int") -> Column:
    """The whole number at the start of the trimmed text ('25mins' gives 25)."""
    digits = F.regexp_extract(F.trim(_col(c)), LEADING_INTEGER, 1)
    return F.when(digits != F.lit(""), digits.try_cast(dtype))


def wallclock_time(c: ColumnOrName) -> Column:
    """Text 'YYYY-MM-DD HH:MM:SS' as a wall-clock timestamp, else NULL.

    The value is never shifted by the session time zone.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(WALLCLOCK_TEXT), t.try_cast("timestamp_ntz"))


def id_list(c: ColumnOrName) -> Column:
    """A comma list of ids as an array of ints.

    Each piece is trimmed; pieces that are not whole numbers (empty pieces,
    'null', 'none') are dropped, repeats are kept, and NULL gives an empty
    array.
    """
    pieces = F.transform(F.split(F.coalesce(_col(c), F.lit("")), ","), lambda p: F.trim(p))
    ids = F.transform(
        F.filter(pieces, lambda p: p.rlike(r"^[0-9]+$")), lambda p: p.try_cast("int")
    )
    return F.filter(ids, lambda i: i.isNotNull())
