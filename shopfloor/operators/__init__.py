"""DataFrame operators shared by the analyses."""

from shopfloor.operators.ranking import expand_counts, rows_at_extreme

__all__ = [
    "expand_counts",
    "rows_at_extreme",
]
