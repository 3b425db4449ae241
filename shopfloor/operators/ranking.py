"""Best rows per group, keeping ties, and dense ranks of values.

A window partitioned by customer sends all of a customer's rows to one task,
and a single account may hold a third of a table.  These operators are meant
for inputs whose rows per group are bounded: facts compacted to (customer,
day, product) counts, distinct (customer, day) pairs, per-customer totals.
On such inputs a group holds at most one row per day (and product), however
busy the customer is.  For the best rows per group Spark also applies a
partial ``WindowGroupLimit`` before the shuffle, so only rows holding each
map partition's local extreme move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rows_at_extreme(
    df: DataFrame, keys: Sequence[str], value: str, largest: bool = False
) -> DataFrame:
    """Rows whose ``value`` equals the minimum (or maximum) of their group.

    Ties are kept: every row holding the extreme value is returned, as a
    dense rank equal to 1 does.  Rows with a NULL ``value`` never match.
    With no ``keys`` the whole input is ranked in one task, which suits an
    aggregate of bounded size (one row per product name, say) and nothing
    larger.
    """
    candidates = df.where(F.col(value).isNotNull())
    order = F.col(value).desc() if largest else F.col(value).asc()
    ranked = candidates.withColumn(
        "_rank", F.dense_rank().over(Window.partitionBy(*keys).orderBy(order))
    )
    return ranked.where(F.col("_rank") == 1).drop("_rank")


EXPANSION_CHUNK = 4096


def expand_counts(df: DataFrame, count_col: str = "n", chunk: int = EXPANSION_CHUNK) -> DataFrame:
    """Turn one row with a multiplicity back into that many identical rows.

    The copies are generated in two steps, first ``ceil(n / chunk)`` chunks
    and then at most ``chunk`` copies per chunk, so no single array holds more
    than ``max(chunk, n / chunk)`` elements, however many times one item was
    bought; the rows stream out of the generator.
    """
    n = F.col(count_col).cast("long")
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))
    in_chunks = df.where(n > 0).withColumn("_chunk", F.explode(chunks))
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk).cast("int")
    return in_chunks.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), size))).drop(
        "_copy", "_chunk", count_col
    )
