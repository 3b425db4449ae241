"""Check web captures against a block list as it stood when they were fetched.

A list's history is a series of dated entries: a pattern is added, or removed
again. Each addition is valid until the pattern's next entry. A capture is
blocked if a pattern for its address was valid at its fetch time, whatever
happened to the list before or after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Scheme (only before ``//``) and user name; a host, perhaps in brackets; a port; a path.
ADDRESS = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)(?::[0-9]*)?(/[^?#]*)?"


def host_of(address: F.Column) -> F.Column:
    """Lower-case host of an address, without user name, port and last dot."""
    return F.regexp_replace(F.lower(F.regexp_extract(address, ADDRESS, 1)), r"\.$", "")


def path_of(address: F.Column) -> F.Column:
    """Path of an address without its last slash; empty if it has none."""
    return F.regexp_replace(F.regexp_extract(address, ADDRESS, 2), "/+$", "")


def patterns_for(address: F.Column) -> F.Column:
    """Every pattern that covers an address: its host, the domains above it, and the
    host with each leading part of the path."""
    labels = F.split(host_of(address), r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda first: F.array_join(F.slice(labels, first, F.size(labels)), "."),
    )
    steps = F.split(path_of(address), "/")
    paths = F.transform(
        F.sequence(F.lit(1), F.size(steps)),
        lambda last: F.concat(host_of(address), F.array_join(F.slice(steps, 1, last), "/")),
    )
    return F.array_distinct(F.concat(domains, paths))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """When each pattern was on the list: ``pattern``, ``valid_from``, ``valid_to`` (exclusive, or null).

    ``entries`` has ``pattern``, ``action`` (``add`` or ``remove``) and
    ``effective_at``. Repeated entries count once; of an addition and a removal
    at the same moment the removal holds. Entries without a pattern, a date or a
    known action are ignored.
    """
    address = F.col("pattern")
    states = (
        entries.select(
            F.concat(host_of(address), path_of(address)).alias("pattern"),
            "effective_at",
            F.lower(F.trim("action")).alias("action"),
        )
        .where("pattern != '' and effective_at is not null and action in ('add', 'remove')")
        .groupBy("pattern", "effective_at")
        .agg(F.min(F.col("action") == "add").alias("listed"))
    )
    history = Window.partitionBy("pattern").orderBy("effective_at")
    return (
        states.withColumn("valid_to", F.lead("effective_at").over(history))
        .where("listed")
        .select("pattern", F.col("effective_at").alias("valid_from"), "valid_to")
    )


def checked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every row of ``captures`` with ``blocked`` and the ``blocked_by`` patterns, sorted.

    ``captures`` has ``url`` and ``fetched_at``; without either, a capture is not
    blocked. Captures of the same address and time are looked up once. Columns
    that already have the new names are replaced; all rows are kept.
    """
    kept = captures.drop("blocked", "blocked_by")
    lookups = kept.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    active = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    )
    found = (
        lookups.withColumn("pattern", F.explode(patterns_for(F.col("url"))))
        .join(validity_intervals(entries), "pattern")
        .where(active)
        .groupBy("url", "fetched_at")
        .agg(F.array_sort(F.collect_set("pattern")).alias("blocked_by"))
    )
    return (
        kept.join(found, ["url", "fetched_at"], "left")
        .withColumn("blocked", F.col("blocked_by").isNotNull())
        .withColumn("blocked_by", F.coalesce("blocked_by", F.array().cast("array<string>")))
        .select(*kept.columns, "blocked", "blocked_by")
    )
