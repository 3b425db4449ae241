"""Connected components of links between ids, within a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.storage import materialised


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of ``left[i]`` and ``right[i]`` for every i.

    A label is the smallest position in its group.
    """
    labels = labels.copy()
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right = left[apart], right[apart]
        low = np.minimum(a, b)[apart]
        np.minimum.at(labels, a[apart], low)
        np.minimum.at(labels, b[apart], low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = links.select("child", "parent").unionAll(
        links.select(F.col("parent").alias("child"), F.col("child").alias("parent"))
    )
    least = both.groupBy("child").agg(F.least("child", F.min("parent")).alias("least"))
    return (
        both.join(least, "child")
        .where("parent > child")
        .select(F.col("parent").alias("child"), F.col("least").alias("parent"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("child").agg(F.min("parent").alias("least"))
    moved = links.join(least, "child").where("parent > least")
    return moved.select(F.col("parent").alias("child"), F.col("least").alias("parent")).unionAll(
        least.select("child", F.col("least").alias("parent"))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every id that has a link: ``id`` and ``component``, its smallest id.

    ``links`` has two comparable, non-null columns, one link a row. Stars are
    contracted in turns until nothing moves; each turn is written to the shared
    folder. A node with very many links only meets partial aggregates and
    joins that Spark can split.
    """
    left, right = links.columns
    current = materialised(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("child"), F.least(left, right).alias("parent"))
        .distinct(),
        "links",
    )
    seen = None
    while True:
        state = current.agg(
            F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))
        ).first()
        if state == seen or state[0] == 0:
            return current.select(F.col("child").alias("id"), F.col("parent").alias("component")).unionAll(
                current.select("parent", "parent").distinct()
            )
        seen = state
        current = materialised(_small_star(_large_star(current)).distinct(), "links")
