"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by a fast pseudo-random rotation (three rounds of random
signs and a Hadamard transform); its hash is the axis that it then lies closest
to. Two rotations name a bucket. A vector is put into the likeliest buckets,
not just the first, so that near neighbours on either side of a border still
meet. Within a bucket all pairs are verified with their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.components import connected_components, merge_labels
from shopfloor.llm.storage import materialised

MIN_COSINE = 0.93
#: With two tables of eight buckets each, a pair at the threshold is missed once in a thousand.
TABLES = 2
PROBES = 8
#: Axes per rotation that probes choose from.
NEAREST_AXES = 4
#: Vectors of a bucket that one task compares with each other; larger buckets are split.
CELL_VECTORS = 4096
#: Vectors compared with a cell's others at once.
ROWS_AT_ONCE = 1024


def unit_vectors(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the width is a power of two."""
    step, width = 1, rows.shape[1]
    while step < width:
        parts = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([parts[:, :, 0] + parts[:, :, 1], parts[:, :, 0] - parts[:, :, 1]], axis=2)
        rows = rows.reshape(len(rows), width)
        step *= 2
    return rows / np.sqrt(width)


def bucket_codes(units: np.ndarray) -> np.ndarray:
    """The ``PROBES`` likeliest buckets of each vector in each table: vector, table, probe."""
    width = 1 << (units.shape[1] - 1).bit_length()
    padded = np.zeros((len(units), width))
    padded[:, : units.shape[1]] = units
    signs = np.random.default_rng(width).choice([-1.0, 1.0], size=(TABLES, 2, 3, width))
    tables = []
    for table in range(TABLES):
        axes, gaps = [], []
        for flips in signs[table]:
            turned = padded
            for flip in flips:
                turned = hadamard(turned * flip)
            near = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :NEAREST_AXES]
            value = np.take_along_axis(turned, near, axis=1)
            axes.append(2 * near + (value < 0))
            gaps.append((np.abs(value[:, :1]) - np.abs(value)) ** 2)
        code = (axes[0][:, :, None] * 2 * width + axes[1][:, None, :]).reshape(len(units), -1)
        cost = (gaps[0][:, :, None] + gaps[1][:, None, :]).reshape(len(units), -1)
        best = np.argsort(cost, axis=1, kind="stable")[:, :PROBES]
        codes = np.take_along_axis(code, best, axis=1)
        tables.append(np.pad(codes, ((0, 0), (0, PROBES - codes.shape[1])), mode="edge"))
    return np.stack(tables, axis=1)


def _in_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Vectors of one size at a time, with the buckets they are in and each bucket's row."""
    for batch in batches:
        sizes = batch["vector"].value_lengths().to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            for start in range(0, len(part), ROWS_AT_ONCE):
                rows = part.slice(start, ROWS_AT_ONCE)
                units = unit_vectors(rows["vector"].flatten().to_numpy().reshape(len(rows), size))
                codes = np.sort(_all_buckets(units), axis=1)
                new = np.pad(codes[:, 1:] != codes[:, :-1], ((0, 0), (1, 0)), constant_values=True)
                yield rows, codes[new], np.repeat(np.arange(len(rows)), new.sum(axis=1))


def _bucket_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each vector and bucket, without the vector."""
    for rows, codes, owner in _in_buckets(batches):
        yield pa.RecordBatch.from_arrays([rows["kind"].take(pa.array(owner)), pa.array(codes)], ["kind", "bucket"])


PLACED = "kind string, bucket long, node long, copies long, vector binary"


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each vector and bucket; vectors travel as the numbers they are stored in."""
    for rows, codes, owner in _in_buckets(batches):
        values = rows["vector"].flatten().to_numpy().reshape(len(rows), -1)
        packed = pa.array([value.tobytes() for value in values], pa.binary())
        owner = pa.array(owner)
        columns = [rows["kind"].take(owner), pa.array(codes), rows["node"].take(owner)]
        columns += [rows["copies"].take(owner), packed.take(owner)]
        yield pa.RecordBatch.from_arrays(columns, ["kind", "bucket", "node", "copies", "vector"])


def _in_cells(vectors: DataFrame) -> DataFrame:
    """Deal out the buckets' rows to cells that one task can compare.

    A bucket with more than ``CELL_VECTORS`` is split into parts, and there is
    a cell for every two parts; ``side`` tells them apart. Other buckets are a
    cell of their own. Large buckets are listed first, from names alone, so that
    vectors needn't be shuffled to meet a short list.
    """
    large = materialised(
        vectors.select("kind", "vector")
        .mapInArrow(_bucket_names, "kind string, bucket long")
        .groupBy("kind", "bucket")
        .agg(F.ceil(F.count("*") / CELL_VECTORS).cast("int").alias("parts"))
        .where("parts > 1"),
        "large-buckets",
    )
    side = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    return (
        vectors.mapInArrow(_placed, PLACED)
        .join(large, ["kind", "bucket"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("side", side)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least("side", "other"))
        .withColumn("high", F.greatest("side", "other"))
        .drop("parts", "other")
    )


def _all_buckets(units: np.ndarray) -> np.ndarray:
    """The number of every bucket that each vector is in."""
    codes = bucket_codes(units) * TABLES + np.arange(TABLES)[None, :, None]
    return codes.reshape(len(units), -1)


def _first_meeting(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least bucket that both sides of each pair are in."""
    shared = (left[:, :, None] == right[:, None, :]).any(axis=2)
    return np.where(shared, left, np.iinfo(np.int64).max).min(axis=1)


def _links(batches: Iterator[pa.RecordBatch], stored: type) -> Iterator[pa.RecordBatch]:
    """Verified links of a task's cells: how many each vector has, and one link into its group.

    Vectors arrive as ``stored`` numbers and are compared in double precision.
    """
    received = list(batches)
    if not sum(map(len, received)):
        return
    table = pa.Table.from_batches(received)
    kind = table["kind"].combine_chunks().dictionary_encode()
    names = ("bucket", "low", "high", "side", "node", "copies")
    bucket, low, high, side, node, copies = (table[name].to_numpy() for name in names)
    group = kind.indices.to_numpy() if isinstance(kind, pa.DictionaryArray) else np.zeros(len(table), int)
    order = np.lexsort((side, high, low, bucket, group))
    keys = np.stack([group, bucket, low, high])[:, order]
    starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    vectors = table["vector"].combine_chunks()
    for start, end in zip(starts, np.append(starts[1:], len(order)), strict=True):
        if end - start < 2:
            continue
        rows = order[start:end]
        packed = b"".join(vectors.take(pa.array(rows)).to_pylist())
        units = unit_vectors(np.frombuffer(packed, stored).reshape(len(rows), -1))
        split = low[rows[0]] != high[rows[0]]
        part, buckets = side[rows], None
        count, labels = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for begin in range(0, len(rows), ROWS_AT_ONCE):
            close = units[begin : begin + ROWS_AT_ONCE] @ units.T >= MIN_COSINE
            one, two = np.nonzero(close)
            one += begin
            fresh = (one < two) & (part[one] != part[two] if split else True)
            one, two = one[fresh], two[fresh]
            if len(one) and buckets is None:
                buckets = _all_buckets(units)
            for at in range(0, len(one), 1 << 14):
                left, right = one[at : at + (1 << 14)], two[at : at + (1 << 14)]
                mine = _first_meeting(buckets[left], buckets[right]) == bucket[rows[0]]
                left, right = left[mine], right[mine]
                np.add.at(count, left, copies[rows[right]])
                np.add.at(count, right, copies[rows[left]])
                labels = merge_labels(labels, left, right)
        hit = np.flatnonzero(count)
        columns = [node[rows[hit]], node[rows[labels[hit]]], count[hit]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "peer", "n_links"])


def usable(vector: str = "embedding") -> F.Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    infinite = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def linked_vectors(embeddings: DataFrame) -> DataFrame:
    """Each row's ``vec_id`` with ``n_links``, ``component_id`` and ``kept``.

    Vectors of the same ``label`` whose cosine is at least ``MIN_COSINE`` are
    linked. Rows without a usable vector, a label or an id, and vectors of
    different sizes, link with nothing. Equal vectors are collapsed before
    hashing and counted as links of each other. Rows are told apart by label and
    vector, so rows that share an id aren't joined by it.
    """
    content = {"h1": F.xxhash64(F.lit(1), "embedding"), "h2": F.xxhash64(F.lit(2), "embedding")}
    able = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable()
    keyed = embeddings.select("vec_id", "label", "embedding", able.alias("able")).withColumns(content)
    single = embeddings.schema["embedding"].dataType.elementType == T.FloatType()
    groups = materialised(
        keyed.where("able")
        .groupBy("label", "h1", "h2")
        .agg(
            F.min("vec_id").alias("least"),
            F.count("*").alias("copies"),
            F.first("embedding").cast("array<float>" if single else "array<double>").alias("vector"),
        )
        .withColumn("kind", F.concat_ws("/", F.col("label").cast("string"), F.size("vector").cast("string")))
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    links = materialised(
        _in_cells(groups.select("kind", "node", "copies", "vector"))
        .repartition("kind", "bucket", "low", "high")
        .mapInArrow(partial(_links, stored=np.float32 if single else np.float64), "node long, peer long, n_links long"),
        "vector-links",
    )
    components = connected_components(links.select("node", "peer")).withColumnRenamed("id", "node")
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    members = groups.drop("vector", "kind").join(components, "node", "left")
    names = members.where("component is not null").groupBy("component").agg(F.min("least").alias("component_id"))
    known = members.join(counts, "node", "left").join(names, "component", "left")
    component = F.coalesce("component_id", "least", "vec_id")
    return (
        keyed.drop("embedding")
        .join(known.withColumn("able", F.lit(True)), ["able", "label", "h1", "h2"], "left")
        .select(
            "vec_id",
            (F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
        )
    )


def linked_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, group and representative of every embedding."""
    return linked_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
