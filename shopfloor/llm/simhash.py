"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Equal fingerprints are collapsed first. The rest are dealt into buckets whose
members agree in one quarter of the bits and in one quarter of the others; with
at most three differing bits, two fingerprints always share such a bucket.
Within a task the buckets are sorted by Gray rank and indexed as a hierarchy:
a node holds the bits that its members share and its parent does not, and a
search adds up differences on the way down, dropping a whole group as soon as
they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.components import connected_components, merge_labels
from shopfloor.llm.storage import materialised, unused

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Shingles hashed before their bits are added up.
SHINGLE_BLOCK = 1 << 16
#: Children of an index node, and searches that descend together.
FANOUT = 8
SEARCH_BLOCK = 1 << 14


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; zero if it has no word.

    ASCII letters are lower-cased and words end at ASCII white space. A text
    with fewer words than a shingle is hashed as one shingle. A bit is set if
    it is set in over half of the shingles' XXH64 values.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLE_BLOCK):
        count = min(SHINGLE_BLOCK, total - start)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(next(shingles), HASH_SEED) for _ in range(count)), "<u8", count
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def with_fingerprints(
    documents: DataFrame, output: str = "fingerprint", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``documents`` without its ``text`` column but with the text's fingerprint, a signed long."""
    rest = [name for name in documents.columns if name not in ("text", output)]
    fields = [documents.schema[name] for name in rest]
    schema = T.StructType([*fields, T.StructField(output, T.LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            found = (fingerprint(text.as_py() or b"", shingle_words) for text in texts)
            column = pa.array(found, pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in rest), column], [*rest, output])

    return documents.select(*rest, "text").mapInArrow(hashed, schema)


def _spread(bits: list[int]) -> int:
    mask = sum(1 << bit for bit in bits)
    return mask - (1 << 64) if mask >> 63 else mask


def bucket_masks(max_distance: int = MAX_DISTANCE) -> list[int]:
    """Bit masks, as signed longs, of which any two close fingerprints agree under at least one.

    The bits are cut into ``max_distance + 1`` blocks, one of which must be
    equal; for each, the other bits are cut in the same way.
    """
    parts = max_distance + 1
    masks = []
    for block in range(parts):
        equal = list(range(64 * block // parts, 64 * (block + 1) // parts))
        others = [bit for bit in range(64) if bit not in equal]
        for part in range(parts):
            second = others[len(others) * part // parts : len(others) * (part + 1) // parts]
            masks.append(_spread(equal + second))
    return masks


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _hierarchy(codes: np.ndarray, first: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Index levels from the roots down, over sorted ``codes`` whose buckets start at ``first``.

    A level holds, for each node: where its children start in the level below
    (one entry more than nodes), the bits it adds to its parent's, their
    pattern, and where its codes start.
    """
    bucket = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(codes))))
    shared = np.full(len(codes), np.uint64(0xFFFFFFFFFFFFFFFF))
    sample, start = codes, np.arange(len(codes))
    levels: list[list[np.ndarray]] = [[np.arange(len(codes) + 1), shared, sample, start]]
    while len(bucket) > len(first):
        begins = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        place = np.arange(len(bucket)) - np.repeat(begins, np.diff(np.append(begins, len(bucket))))
        heads = np.flatnonzero(place % FANOUT == 0)
        parent = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(bucket))))
        differing = np.bitwise_or.reduceat(sample ^ sample[heads][parent], heads)
        common = np.bitwise_and.reduceat(shared, heads) & ~differing
        levels[-1][1] = shared & ~common[parent]
        bucket, shared, sample, start = bucket[heads], common, sample[heads], start[heads]
        levels.append([np.append(heads, len(parent)), shared, sample, start])
    return [tuple(level) for level in reversed(levels)]


def linked_groups(codes: np.ndarray, first: np.ndarray, max_distance: int) -> np.ndarray:
    """For each code the first position of its group: codes linked within their bucket.

    ``codes`` are distinct within a bucket and sorted by Gray rank. Groups of
    codes that are already joined to the searching one are not entered again.
    """
    labels = np.arange(len(codes))
    levels = _hierarchy(codes, first)
    size = np.diff(np.append(first, len(codes)))
    root = np.repeat(np.arange(len(first)), size)
    for begin in range(0, len(codes), SEARCH_BLOCK):
        query = np.arange(begin, min(begin + SEARCH_BLOCK, len(codes)))
        node, gap = root[query], np.zeros(len(query), np.int64)
        for depth, (children, own, pattern, start) in enumerate(levels):
            gap = gap + np.bitwise_count((codes[query] ^ pattern[node]) & own[node])
            ends = np.append(start, len(codes))[node + 1]
            lowest = np.minimum.reduceat(labels, start)[node]
            highest = np.maximum.reduceat(labels, start)[node]
            joined = (lowest == highest) & (lowest == labels[query])
            open_ = (gap <= max_distance) & (ends > query + 1) & ~joined
            query, node, gap = query[open_], node[open_], gap[open_]
            if depth == len(levels) - 1 or not len(query):
                break
            count = np.diff(children)[node]
            offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            node = np.repeat(children[node], count) + offset
            query, gap = np.repeat(query, count), np.repeat(gap, count)
        labels = merge_labels(labels, query, node)
    return labels


def fingerprint_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links that join all fingerprints within ``max_distance`` bits, directly or in steps.

    ``fingerprints`` has one column of distinct signed longs. A group within a
    bucket is returned as links to one of its members, so there are never more
    links than bucket entries.
    """
    (name,) = fingerprints.columns
    masks = bucket_masks(max_distance)
    buckets = fingerprints.select(
        F.col(name).alias("code"), F.explode(F.array(*map(F.lit, range(len(masks))))).alias("mask")
    ).withColumn("key", F.element_at(F.array(*(F.lit(m) for m in masks)), F.col("mask") + 1).bitwiseAND(F.col("code")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        code = table["code"].to_numpy().view(np.uint64)
        key, mask = table["key"].to_numpy(), table["mask"].to_numpy()
        order = np.lexsort((gray_rank(code), key, mask))
        code, key, mask = code[order], key[order], mask[order]
        edge = np.append(True, (key[1:] != key[:-1]) | (mask[1:] != mask[:-1]))
        shared = ~(edge & np.append(edge[1:], True))
        code, first = code[shared], np.flatnonzero(edge[shared])
        if len(code):
            labels = linked_groups(code, first, max_distance)
            moved = labels != np.arange(len(code))
            pair = [code[moved].view(np.int64), code[labels[moved]].view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(side) for side in pair], ["left", "right"])

    return buckets.repartition("mask", "key").mapInArrow(search, "left long, right long")


def with_groups(hashed: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``hashed``, with a ``fingerprint`` per row, and each row's ``component``.

    A component is named by one of its fingerprints. Rows with the same
    fingerprint are in the same component; all rows are kept.
    """
    distinct = hashed.select("fingerprint").distinct()
    groups = connected_components(fingerprint_links(distinct, max_distance))
    return hashed.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def grouped_documents(documents: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Each document's ``doc_id`` and ``fingerprint`` with ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached by links of
    at most ``max_distance`` bits, itself included. A null text has fingerprint
    zero and links like any other; a null id names a group only if no document
    of the group has one. Repeated rows are kept.
    """
    hashed = materialised(with_fingerprints(documents.select("doc_id", "text")), "fingerprints")
    grouped = materialised(with_groups(hashed, max_distance), "fingerprint-groups")
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    smallest = materialised(smallest, "group-ids")
    return grouped.join(smallest, "component").select("doc_id", "fingerprint", "component_id")


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return grouped_documents(documents).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """One row of ``documents`` for each near-duplicate group; columns unchanged.

    The row with the smallest id stays, one without an id only if its group has
    none. Rows that repeat id and text are one document and stay once.
    """
    identity = {"_id": F.coalesce("doc_id", F.lit(-1)), "_hash": F.xxhash64("text")}
    names = [unused(documents, name) for name in identity]
    rows = documents.select("doc_id", "text", *(c.alias(n) for n, c in identity.items()))
    hashed = materialised(with_fingerprints(rows), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull(), "_id", "_hash")).alias("first")
    kept = with_groups(hashed).groupBy("component").agg(first).select(*(F.col(f"first.{old}").alias(new) for old, new in zip(identity, names, strict=True)))
    return (
        documents.withColumns(dict(zip(names, identity.values(), strict=True)))
        .join(kept, names, "left_semi")
        .dropDuplicates(names)
        .select(*documents.columns)
    )
