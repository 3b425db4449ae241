"""Join documents with a benchmark that is too large to be sent to all tasks.

Documents are read three times, whatever the size of the benchmark: to count
shingles, to find the places where a window may lie, and to add what was found.
Only places whose shingle passes a filter of fixed size are shuffled, each with
the words around it, so that windows are compared without the text. Documents
themselves are shuffled only if the table of matches is too large for Spark to
broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.benchmark_index import SHINGLE_WORDS, WINDOW_WORDS, words_of
from shopfloor.llm.storage import materialised, unused

#: Shingles are counted by so many values of their hash. Rarity only decides which shingle is joined on.
COUNTERS = 1 << 16
#: Bits of the filter that says which shingles windows are joined on.
FILTER_BITS = 1 << 26
#: Rows that a task hands over at once.
BATCH_ROWS = 20_000
#: An odd number that spreads the hashes of words over 64 bits.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: How far into a window its last shingle can start.
LAST_OFFSET = WINDOW_WORDS - SHINGLE_WORDS


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words that start at each word."""
    count = max(0, len(hashes) - size + 1)
    found = np.full(count, size, np.uint64)
    for shift in range(size):
        found = (found ^ hashes[shift : shift + count]) * SPREAD
        found ^= found >> np.uint64(32)
    return found


def _word_lists(words: pa.Array, first: np.ndarray, end: np.ndarray) -> pa.ListArray:
    """The words from ``first`` to before ``end``, one list for each pair."""
    offsets = np.concatenate(([0], np.cumsum(end - first)))
    places = np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], end - first)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.take(pa.array(places)))


def _shingle_counts(documents: DataFrame) -> np.ndarray:
    """How often all documents have the shingles of each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                found = _shingles(_word_hashes(words_of(text.as_py() or b"")), SHINGLE_WORDS)
                np.add.at(totals, found % np.uint64(COUNTERS), 1)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["counter", "n"])

    texts = documents.select(F.col("text").cast("binary").alias("text"))
    counted = texts.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(COUNTERS, np.int64)
    totals[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    return totals


def _windows(items: DataFrame, often: np.ndarray) -> DataFrame:
    """All windows of all items with their rarest shingle and its place in the window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist()):
                words = words_of(text)
                length = min(len(words), WINDOW_WORDS)
                if not length:
                    continue
                size = min(length, SHINGLE_WORDS)
                shingles = _shingles(_word_hashes(words), size)
                counts = often[shingles % np.uint64(COUNTERS)]
                offset = np.lib.stride_tricks.sliding_window_view(counts, length - size + 1).argmin(axis=1)
                values = pa.array(words, pa.binary())
                for begin in range(0, len(offset), BATCH_ROWS):
                    part = offset[begin : begin + BATCH_ROWS]
                    start = np.arange(begin, begin + len(part))
                    names = [xxhash.xxh3_128_digest(b" ".join(words[n : n + length])) for n in start.tolist()]
                    columns = [
                        pa.array([item] * len(part), pa.string()),
                        pa.array(names, pa.binary()),
                        _word_lists(values, start, start + length),
                        pa.array(np.full(len(part), size)),
                        pa.array(shingles[start + part].view(np.int64)),
                        pa.array(part.astype(np.int64)),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["item", "window", "words", "size", "shingle", "offset"])

    schema = "item string, window binary, words array<binary>, size long, shingle long, offset long"
    return items.mapInArrow(cut, schema)


def _filter_of(windows: DataFrame) -> np.ndarray:
    """A bitmap with a bit set for each shingle that windows are joined on."""
    bit = F.col("shingle").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = (
        windows.select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("bit"))
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        bitmap[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def _places(documents: DataFrame, sizes: list[int], bitmap: np.ndarray) -> DataFrame:
    """Places in texts that may belong to a window, with the words around them.

    ``lead`` is how many of ``around`` stand before the place. A text goes by a
    hash of its bytes, so copies of a text give equal rows.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"]:
                data = text.as_py() or b""
                words = words_of(data)
                hashes, values, key = _word_hashes(words), pa.array(words, pa.binary()), xxhash.xxh3_128_digest(data)
                for size in sizes:
                    shingles = _shingles(hashes, size)
                    bit = shingles & np.uint64(FILTER_BITS - 1)
                    passed = np.flatnonzero(bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                    for begin in range(0, len(passed), BATCH_ROWS):
                        at = passed[begin : begin + BATCH_ROWS]
                        first = np.maximum(at - LAST_OFFSET, 0)
                        columns = [
                            pa.array([key] * len(at), pa.binary()),
                            pa.array(at),
                            pa.array(at - first),
                            pa.array(shingles[at].view(np.int64)),
                            _word_lists(values, first, np.minimum(at + WINDOW_WORDS, len(words))),
                        ]
                        yield pa.RecordBatch.from_arrays(columns, ["key", "at", "lead", "shingle", "around"])

    texts = documents.select(F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(find, "key binary, at long, lead long, shingle long, around array<binary>")


def _hit_runs(found: DataFrame) -> DataFrame:
    """Runs of words covered by windows, per text; runs that touch are one."""
    before = Window.partitionBy("key").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached >= F.col("start"), 0).otherwise(1)
    runs = (
        found.select("key", "start", "end")
        .distinct()
        .withColumn("opens", opens)
        .withColumn("run", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("key", "run")
        .agg(F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("run_words"))
    )
    return runs.groupBy("key").agg(F.sort_array(F.collect_list("run_words")).alias("runs"))


def _with_key(documents: DataFrame, key: str, count: str) -> DataFrame:
    """``documents`` with the hash that stands for the text, and its number of words."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]
            keys = pa.array(map(xxhash.xxh3_128_digest, texts), pa.binary())
            counts = pa.array([len(words_of(text)) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, keys, counts], [*batch.schema.names, key, count])

    added = [T.StructField(key, T.BinaryType()), T.StructField(count, T.LongType())]
    return documents.mapInArrow(add, T.StructType([*documents.schema.fields, *added]))


def joined_matches(documents: DataFrame, items: DataFrame, name: str) -> DataFrame:
    """``documents`` with a new column ``name`` of matches; ``items`` has ``item`` and a non-null ``text``."""
    windows = materialised(_windows(items, _shingle_counts(documents)), "benchmark-windows")
    sizes = [row.size for row in windows.select(F.col("size")).distinct().collect()]
    start = F.col("at") - F.col("offset")
    length = F.size("words")
    # A window that would begin before the text has no slice of its own.
    inside = F.greatest(F.col("lead") - F.col("offset") + 1, F.lit(1)).cast("int")
    found = materialised(
        _places(documents, sizes, _filter_of(windows))
        .distinct()
        .join(windows.select("window", "words", "shingle", "offset").distinct(), "shingle")
        .where((F.col("lead") >= F.col("offset")) & (F.slice("around", inside, length) == F.col("words")))
        .select("key", start.alias("start"), (start + length).alias("end"), "window"),
        "benchmark-matches",
    )
    named = windows.where("item is not null").select("window", "item").distinct()
    items_found = (
        found.select("key", "window")
        .distinct()
        .join(named, "window")
        .select("key", "item")
        .distinct()
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    matches = materialised(_hit_runs(found).join(items_found, "key", "left"), "benchmark-leaks")
    key, count, runs, listed = (unused(documents, column) for column in ("_key", "_words", "_runs", "_items"))
    matches = matches.select(F.col("key").alias(key), F.col("runs").alias(runs), F.col("items").alias(listed))
    none = F.array().cast("array<bigint>")
    return (
        _with_key(documents, key, count)
        .join(matches, key, "left")
        .select(
            *(F.col(f"`{column}`") for column in documents.columns),
            F.struct(
                F.col(count).alias("n_words"),
                F.coalesce(F.col(f"{runs}.start"), none).alias("starts"),
                F.coalesce(F.col(f"{runs}.end"), none).alias("ends"),
                F.coalesce(listed, F.array().cast("array<string>")).alias("items"),
            ).alias(name),
        )
    )
