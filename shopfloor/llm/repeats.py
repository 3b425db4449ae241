"""Remove long byte strings that occur more than once in a collection of texts.

A text's suffixes are too many to sort them all, so each repeated string is
found through an anchor inside it. Among the short hashes within a window of
``length`` bytes the least one is the window's anchor; equal windows have equal
anchors at the same place. Windows in a row with the same anchor form a span.

1. Spans that occur twice as a whole are repeated throughout. They are settled
   by their hashes, first within a task, then across tasks.
2. Spans that share only their anchor are compared as text. Each task sorts the
   suffixes that start at anchors and sends them as front-coded runs: the
   length of the prefix shared with the suffix before, and the rest. The
   receiving task merges the runs with a loser tree that carries the shared
   prefix lengths along and never compares a known prefix again. The sorted
   order with its shared lengths tells which windows agree to the right of
   their anchors; the text to the left is ordered alike.
3. The repeated stretches of each text are gathered, merged and cut out.

An anchor inside a very common passage may stand in as many different
surroundings as there are texts. Such anchors are looked for in a sample, and
their spans are cut into single windows, which equal each other as a whole or
not at all; so no task has to compare all those surroundings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.storage import materialised, unused

REPEAT_BYTES = 200
ANCHOR_BYTES = 50
#: Text hashed at once, and spans gathered by a task before it settles its own.
BLOCK_BYTES = 1 << 20
GATHERED_SPANS = 1 << 19
#: Text that a task sorts into one set of runs.
RUN_BYTES = 1 << 26
PLACE_BITS = 24
#: One text in so many is searched for common anchors, which then stand in at least
#: so many different surroundings. The most common ones are treated apart.
SAMPLED_TEXTS = 100
COMMON_SURROUNDINGS = 20
COMMON_ANCHORS = 10_000

SPANS = "key long, first long, last long, anchor long, grams long, content long, settled boolean"
SPAN_NAMES = [field.split()[0] for field in SPANS.split(", ")]


class RollingHash:
    """64-bit hashes of substrings by prefix sums; equal bytes hash alike at any place."""

    def __init__(self, seed: int, size: int) -> None:
        random = np.random.default_rng(seed)
        self.letters = random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        base = int(random.integers(1 << 61, 1 << 62)) * 4 + 3
        self.up = self._powers(base, size)
        self.down = self._powers(pow(base, -1, 1 << 64), size)

    @staticmethod
    def _powers(base: int, size: int) -> np.ndarray:
        steps = np.full(size, np.uint64(base))
        steps[0] = 1
        return np.multiply.accumulate(steps)

    def prefix_sums(self, data: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.letters[data] * self.up[: len(data)], out=sums[1:])
        return sums

    def between(self, sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        found = (sums[end] - sums[start]) * self.down[start]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))


def two_hashes() -> tuple[RollingHash, RollingHash]:
    """Independent hashes for anchors and for whole spans."""
    size = BLOCK_BYTES * 2 + REPEAT_BYTES
    return RollingHash(1, size), RollingHash(2, size)


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def spans_of(
    data: np.ndarray, ends: np.ndarray, hashes: tuple[RollingHash, RollingHash], common: np.ndarray
) -> np.ndarray:
    """Spans of the texts that lie one after another in ``data`` up to ``ends``.

    Rows: first and last window start and anchor (places in ``data``), the
    anchor's hash, and the hash of all bytes that the span's windows cover.
    Around anchors whose hash is in ``common`` each window is a span of its own.
    """
    if len(data) < REPEAT_BYTES:
        return np.zeros((5, 0), np.int64)
    grams, content = hashes
    sums = grams.prefix_sums(data)
    count = len(data) - ANCHOR_BYTES + 1
    gram = grams.between(sums, slice(0, count), slice(ANCHOR_BYTES, ANCHOR_BYTES + count))
    low = np.uint64((1 << PLACE_BITS) - 1)
    ranked = (gram & ~low) | np.arange(count, dtype=np.uint64)
    anchor = (_least_in_window(ranked, REPEAT_BYTES - ANCHOR_BYTES + 1) & low).astype(np.int64)
    inside = np.ones(len(anchor) + REPEAT_BYTES, bool)
    for back in range(1, REPEAT_BYTES):
        place = ends - back
        inside[place[place >= 0]] = False
    start = np.flatnonzero(inside[: len(anchor)])
    owner = anchor[start]
    new = np.append(True, (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1))[: len(start)]
    first = start[new]
    last = start[np.append(new[1:], True)[: len(start)]]
    place = owner[new]
    bytes_sums = content.prefix_sums(data)

    def rows(first: np.ndarray, last: np.ndarray, anchor: np.ndarray, key: np.ndarray) -> np.ndarray:
        covered = content.between(bytes_sums, first, last + REPEAT_BYTES)
        return np.stack([first, last, anchor, key.view(np.int64), covered.view(np.int64)])

    apart = np.isin(gram[place].view(np.int64), common)
    whole = ~apart
    spans = rows(first[whole], last[whole], place[whole], gram[place[whole]])
    if not apart.any():
        return spans
    single = start[apart[np.cumsum(new) - 1]]
    return np.hstack([spans, rows(single, single, single, grams.between(sums, single, single + REPEAT_BYTES))])


def _pieces(key: int, text: bytes) -> Iterator[tuple[int, int, bytes]]:
    """A text in parts of bounded size such that each window starts in just one."""
    for offset in range(0, max(1, len(text) - REPEAT_BYTES + 1), BLOCK_BYTES):
        yield key, offset, text[offset : offset + BLOCK_BYTES + REPEAT_BYTES - 1]


def _all_spans(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[np.ndarray]:
    """Spans of all texts, a row each: key, first, last, anchor, anchor's hash, content's hash."""
    hashes = two_hashes()

    def of(block: list[tuple[int, int, bytes]]) -> np.ndarray:
        ends = np.cumsum([len(text) for _, _, text in block])
        first, last, anchor, gram, content = spans_of(
            np.frombuffer(b"".join(text for _, _, text in block), np.uint8), ends, hashes, common
        )
        part = np.searchsorted(ends, first, side="right")
        shift = np.array([offset for _, offset, _ in block]) - np.append(0, ends[:-1])
        key = np.array([key for key, _, _ in block])
        move = shift[part] if len(part) else 0
        return np.stack([key[part], first + move, last + move, anchor + move, gram, content])

    block, held = [], 0
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for key, text in zip(batch["key"].to_pylist(), texts, strict=True):
            for piece in _pieces(key, text.as_py() or b""):
                if block and held + len(piece[2]) > BLOCK_BYTES:
                    yield of(block)
                    block, held = [], 0
                block.append(piece)
                held += len(piece[2])
    if block:
        yield of(block)


def _groups(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows sorted by the columns, where groups of equal rows start, and each sorted row's group."""
    order = np.lexsort(columns[::-1])
    change = np.zeros(len(order), bool)
    change[:1] = True
    for column in columns:
        change[1:] |= column[order][1:] != column[order][:-1]
    return order, np.flatnonzero(change), np.cumsum(change) - 1


def _stretches(key: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Overlapping or touching stretches of the same key, joined."""
    order = np.lexsort((begin, key))
    key, begin, end = key[order], begin[order], end[order]
    text = np.cumsum(np.append(True, key[1:] != key[:-1])[: len(key)])
    reach = np.maximum.accumulate(end + text * (1 << 40)) - text * (1 << 40) if len(key) else end
    new = np.ones(len(key), bool)
    new[1:] = (text[1:] != text[:-1]) | (begin[1:] > reach[:-1])
    return key[new], begin[new], reach[np.append(new[1:], True)[: len(key)]]


def _span_batch(columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], SPAN_NAMES)


def _stretch_batch(key: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Repeated stretches as rows without hashes, dealt out by their key."""
    key, begin, end = _stretches(key, begin, end)
    none = pa.nulls(len(key), pa.int64())
    known = pa.array(np.ones(len(key), bool))
    columns = [pa.array(key), pa.array(begin), pa.array(end), none, pa.array(key), none, known]
    return pa.RecordBatch.from_arrays(columns, SPAN_NAMES)


def _local_spans(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each different span of a task, and the stretches repeated within the task."""

    def settle(gathered: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        key, first, last, anchor, gram, content = np.concatenate(gathered, axis=1)
        order, start, group = _groups(gram, content)
        many = np.diff(np.append(start, len(order))) > 1
        hit = order[many[group]] if len(order) else order
        yield _stretch_batch(key[hit], first[hit], last[hit] + REPEAT_BYTES)
        row = order[start]
        yield _span_batch([c[row] for c in (key, first, last, anchor, gram, content)] + [many])

    gathered, held = [], 0
    for spans in _all_spans(batches, common):
        gathered.append(spans)
        held += spans.shape[1]
        if held >= GATHERED_SPANS:
            yield from settle(gathered)
            gathered, held = [], 0
    if held:
        yield from settle(gathered)


def _shared_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches repeated across tasks, and one row for each span that must be read.

    That is a span whose anchor is also in a different one, unless all spans
    around the anchor are settled.
    """
    received = []
    for batch in batches:
        stretch = batch["content"].is_null()
        if stretch.true_count:
            yield batch.filter(stretch)
        received.append(batch.filter(pa.compute.invert(stretch)))
    if not sum(map(len, received)):
        return
    table = pa.Table.from_batches(received)
    key, first, last, anchor, gram, content, settled = (table[name].to_numpy() for name in SPAN_NAMES)
    order, start, group = _groups(gram, content)
    many = np.diff(np.append(start, len(order))) > 1
    hit = order[many[group] & ~settled[order]]
    yield _stretch_batch(key[hit], first[hit], last[hit] + REPEAT_BYTES)
    row = order[start]
    known = many | np.logical_or.reduceat(settled[order], start)
    _, place, owner = _groups(gram[row])
    alone = np.diff(np.append(place, len(row))) == 1
    open_ = ~alone & ~np.logical_and.reduceat(known, place)
    kept = open_[owner]
    yield _span_batch([c[row][kept] for c in (key, first, last, anchor, gram, content)] + [known[kept]])


@dataclass
class Suffix:
    """A suffix from its anchor on, and the text before the anchor, read backwards."""

    text: bytes
    before: bytes
    key: int
    anchor: int
    first: int
    last: int
    settled: bool


RUNS = T.StructType(
    [
        T.StructField("bucket", T.LongType()),
        T.StructField("shared", T.ArrayType(T.IntegerType())),
        T.StructField("rest", T.ArrayType(T.BinaryType())),
        T.StructField("before", T.ArrayType(T.BinaryType())),
        T.StructField("place", T.ArrayType(T.LongType())),
    ]
)


def shared_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Length of the common prefix, given that the first ``known`` bytes agree."""
    size = min(len(left), len(right))
    differing = int.from_bytes(left[known:size]) ^ int.from_bytes(right[known:size])
    return size - (differing.bit_length() + 7) // 8


def front_coded(suffixes: list[Suffix], bucket: int) -> dict[str, object]:
    """A sorted run: what each suffix shares with the one before it, and the rest."""
    suffixes.sort(key=lambda s: s.text)
    previous, shared = b"", []
    for suffix in suffixes:
        shared.append(shared_prefix(previous, suffix.text))
        previous = suffix.text
    return {
        "bucket": bucket,
        "shared": shared,
        "rest": [s.text[n:] for s, n in zip(suffixes, shared, strict=True)],
        "before": [s.before for s in suffixes],
        "place": [n for s in suffixes for n in (s.key, s.anchor, s.first, s.last, int(s.settled))],
    }


def decoded(run: dict[str, list]) -> Iterator[tuple[int, Suffix]]:
    """The suffixes of a run in order, each with the prefix length shared with the one before."""
    text, places = b"", iter(run["place"])
    for shared, rest, before in zip(run["shared"], run["rest"], run["before"], strict=True):
        text = text[:shared] + rest
        key, anchor, first, last, settled = (next(places) for _ in range(5))
        yield shared, Suffix(text, before, key, anchor, first, last, bool(settled))


def merged(runs: list[Iterator[tuple[int, Suffix]]]) -> Iterator[tuple[int, Suffix]]:
    """All runs in order, each suffix with the prefix length shared with the one before.

    A loser tree: every node keeps the run that lost there and how much its head
    shares with the last winner. Of two heads, the one that shares more with
    the last winner is smaller; only heads that share equally much are compared,
    from there on.
    """
    width = 1 << max(0, len(runs) - 1).bit_length()
    heads = [next(run, None) for run in runs] + [None] * (width - len(runs))
    shared = [0] * width
    losers = [0] * width

    def play(one: int, other: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared length becomes the one with the winner."""
        if heads[one] is None or heads[other] is None:
            return (other, one) if heads[one] is None else (one, other)
        if shared[one] != shared[other]:
            return (one, other) if shared[one] > shared[other] else (other, one)
        left, right = heads[one][1].text, heads[other][1].text
        common = shared_prefix(left, right, shared[one])
        winner, loser = (one, other) if left[common : common + 1] <= right[common : common + 1] else (other, one)
        shared[loser] = common
        return winner, loser

    level = list(range(width))
    while len(level) > 1:
        half = len(level) // 2
        games = [play(level[2 * i], level[2 * i + 1]) for i in range(half)]
        losers[half : 2 * half] = [loser for _, loser in games]
        level = [winner for winner, _ in games]
    winner = level[0]
    while heads[winner] is not None:
        yield shared[winner], heads[winner][1]
        heads[winner] = next(runs[winner], None)
        shared[winner] = heads[winner][0] if heads[winner] else 0
        node = (winner + width) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_windows(suffixes: list[Suffix], shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window start of each suffix's span that occurs in another; -1 if none.

    ``suffixes`` are sorted; ``shared`` has what each shares with the one
    before. A window that starts ``back`` bytes before its anchor is repeated if
    another span agrees in those bytes and in the rest of the window after the
    anchor. Suffixes that agree so far stand together in either order.
    """
    count, width = len(suffixes), REPEAT_BYTES - ANCHOR_BYTES
    anchor, first, last = (np.array([getattr(s, n) for s in suffixes]) for n in ("anchor", "first", "last"))
    before = np.zeros((count, width), np.uint8)
    for row, suffix in enumerate(suffixes):
        before[row, : len(suffix.before)] = np.frombuffer(suffix.before, np.uint8)
    order = np.argsort(before.view(f"S{width}").ravel(), kind="stable")
    differs = before[order][1:] != before[order][:-1]
    left = np.append(0, np.where(differs.any(axis=1), differs.argmax(axis=1), width))
    low, high = np.full(count, -1), np.full(count, -1)
    for back in range(width + 1):
        member = np.flatnonzero((anchor - last <= back) & (back <= anchor - first))
        if len(member) < 2:
            continue
        right_group = np.cumsum(shared < 8 + REPEAT_BYTES - back)
        left_group = np.empty(count, np.int64)
        left_group[order] = np.cumsum(left < back)
        both = right_group[member] * (count + 1) + left_group[member]
        sort = np.argsort(both, kind="stable")
        same = both[sort][1:] == both[sort][:-1]
        found = member[sort[np.append(same, False) | np.append(False, same)]]
        start = anchor[found] - back
        low[found] = start
        high[found] = np.where(high[found] < 0, start, high[found])
    return low, high


def _runs(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Sorted runs of the suffixes that a task's texts contribute, one per bucket."""
    runs: dict[int, list[Suffix]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for bucket, suffixes in runs.items():
            yield pa.RecordBatch.from_pylist([front_coded(suffixes, bucket)], RUN_SCHEMA)
        runs.clear()

    held = 0
    for batch in batches:
        for row in range(len(batch)):
            key, text = batch["key"][row].as_py(), batch["text"][row].as_py()
            for span in batch["spans"][row].as_py():
                first, last, anchor, gram = span["first"], span["last"], span["anchor"], span["grams"]
                suffix = gram.to_bytes(8, signed=True) + text[anchor : last + REPEAT_BYTES]
                before = text[first:anchor][::-1]
                runs.setdefault(gram % buckets, []).append(
                    Suffix(suffix, before, key, anchor, first, last, span["settled"])
                )
                held += len(suffix) + len(before)
            if held > RUN_BYTES:
                yield from flush()
                held = 0
    yield from flush()


RUN_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        ("shared", pa.list_(pa.int32())),
        ("rest", pa.list_(pa.binary())),
        ("before", pa.list_(pa.binary())),
        ("place", pa.list_(pa.int64())),
    ]
)


def _merge_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches found by merging the runs that a task received."""
    runs = [decoded(row) for batch in batches for row in batch.to_pylist()]
    shared, suffixes = [], []

    def settle() -> pa.RecordBatch:
        low, high = repeated_windows(suffixes, np.array(shared))
        hit = (low >= 0) & ~np.array([s.settled for s in suffixes])
        key = np.array([s.key for s in suffixes])
        columns = _stretches(key[hit], low[hit], high[hit] + REPEAT_BYTES)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "first", "last"])

    for common, suffix in merged(runs):
        if common < 8 and len(suffixes) > 50_000:
            yield settle()
            shared, suffixes = [], []
        shared.append(common)
        suffixes.append(suffix)
    if suffixes:
        yield settle()


def common_anchors(texts: DataFrame) -> np.ndarray:
    """Hashes of the anchors with the most different surroundings in a sample of the texts."""
    none = np.zeros(0, np.int64)
    sample = texts.where(F.pmod(F.xxhash64("key"), F.lit(SAMPLED_TEXTS)) == 0)
    found = (
        sample.mapInArrow(lambda batches: _local_spans(batches, none), SPANS)
        .where("content is not null")
        .groupBy("grams")
        .agg(F.count_distinct("content").alias("surroundings"))
        .where(F.col("surroundings") >= COMMON_SURROUNDINGS)
        .orderBy(F.desc("surroundings"), "grams")
        .limit(COMMON_ANCHORS)
    )
    return np.array([row.grams for row in found.collect()], np.int64)


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """Byte ranges covered by strings of ``REPEAT_BYTES`` bytes that start at least twice.

    ``texts`` has ``key`` (long, not null) and ``text`` (binary). Returns rows
    ``key``, ``first``, ``last`` (exclusive); ranges of a text may overlap.
    """
    spark = texts.sparkSession
    common = common_anchors(texts)
    local = texts.mapInArrow(lambda batches: _local_spans(batches, common), SPANS)
    spans = materialised(local.repartition("grams").mapInArrow(_shared_spans, SPANS), "spans")
    stretches = spans.where("content is null").select("key", "first", "last")
    wanted = (
        spans.where("content is not null")
        .groupBy("key")
        .agg(F.collect_list(F.struct("first", "last", "anchor", "grams", "settled")).alias("spans"))
    )
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = texts.join(wanted, "key").mapInArrow(lambda batches: _runs(batches, buckets), RUNS)
    found = runs.repartition("bucket").mapInArrow(_merge_task, "key long, first long, last long")
    return stretches.unionAll(found)


def with_repeats(documents: DataFrame, output: str = "removed") -> DataFrame:
    """Every row of ``documents`` with the byte ranges of its text that repeat.

    ``output`` is an array of ``first`` and ``last`` (exclusive), unordered and
    possibly overlapping, null if nothing repeats. A null text is empty.
    Identical rows repeat each other like different documents. Rows without an
    id, or with one that another text has too, are told apart by their text.
    """
    key, shared = unused(documents, "_key"), unused(documents, "_shared")
    hashed = documents.select("doc_id", F.xxhash64("text").alias("hash")).where("doc_id is not null")
    several = hashed.groupBy("doc_id").agg(F.min("hash").alias("least"), F.max("hash").alias("most"))
    several = materialised(several.where("least != most").select("doc_id", F.lit(True).alias(shared)), "shared-ids")
    own = F.when(F.col(shared).isNull(), F.col("doc_id").cast("long"))
    keyed = (
        documents.drop(output)
        .join(several, "doc_id", "left")
        .withColumn(key, F.coalesce(own, F.xxhash64("text", "doc_id")))
        .select(*(name for name in documents.columns if name != output), key)
    )
    texts = keyed.select(
        F.col(key).alias("key"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    )
    ranges = repeated_stretches(texts).groupBy(F.col("key").alias(key)).agg(
        F.collect_list(F.struct("first", "last")).alias(output)
    )
    return keyed.join(ranges, key, "left").drop(key)


def cut(text: bytes, ranges: list[dict[str, int]] | None) -> tuple[bytes, int]:
    """The text without the ranges, and the number of stretches removed."""
    kept, at, stretches = [], 0, 0
    end = -1
    for first, last in sorted((r["first"], min(r["last"], len(text))) for r in ranges or ()):
        if first >= last:
            continue
        if first > end:
            stretches += 1
            kept.append(text[at:first])
        end = max(end, last)
        at = end
    return b"".join([*kept, text[at:]]), stretches


def repeats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: bytes, bytes and stretches removed, and a digest of what is left."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch["text"].cast(pa.binary()), batch["removed"], strict=True):
                data = text.as_py() or b""
                kept, stretches = cut(data, ranges.as_py())
                rows.append((len(data), len(data) - len(kept), stretches, hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(c) for c in zip(*rows, strict=True)] if rows else []
            if rows:
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return with_repeats(documents).select("doc_id", "text", "removed").mapInArrow(digest, schema)


def remove_repeats(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``; all rows and columns stay.

    A character that is cut in two goes as a whole. ``n_chars`` is brought up
    to date. A null text stays null.
    """
    removed = unused(documents, "_removed")
    found = with_repeats(documents, removed)
    names = documents.columns

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                None if text.as_py() is None else cut(text.as_py(), ranges.as_py())[0].decode("utf-8", "ignore")
                for text, ranges in zip(batch["text"].cast(pa.binary()), batch[removed], strict=True)
            ]
            columns = [
                pa.array(texts, pa.string()) if name == "text" else batch[name] for name in names
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    shortened = found.mapInArrow(shorten, documents.schema)
    if "n_chars" in names:
        kind = documents.schema["n_chars"].dataType
        shortened = shortened.withColumn("n_chars", F.length("text").cast(kind))
    return shortened
