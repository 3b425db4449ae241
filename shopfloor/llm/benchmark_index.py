"""Benchmark windows in memory, to compare with documents that stay where they are.

An item is cut into windows of consecutive words; a window's tokens are its
word shingles. A document contains a window only if it contains every token,
so it is enough to look for one: the one that is rarest over all documents. A
token found at a place fixes where the whole window must lie; windows that
would begin or end outside the text are dropped, and the rest are compared word
by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Document text whose words are held at once, in bytes, but for a longer text.
BATCH_BYTES = 1 << 20

#: ASCII letters in lower case, digits and all non-ASCII bytes; the rest ends a word.
WORD_BYTES = bytes(
    code if chr(code).isdigit() or 97 <= code <= 122 or code >= 128 else code + 32 if 65 <= code <= 90 else 32
    for code in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Words of a text, with ASCII letters in lower case."""
    return text.translate(WORD_BYTES).split()


@dataclass(frozen=True)
class Lookup:
    """Which windows a token may belong to, and where in them: by token, in compressed rows."""

    tokens: np.ndarray
    first: np.ndarray
    window: np.ndarray
    offset: np.ndarray


class WindowIndex:
    """Windows of benchmark items, as numbers for words."""

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]]) -> None:
        texts = [(item, words_of(text or b"")) for item, text in items]
        self.vocabulary = {w: n for n, w in enumerate(sorted(set(chain(*(t for _, t in texts)))), 1)}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, words in texts:
            numbers = tuple(map(self.vocabulary.__getitem__, words))
            for start in range(max(1, len(numbers) - WINDOW_WORDS + 1) if numbers else 0):
                owners[numbers[start : start + WINDOW_WORDS]].update([] if item is None else [item])
        self.items = sorted(set(chain(*owners.values())))
        place = {item: n for n, item in enumerate(self.items)}
        self.length = np.array([len(window) for window in owners], np.int64)
        self.words = np.zeros((len(owners), WINDOW_WORDS), np.int64)
        for row, window in enumerate(owners):
            self.words[row, : len(window)] = window
        owned = [sorted(map(place.__getitem__, names)) for names in owners.values()]
        self.first_item = np.concatenate(([0], np.cumsum([len(names) for names in owned]))).astype(np.int64)
        self.item = np.array(list(chain(*owned)), np.int64)
        self.base = len(self.vocabulary) + 1
        self.lookups: dict[int, Lookup] = {}

    def tokens(self, numbers: np.ndarray, size: int) -> np.ndarray:
        """The shingle that starts at each word, 0 where it has a word that no item has."""
        count = max(0, len(numbers) - size + 1)
        token, known = np.zeros(count, np.int64), np.ones(count, bool)
        for shift in range(size):
            word = numbers[shift : shift + count]
            token = token * self.base + word
            known &= word > 0
        return np.where(known, token, 0)

    def _window_tokens(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows whose shingles have ``size`` words, and their tokens by offset."""
        rows = np.flatnonzero(np.minimum(self.length, SHINGLE_WORDS) == size)
        flat = [self.tokens(self.words[row, : self.length[row]], size) for row in rows]
        table = np.zeros((len(rows), WINDOW_WORDS), np.int64)
        for row, tokens in enumerate(flat):
            table[row, : len(tokens)] = tokens
        return rows, table

    def sizes(self) -> list[int]:
        return np.unique(np.minimum(self.length, SHINGLE_WORDS)).tolist()

    def all_tokens(self) -> dict[int, np.ndarray]:
        """Every token of the items, sorted, by shingle size."""
        found = {size: np.unique(self._window_tokens(size)[1]) for size in self.sizes()}
        return {size: tokens[tokens > 0] for size, tokens in found.items()}

    def choose_rarest(self, counts: dict[int, np.ndarray]) -> None:
        """Keep each window's rarest token, given how often documents have ``all_tokens``."""
        every = self.all_tokens()
        for size in self.sizes():
            rows, table = self._window_tokens(size)
            known = np.searchsorted(every[size], table)
            often = np.where(table > 0, counts[size][np.minimum(known, len(every[size]) - 1)], np.iinfo(np.int64).max)
            offset = often.argmin(axis=1)
            token = table[np.arange(len(rows)), offset]
            order = np.argsort(token, kind="stable")
            tokens, first = np.unique(token[order], return_index=True)
            self.lookups[size] = Lookup(tokens, np.append(first, len(order)), rows[order], offset[order])

    def numbers(self, words: Iterable[bytes], count: int) -> np.ndarray:
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, count)

    def occurrences(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur: start in ``numbers`` and window.

        Texts in ``numbers`` are parted by a zero, which no window holds.
        """
        starts, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size, lookup in self.lookups.items():
            tokens = self.tokens(numbers, size)
            at = np.flatnonzero(tokens)
            row = np.minimum(np.searchsorted(lookup.tokens, tokens[at]), len(lookup.tokens) - 1)
            same = lookup.tokens[row] == tokens[at]
            at, row = at[same], row[same]
            count = np.diff(lookup.first)[row]
            entry = np.repeat(lookup.first[row], count) + (
                np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            )
            window = lookup.window[entry]
            start = np.repeat(at, count) - lookup.offset[entry]
            inside = (start >= 0) & (start + self.length[window] <= len(numbers))
            start, window = start[inside], window[inside]
            for word in range(WINDOW_WORDS):
                place = np.minimum(start + word, len(numbers) - 1)
                equal = (numbers[place] == self.words[window, word]) | (word >= self.length[window])
                start, window = start[equal], window[equal]
            starts.append(start)
            windows.append(window)
        return np.concatenate(starts), np.concatenate(windows)


def batches_of_words(texts: list[bytes]) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Words of consecutive texts, a bounded number of bytes at once, with the first text's place."""
    begin, block, held = 0, [], 0
    for place, text in enumerate(texts):
        if block and held + len(text) > BATCH_BYTES:
            yield begin, block
            begin, block, held = place, [], 0
        block.append(words_of(text))
        held += len(text)
    if block:
        yield begin, block


def _numbered(index: WindowIndex, block: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All words of a block as numbers with a zero after each text, and where each text starts."""
    sizes = np.array([len(words) + 1 for words in block])
    flat = chain.from_iterable(chain(words, (b"",)) for words in block)
    return index.numbers(flat, int(sizes.sum())), np.concatenate(([0], np.cumsum(sizes)))


def token_counts(documents: DataFrame, index: WindowIndex) -> dict[int, np.ndarray]:
    """How often all documents together have each token of the items."""
    every = index.all_tokens()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(tokens), np.int64) for size, tokens in every.items()}
        for batch in batches:
            texts = [text or b"" for text in batch["text"].to_pylist()]
            for _, block in batches_of_words(texts):
                numbers, _ = _numbered(index, block)
                for size, tokens in every.items():
                    found = index.tokens(numbers, size)
                    found = found[found > 0]
                    row = np.minimum(np.searchsorted(tokens, found), len(tokens) - 1)
                    totals[size] += np.bincount(row[tokens[row] == found], minlength=len(tokens))
        for size, total in totals.items():
            row = np.flatnonzero(total)
            columns = [pa.array(np.full(len(row), size)), pa.array(row), pa.array(total[row])]
            yield pa.RecordBatch.from_arrays(columns, ["size", "token", "n"])

    counted = (
        documents.select(F.col("text").cast("binary").alias("text"))
        .mapInArrow(count, "size long, token long, n long")
        .groupBy("size", "token")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = {size: np.zeros(len(tokens), np.int64) for size, tokens in every.items()}
    for size, total in totals.items():
        mine = counted.filter(pa.compute.equal(counted["size"], size))
        total[mine["token"].to_numpy()] = mine["n"].to_numpy()
    return totals


MATCHES = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("starts", T.ArrayType(T.LongType())),
        T.StructField("ends", T.ArrayType(T.LongType())),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def _lists(values: np.ndarray | list[str], owner: np.ndarray, count: int, kind: pa.DataType) -> pa.Array:
    """One list per owner from values sorted by owner."""
    offsets = np.searchsorted(owner, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def _block_matches(index: WindowIndex, block: list[list[bytes]]) -> pa.StructArray:
    """Word counts, hit runs of words, and items of a block of texts."""
    numbers, first = _numbered(index, block)
    start, window = index.occurrences(numbers)
    change = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + index.length[window], -1)
    hit = np.concatenate(([False], np.cumsum(change)[:-1] > 0, [False]))
    begins, ends = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(~hit[1:] & hit[:-1])
    owner = np.searchsorted(first, begins, side="right") - 1
    count = np.diff(index.first_item)[window]
    entry = np.repeat(index.first_item[window], count) + (
        np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    )
    text = np.repeat(np.searchsorted(first, start, side="right") - 1, count)
    pairs = np.unique(text * max(1, len(index.items)) + index.item[entry])
    text, item = np.divmod(pairs, max(1, len(index.items)))
    columns = [
        pa.array(np.diff(first) - 1),
        _lists(begins - first[owner], owner, len(block), pa.int64()),
        _lists(ends - first[owner], owner, len(block), pa.int64()),
        _lists([index.items[i] for i in item.tolist()], text, len(block), pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, names=MATCHES.names)


def indexed_matches(documents: DataFrame, items: list[tuple[str | None, bytes | None]], name: str) -> DataFrame:
    """``documents`` with a new column ``name`` of matches; the items are sent to all tasks."""
    index = WindowIndex(items)
    index.choose_rarest(token_counts(documents, index))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]
            for begin, block in batches_of_words(texts):
                part = batch.slice(begin, len(block))
                columns = [*part.columns, _block_matches(index, block)]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, name])

    return documents.mapInArrow(match, T.StructType([*documents.schema.fields, T.StructField(name, MATCHES)]))
