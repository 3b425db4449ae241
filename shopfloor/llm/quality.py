"""Document quality from a line-labelling conditional random field.

Every line of a text is labelled good or bad by a linear-chain conditional
random field over cheap character statistics of the line and its two
neighbours. The forward-backward marginals, weighted by line length, give the
share of good text in a document; a logistic curve turns that share into the
document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.storage import unused

#: Bytes of text whose character classes are held in memory at once.
BLOCK_BYTES = 1 << 20
NEWLINE, SPACE = 10, 32


def _byte_classes() -> np.ndarray:
    """The character class of every byte value, an index into the names below."""
    codes = np.full(256, SYMBOL)
    codes[: SPACE + 1] = BLANK
    codes[SPACE] = SPACES
    codes[97:123], codes[65:91], codes[48:58], codes[128:] = LOWER, UPPER, DIGIT, WIDE
    codes[list(b".,;:'\"?-()")] = SENTENCE
    return codes


LOWER, UPPER, DIGIT, SENTENCE, SYMBOL, WIDE, BLANK, SPACES = range(8)
CLASSES = _byte_classes()
#: Random weights whose sum over a word tells words apart.
LETTERS = np.random.default_rng(0).integers(0, 1 << 62, 256, dtype=np.uint64)
OWN_FEATURES = 14


def _repeated_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words per line, and how many of them equal the word before them in the line."""
    inside = np.concatenate(([False], data > SPACE))
    first = np.flatnonzero(inside[1:] & ~inside[:-1])
    if not len(first):
        return np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    weight = LETTERS[data]
    weight[data <= SPACE] = 0
    word = np.add.reduceat(weight, first)
    line = np.searchsorted(starts, first, side="right") - 1
    same = (word[1:] == word[:-1]) & (line[1:] == line[:-1])
    words = np.bincount(line, minlength=len(starts))
    return words, np.bincount(line[1:][same], minlength=len(starts))


def line_statistics(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length in bytes, and the number of lines per text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == NEWLINE)
    starts = np.concatenate(([0], ends[:-1] + 1))
    length = ends - starts
    place = CLASSES[data] + np.repeat(np.arange(len(starts)) * 8, length + 1)
    counts = np.bincount(place, minlength=8 * len(starts)).reshape(-1, 8)
    share = counts / np.maximum(length, 1)[:, None]
    words, repeats = _repeated_words(data, starts)
    per_word = np.maximum(words, 1)
    own = np.stack(
        [
            share[:, LOWER],
            share[:, UPPER],
            share[:, DIGIT],
            share[:, SENTENCE],
            4 * share[:, SYMBOL],
            np.minimum(length / per_word, 30) / 10,
            np.log1p(length) / 5,
            length == 0,
            share[:, SYMBOL] > 0.05,
            share[:, UPPER] > 0.3,
            np.minimum(counts[:, SYMBOL] / per_word, 1.5),
            np.minimum(counts[:, SENTENCE] / per_word, 1.5),
            repeats / per_word,
            repeats > 0.2 * per_word,
        ],
        axis=1,
    ).astype(float)
    lines = np.array([text.count(b"\n") + 1 for text in texts])
    return own, length, lines


def with_neighbours(own: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Features of each line beside those of the lines before and after it in the same text."""
    first = np.concatenate(([0], np.cumsum(lines)[:-1]))
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first], after[first + lines - 1] = 0, 0
    edge = np.zeros((len(own), 2))
    edge[first, 0], edge[first + lines - 1, 1] = 1, 1
    return np.hstack([own, before, after, edge, np.ones((len(own), 1))])


def _messages(factor: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """For every line, the product of its text's 2x2 factors up to it, as a distribution over labels.

    Texts are cut into stretches of about the square root of the longest text's
    lines. All stretches advance together, then each text walks over its
    stretches, so a text of a million lines takes some two thousand steps.
    """
    if not len(factor):
        return np.zeros((0, 2))
    longest = int(np.ceil(np.sqrt(lines.max())))
    count = -(-lines // longest)
    leading = np.cumsum(count) - count
    turn = np.arange(count.sum()) - np.repeat(leading, count)
    begin = np.repeat(np.cumsum(lines) - lines, count) + turn * longest
    size = np.minimum(longest, np.repeat(lines, count) - turn * longest)
    product = factor / factor.sum(axis=(1, 2), keepdims=True)
    for step in range(1, longest):
        at = begin[size > step] + step
        state = product[at - 1] @ factor[at]
        product[at] = state / state.sum(axis=(1, 2), keepdims=True)
    entry = np.full((len(begin), 2), 0.5)
    for step in range(1, int(count.max())):
        at = leading[count > step] + step
        state = np.einsum("ni,nij->nj", entry[at - 1], product[begin[at] - 1])
        entry[at] = state / state.sum(axis=1, keepdims=True)
    found = np.einsum("ni,nij->nj", np.repeat(entry, size, axis=0), product)
    return found / found.sum(axis=1, keepdims=True)


def marginals(
    unary: np.ndarray, lines: np.ndarray, transition: np.ndarray, importance: np.ndarray | float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """P(good) of every line, and the expected number of each label pair.

    ``unary`` is the log weight of "good" against "bad" per line,
    ``transition`` the 2x2 log weights between neighbouring labels, and
    ``importance`` what a pair counts, by its text.
    """
    last = np.cumsum(lines) - 1
    first = last - lines + 1
    weight = np.exp(transition)
    node = np.stack([np.ones_like(unary), np.exp(np.clip(unary, -30, 30))], axis=1)
    node /= node.sum(axis=1, keepdims=True)
    ahead = weight * node[:, None, :]
    ahead[first] = node[first][:, None, :]
    forward = _messages(ahead, lines)
    behind = np.full((len(node), 2, 2), 0.5)
    behind[:-1] = node[1:, :, None] * weight.T
    behind[last] = 0.5
    backward = _messages(behind[::-1], lines[::-1])[::-1]
    followed = np.ones(len(node), bool)
    followed[last] = False
    left = np.flatnonzero(followed)
    joint = forward[left][:, :, None] * weight * (node[left + 1] * backward[left + 1])[:, None, :]
    both = forward * backward
    counts = np.repeat(np.broadcast_to(importance, len(lines)), lines - 1)
    return both[:, 1] / both.sum(axis=1), np.einsum("n,nij->ij", counts / joint.sum(axis=(1, 2)), joint)


def _stretches(data: bytes) -> Iterator[list[bytes]]:
    """Whole lines of ``data``, a bounded number of bytes at once, but for a longer line."""
    begin = 0
    while begin <= len(data):
        end = data.find(b"\n", begin + BLOCK_BYTES)
        end = len(data) if end < 0 else end
        yield [data[begin:end]]
        begin = end + 1


@dataclass(frozen=True)
class LineCrf:
    """Fitted weights: line features, label transitions, and the document score's curve."""

    weights: np.ndarray
    transition: np.ndarray
    curve: tuple[float, float]

    def good_share(self, texts: list[bytes]) -> np.ndarray:
        """Length-weighted share of good text per document."""
        lines = np.array([text.count(b"\n") + 1 for text in texts])
        first = np.concatenate(([0], np.cumsum(lines)[:-1]))
        last = first + lines - 1
        beside = self.weights[: 3 * OWN_FEATURES].reshape(3, OWN_FEATURES).T
        parts = [(own @ beside, length) for own, length, _ in map(line_statistics, _stretches(b"\n".join(texts)))]
        own, before, after = np.concatenate([part for part, _ in parts]).T
        at_first, at_last, always = self.weights[3 * OWN_FEATURES :]
        unary = own + always
        unary[1:] += np.where(np.isin(np.arange(1, len(own)), first), 0, before[:-1])
        unary[:-1] += np.where(np.isin(np.arange(len(own) - 1), last), 0, after[1:])
        unary[first] += at_first
        unary[last] += at_last
        good, _ = marginals(unary, lines, self.transition)
        weight = np.concatenate([length for _, length in parts]) + 1.0
        return np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first)

    def score(self, texts: list[bytes]) -> np.ndarray:
        slope, offset = self.curve
        return 1 / (1 + np.exp(-np.clip(slope * self.good_share(texts) + offset, -30, 30)))


def _ascend(gradient, size: int, steps: int, rate: float) -> np.ndarray:
    """Adam ascent from zero along ``gradient(parameters)``."""
    at, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        slope = gradient(at)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        at = at + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return at


def fit_line_crf(texts: list[bytes], quality: list[int], steps: int = 150) -> LineCrf:
    """Fit the field on whole documents whose lines take the document's label.

    Good and bad documents weigh the same in total, so that a rare class is
    learned too. Without both labels the score is constant: the share of good
    documents, or one half if there are none.
    """
    label = np.array(quality, dtype=float)
    width = 3 * OWN_FEATURES + 3
    if len(set(quality)) < 2:
        known = label.mean() if len(label) else 0.5
        return LineCrf(np.zeros(width), np.zeros((2, 2)), (0.0, 60.0 * (known - 0.5)))
    own, _, lines = line_statistics(texts)
    features = with_neighbours(own, lines)
    truth = np.repeat(label, lines)
    balance = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
    importance = np.repeat(balance, lines)
    observed = np.zeros((2, 2))
    np.add.at(observed, (label.astype(int), label.astype(int)), balance * (lines - 1))
    total = lines.sum()

    def gradient(at: np.ndarray) -> np.ndarray:
        good, pairs = marginals(features @ at[:width], lines, at[width:].reshape(2, 2), balance)
        slope = features.T @ (importance * (truth - good)) / total
        return np.concatenate([slope, (observed - pairs).ravel() / total]) - 1e-4 * at

    found = _ascend(gradient, width + 4, steps, 0.1)
    draft = LineCrf(found[:width], found[width:].reshape(2, 2), (1.0, 0.0))
    share = draft.good_share(texts)

    def curve_gradient(at: np.ndarray) -> np.ndarray:
        gap = label - 1 / (1 + np.exp(-np.clip(at[0] * share + at[1], -30, 30)))
        return np.array([(gap * share).mean(), gap.mean()]) - 1e-4 * at

    slope, offset = _ascend(curve_gradient, 2, 600, 0.1)
    return LineCrf(draft.weights, draft.transition, (float(slope), float(offset)))


def fitted_on(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_document_bytes: int = 50_000,
) -> LineCrf:
    """Fit on a bounded sample of labelled documents.

    At most ``max_documents`` rows, chosen by a hash of their id, are fetched;
    texts over ``max_document_bytes`` are not learned from (they are scored
    like any other). Rows without a text, id or label teach nothing.
    """
    chosen = (
        labels.select("doc_id", "quality")
        .where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_documents)
    )
    rows = (
        documents.select("doc_id", F.col("text").cast("binary").alias("text"))
        .where(F.octet_length("text") <= max_document_bytes)
        .join(F.broadcast(chosen), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "text")
        .limit(max_documents)
        .select("text", "quality")
        .toArrow()
    )
    return fit_line_crf(rows["text"].to_pylist(), rows["quality"].to_pylist())


def _blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    block, held = [], 0
    for text in texts:
        if block and held + len(text) > BLOCK_BYTES:
            yield block
            block, held = [], 0
        block.append(text)
        held += len(text)
    if block:
        yield block


def score_quality(documents: DataFrame, model: LineCrf, output: str = "score") -> DataFrame:
    """Every row of ``documents`` with its quality score (0 to 1) in ``output``.

    A null text counts as empty; an empty text gets the score of one empty
    line. A long text takes about as much time as short ones of the same size
    together, however many lines it has. Repeated rows are scored alike and all
    kept. A column that already has the output's name is replaced.
    """
    kept = documents.drop(output)
    schema = T.StructType([*kept.schema.fields, T.StructField(output, T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
            scores = [model.score(block) for block in _blocks(texts)]
            column = pa.array(np.concatenate(scores) if scores else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, output])

    return kept.mapInArrow(score, schema)


def held_out() -> F.Column:
    """True for the third of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def _model(spark: SparkSession, base_dir: str, documents: DataFrame) -> LineCrf:
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return fitted_on(documents, labels.where(~held_out()))


def quality_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document: score, the 0/1 prediction, and whether it was held out."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(documents, _model(spark, base_dir, documents))
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def keep_good_documents(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """The rows of ``documents`` whose text scores at least one half; columns unchanged."""
    model = _model(spark, base_dir, documents)
    name = unused(documents, "_score")
    return score_quality(documents, model, name).where(F.col(name) >= 0.5).drop(name)
