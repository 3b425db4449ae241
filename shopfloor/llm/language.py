"""Language of a text by naive Bayes over hashed character n-grams.

The model is a matrix of log-probabilities, a row for each hash value and a
column for each language. It is small and travels with the tasks. A text's
score in a language is the sum of the rows that its n-grams hash to, weighted by
how often they occur, so each batch of texts is a sparse product. A further column
stands for languages that weren't learned: there, all hash values are equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3)
HASH_BITS = 15
#: Weight of all languages' n-grams in each language's, so that no language is likelier for n-grams that it lacks.
SHARED = 0.05
#: Share of texts expected to be in a language that wasn't learned.
UNKNOWN = 1e-6
#: Characters whose n-grams are hashed at once; longer texts are added up in parts.
BLOCK_CHARS = 1 << 20


def ngram_rows(codes: np.ndarray, size: int) -> np.ndarray:
    """Matrix row of the n-gram that starts at each character."""
    mixed = np.full(max(0, len(codes) - size + 1), size, np.uint32)
    for shift in range(size):
        mixed = (mixed ^ codes[shift : shift + len(mixed)]) * np.uint32(0x9E3779B1)
    return mixed >> np.uint32(32 - HASH_BITS)


def _parts(text: str) -> Iterator[np.ndarray]:
    """Lower-case character codes of a text in parts that overlap by an n-gram less one."""
    overlap = max(NGRAM_SIZES) - 1
    for start in range(0, max(1, len(text) - overlap), BLOCK_CHARS):
        part = text[start : start + BLOCK_CHARS + overlap].lower()
        yield np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)


def ngram_counts(text: str) -> np.ndarray:
    """How often a text's n-grams hash to each row."""
    counts = np.zeros(1 << HASH_BITS, np.int64)
    for codes in _parts(text):
        for size in NGRAM_SIZES:
            counts += np.bincount(ngram_rows(codes, size), minlength=len(counts))
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the log-probability of each hash value in each, and that of each language.

    Both arrays have a last entry for languages that weren't learned.
    """

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest learned language of each text and its posterior probability.

        That is low for a text unlike any learned. A text without a letter is undetermined, with score 0, like any text
        if no language was learned.
        """
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        known = [i for i, text in enumerate(texts) if self.languages and any(map(str.isalpha, text))]
        for begin, block in _blocks([texts[i] for i in known]):
            total = self._log_odds(block) + self.priors
            total -= total.max(axis=1, keepdims=True)
            chance = np.exp(total)
            chance /= chance.sum(axis=1, keepdims=True)
            best = chance[:, :-1].argmax(axis=1)
            for row, choice in enumerate(best.tolist()):
                place = known[begin + row]
                names[place], scores[place] = self.languages[choice], chance[row, choice]
        return names, scores

    def _log_odds(self, texts: list[str]) -> np.ndarray:
        """Log-likelihood of each text in each language."""
        total = np.zeros((len(texts), len(self.priors)))
        parts = [(row, codes) for row, text in enumerate(texts) for codes in _parts(text)]
        codes = np.concatenate([codes for _, codes in parts])
        ends = np.cumsum([len(codes) for _, codes in parts])
        owner = np.repeat([row for row, _ in parts], np.diff(np.append(0, ends)))
        for size in NGRAM_SIZES:
            rows = ngram_rows(codes, size)
            inside = np.ones(len(codes), bool)
            for back in range(1, size):
                inside[ends[ends >= back] - back] = False
            inside = inside[: len(rows)]
            place = rows[inside].astype(np.int64) + (owner[: len(rows)][inside] << HASH_BITS)
            _add_products(total, place, self.weights)
        return total


def _add_products(total: np.ndarray, place: np.ndarray, weights: np.ndarray) -> None:
    """Add to each text's totals the weights of its rows; ``place`` is text and row in one."""
    text, row = place >> HASH_BITS, place & ((1 << HASH_BITS) - 1)
    for language in range(weights.shape[1]):
        total[:, language] += np.bincount(text, weights[row, language], minlength=len(total))


def _blocks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts with a bounded number of characters, but for a longer text."""
    begin, held = 0, 0
    for place, text in enumerate(texts):
        if place > begin and held + len(text) > BLOCK_CHARS:
            yield begin, texts[begin:place]
            begin, held = place, 0
        held += len(text)
    if texts:
        yield begin, texts[begin:]


def fit_languages(documents: DataFrame, max_rows: int = 3000, max_chars: int = 50_000) -> LanguageModel:
    """Learn from at most about ``max_rows`` texts of each value of ``lang``.

    Rows are chosen by a hash of their id and text; texts over ``max_chars`` and rows
    without text or language teach nothing. The n-grams are counted where the
    texts are, and only the sums come to the caller.
    """
    usable = documents.where(F.col("lang").isNotNull() & (F.length("text") <= max_chars))
    texts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not texts:
        return LanguageModel([], np.zeros((1 << HASH_BITS, 1)), np.zeros(1))
    shares = {lang: max_rows / count for lang, count in texts.items()}
    limit = F.element_at(F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)), F.col("lang"))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < limit * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                sums[lang] = sums.get(lang, 0) + ngram_counts(text)
        for lang, counts in sums.items():
            row = np.flatnonzero(counts)
            columns = [pa.array([lang] * len(row), pa.string()), pa.array(row), pa.array(counts[row])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "row", "n"])

    counted = (
        chosen.select("lang", "text")
        .mapInArrow(count, "lang string, row long, n long")
        .groupBy("lang", "row")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(texts)
    counts = np.zeros((1 << HASH_BITS, len(languages)))
    column = {lang: n for n, lang in enumerate(languages)}
    counts[counted["row"].to_numpy(), [column[lang] for lang in counted["lang"].to_pylist()]] = counted["n"].to_numpy()
    even = np.full((len(counts), 1), 1 / len(counts))
    own = counts / np.maximum(counts.sum(axis=0), 1)
    shared = 0.9 * own.mean(axis=1, keepdims=True) + 0.1 * even
    weights = np.log(np.hstack([(1 - SHARED) * own + SHARED * shared, even]))
    often = np.array([texts[lang] for lang in languages])
    return LanguageModel(languages, weights, np.log(np.append((1 - UNKNOWN) * often / often.sum(), UNKNOWN)))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Every row of ``documents`` with ``lang_pred`` and ``score`` (0 to 1) from its whole text.

    A text that is null or has no letter is ``und`` with score 0. Columns that
    already have these names are replaced; repeated rows are all kept.
    """
    kept = documents.drop("lang_pred", "score")
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    schema = T.StructType([*kept.schema.fields, *added])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = model.predict([text or "" for text in batch["text"].to_pylist()])
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(identify, schema)


def held_out() -> F.Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, with the model's certainty and whether it was held out."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = fit_languages(documents.where(F.col("doc_id").isNotNull() & ~held_out()))
    found = identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
