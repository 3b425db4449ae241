"""Token totals by source, language and tokenizer, kept up to date by changes.

Every change to a document becomes signed entries: an insert adds its tokens, a
deletion takes away what the document had, and a revision does both. Totals are
sums of entries, so a batch adds its own sums and nothing is counted again.

A batch is committed by one small file that holds its sums and names the run
that wrote its entries. Entries of a run that was stopped before are ignored, and
the batch can be run again; a batch that is committed is skipped.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import pyarrow as pa
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How this tokenizer family splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]
ENTRY = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long, attempt string, part int"
COMMIT = "source string, lang string, tokenizer string, documents long, tokens long, attempt string, batch string"
#: Entries are kept in so many parts by a hash of the id; a batch reads the parts of its documents.
PARTS = 64


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def count_tokens(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``documents`` with the number of ``tokens`` in place of ``text``; none in a null text."""
    rest = [name for name in documents.columns if name not in ("text", "tokens")]
    schema = documents.select(*rest).withColumn("tokens", F.lit(0).cast("long")).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            sizes = [len(encoding.encode_ordinary(text.as_py() or "")) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in rest), pa.array(sizes, pa.int64())], [*rest, "tokens"])

    return documents.select(*rest, "text").mapInArrow(count, schema)


class TokenTotals:
    """Totals kept in ``folder``, a path or URI that all executors reach."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _written(self, frame: DataFrame, name: str) -> DataFrame:
        """``frame`` written once, so that what reads it twice doesn't compute it twice."""
        frame.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(frame.schema).parquet(f"{self.folder}/{name}")

    def _commits(self) -> DataFrame:
        """Sums of all batches; of runs that committed a batch at the same time only one counts."""
        commits = self._read("commits", COMMIT)
        first = commits.groupBy("batch", "tokenizer").agg(F.min("attempt").alias("attempt"))
        return commits.join(first, ["batch", "tokenizer", "attempt"], "left_semi")

    def totals(self) -> DataFrame:
        """``documents`` and ``tokens`` by source, language and tokenizer, without empty groups."""
        sums = self._commits().groupBy(*KEYS)
        return sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
            "documents != 0 or tokens != 0"
        )

    def _entries(self, changed: DataFrame, tokenizer: str) -> DataFrame:
        """Committed entries of the documents in ``changed``, read from their parts of the ids alone."""
        parts = [row.part for row in changed.select("part").distinct().collect()]
        return (
            self._read("entries", ENTRY)
            .where(F.col("part").isin(parts) & (F.col("tokenizer") == tokenizer))
            .join(self._commits().select("attempt").distinct(), "attempt", "left_semi")
            .join(changed.select("doc_id").distinct(), "doc_id", "left_semi")
        )

    def apply(self, batch: str, changes: DataFrame, ranks: bytes, tokenizer: str) -> bool:
        """Apply a batch of changes once for each tokenizer; returns whether it was new.

        ``changes`` has ``doc_id``, ``sequence``, ``source``, ``lang``, ``text``
        and ``deleted``. A row inserts a document or revises an earlier one under
        the same tokenizer; ``deleted`` takes it away. Of several rows for one
        document the one with the highest ``sequence`` counts; of rows that share
        that too, one that deletes, then the one with the most tokens. Batches are
        applied in the order of calls. A document without an id is counted but
        can't be revised.
        """
        if not re.fullmatch(r"[\w.-]+", batch):
            raise ValueError("a batch is named by letters, digits, '.', '-' and '_'")
        if self._commits().where((F.col("batch") == batch) & (F.col("tokenizer") == tokenizer)).limit(1).count():
            return False
        attempt = uuid4().hex
        removed = F.coalesce("deleted", F.lit(False))
        text = F.when(~removed, F.col("text")).alias("text")
        read = changes.select("doc_id", "sequence", "source", "lang", removed.alias("deleted"), text)
        counted = self._written(count_tokens(read, ranks), f"counts/{attempt}")
        latest = F.max(F.struct("sequence", "deleted", "tokens", "source", "lang")).alias("row")
        named = counted.where("doc_id is not null").groupBy("doc_id").agg(latest).select("doc_id", "row.*")
        part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")
        rows = named.unionByName(counted.where("doc_id is null")).withColumn("part", part)
        changed = self._written(rows, f"changes/{attempt}")
        gone = (
            self._entries(changed, tokenizer)
            .groupBy("doc_id", "part", *KEYS)
            .agg((-F.sum("documents")).alias("documents"), (-F.sum("tokens")).alias("tokens"))
            .where("documents != 0 or tokens != 0")
        )
        one = F.lit(1).cast("long").alias("documents")
        come = changed.where("not deleted").select(
            "doc_id", "part", "source", "lang", F.lit(tokenizer).alias("tokenizer"), one, "tokens"
        )
        entries = come.unionByName(gone).withColumn("attempt", F.lit(attempt))
        entries.repartition("part").write.mode("append").partitionBy("part").parquet(f"{self.folder}/entries")
        sums = (
            self._read("entries", ENTRY)
            .where(F.col("attempt") == attempt)
            .groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        )
        # A batch that changes nothing is committed too.
        nothing = self.spark.range(1).select(F.lit(tokenizer).alias("tokenizer"), *(F.lit(0).cast("long").alias(n) for n in ("documents", "tokens")))
        commit = sums.unionByName(nothing, allowMissingColumns=True).withColumns({"attempt": F.lit(attempt), "batch": F.lit(batch)})
        commit.coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        return True
