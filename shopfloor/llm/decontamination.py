"""Find benchmark items inside documents.

An item is cut into windows of consecutive words. A document contains a window
only if it contains the window's rarest word shingle, so documents and windows
meet on that shingle alone and are then compared word by word.

A benchmark of bounded size is sent to all tasks, and documents are never
shuffled (``benchmark_index``). A larger one is joined by Spark
(``benchmark_join``). Both find the same, and neither reads the documents more
often for a larger benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.benchmark_index import indexed_matches
from shopfloor.llm.benchmark_join import joined_matches
from shopfloor.llm.storage import unused

#: Bytes of texts and ids up to which a benchmark is sent to all tasks.
SENT_BYTES = 4 << 20


def find_leaks(documents: DataFrame, benchmark: DataFrame, name: str = "leak") -> DataFrame:
    """Every row of ``documents`` with its matches in a new column ``name``.

    The column is a struct of the number of words, the hit runs of words
    (``starts`` and ``ends``, by word) and the ids of the items found, sorted as
    strings. A null text has no words. An item without an id marks words but is
    not listed; repeated items count once. An empty benchmark matches nothing.
    """
    documents = documents.drop(name)
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")
    ).where("octet_length(text) > 0")
    size = items.agg(F.sum(F.octet_length("text") + F.coalesce(F.octet_length("item"), F.lit(0)))).first()[0] or 0
    if size > SENT_BYTES:
        return joined_matches(documents, items, name)
    return indexed_matches(documents, [(row.item, bytes(row.text)) for row in items.collect()], name)


def hit_words(matches: str = "leak") -> F.Column:
    """Number of words that lie in any matched window."""
    runs = F.zip_with(f"{matches}.starts", f"{matches}.ends", lambda start, end: end - start)
    return F.aggregate(runs, F.lit(0).cast("long"), lambda total, run: total + run)


def leak_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and a digest of the items found."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return (
        find_leaks(documents, benchmark)
        .select("doc_id", "leak.n_words", hit_words().alias("n_hit"), "leak.items")
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
        )
    )


def drop_leaked_documents(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """The rows of ``documents`` without any benchmark window; columns unchanged."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    name = unused(documents, "_leak")
    return find_leaks(documents, benchmark, name).where(F.size(f"{name}.starts") == 0).select(*documents.columns)
