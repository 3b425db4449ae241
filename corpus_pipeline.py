"""Prepare a training corpus: five stages from raw documents to piece ids.

Each stage takes ``(spark, documents, base_dir)`` and returns a DataFrame. A
stage's result is written as Parquet in the cluster's shared folder and read
back as the next one's documents, so a lost executor never repeats earlier
stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.llm.decontamination import drop_leaked_documents
from shopfloor.llm.pieces import encode_documents
from shopfloor.llm.quality import keep_good_documents
from shopfloor.llm.repeats import remove_repeats
from shopfloor.llm.simhash import keep_one_of_each_group
from shopfloor.llm.storage import materialised

STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", remove_repeats),
    ("benchmark_leaks", drop_leaked_documents),
    ("piece_ids", encode_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents of ``base_dir`` after all stages, as piece ids."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        documents = materialised(stage(spark, documents, base_dir), f"corpus-{name}")
    return documents
