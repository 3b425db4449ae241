"""Licence notices in texts, found by votes on diagonals.

Every pair of neighbouring words of a text is joined to the places where the
same pair stands in a known notice. Pairs of a copied notice share one diagonal,
the text's word number less the notice's. Votes are counted by diagonal;
diagonals a few words apart are one notice with words added or left out. A
notice is found if enough of its pairs are there, word for word.

All of it is Spark expressions and joins.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.storage import unused

#: Phrases that name a licence, and their labels. They count only when whole.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Usual notices and their labels. They are also found when a few words differ.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa-4.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl-notice",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-notice",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: Share of a notice's word pairs that must be there.
LEAST_SHARE = 0.8
#: Words that may be added or missing between two parts of a notice.
SLACK = 3
#: Pairs are kept as the bits of a long.
MOST_PAIRS = 63
#: A word's characters, named as such: Java is several times slower at finding what isn't in a list of ranges.
WORD = r"[0-9a-z\P{ASCII}]+"


def words_of(text: F.Column) -> F.Column:
    """Lower-case words of a text: letters, digits and everything beyond ASCII; none in a null."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def word_pairs(words: F.Column) -> F.Column:
    """Each word with the next one."""
    rest = F.greatest(F.size(words) - 1, F.lit(0))
    return F.arrays_zip(F.slice(words, 1, rest).alias("one"), F.slice(words, 2, rest).alias("two"))


def template_pairs(spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, str]) -> DataFrame:
    """One row for each pair of neighbouring words of each template."""
    kinds = [(phrases, True, 0, 1.0), (notices, False, SLACK, LEAST_SHARE)]
    rows = [(text, label, *kind) for table, *kind in kinds for text, label in table.items()]
    for text, *_ in rows:
        if not 2 <= len(text.split()) <= MOST_PAIRS + 1:
            raise ValueError(f"a template has 2 to {MOST_PAIRS + 1} words: {text!r}")
    names = ["template", "label", "whole", "slack", "least"]
    templates = F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(names, row, strict=True))) for row in rows))
    return (
        spark.range(1)
        .select(F.inline(templates))
        .withColumn("pairs", F.size(F.split("template", " ")) - 1)
        .select("*", F.posexplode(word_pairs(F.split("template", " "))).alias("place", "pair"))
        .select("*", "pair.*")
    )


def find_licenses(
    documents: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """Every row of ``documents`` with ``n_words`` and its ``licenses`` in text order.

    A licence has ``first_word`` and ``last_word`` (from 0), ``label``,
    ``whole`` (a phrase rather than a notice) and ``share`` (of its word pairs
    that are there). Phrases and notices are lower-case words with single spaces.

    Texts that are null or have no words have no licences. Rows may repeat and
    ids may be null or shared: a row is known by its id and text. Columns that
    already have the new names are replaced.
    """
    kept = documents.drop("n_words", "licenses")
    row = [unused(kept, "row_a"), unused(kept, "row_b")]
    keys = [F.xxhash64("doc_id", "text"), F.xxhash64("text", F.lit(1), "doc_id")]
    hits = (
        documents.select(keys[0].alias("a"), keys[1].alias("b"), words_of(F.col("text")).alias("words"))
        .select("a", "b", F.posexplode(word_pairs(F.col("words"))).alias("at", "pair"))
        .select("a", "b", "at", "pair.*")
        .join(template_pairs(documents.sparkSession, phrases, notices), ["one", "two"])
    )
    template = ["a", "b", "template", "label", "whole", "slack", "least", "pairs"]
    bit = F.expr("shiftleft(1L, place)")
    # Repeated documents vote together; a bit says whether a pair is there, not how often.
    diagonals = (
        hits.groupBy(*template, (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.bit_or(bit).alias("found"), F.min("at").alias("first_word"), (F.max("at") + 1).alias("last_word"))
        .where(F.bit_count("found") >= F.least("pairs", F.lit(2)))
    )
    along = Window.partitionBy("a", "b", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("slack"), F.lit(True))
    share = F.bit_count("found") / F.col("pairs")
    found = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("notice", F.sum("apart").over(along))
        .groupBy(*template, "notice")
        .agg(F.bit_or("found").alias("found"), F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"))
        .where(share >= F.col("least"))
        .groupBy(F.col("a").alias(row[0]), F.col("b").alias(row[1]))
        .agg(F.array_sort(F.collect_list(F.struct("first_word", "last_word", "label", "whole", share.alias("share")))).alias("licenses"))
    )
    none = F.array().cast(found.schema["licenses"].dataType)
    return (
        kept.withColumns(dict(zip(row, keys, strict=True)))
        .withColumn("n_words", F.size(words_of(F.col("text"))).cast("long"))
        .join(found, row, "left")
        .select(*kept.columns, "n_words", F.coalesce("licenses", none).alias("licenses"))
    )


def _labels(found: F.Column) -> F.Column:
    return F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")


def license_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: words, places of licence phrases, and labels of phrases and notices."""
    phrases = F.filter("licenses", lambda found: found["whole"])
    starts = phrases["first_word"]
    return find_licenses(spark.read.parquet(f"{base_dir}/documents.parquet")).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        _labels(phrases).alias("base_labels"),
        _labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.share"), F.lit(0.0)).alias("score"),
    )
