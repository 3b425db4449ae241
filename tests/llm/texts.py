"""Small documents for the tests; all of them are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

SYLLABLES = ["ba", "do", "ki", "lo", "mer", "nu", "pra", "si", "tol", "ve", "wan", "zu"]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Words in lines of a dozen, the same for the same seed."""
    draw = random.Random(seed)
    found = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(found[i : i + 12]).capitalize() + "." for i in range(0, words, 12))


#: Texts that operators must bear: missing, empty, blank, without words, odd characters, one long word.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "?!",
    "é",
    "日本語 😀 ñandú x",
    "a\x00b\r\nc",
    "▁ <s> <|endoftext|>  x",
    "x" * 30_000,
    prose(1, 8_000),
]


def documents(spark, texts, **extra):
    """A documents table of these texts, with further constant columns."""
    rows = [(n, text, "en", "web", None if text is None else len(text)) for n, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, COLUMNS)
    return frame.withColumns({name: F.lit(value) for name, value in extra.items()})


def odd_documents(spark, **extra):
    """Odd texts, a repeated row, and rows with nulls in every column."""
    table = documents(spark, ODD_TEXTS, **extra)
    empty = spark.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema))
    return table.unionByName(table.where("doc_id in (0, 9)")).unionByName(empty)
