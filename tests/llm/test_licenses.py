"""Licence notices, against a search by hand."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shopfloor.llm import licenses
from tests.llm.texts import documents, odd_documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _found(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_phrases_match_brute_force(spark):
    """Made-up texts of licence words in any order, and whole phrases at both ends."""
    draw = random.Random(3)
    parts = ["GNU", "general", "Public", "License", "apache", "CC", "by", "MIT", "x", "license,", "CC-BY", "é", "gnu General public LICENSE"]
    texts = [" ".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(200)]
    texts += ["MIT License", "a mit license", "MITlicense", "cc\n\nby", "cc by" * 3]
    rows = _found(licenses.find_licenses(documents(spark, texts)))
    for doc, text in enumerate(texts):
        words = WORD.findall(text.lower())
        want = sorted(
            (at, label)
            for phrase, label in licenses.PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        )
        assert [(f.first_word, f.label) for f in rows[doc].licenses if f.whole] == want, text
        assert rows[doc].n_words == len(words)


def test_words_end_at_any_other_character(spark):
    """Every ASCII character between two letters, and some beyond ASCII: these are all part of words."""
    between = [*map(chr, range(128)), "\x80", "é", "İ", "\u2028", "\ufffd", "日", "😀", "\U0010ffff"]
    rows = _found(licenses.find_licenses(documents(spark, [f"a{c}b" for c in between])))
    assert [rows[n].n_words for n in range(len(between))] == [1 if c.isalnum() or ord(c) > 127 else 2 for c in between]


def test_words_are_paired_by_compiled_code(spark):
    """Spark compiles arrays_zip, but interprets the function given to zip_with for each word."""
    plan = licenses.find_licenses(documents(spark, ["MIT License"]))._jdf.queryExecution().toString()
    assert "arrays_zip" in plan and "zip_with" not in plan


def test_notices_bear_small_changes(spark):
    notice = next(text for text, label in licenses.NOTICES.items() if label == "mit-notice")
    words = notice.split()
    longer = " ".join([*words[:6], "and", "without", "fee", *words[6:]])
    shorter = " ".join([*words[:5], *words[7:]])
    scattered = " ".join(reversed(words))
    texts = [f"{prose(1, 50)} {text}. {prose(2, 40)}" for text in (notice, longer, shorter, scattered, " ".join(words[:8]))]
    rows = _found(licenses.find_licenses(documents(spark, [*texts, f"{notice} {prose(3, 9)} {longer}"])))
    labels = {doc: [f.label for f in row.licenses] for doc, row in rows.items()}
    assert labels == {0: ["mit-notice"], 1: ["mit-notice"], 2: ["mit-notice"], 3: [], 4: [], 5: ["mit-notice"] * 2}
    assert rows[0].licenses[0].share == 1 and rows[0].licenses[0].last_word - rows[0].licenses[0].first_word == len(words) - 1
    assert rows[1].licenses[0].share < 1


def test_odd_documents_and_templates(spark):
    odd = odd_documents(spark, n_words="x", licenses=1, row_a=2, label="y", at=3)
    rows = licenses.find_licenses(odd).collect()
    assert len(rows) == odd.count() and not any(row.licenses for row in rows)
    shared = documents(spark, ["MIT License", "none"]).withColumn("doc_id", F.lit(None).cast("long"))
    repeated = shared.unionByName(shared)
    assert sorted(len(row.licenses) for row in licenses.find_licenses(repeated).collect()) == [0, 0, 1, 1]
    assert licenses.find_licenses(odd.limit(0)).collect() == []
    with pytest.raises(ValueError):
        licenses.find_licenses(odd, {"word": "too-short"})


def test_report_of_a_table(spark, tmp_path):
    documents(spark, ["Under the MIT license or the Apache License.", None, "Licensed under CC BY-NC 4.0."]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(map(tuple, licenses.license_scan_job(spark, str(tmp_path)).collect()))
    assert rows == [
        (0, 8, 2, 2, 6, "apache,mit", "apache,mit", 1.0),
        (1, 0, 0, None, None, "", "", 0.0),
        (2, 7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc-4.0", 1.0),
    ]
