"""Benchmark leaks, tokenizers, token files, token totals and URL lists."""

import os
import random
import re
import time

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.llm import decontamination, pieces, token_counts, token_files, url_filters
from tests.llm.texts import ODD_TEXTS, documents, odd_documents, prose

FOLDER = os.environ["TOKENIZER_DIR"]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


@pytest.mark.parametrize("sent_bytes", [1 << 20, 0], ids=["sent", "joined"])
def test_leaks_match_brute_force(spark, monkeypatch, sent_bytes):
    """Items of all lengths, whole or cut, inside other text, with a small and a large benchmark."""
    monkeypatch.setattr(decontamination, "SENT_BYTES", sent_bytes)
    draw = random.Random(2)
    items = [(n, prose(500 + n, 4 * n + 1)) for n in range(12)] + [(3, prose(503, 13)), (20, None), (None, prose(77, 30))]
    texts = list(ODD_TEXTS)
    for _ in range(60):
        words = _words(draw.choice(items)[1])
        at = draw.randint(0, max(0, len(words) - 9))
        texts.append(f"{prose(draw.randrange(999), 9)} {' '.join(words[at : at + draw.randint(5, 25)]).upper()}; {prose(1, 5)}")
    found = decontamination.find_leaks(
        documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    ).select("doc_id", "leak.*", decontamination.hit_words().alias("hit"))
    windows = {}
    for item, text in items:
        words = _words(text)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(item)
    for row in found.collect():
        words, hit, names = _words(texts[row.doc_id]), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    names |= windows[tuple(words[at : at + size])]
        assert (row.n_words, row.hit) == (len(words), len(hit))
        assert row["items"] == sorted(str(n) for n in names if n is not None)
        assert row.starts == sorted(n for n in hit if n - 1 not in hit)
        assert row.ends == sorted(n + 1 for n in hit if n + 1 not in hit)


@pytest.mark.parametrize("sent_bytes", [1 << 20, 0], ids=["sent", "joined"])
def test_leaks_in_odd_tables(spark, monkeypatch, sent_bytes):
    monkeypatch.setattr(decontamination, "SENT_BYTES", sent_bytes)
    odd = odd_documents(spark, leak=1, item_id=2, key=3, window=4, _key=5)
    none = spark.createDataFrame([], "item_id long, text string")
    rows = decontamination.find_leaks(odd, none).collect()
    assert len(rows) == odd.count() and not any(row.leak.starts for row in rows)
    item = spark.createDataFrame([(1, "é")], "item_id long, text string")
    found = decontamination.find_leaks(odd, item)
    assert found.columns == [name for name in odd.columns if name != "leak"] + ["leak"]
    assert sum(bool(row.leak.starts) for row in found.collect()) == 1


def test_a_larger_benchmark_reads_documents_no_more_often(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SENT_BYTES", 1000)
    table = documents(spark, [prose(n, 40) for n in range(20)])
    rows_read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    reads = []
    for size in (10, 200):
        items = spark.createDataFrame([(n, prose(n, 30)) for n in range(size)], "item_id long, text string")
        before = rows_read.value
        assert len(decontamination.find_leaks(table.mapInArrow(count, table.schema), items).collect()) == 20
        reads.append(rows_read.value - before)
    assert reads == [60, 60]


def test_pieces_match_the_library():
    codec = pieces.PieceTransducer(pieces.read_model())
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, pieces.MODEL_FILE))
    draw = random.Random(4)
    parts = ["the", "ing", "a", " ", "  ", "\n", ".", "'s", "é", "語", "12", "==", "▁", "<s>", "zz", "\t"]
    texts = [text or "" for text in ODD_TEXTS] + ["".join(draw.choices(parts, k=20)) for _ in range(3000)]
    for text in texts:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text), text
        assert codec.decode(ids) == text.replace("▁", " ")


def test_a_very_long_word_takes_no_longer_than_many_short_ones():
    codec = pieces.PieceTransducer(pieces.read_model())
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, pieces.MODEL_FILE))
    draw = random.Random(8)
    word = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))
    start = time.process_time()
    ids = codec.encode(word)
    assert time.process_time() - start < 30 and codec.decode(ids) == word
    assert codec.encode(word[:20_000]).tolist() == library.encode(word[:20_000])


def test_piece_ids_of_odd_documents(spark):
    odd = odd_documents(spark, ids=1, decodes="no")
    rows = pieces.encode_texts(odd, pieces.read_model()).collect()
    assert len(rows) == odd.count() and all(row.ids == [] for row in rows if row.n_chars in (None, 0))
    assert [row.doc_id for row in rows if not row.decodes] == [7]


def test_packed_ids_round_trip():
    draw = np.random.default_rng(0)
    for size in (0, 1, 1023, 1024, 5000):
        for top in (1, 2, 300, 50_000, 1 << 20, 1 << 32):
            ids = draw.integers(0, top, size)
            words, first, escapes = token_files.pack(ids)
            back = token_files.unpack(words, first, size)
            back[escapes] = ids[escapes]
            assert (back == ids).all()


def test_token_files_hold_what_the_library_encodes(spark, tmp_path):
    texts = [*ODD_TEXTS, *(prose(n, 200) for n in range(30))]
    model = pieces.read_model(name=token_files.TOKENIZER_FILE)
    folder = f"file://{tmp_path}/ids"
    token_files.write_token_files(documents(spark, texts, ids=1).repartition(3), model, folder)
    library, start = Tokenizer.from_buffer(model), 0
    rows = sorted(token_files.read_token_files(spark, folder).collect())
    for row, text in zip(rows, texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_OF_DOCUMENT]
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_folders_are_named_as_spark_names_them():
    assert token_files.file_system("s3a://bucket/ids?region=eu-west-1")[1] == "bucket/ids"
    assert token_files.file_system("dbfs:/run/ids")[1] == "/dbfs/run/ids"
    assert token_files.file_system("file:///run/ids")[1] == token_files.file_system("/run/ids")[1] == "/run/ids"


def test_token_files_of_odd_and_empty_tables(spark, tmp_path):
    model = pieces.read_model(name=token_files.TOKENIZER_FILE)
    odd = odd_documents(spark)
    for name, table in (("odd", odd), ("none", odd.limit(0))):
        token_files.write_token_files(table, model, f"file://{tmp_path}/{name}")
        back = token_files.read_token_files(spark, f"file://{tmp_path}/{name}")
        assert sorted(r.doc_id or -1 for r in back.collect()) == sorted(r.doc_id or -1 for r in table.collect())


def test_token_totals_follow_changes(spark, tmp_path):
    """Made-up changes: inserts, revisions, deletions, several of them in one batch, and batches run twice."""
    ranks = pieces.read_model(name=token_counts.RANKS_FILE)
    totals = token_counts.TokenTotals(spark, f"file://{tmp_path}/totals")
    columns = "doc_id long, sequence int, source string, lang string, text string, deleted boolean"

    def apply(batch, *rows, tokenizer="v1"):
        return totals.apply(batch, spark.createDataFrame(rows, columns), ranks, tokenizer)

    def now(tokenizer="v1"):
        return {(r.source, r.lang): (r.documents, r.tokens) for r in totals.totals().collect() if r.tokenizer == tokenizer}

    assert now() == {}
    first = [(1, 1, "a", "en", "one two", False), (2, 1, "a", None, "three", None), (3, 1, "b", "en", None, False)]
    assert apply("load", *first, first[0], (None, None, "a", "en", "no id", False))
    want = {("a", "en"): (2, 4), ("a", None): (1, 1), ("b", "en"): (1, 0)}
    assert now() == want and not apply("load", *first) and now() == want
    assert apply("load", first[0], tokenizer="v2") and now("v2") == {("a", "en"): (1, 2)} and now() == want
    assert apply("next", (1, 2, "b", "en", "one two three", False), (2, 2, None, None, None, True), (9, 2, None, None, None, True))
    assert now() == {("a", "en"): (1, 2), ("b", "en"): (2, 3)}
    # The latest change counts: a revision and then a deletion, a text made longer and then shorter, a return.
    both = [(1, 3, "b", "en", "one two three four", False), (1, 4, None, None, None, True)]
    assert apply("both", *both, (3, 3, "b", "en", "one two three", False), (3, 4, "b", "en", "one", False))
    assert now() == {("a", "en"): (1, 2), ("b", "en"): (1, 1)}
    assert apply("back", (1, 5, None, None, None, True), (1, 6, "a", "en", "one", False))
    assert now() == {("a", "en"): (2, 3), ("b", "en"): (1, 1)}
    assert apply("nothing") and not apply("nothing")
    # Another run that committed the same batch at the same time changes nothing.
    commits = f"file://{tmp_path}/totals/commits"
    again = spark.read.parquet(commits).where("batch = 'back'").withColumn("attempt", F.lit("~")).toPandas()
    spark.createDataFrame(again, token_counts.COMMIT).write.mode("append").parquet(commits)
    assert now() == {("a", "en"): (2, 3), ("b", "en"): (1, 1)}
    with pytest.raises(ValueError):
        apply("../x")


def test_captures_are_judged_by_the_list_of_their_day(spark):
    """Made-up entries and captures."""
    entries = spark.createDataFrame(
        [
            ("Bad.example.com", "add", "2024-01-10"),
            ("bad.example.com", "add", "2024-01-12"),
            ("bad.example.com", "remove", "2024-02-01"),
            ("bad.example.com", "add", "2024-03-01"),
            ("site.example.org/ads/", "ADD ", "2024-01-01"),
            ("both.example.org", "add", "2024-01-01"),
            ("both.example.org", "remove", "2024-01-01"),
            (None, "add", "2024-01-01"),
            ("x.example.org", "keep", "2024-01-01"),
        ],
        "pattern string, action string, day string",
    ).selectExpr("pattern", "action", "cast(day as timestamp) effective_at")
    captures = [
        ("http://bad.example.com/a", "2024-01-09", False),
        ("https://u:p@BAD.example.com:8080?q", "2024-01-10", True),
        ("http://sub.bad.example.com./", "2024-01-31", True),
        ("http://bad.example.com/", "2024-02-01", False),
        ("http://bad.example.com/", "2024-04-01", True),
        ("bad.example.com:8080/x", "2024-04-01", True),
        ("http://[2001:db8::1]:80/x", "2024-04-01", False),
        ("http://notbad.example.com/", "2024-04-01", False),
        ("http://site.example.org/ads/1.html", "2024-04-01", True),
        ("http://site.example.org/adsense", "2024-04-01", False),
        ("http://both.example.org/", "2024-04-01", False),
        (None, "2024-04-01", False),
        ("http://bad.example.com/", None, False),
        ("not a url", "2024-04-01", False),
    ]
    table = spark.createDataFrame([(*c, 1) for c in captures + captures[:2]], "url string, day string, want boolean, blocked int")
    table = table.selectExpr("url", "cast(day as timestamp) fetched_at", "want", "blocked", "1 as pattern")
    rows = url_filters.checked_captures(table, entries).collect()
    assert len(rows) == len(captures) + 2 and all(row.blocked == row.want for row in rows)
    assert not any(row.blocked for row in url_filters.checked_captures(table, entries.limit(0)).collect())
