"""Classifiers: accuracy on texts they have not seen, and odd input."""

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.llm import language, quality
from tests.conftest import data_dir
from tests.llm.texts import documents, odd_documents, prose


def _bad(seed):
    return "\n".join([prose(seed, 5), *(" ".join(f"{w}$$$" for w in prose(seed + k, 12).split()) for k in range(4))])


def test_line_field_tells_good_from_bad():
    texts = [make(seed).encode() for seed in range(60) for make in (lambda s: prose(s, 60), _bad)]
    labels = [1, 0] * 60
    model = quality.fit_line_crf(texts[:80], labels[:80])
    assert ((model.score(texts[80:]) >= 0.5) == np.array(labels[80:])).all()


def test_marginals_match_enumeration():
    """Forward-backward against summing over all labellings of two short chains."""
    unary, transition = np.array([0.3, -1.0, 0.7, 2.0]), np.array([[0.5, -0.2], [0.1, 0.9]])
    good, pairs = quality.marginals(unary, np.array([3, 1]), transition)
    total, want = 0.0, np.zeros(3)
    for code in range(8):
        label = [code >> k & 1 for k in range(3)]
        weight = np.exp(sum(u * y for u, y in zip(unary, label)) + sum(transition[a, b] for a, b in zip(label, label[1:])))
        total += weight
        want += weight * np.array(label)
    assert np.allclose(good[:3], want / total) and np.isclose(good[3], 1 / (1 + np.exp(-2.0)))
    assert np.isclose(pairs.sum(), 2)


def test_long_texts_are_scored_like_short_ones(monkeypatch):
    """Reading a text in stretches changes nothing, and a million lines take seconds."""
    texts = [make(seed).encode() for seed in range(10) for make in (lambda s: prose(s, 60), _bad)]
    model = quality.fit_line_crf(texts, [1, 0] * 10)
    whole = model.score([*texts, b"", b"\n\n"])
    monkeypatch.setattr(quality, "BLOCK_BYTES", 50)
    assert np.allclose(model.score([*texts, b"", b"\n\n"]), whole, atol=1e-12)
    assert np.allclose([model.score([text])[0] for text in texts], whole[:-2], atol=1e-12)
    monkeypatch.undo()
    begun = time.monotonic()
    assert 0 <= model.score([b"A line.\n" * 1_000_000])[0] <= 1
    assert time.monotonic() - begun < 30


def test_unfamiliar_text_gets_a_low_score(spark):
    """One language has 300 texts and one has a single text; neither is written in Cyrillic."""
    common = documents(spark, [prose(seed, 40) for seed in range(300)])
    rare = documents(spark, ["Quokka hyttyset juoksevat yöllä, ja kaikki yöt ovat pitkiä. " * 3]).withColumn("lang", F.lit("rare"))
    model = language.fit_languages(common.unionByName(rare))
    names, scores = model.predict([prose(999, 30), "kaikki hyttyset juoksevat yöllä", "Это предложение написано на другом языке. " * 5])
    assert names[:2] == ["en", "rare"] and min(scores[:2]) > 0.9
    assert scores[2] < 0.1


def test_language_scores_match_bayes_by_hand(spark):
    """The posterior summed n-gram by n-gram, over the model's own probabilities."""
    both = documents(spark, [prose(1, 50)]).unionByName(documents(spark, ["zzz yyy zzyzx"]).withColumn("lang", F.lit("zy")))
    model = language.fit_languages(both)
    text = "Zy ba"
    total = model.priors.copy()
    for size in language.NGRAM_SIZES:
        for start in range(len(text) - size + 1):
            code = np.frombuffer(text[start : start + size].lower().encode("utf-32-le"), np.uint32)
            total += model.weights[language.ngram_rows(code, size)[0]]
    chance = np.exp(total) / np.exp(total).sum()
    names, scores = model.predict([text])
    assert names == [model.languages[chance[:-1].argmax()]] and np.isclose(scores[0], chance[:-1].max())
    assert np.allclose(np.exp(model.weights).sum(axis=0), 1) and np.isclose(np.exp(model.priors).sum(), 1)


@pytest.mark.parametrize(
    "job,truth,least",
    [
        (quality.quality_scores_job, "select doc_id, cast(quality as string) truth from labels", 0.95),
        (language.languages_job, "select doc_id, lang truth from documents where lang is not null", 0.97),
    ],
)
def test_accuracy_on_held_out_documents(spark, job, truth, least):
    base = data_dir("sf0.01")
    for name in ("documents", "labels"):
        spark.read.parquet(os.path.join(base, f"{name}.parquet")).createOrReplaceTempView(name)
    found = job(spark, base)
    answer = "predicted" if "predicted" in found.columns else "lang_pred"
    rows = found.where("held_out").join(spark.sql(truth), "doc_id").select(answer, "truth").collect()
    assert len(rows) > 50 and np.mean([str(a) == b for a, b in rows]) >= least
    assert found.count() == spark.table("documents").count()


def test_classifiers_bear_odd_documents(spark):
    odd = odd_documents(spark, score=7, lang_pred="x")
    model = quality.fit_line_crf([], [])
    scored = quality.score_quality(odd, model).collect()
    assert len(scored) == odd.count() and {row.score for row in scored} == {0.5}
    learned = language.fit_languages(documents(spark, [prose(1, 90)]))
    rows = language.identify_languages(odd, learned).collect()
    assert {r.lang_pred for r in rows if not any(map(str.isalpha, r.text or ""))} == {"und"}
    assert {r.lang_pred for r in rows if any(map(str.isalpha, r.text or ""))} == {"en"}
    assert all(0 <= r.score <= 1 for r in rows)
    assert language.identify_languages(odd.limit(0), learned).count() == 0
    assert language.fit_languages(odd.limit(0)).predict(["text"])[0] == ["und"]
