"""The manifest, against a tree built in one piece."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shopfloor.llm import merkle
from tests.llm.texts import COLUMNS, odd_documents


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    fields = (row.doc_id, row.source, row.lang, row.n_chars, row.text)
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def _tree(nodes):
    """Top of ``nodes``, and for each the siblings on its way."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            if place ^ 1 < len(nodes):
                paths[leaf].append(nodes[place ^ 1])
            at[leaf] = place // 2
        nodes = [_h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row.lang, []).append((row.doc_id is not None, row.doc_id or 0, _leaf(row)))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(groups[lang])]) for lang in order]
    root, upper = _tree([top for top, _ in trees])
    return sorted(
        (str(lang), leaf, top, root, "".join([*path, *upper[n]]))
        for n, (lang, (top, paths)) in enumerate(zip(order, trees, strict=True))
        for (*_, leaf), path in zip(sorted(groups[lang]), paths, strict=True)
    )


def _found(frame):
    return sorted((str(r.lang), r.leaf, r.subroot, r.root, r.proof) for r in frame.collect())


@pytest.mark.parametrize("height", [1, 2, 12])
def test_manifest_matches_one_tree(spark, height):
    """Made-up rows in several languages and sizes, ids far apart and below zero; arrays of several rounds."""
    draw = random.Random(height)
    ids = draw.sample(range(-70_000, 70_000), 75) + [2**62, -(2**61)]
    sizes = [None] * 1 + ["de"] * 2 + ["en"] * 33 + ["é"] * 9 + [""] * 5 + ["z"] * 27
    rows = [(i, f"text {i} é", lang, "web", draw.choice([None, i])) for i, lang in zip(ids, sizes, strict=True)]
    documents = spark.createDataFrame(rows, COLUMNS).repartition(4)
    proved = merkle.proved_documents(documents, height=height)
    assert _found(proved) == _expected(documents.collect())
    assert all(row.folded_root == row.root for row in proved.collect())


def test_odd_documents(spark):
    odd = odd_documents(spark, tree=1, slot="x", digest=2)
    proved = merkle.proved_documents(odd)
    assert _found(proved) == _expected(odd.collect())
    assert merkle.proved_documents(odd.limit(0)).collect() == []


def test_changed_documents_do_not_fold_to_the_root(spark):
    rows = [(i, "text", "en" if i % 3 else None, "web", 4) for i in range(50)]
    documents = spark.createDataFrame(rows, COLUMNS)
    received = merkle.leaf_digest(text=F.when(F.col("doc_id") % 5 == 0, F.lit("texts")).otherwise(F.col("text")))
    found = merkle.verified_manifest(documents, received)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {row.doc_id: row.verified for row in found.collect()} == {i: i % 5 != 0 for i in range(50)}
