"""Near-duplicate documents and vectors, and repeated passages, against brute force."""

import random

import numpy as np
import pytest

from shopfloor.llm import repeats, simhash, vectors
from shopfloor.llm.components import connected_components
from tests.llm.texts import COLUMNS, documents, odd_documents, prose


def _components(count, linked):
    """The smallest member reachable from each of ``count`` items."""
    least = list(range(count))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(n, n + 1) for n in range(10, 30)] + [(100, n) for n in range(101, 140)] + [(7, 7)]
    random.Random(0).shuffle(links)
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {n: 10 for n in range(10, 31)} | {n: 100 for n in range(100, 140)}


def test_all_codes_within_three_bits_are_joined(spark):
    """Clusters of codes a few flips apart, among random ones."""
    draw = random.Random(5)
    codes = {draw.getrandbits(64) for _ in range(300)}
    for center in list(codes)[:20]:
        for _ in range(15):
            codes.add(center ^ sum(1 << bit for bit in draw.sample(range(64), draw.randint(1, 4))))
    codes = sorted(codes)
    close = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 3]
    want = _components(len(codes), close)
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    hashed = spark.createDataFrame([(n, c) for n, c in enumerate(signed)], "doc_id long, fingerprint long")
    rows = simhash.with_groups(hashed).collect()
    groups = {}
    for row in rows:
        groups.setdefault(row.component, []).append(row.doc_id)
    assert {n: min(group) for group in groups.values() for n in group} == dict(enumerate(want))


def test_fingerprints_follow_their_definition():
    assert simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"One  TWO") == simhash.fingerprint(b"one two")
    one = simhash.xxhash.xxh64_intdigest(b"one two", simhash.HASH_SEED)
    assert simhash.fingerprint(b"one two") % (1 << 64) == one


def test_one_document_of_each_group_stays(spark):
    text = prose(3, 300)
    odd = odd_documents(spark, fingerprint="x", component=1, _id=3, _hash="h")
    copies = documents(spark, [text, text, text.upper(), prose(4, 300)], fingerprint="y", component=2)
    kept = simhash.keep_one_of_each_group(spark, copies, "")
    assert sorted(row.doc_id for row in kept.collect()) == [0, 3] and kept.columns == copies.columns
    rows = simhash.keep_one_of_each_group(spark, odd, "").collect()
    assert {row._id for row in rows} <= {3, None}
    texts = [row.text for row in rows]
    assert len(texts) == len(set(texts)) and sum(t is None or not t.split() for t in texts) == 1
    assert simhash.grouped_documents(odd).count() == odd.count()
    assert simhash.keep_one_of_each_group(spark, odd.limit(0), "").count() == 0


def _covered(texts):
    """Which bytes lie in a window that starts twice, by comparing all windows."""
    size, starts = repeats.REPEAT_BYTES, {}
    for n, text in enumerate(texts):
        for at in range(len(text) - size + 1):
            starts.setdefault(text[at : at + size], []).append((n, at))
    hit = [np.zeros(len(text), bool) for text in texts]
    for places in starts.values():
        for n, at in places if len(places) > 1 else ():
            hit[n][at : at + size] = True
    return hit


@pytest.mark.parametrize("seed,surroundings", [(0, 99), (1, 99), (2, 3)])
def test_repeated_passages_match_brute_force(spark, monkeypatch, seed, surroundings):
    """Passages around the least length, in varying surroundings, some overlapping themselves.

    The last case treats most anchors as common ones.
    """
    monkeypatch.setattr(repeats, "SAMPLED_TEXTS", 1)
    monkeypatch.setattr(repeats, "COMMON_SURROUNDINGS", surroundings)
    draw = random.Random(seed)
    shared = [prose(50 + k, 80).encode()[: 190 + 10 * k] for k in range(6)]
    texts = [b"ab" * 150, b"z" * 201, b"q" * 199, b""]
    for n in range(40):
        parts = [prose(draw.randrange(10**6), 30).encode()[: draw.randint(0, 150)] for _ in range(3)]
        whole = draw.choice(shared)
        cut = draw.randint(0, 40)
        texts.append(parts[0] + whole[cut:] + parts[1] + draw.choice(shared) + parts[2])
    table = spark.createDataFrame([(n, t.decode()) for n, t in enumerate(texts)], "doc_id long, text string")
    found = {row.doc_id: row.removed for row in repeats.with_repeats(table.repartition(4)).collect()}
    for n, hit in enumerate(_covered(texts)):
        assert repeats.cut(texts[n], found[n])[0] == bytes(np.frombuffer(texts[n], np.uint8)[~hit]), n


def test_texts_that_share_an_id_keep_what_is_their_own(spark):
    """Made-up rows: two texts under one id and two without any; one passage stands in all but one."""
    shared = prose(1, 60)
    own = [prose(seed, 60) for seed in (2, 3, 4, 5)]
    rows = [(7, own[0] + shared), (7, own[1]), (None, shared + own[2]), (None, own[3] + shared + own[3][:90]), (8, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    data = [text.encode() for _, text in rows]
    want = sorted(bytes(np.frombuffer(t, np.uint8)[~hit]).decode() for t, hit in zip(data, _covered(data), strict=True))
    assert sorted(row.text for row in repeats.remove_repeats(spark, table, "").collect()) == want


def test_front_coded_runs_merge_in_order():
    draw = random.Random(1)
    words = [bytes(draw.choices(b"ab", k=draw.randint(1, 12))) for _ in range(300)]
    runs = [
        repeats.front_coded([repeats.Suffix(w, b"", 0, 0, 0, 0, False) for w in words[k::5]], 0) for k in range(5)
    ]
    merged = list(repeats.merged([repeats.decoded(run) for run in runs]))
    assert [suffix.text for _, suffix in merged] == sorted(words)
    texts = [b"", *sorted(words)]
    assert [n for n, _ in merged] == [repeats.shared_prefix(a, b) for a, b in zip(texts, texts[1:])]


def test_passages_are_cut_from_odd_documents(spark):
    odd = odd_documents(spark, removed=1, key="k", _key=2, _removed="r")
    cut = repeats.remove_repeats(spark, odd, "")
    rows = cut.collect()
    assert cut.columns == odd.columns and len(rows) == odd.count()
    by_id = {row.doc_id: row for row in rows}
    assert by_id[0].text is None and by_id[9].text == "" and by_id[9].n_chars == 0 and by_id[4].text == "é"
    assert repeats.remove_repeats(spark, odd.limit(0), "").count() == 0


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_vector_links_match_brute_force(spark, monkeypatch):
    """Clusters with similarities on both sides of the threshold; large buckets are split."""
    monkeypatch.setattr(vectors, "CELL_VECTORS", 20)
    draw = np.random.default_rng(0)
    base = draw.normal(size=(30, 48))
    rows = np.concatenate([base[k % 30] + draw.normal(size=48) * 0.2 * (k // 30) / 8 for k in range(240)]).reshape(240, 48)
    rows = rows.astype(np.float32)
    rows[100] = rows[101]
    labels = [k % 30 % 2 for k in range(240)]
    units = rows / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    close = (units @ units.T >= vectors.MIN_COSINE) & (np.equal.outer(labels, labels)) & ~np.eye(240, dtype=bool)
    table = _vectors(spark, [(k, rows[k].tolist(), labels[k]) for k in range(240)])
    found = {row.vec_id: row for row in vectors.linked_vectors(table).collect()}
    assert sum(row.n_links for row in found.values()) >= 0.98 * close.sum() > 0
    assert all(found[k].n_links <= close[k].sum() for k in range(240))
    want = _components(240, list(zip(*np.nonzero(close))))
    assert np.mean([found[k].component_id == want[k] for k in range(240)]) > 0.98


def test_unusable_vectors_link_with_nothing(spark):
    good, nan = [1.0, 2.0, 3.0], float("nan")
    odd = [(1, good, 1), (2, good, 1), (3, good, None), (4, None, 1), (5, [0.0] * 3, 1), (6, [1.0, nan, 2.0], 1)]
    odd += [(7, [1.0, None, 2.0], 1), (8, [], 1), (9, good, 2), (10, [1.0, 2.0], 1), (None, good, 1)]
    rows = {row.vec_id: tuple(row)[1:] for row in vectors.linked_vectors(_vectors(spark, odd)).collect()}
    assert rows[1] == (1, 1, True) and rows[2] == (1, 1, False) and len(rows) == len(odd)
    assert all(rows[k] == (0, k, True) for k in range(3, 11))
    assert vectors.linked_vectors(_vectors(spark, [])).count() == 0


def test_vectors_that_share_an_id_are_told_apart(spark):
    """Id 5 has a vector under each label; only those of one label and direction are linked."""
    one, two = [1.0, 2.0, 3.0], [1.0, 2.0, 3.01]
    table = _vectors(spark, [(3, one, 1), (5, two, 1), (5, one, 2), (7, two, 2), (9, [3.0, -1.0, 0.0], 1), (9, two, 3)])
    found = sorted(tuple(row) for row in vectors.linked_vectors(table).collect())
    assert found == [(3, 1, 3, True), (5, 1, 3, False), (5, 1, 5, True), (7, 1, 5, False), (9, 0, 9, True), (9, 0, 9, True)]
