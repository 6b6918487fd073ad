"""License notices, hard negatives and whitening against brute force.

All texts, typing errors and vectors here are made up for the tests.
"""

import random

import numpy as np
import pytest

from metroscope.llm import licenses, negatives, whitening

VECTORS = "vec_id long, embedding array<float>, label int, x string, block int"  # the last two clash with inner names
BASE = list(licenses.BASE_NOTICES)


def _notices(spark, texts):
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    return [r for r in licenses.find_notices(docs.repartition(3)).orderBy("doc_id").collect()]


def test_exact_notices_are_those_of_a_plain_word_search(spark):
    rng = random.Random(3)
    vocabulary = "GNU General public license Apache cc by mit x é licenses".split()
    words = [[rng.choice(vocabulary) for _ in range(rng.randint(0, 40))] for _ in range(400)]
    got = _notices(spark, [rng.choice([" ", ", ", "\n"]).join(w) for w in words])
    for row, found in zip(words, got):
        row = [w.lower() for w in row]
        expected = sorted((p, i) for p in BASE for i in range(len(row)) if row[i:i + len(p.split())] == p.split())
        exact = sorted((m["notice"], m["word"]) for m in found["notices"] if m["notice"] in BASE and not m["edits"])
        assert exact == expected and found["n_words"] == len(row)


def test_every_notice_is_found_with_all_the_edits_it_allows(spark):
    rng, texts, planted = random.Random(4), [], []
    for notice in [*BASE, *licenses.MORE_NOTICES] * 12:
        typed, edits = list(notice), rng.randint(0, licenses.allowed_edits(notice))
        for at in sorted(rng.sample(range(1, len(notice) - 1), edits), reverse=True):
            typed[at:at + 1] = rng.choice([[], ["q"], [typed[at], "q"]])
        texts.append(f"zz zz. {''.join(typed)}! zz")
        planted.append((notice, edits))
    for row, text, (notice, edits) in zip(_notices(spark, texts), texts, planted):
        match = min((m for m in row["notices"] if m["notice"] == notice), key=lambda m: m["edits"])
        assert match["edits"] <= edits and text[match["start"]:match["end"]] == text[7:-4]


def test_notices_in_odd_texts(spark):
    long = "é, " * 200_000 + "The MIT-License."
    got = _notices(spark, [None, "", " \n.", "submit license", long, long, "Apache Licence"])
    assert [(r["n_words"], [m["label"] for m in r["notices"]]) for r in got] == [
        (0, []), (0, []), (0, []), (2, []), (200_003, ["mit"]), (200_003, ["mit"]), (2, ["apache"])]
    assert got[4]["notices"][0]["word"] == 200_001 and long[got[4]["notices"][0]["start"]:][:11] == "MIT-License"
    assert _notices(spark, []) == []


def test_document_licenses_columns(spark, tmp_path):
    texts = ["Apache License and cc by; apache license", "Permission is hereby granted, free of charge, to any person "
             "obtaining a copie", "nothing"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: tuple(r)[1:] for r in licenses.document_licenses(spark, str(tmp_path)).collect()}
    assert rows[0] == (7, 3, 0, 5, "apache,cc-by", "apache,cc-by", 1.0) and rows[2] == (1, 0, None, None, "", "", 0.0)
    assert rows[1][1:6] == (0, None, None, "", "mit") and 0.9 < rows[1][6] < 1


def _vectors(spark, seed=0, rows=300, size=12, spread=0.3):
    draw = np.random.default_rng(seed)
    x = draw.normal(size=(rows, size)) * spread
    x[::5] = x[0]  # many copies of one vector
    table = [((1 << 60) + i, x[i].tolist(), int(draw.integers(0, 4)), "a", 1) for i in range(rows)]
    table += [(None, x[1].tolist(), 1, "a", 1), ((1 << 60) + 900, None, 1, "a", 1), ((1 << 60) + 901, [], 1, "a", 1),
              ((1 << 60) + 902, [float("nan")] * size, 1, "a", 1), ((1 << 60) + 903, [None] * size, 1, "a", 1),
              ((1 << 60) + 904, [float("-inf")] * size, 1, "a", 1), ((1 << 60) + 905, [0.1], 1, "a", 1)]
    return table, spark.createDataFrame(table, VECTORS).repartition(4)


def _whole(table, size=12):
    """The usable rows as (id, label, integer vector)."""
    return [(i, label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, v, label, *_ in table
            if v and len(v) == size and None not in v and np.isfinite(v).all()]


@pytest.mark.parametrize("largest", [3, 300, 1 << 21])
def test_packed_products_are_exact(largest):
    draw = np.random.default_rng(1)
    x, anchors = draw.integers(-largest, largest + 1, (57, 33)), draw.integers(-largest, largest + 1, (9, 33))
    packed = negatives.PackedVectors(x, largest)
    assert (packed.fields > 1) == (largest < 1 << 21) and (packed.scores(anchors) == anchors @ x.T).all()


@pytest.mark.parametrize("cells", [1 << 23, 60])
def test_hard_negatives_match_all_pairs(spark, cells):
    table, vectors = _vectors(spark)
    table.append(((1 << 60) + 950, table[2][1], None, "a", 1))
    vectors = vectors.union(spark.createDataFrame(table[-1:], VECTORS)).union(vectors.limit(0))
    rows = [r for r in _whole(table) if r[0] is not None and r[1] is not None]
    expected = []
    for anchor, label, a in (r for r in rows if r[0] % 16 == 0):
        ranked = sorted((-int(a @ x), i, other == label) for i, other, x in rows if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2]][:5]:
            fits = [(s, i) for s, i, alike in ranked if not alike and 30 * -score <= 100 * -s <= 90 * -score][:10]
            expected += [(anchor, positive, n + 1, i, -score, -s) for n, (s, i) in enumerate(fits)]
    got = negatives.mine_hard_negatives(vectors, anchor_step=16, block_cells=cells)
    assert sorted(map(tuple, got.collect())) == sorted(expected) and len(expected) > 100


def test_hard_negatives_of_nothing(spark):
    assert negatives.mine_hard_negatives(spark.createDataFrame([], VECTORS)).count() == 0
    assert negatives.mine_hard_negatives(spark.createDataFrame([(100, [1.0], 1, "", 0)], VECTORS)).count() == 0


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitening_matches_a_dense_solution(spark, weigh_copies):
    table, vectors = _vectors(spark, seed=2)
    rows = _whole(table)
    x = np.array([r[2] for r in rows])
    fit = x if weigh_copies else np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, ddof=0))
    values, axes = values[::-1], axes[:, ::-1]
    white = (x - fit.mean(axis=0)) @ axes[:, :4] / np.sqrt(values[:4])
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    got = whitening.whiten_vectors(vectors, weigh_copies=weigh_copies).collect()
    assert len(got) == 4 * len(rows)
    found = {}
    for r in got:
        assert r["n"] == len(fit) and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum())
        found.setdefault(r["vec_id"], {})[r["component"]] = (r["deviation"], r["whitened"])
    signs = np.sign([found[rows[3][0]][c + 1][1] * white[3][c] for c in range(4)])
    for (i, _, _), w, d in zip(rows, white, deviation):
        assert all(found[i][c + 1][0] == d for c in range(4))
        assert [found[i][c + 1][1] for c in range(4)] == pytest.approx((w * signs).tolist())


def test_whitening_of_constant_and_missing_vectors(spark):
    assert whitening.whiten_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    rows = whitening.whiten_vectors(spark.createDataFrame([(i, [0.5, 2.0], 1, "", 0) for i in (1, 1, None)], VECTORS))
    assert [tuple(r)[1:] for r in rows.collect()] == [(c, 1, 0, None, 0.0, 0.0) for _ in range(3) for c in (1, 2)]
    line = whitening.whiten_vectors(spark.createDataFrame([(i, [i / 4, 1.0], 1, "", 0) for i in range(3)], VECTORS))
    assert {(r["component"], r["whitened"] is None) for r in line.collect()} == {(1, False), (2, True)}
    assert whitening._deviations(np.array([[1 << 21, 0], [0, 0]]), 1 << 20, np.array([0, 0])) == [None, 0]
