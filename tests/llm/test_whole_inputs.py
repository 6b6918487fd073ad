"""Scores and codes look at whole words and whole vectors. All texts and vectors are made up for the tests."""

import numpy as np

from metroscope.llm import toxicity, vectors


def test_every_character_counts():
    same_start = ["今天天气很好我们去公园散步", "今天天气很好他在家里写代码", "wonderfully", "wonderfulness"]
    a, b, c, d = (toxicity.stem_shares(t) for t in same_start)
    assert a != b and c != d and a["+公园".encode()] == 1.0
    for text in (*same_start, "a", "sevenab", "x" * 50):
        for i in range(len(text)):
            assert toxicity.stem_shares(text) != toxicity.stem_shares(text[:i] + "q" + text[i + 1:])


def test_codes_of_long_vectors_use_all_components(spark):
    x = np.random.default_rng(0).normal(size=(6, 150))
    x[1] = x[0]
    x[0, 100] += 100
    x[1, 100] -= 100
    rows = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r["code"] % (1 << 64) for r in vectors.sign_codes(rows).collect()}
    folded = np.pad(x, ((0, 0), (0, 42))).reshape(6, 3, 64).sum(axis=1)
    assert got == {i: int("".join("1" if v > 0 else "0" for v in row), 2) for i, row in enumerate(folded)}
    assert got[0] != got[1]
