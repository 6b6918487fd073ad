"""Operators against brute-force answers on small rows the tests build."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from metroscope.operators.dominance import dominance_counts
from metroscope.operators.fill import forward_fill
from metroscope.operators.joins import null_safe_join, stack_by_name
from metroscope.operators.ranking import competition_rank, prefix_sum, sequential_rank
from metroscope.operators.reshape import zero_filled_grid
from metroscope.operators.scaling import minmax_scale, zscore_scale
from metroscope.operators.series import change_vs_lag
from metroscope.operators.stats import approx_quantiles, box_whiskers, exact_quantiles, group_corr, value_counts


def _fill_brute(rows, limit=None):
    """Brute-force fill of (key, t, value) rows in plain Python."""
    out = {}
    by_key = {}
    for k, t, v in rows:
        by_key.setdefault(k, []).append((t, v))
    for k, series in by_key.items():
        last = None
        for t, v in sorted(series):
            if v is not None:
                last = (t, v)
                out[(k, t)] = v
            elif last is not None and (limit is None or t - last[0] <= limit):
                out[(k, t)] = last[1]
            else:
                out[(k, t)] = None
    return out


@pytest.mark.parametrize("limit", [None, 2])
def test_forward_fill_matches_brute_force(spark, limit):
    rng = random.Random(7)
    rows = [(k, t, (None if rng.random() < 0.5 else float(rng.randint(1, 9)))) for k in ["a", "b", None]
            for t in range(40)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    got = forward_fill(df, ["k"], ["t"], "v", out_col="f", bucket=F.floor(F.col("t") / 7),
                       limit=limit, position=F.col("t"))
    want = _fill_brute(rows, limit)
    assert {(r["k"], r["t"]): r["f"] for r in got.collect()} == want
    if limit is not None:
        return  # a gap limit counts from the original value, so only the unlimited fill is idempotent
    # filling twice changes nothing
    again = forward_fill(got.drop("v").withColumnRenamed("f", "v"), ["k"], ["t"], "v", out_col="f",
                         bucket=F.floor(F.col("t") / 7), limit=limit, position=F.col("t"))
    assert {(r["k"], r["t"]): r["f"] for r in again.collect()} == want


def test_minmax_scale(spark):
    df = spark.createDataFrame([(1, 10.0, 7.0), (2, 20.0, 7.0), (3, None, None), (4, 30.0, 7.0)],
                               "id int, x double, c double")
    got = {r["id"]: (r["x_n"], r["c_n"]) for r in minmax_scale(df, ["x", "c"]).collect()}
    assert got == {1: (0.0, 7.0), 2: (0.5, 7.0), 3: (None, None), 4: (1.0, 7.0)}


def test_zscore_scale(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, None)], "id int, x double, c double")
    got = {r["id"]: (r["x_z"], r["c_z"]) for r in zscore_scale(df, ["x", "c"]).collect()}
    assert got[1][0] == pytest.approx(-1.0) and got[3][0] == pytest.approx(1.0)
    assert all(v[1] is None for v in got.values())


def test_sequential_rank_within_groups(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["x", "y", "z"]), rng.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, g string, v int").repartition(6)
    got = sequential_rank(df, [F.col("v").desc(), F.col("id")], "r", group_cols=["g"])
    want = {}
    for g in "xyz":
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0]))
        want.update({r[0]: i + 1 for i, r in enumerate(members)})
    assert {r["id"]: r["r"] for r in got.collect()} == want


def test_prefix_and_competition_rank(spark):
    values = [5.0, 3.0, 5.0, None, 1.0, 3.0, None, 9.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    got = {r["id"]: r["rk"] for r in competition_rank(df, "v", "rk").collect()}
    present = [v for v in values if v is not None]
    want = {i: (1 + sum(1 for w in present if w > v) if v is not None else 1 + len(present))
            for i, v in enumerate(values)}
    assert got == want
    w = spark.createDataFrame([(i, i % 3 + 1) for i in range(30)], "t int, w int")
    sums = {r["t"]: r["_before"] for r in prefix_sum(w, [F.col("t")], "w").collect()}
    assert sums == {t: sum(s % 3 + 1 for s in range(t)) for t in range(30)}


def test_group_corr_cases(spark):
    rows = []
    for x in range(1, 9):
        rows += [(1, float(x), 2.0 * x), (2, float(x), 2.0 * x), (3, float(x), -float(x)),
                 (4, float(x), None if x == 8 else float(x)), (5, float(x), 5.0)]
    rows += [(6, float("nan"), 1.0), (6, float("inf"), 2.0)]
    got = {r["k"]: (r["pairs"], r["corr"]) for r in
           group_corr(spark.createDataFrame(rows, "k int, x double, y double"), ["k"], "x", "y").collect()}
    assert got[1][1] == pytest.approx(1.0) and got[3][1] == pytest.approx(-1.0)
    assert got[4] == (7, None) and got[5] == (8, None) and got[6] == (0, None)


def test_exact_quantiles_and_box(spark):
    rng = random.Random(11)
    rows = [("a", float(v)) for v in [1, 2, 3, 4, 100]] + [("b", float(rng.randint(0, 40))) for _ in range(301)]
    df = spark.createDataFrame(rows, "g string, v double")
    counts = value_counts(df, ["g"], "v")
    stats = exact_quantiles(counts, ["g"], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    box = {r["g"]: r for r in box_whiskers(counts, stats, ["g"], "v").collect()}
    a = box["a"]
    assert (a["q1"], a["median"], a["q3"], a["whisker_lo"], a["whisker_hi"], a["n"]) == (2, 3, 4, 1, 4, 5)
    b = np.array([v for g, v in rows if g == "b"])
    for name, p in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
        assert box["b"][name] == pytest.approx(np.quantile(b, p))
    approx = {r["g"]: r for r in approx_quantiles(df, ["g"], "v", {"median": 0.5}).collect()}
    sorted_b = np.sort(b)
    rank = np.searchsorted(sorted_b, approx["b"]["median"])
    assert abs(rank - 150) <= 0.01 * len(b) + np.sum(sorted_b == approx["b"]["median"])


def test_zero_filled_grid(spark):
    counts = spark.createDataFrame([(0, "x", 2), (50, "y", 1)], "b bigint, s string, n bigint")
    got = sorted(tuple(r) for r in zero_filled_grid(counts, "b", "s", "n", ["x", "y", "z"]).collect())
    assert got == [(0, "x", 2), (0, "y", 0), (50, "x", 0), (50, "y", 1)]


def test_change_vs_lag_never_skips_gaps(spark):
    df = spark.createDataFrame([("a", 0, 10.0), ("a", 4, 11.0), ("a", 9, 12.0), ("a", 5, 0.0), ("a", 1, 5.0),
                                (None, 0, 2.0), (None, 4, 3.0)], "k string, q int, v double")
    got = {(r["k"], r["q"]): r["g"] for r in change_vs_lag(df, ["k"], "q", "v", 4, "g").collect()}
    assert got[("a", 4)] == pytest.approx(0.1) and got[("a", 9)] is None and got[("a", 5)] == pytest.approx(-1.0)
    assert got[(None, 4)] == pytest.approx(0.5)


def test_null_safe_join_and_stack(spark):
    left = spark.createDataFrame([("a", None, 1), ("b", "x", 2)], "k string, s string, v int")
    right = spark.createDataFrame([("a", None, 10), ("a", None, 11), ("c", "y", 12)], "k string, s string, w int")
    full = sorted(tuple(r) for r in null_safe_join(left, right, ["k", "s"], "full").collect())
    assert full == [("a", None, 1, 10), ("a", None, 1, 11), ("b", "x", 2, None), ("c", "y", None, 12)]
    a = spark.createDataFrame([(1, "1998")], "id long, founded string")
    b = spark.createDataFrame([(2.0, float("nan")), (3.0, 1999.0)], "other double, founded double")
    stacked = stack_by_name([a, b])
    assert stacked.columns == ["id", "founded", "other"]
    assert [r["founded"] for r in stacked.collect()] == ["1998", None, "1999.0"]


def test_release_scratch_removes_only_own_folders(spark, scratch):
    import os

    from metroscope.session import release_scratch, shared_dir
    from metroscope.sources.files import store
    release_scratch(spark)
    kept = spark.range(3)
    kept.write.parquet(f"{scratch}/not-ours")
    stored = store(spark.range(5), "probe")
    assert stored.count() == 5
    path = "/" + stored.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "").lstrip("/")
    assert path.startswith(shared_dir(spark).replace("file:", ""))
    assert release_scratch(spark) == 1
    assert not os.path.exists(path) and os.path.exists(f"{scratch}/not-ours")


@pytest.mark.parametrize("many, levels", [(60, 4), (40, 1000), (1, 2), (0, 2)])
def test_dominance_counts_match_all_pairs(spark, many, levels):
    rng = random.Random(many)
    rows = [tuple(float(rng.randrange(levels)) for _ in range(3)) for _ in range(many)]
    beats = lambda a, b: a != b and all(x >= y for x, y in zip(a, b))
    got = dominance_counts(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"]).collect()
    assert sorted(tuple(r) for r in got) == sorted(
        (*p, sum(beats(o, p) for o in rows), sum(beats(p, o) for o in rows)) for p in set(rows))


def test_dominance_counts_of_many_rows_are_not_broadcast(spark):
    rng = np.random.default_rng(5)
    rows = np.column_stack([rng.random((3000, 2)), rng.integers(0, 40, 3000), np.repeat(rng.random(1500), 2)])
    rows[:200] = rows[200:400]  # equal rows
    at_least = np.all(rows[:, None] >= rows, axis=2)
    beats = at_least & ~at_least.T
    df = spark.createDataFrame(rows.tolist(), "a double, b double, c double, d double")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "4m")
    try:
        got = dominance_counts(df, df.columns).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert sorted(tuple(r) for r in got) == sorted({(*p, up, down) for p, up, down in zip(
        map(tuple, rows.tolist()), beats.sum(axis=0).tolist(), beats.sum(axis=1).tolist())})
