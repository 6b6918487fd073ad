"""Grouped statistics: correlation, exact and approximate quantiles, box plots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroscope.functions.numbers import finite
from metroscope.operators.joins import stored_side
from metroscope.operators.ranking import prefix_sum


def group_corr(df: DataFrame, keys: list[str], x: str, y: str, min_pairs: int = 8,
               pairs_col: str = "pairs", corr_col: str = "corr") -> DataFrame:
    """Pearson correlation of x and y per group over rows where both are usable.

    NaN and infinities count as missing. The correlation is null with fewer
    than ``min_pairs`` complete rows or when either variable is constant.
    Built from mergeable moments, so each group is combined from partial
    aggregates and a large group never sits in one task.
    """
    xs, ys = finite(x), finite(y)
    both = xs.isNotNull() & ys.isNotNull()
    px, py = F.when(both, xs), F.when(both, ys)
    agg = df.groupBy(*keys).agg(
        F.count_if(both).alias(pairs_col),
        F.covar_samp(px, py).alias("_cov"),
        F.stddev_samp(px).alias("_sx"), F.stddev_samp(py).alias("_sy"),
        F.min(px).alias("_x0"), F.max(px).alias("_x1"), F.min(py).alias("_y0"), F.max(py).alias("_y1"))
    usable = (F.col(pairs_col) >= min_pairs) & (F.col("_x0") < F.col("_x1")) & (F.col("_y0") < F.col("_y1"))
    r = F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
    return agg.select(*keys, F.col(pairs_col),
                      F.when(usable, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias(corr_col))


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows per (group, distinct non-null value): the compact input of the quantiles."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_c"))


def exact_quantiles(counts: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Linearly interpolated quantiles per group from (group, value, count) rows.

    Quantile p sits at 0-based position (n - 1) p of the sorted values. The
    distinct values are sorted and their counts summed cumulatively across
    partitions, then each wanted position is matched to the value covering
    it. Only counts per distinct value move, never a group's full list.
    """
    cum = prefix_sum(counts, [F.col(value)], "_c", group_cols=keys)
    sizes = counts.groupBy(*keys).agg(F.sum("_c").alias("n"))
    wanted = []
    for name, p in probs.items():
        pos = (F.col("n") - 1) * F.lit(float(p))
        wanted.append(F.struct(F.lit(name).alias("q"), F.floor(pos).cast("bigint").alias("r"),
                               F.lit("lo").alias("side")))
        wanted.append(F.struct(F.lit(name).alias("q"), F.ceil(pos).cast("bigint").alias("r"),
                               F.lit("hi").alias("side")))
    targets = sizes.select(*keys, "n", F.explode(F.array(*wanted)).alias("t")).select(*keys, "n", "t.*")
    hits = (cum.join(stored_side(targets), keys)
            .where((F.col("_before") <= F.col("r")) & (F.col("r") < F.col("_before") + F.col("_c"))))
    cols = []
    for name, p in probs.items():
        lo = F.max(F.when((F.col("q") == name) & (F.col("side") == "lo"), F.col(value)))
        hi = F.max(F.when((F.col("q") == name) & (F.col("side") == "hi"), F.col(value)))
        cols += [lo.alias(f"_{name}_lo"), hi.alias(f"_{name}_hi")]
    picked = hits.groupBy(*keys).agg(F.first("n").alias("n"), *cols)
    out = picked
    for name, p in probs.items():
        pos = (F.col("n") - 1) * F.lit(float(p))
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out = out.withColumn(name, lo + (hi - lo) * frac).drop(f"_{name}_lo", f"_{name}_hi")
    return out


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Quantiles from Spark's mergeable sketch; rank error at most n / accuracy."""
    names = list(probs)
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.percentile_approx(value, [float(probs[k]) for k in names], accuracy).alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])


def box_whiskers(counts: DataFrame, stats: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add whiskers to per-group quartiles (q1, q3).

    whisker_lo is the least value at or above q1 - 1.5 IQR, but never above
    q1; whisker_hi the greatest value at or below q3 + 1.5 IQR, never below q3.
    """
    iqr = F.col("q3") - F.col("q1")
    fences = stats.select(*keys, (F.col("q1") - 1.5 * iqr).alias("_flo"), (F.col("q3") + 1.5 * iqr).alias("_fhi"))
    v = F.col(value)
    reach = (counts.join(stored_side(fences), keys)
             .groupBy(*keys).agg(F.min(F.when(v >= F.col("_flo"), v)).alias("_wlo"),
                                 F.max(F.when(v <= F.col("_fhi"), v)).alias("_whi")))
    out = stats.join(reach, keys, "left")
    return (out.withColumn("whisker_lo", F.least(F.col("_wlo"), F.col("q1")))
            .withColumn("whisker_hi", F.greatest(F.col("_whi"), F.col("q3")))
            .drop("_wlo", "_whi"))
