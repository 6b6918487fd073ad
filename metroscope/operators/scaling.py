"""Column scaling across a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minmax_scale(df: DataFrame, cols: list[str], suffix: str = "_n", constant: float | None = None,
                 group_cols: list[str] | None = None) -> DataFrame:
    """Add ``col + suffix`` = (x - min) / (max - min) over the non-null values.

    Where all values are equal they become ``constant``, or stay as they are if
    that is None. The bounds come from one scalar subquery over the table,
    attached once as a struct column, so Spark runs it once and reads it as a
    constant. With ``group_cols`` (never null) each group has its own bounds.
    """
    bounds = F.struct(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(cols)],
                      *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(cols)])
    if group_cols:
        out = df.join(df.groupBy(*group_cols).agg(bounds.alias("_bounds")), group_cols)
    else:
        out = df.withColumn("_bounds", df.agg(bounds).scalar())
    for i, c in enumerate(cols):
        lo, hi, x = F.col(f"_bounds.lo_{i}"), F.col(f"_bounds.hi_{i}"), F.col(c)
        flat = x if constant is None else F.when(x.isNotNull(), F.lit(constant))
        scaled = F.when(lo.isNull() | (lo == hi), flat).otherwise((x - lo) / (hi - lo))
        out = out.withColumn(c + suffix, scaled)
    return out.drop("_bounds")


def zscore_scale(df: DataFrame, cols: list[str], suffix: str = "_z") -> DataFrame:
    """Add ``col + suffix`` = (x - mean) / sample standard deviation.

    Null when the deviation is 0 or fewer than two values exist.
    """
    moments = df.agg(F.struct(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
                              *[F.stddev_samp(c).alias(f"s_{i}") for i, c in enumerate(cols)],
                              *[F.count(c).alias(f"n_{i}") for i, c in enumerate(cols)])).scalar()
    out = df.withColumn("_moments", moments)
    for i, c in enumerate(cols):
        mean, sd, n = (F.col(f"_moments.m_{i}"), F.col(f"_moments.s_{i}"), F.col(f"_moments.n_{i}"))
        out = out.withColumn(c + suffix, F.when((n >= 2) & (sd > 0), (F.col(c) - mean) / sd))
    return out.drop("_moments")
