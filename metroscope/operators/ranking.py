"""Global positions and ranks without funnelling unbounded rows into one task.

A window with an ORDER BY but no PARTITION BY moves every row to a single
partition. Here rows are range-partitioned and sorted, stored in the shared
folder (so a lost executor re-reads files), numbered inside each partition, and
shifted by the row counts of the partitions before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroscope.sources.files import store

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _numbered(df: DataFrame, group_cols: list[str], order_cols: list[Column]) -> DataFrame:
    """Sort globally and stamp each row with (partition, position in partition).

    The stamped rows are stored and read back, so later steps and any
    recomputation see the same positions.
    """
    ordered = df.orderBy(*[F.col(g).asc_nulls_first() for g in group_cols], *order_cols)
    stamped = store(ordered.withColumn("_row_id", F.monotonically_increasing_id()), "positions")
    return (stamped.withColumn("_pid", F.shiftright("_row_id", _LOCAL_BITS))
            .withColumn("_local", F.col("_row_id").bitwiseAND((1 << _LOCAL_BITS) - 1)))


def _group_key(group_cols: list[str]) -> Column:
    return F.struct(*[F.col(g) for g in group_cols]) if group_cols else F.lit(0)


def sequential_rank(df: DataFrame, order_cols: list[Column], rank_col: str = "rank",
                    group_cols: list[str] | None = None) -> DataFrame:
    """Number rows 1..N in ``order_cols`` order (within each group, if given).

    Ties get distinct, consecutive numbers in whatever order the sort leaves
    them, so callers pass a unique tie-breaker as the last order column.
    """
    group_cols = list(group_cols or [])
    numbered = _numbered(df, group_cols, order_cols).withColumn("_gk", _group_key(group_cols))
    blocks = numbered.groupBy("_gk", "_pid").agg(F.min("_local").alias("_first"),
                                                 F.count("*").alias("_n"))
    earlier = Window.partitionBy("_gk").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    ranked = numbered.join(blocks.select("_gk", "_pid", "_first", "_offset"),
                           ["_gk", "_pid"])
    rank = (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("int")
    return ranked.withColumn(rank_col, rank).drop("_gk", "_pid", "_local", "_first", "_offset", "_row_id")


def prefix_sum(df: DataFrame, order_cols: list[Column], weight: str, out_col: str = "_before",
               group_cols: list[str] | None = None) -> DataFrame:
    """Add the sum of ``weight`` over all earlier rows in order (within a group)."""
    group_cols = list(group_cols or [])
    numbered = _numbered(df, group_cols, order_cols).withColumn("_gk", _group_key(group_cols))
    in_part = Window.partitionBy("_pid", "_gk").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    numbered = numbered.withColumn("_local_before", F.coalesce(F.sum(weight).over(in_part), F.lit(0)))
    blocks = numbered.groupBy("_gk", "_pid").agg(F.sum(weight).alias("_w"))
    earlier = Window.partitionBy("_gk").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_gk", "_pid", F.coalesce(F.sum("_w").over(earlier), F.lit(0)).alias("_offset"))
    out = numbered.join(blocks, ["_gk", "_pid"])
    return (out.withColumn(out_col, F.col("_offset") + F.col("_local_before"))
            .drop("_gk", "_pid", "_local", "_local_before", "_offset", "_row_id"))


def competition_rank(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """Descending rank where equal values share the lowest number.

    A row's rank is 1 plus the number of rows with a strictly greater value;
    every null ranks 1 plus the number of non-null values. Only one row per
    distinct value is sorted.
    """
    df = store(df, "rank-input")  # a recomputed average could differ in its last digit and miss its rank
    present = df.where(F.col(value).isNotNull())
    counts = present.groupBy(value).agg(F.count("*").alias("_c"))
    ranks = prefix_sum(counts, [F.col(value).desc()], "_c").select(
        value, (F.col("_before") + 1).cast("bigint").alias(rank_col))
    non_null = present.agg(F.count("*")).scalar()
    ranked = df.join(ranks, value, "left").withColumn("_non_null", non_null)
    return ranked.withColumn(rank_col, F.coalesce(F.col(rank_col), (F.col("_non_null") + 1).cast("bigint"))
                             ).drop("_non_null")
