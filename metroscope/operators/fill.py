"""Forward fill of ordered series that stays parallel for hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(df: DataFrame, keys: list[str], order_cols: list[str], value: str,
                 out_col: str | None = None, bucket: Column | None = None,
                 limit: int | None = None, position: Column | None = None) -> DataFrame:
    """Carry the last non-null ``value`` forward within each key, in order.

    Leading gaps stay null. Null keys form their own group.

    A single key can hold a large share of the rows, so the series is cut
    into ``bucket``s (a coarse value that never decreases along the order,
    such as the year of a date). Each (key, bucket) block is filled on its
    own, the last known value of every block is carried across blocks on a
    table with one row per block, and the two are joined back. No task ever
    holds a whole key.

    With ``limit``, a carried value is used only when ``position`` (a number
    along the order, such as a month count) lies at most ``limit`` past the
    position it came from.
    """
    out_col = out_col or value
    gk = F.struct(*[F.col(k) for k in keys])
    base = df.withColumn("_gk", gk).withColumn("_b", bucket if bucket is not None else F.lit(0))
    base = base.withColumn("_pos", position if position is not None else F.lit(0))
    known = F.when(F.col(value).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(value).alias("v")))
    within = Window.partitionBy("_gk", "_b").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    filled_in_block = base.withColumn("_local", F.last(known, ignorenulls=True).over(within))

    # last known value of each block straight from its rows (max_by skips null orderings), so
    # the window above is not evaluated a second time
    ordering = F.when(F.col(value).isNotNull(), F.struct(*order_cols))
    blocks = base.groupBy("_gk", "_b").agg(F.max_by(known, ordering).alias("_last"))
    before = Window.partitionBy("_gk").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_gk", "_b", F.last("_last", ignorenulls=True).over(before).alias("_carry"))

    joined = filled_in_block.join(blocks, ["_gk", "_b"], "left")
    carried = F.coalesce(F.col("_local"), F.col("_carry"))
    usable = carried.isNotNull()
    if limit is not None:
        usable = usable & (F.col("_pos") - carried["p"] <= F.lit(limit))
    filled = F.when(F.col(value).isNotNull(), F.col(value)).when(usable, carried["v"])
    return joined.withColumn(out_col, filled).drop("_gk", "_b", "_pos", "_local", "_carry")
