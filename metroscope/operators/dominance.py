"""How many rows are at least as good as each row in every respect, comparing only close neighbours."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroscope.operators.ranking import sequential_rank
from metroscope.sources.files import store

_SLAB_BITS = 10  # 1,024 neighbours in the order of one value form a slab and are compared with each other


def _branches(number: Column, side: Column, bits: int) -> Column:
    """The tree nodes at which ``number`` takes the branch ``side`` (0 or 1) on its way down.

    Of two different numbers the greater takes branch 1, and the smaller branch 0,
    at exactly one common node: that of their first differing bit.
    """
    nodes = [F.when(F.shiftright(number, b).bitwiseAND(1) == side, F.shiftright(number, b + 1) + (1 << (bits - 1 - b)))
             for b in range(bits)]
    return F.array_compact(F.array(*nodes))


def _compared(slab: pd.DataFrame) -> pd.DataFrame:
    """Counts among the rows of one slab, without pairs that also share a slab of an earlier value."""
    places, rows = np.stack(slab["_places"].to_list()), slab["_rows"].to_numpy()
    places[:, :slab["_axis"].iat[0]] >>= _SLAB_BITS
    beaten = np.all(places[:, None] < places, axis=2)
    return pd.DataFrame({"_point": slab["_point"], "beaten_by": beaten @ rows, "beats": rows @ beaten})


def dominance_counts(df: DataFrame, values: list[str]) -> DataFrame:
    """One row per distinct combination of ``values``, with ``beaten_by`` and ``beats``.

    A row beats another if it is lower in none of ``values`` and higher in at least
    one; equal rows don't beat each other. Values must not be null.

    Combinations are put in order once by each value, ties by the next value and so on,
    the first following the last. One beats another exactly if it comes later in all of
    these orders. Each order is cut into slabs. Combinations that share a slab are
    compared. The others are counted by tree nodes over the slab numbers, one node per
    value: those that took the upper branches for those that took the lower ones. Of N
    combinations each is compared with at most 1,024 per value and meets about
    2 * (log2(N / 1024) / 2) ** len(values) counts.
    """
    points = store(df.groupBy(*values).agg(F.count("*").alias("_rows")).withColumn("_point", F.monotonically_increasing_id()),
                   "points")
    axes = range(len(values))
    orders = [F.struct(*[F.col(v).alias(f"_{i}") for i, v in enumerate(values[axis:] + values[:axis])]) for axis in axes]
    ranked = sequential_rank(points.select("_point", "_rows", F.posexplode(F.array(*orders)).alias("_axis", "_order")),
                             [F.col("_order")], "_rank", ["_axis"])
    places = F.array(*[F.max(F.when(F.col("_axis") == axis, F.col("_rank") - 1)) for axis in axes])
    placed = store(ranked.groupBy("_point").agg(F.max("_rows").alias("_rows"), places.alias("_places")), "placed-points")

    near = (placed.select("*", F.posexplode("_places").alias("_axis", "_place"))
            .groupBy("_axis", F.shiftright("_place", _SLAB_BITS))
            .applyInPandas(_compared, "_point long, beaten_by long, beats long"))
    bits = (placed.count() >> _SLAB_BITS).bit_length()
    if bits:
        nodes = [f"_node{axis}" for axis in axes]
        met = placed.withColumn("_side", F.explode(F.array(F.lit(0), F.lit(1))))
        for axis, node in enumerate(nodes):
            slab = F.shiftright(F.get("_places", F.lit(axis)), _SLAB_BITS)
            met = met.withColumn(node, F.explode(_branches(slab, F.col("_side"), bits)))
        on = lambda side, count: F.sum(F.when(F.col("_side") == side, F.col(count)))
        counts = met.groupBy(*nodes).agg(on(0, "_rows").alias("_lower"), on(1, "_rows").alias("_upper"))
        # Spark's size estimate misses the rows that explode adds, so it would broadcast the counts whatever their number
        far = (met.join(counts.where("_lower > 0 and _upper > 0").hint("merge"), nodes)
               .groupBy("_point").agg(on(0, "_upper").alias("beaten_by"), on(1, "_lower").alias("beats")))
        near = near.unionByName(far)
    total = near.groupBy("_point").agg(F.sum("beaten_by").alias("beaten_by"), F.sum("beats").alias("beats"))
    return points.join(total, "_point").select(*values, "beaten_by", "beats")
