"""Joins and stacking with the null-matching rules of the raw files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroscope.sources.files import store


def stored_side(df: DataFrame) -> DataFrame:
    """``df`` written once and read back, as one side of a join.

    Spark then knows its real size: it broadcasts the side within its own limit
    and otherwise shuffles, splitting skewed partitions.
    """
    return store(df, "join-side")


def with_suffixes(left: DataFrame, right: DataFrame, keys: list[str],
                  suffixes: tuple[str, str] = ("_x", "_y")) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join, with a suffix on the columns besides ``keys`` that both have."""
    shared = (set(left.columns) & set(right.columns)) - set(keys)
    if not shared:
        return left, right
    return tuple(df.withColumnsRenamed({c: c + suffix for c in shared})
                 for df, suffix in zip((left, right), suffixes))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left",
                   suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other.

    Output: the keys (coalesced for a full join, else the left's), then the
    left's other columns, then the right's other columns. Other columns that both
    sides have get the ``suffixes``. Every matching pair gives a row.
    """
    left, right = with_suffixes(left, right, keys, suffixes)
    renamed = right.select(*[F.col(k).alias(f"__right_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"__right_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    if how in ("full", "outer", "full_outer"):
        key_cols = [F.coalesce(left[k], renamed[f"__right_{k}"]).alias(k) for k in keys]
        rest_left = [left[c] for c in left.columns if c not in keys]
        return joined.select(*key_cols, *rest_left, *[renamed[c] for c in right.columns if c not in keys])
    return joined.select(*[left[c] for c in left.columns],
                         *[renamed[c] for c in right.columns if c not in keys])


def stack_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; absent columns are null, duplicates kept.

    Columns whose types differ between frames become text first, so a year
    held as a double in one source and as text in another stacks cleanly.
    """
    types: dict[str, set] = {}
    for df in frames:
        for field in df.schema.fields:
            types.setdefault(field.name, set()).add(field.dataType)
    conflicting = {name for name, seen in types.items() if len(seen) > 1}
    aligned = []
    for df in frames:
        cols = []
        for field in df.schema.fields:
            c = F.col(field.name)
            if field.name in conflicting and not isinstance(field.dataType, T.StringType):
                if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                    c = F.when(~F.isnan(c), c)
                c = c.cast("string")
            cols.append(c.alias(field.name))
        aligned.append(df.select(*cols))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned)
