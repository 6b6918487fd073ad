"""Period-over-period changes on keyed quarterly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def change_vs_lag(df: DataFrame, keys: list[str], period: str, value: str, lag: int,
                  out_col: str) -> DataFrame:
    """``value`` over the value exactly ``lag`` periods earlier, minus 1.

    ``period`` is a consecutive integer (e.g. year * 4 + quarter), so gaps are
    never skipped over. Null when the earlier period is absent or its value
    is 0; null keys match each other. ``df`` has one row per key and period, so a
    key's window is as short as its history, and the input is read once.
    """
    earlier = F.max(value).over(Window.partitionBy(*keys).orderBy(period).rangeBetween(-lag, -lag))
    change = F.try_divide(F.col(value), F.nullif(earlier, F.lit(0.0))) - 1
    return df.select("*", change.alias(out_col))
