"""Wide-to-long reshaping and zero-filled count grids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroscope.sources.tables import month_columns


def melt_months(wide: DataFrame, id_cols: list[str], value_name: str = "price",
                date_name: str = "date", labels: dict[str, str] | None = None,
                label_name: str = "label") -> DataFrame:
    """One row per id row and month column, missing values kept; NaN becomes null.

    The month is parsed from each column name (p_YYYY_MM_DD) once, on the
    driver, and written as a date literal into one ``stack`` generator, so
    rows never re-parse it and the plan is built from a single expression
    however many months the table holds. With ``labels`` (month column to
    text), each row also carries its column's label, such as the release
    that delivered the month.
    """
    months = month_columns(wide.columns)
    quoted = [f"`{c}`" for c in id_cols]
    if labels is None:
        pairs = ", ".join(f"DATE'{day}', CAST(`{col}` AS DOUBLE)" for col, day in months)
        out = f"(`{date_name}`, `{value_name}`)"
    else:
        pairs = ", ".join(f"DATE'{day}', CAST(`{col}` AS DOUBLE), '{labels[col]}'" for col, day in months)
        out = f"(`{date_name}`, `{value_name}`, `{label_name}`)"
    long = wide.selectExpr(*quoted, f"stack({len(months)}, {pairs}) AS {out}")
    return long.withColumn(value_name, F.nanvl(F.col(value_name), F.lit(None).cast("double")))


def zero_filled_grid(counts: DataFrame, row: str, col: str, value: str, col_values: list[str]) -> DataFrame:
    """Every observed ``row`` with every observed ``col``, missing cells 0.

    ``col`` ranges over the short fixed list ``col_values``, so each observed
    row key is expanded by a generator rather than a cross join.
    """
    observed_cols = counts.select(col).distinct()
    grid = (counts.select(row).distinct()
            .withColumn(col, F.explode(F.array(*[F.lit(v) for v in col_values])))
            .join(F.broadcast(observed_cols), col, "left_semi"))
    return (grid.join(counts, [row, col], "left")
            .select(row, col, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value)))


def crosstab(df: DataFrame, row: str, col: str, order: list[str] | None = None, most: int = 1000) -> DataFrame:
    """Row counts as a matrix: one row per ``row`` value, one column per non-null value found in ``col``.

    Pairs that never occur count 0. Columns follow ``order``, values outside it come
    last by name. More than ``most`` different values raise an error, since each
    makes a column.
    """
    found = [r[0] for r in df.where(F.col(col).isNotNull()).select(F.col(col).cast("string")).distinct()
             .limit(most + 1).collect()]
    if len(found) > most:
        raise ValueError(f"{col} has over {most} different values, too many for columns")
    place = {str(v): i for i, v in enumerate(order or [])}
    names = sorted(found, key=lambda v: (place.get(v, len(place)), v))
    counts = df.groupBy(row).pivot(col, names).count() if names else df.select(row).distinct()
    return counts.na.fill(0, names)
