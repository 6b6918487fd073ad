"""Finding the types of text columns from all their values."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroscope.functions.places import strip_text

# Numbers as CSV files hold them: decimal, with or without an exponent, or infinite.
NUMBER = r"^[+-]?([0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|Infinity)\z"
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY = r"[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)? ?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"

# Types from the narrowest to the widest; a column that none of them fits is text.
LADDER = [T.BooleanType(), T.LongType(), T.DoubleType(), T.DateType(), T.TimestampType()]
BOOLEAN, WHOLE, DECIMAL, DATE, TIMESTAMP = (1 << i for i in range(len(LADDER)))


@dataclass
class ColumnProfile:
    name: str
    data_type: T.DataType
    rows: int
    non_missing: int


def _narrowest(fits: int | None) -> T.DataType:
    """The first type of the ladder among those that fit all cells of a column."""
    return next((t for i, t in enumerate(LADDER) if (fits or 0) >> i & 1), T.StringType())


def _fitting_types(value: Column) -> Column:
    """One bit for each type of the ladder that a stripped text is a value of."""
    return (F.when(~value.rlike("^[-+0-9ITtFf]"), 0)  # the first character rules out most text
            .when(F.lower(value).isin("true", "false"), BOOLEAN)
            .when(value.rlike(WHOLE_NUMBER) & value.try_cast("bigint").isNotNull(), WHOLE | DECIMAL)
            .when(value.rlike(NUMBER), DECIMAL)
            .when(value.rlike(DAY + r"\z") & value.try_cast("date").isNotNull(), DATE)
            .when(value.rlike(DAY + TIME_OF_DAY) & value.try_cast("timestamp").isNotNull(), TIMESTAMP)
            .otherwise(0))


def column_profiles(text: DataFrame) -> list[ColumnProfile]:
    """Type, rows and non-null cells of every text column, from one pass over all rows.

    A column has the first type of boolean, bigint, double, date and timestamp that
    all its non-null cells are values of, outer white space ignored; else, and
    without any such cell, it is a string. Cells are checked one by one and combined
    per column before the shuffle, so a table of many columns needs no wider plan.
    """
    if not text.columns:
        return []
    cells = text.select(F.posexplode(F.array(*[F.col(f"`{c}`") for c in text.columns])).alias("position", "cell"))
    cells = cells.withColumn("cell", strip_text("cell"))
    found = {r["position"]: r for r in cells.groupBy("position").agg(
        F.bit_and(F.when(F.col("cell").isNotNull(), _fitting_types(F.col("cell")))).alias("fits"),
        F.count("*").alias("rows"), F.count("cell").alias("non_missing")).collect()}
    profiles = []
    for position, name in enumerate(text.columns):
        row = found.get(position)
        data_type = _narrowest(row["fits"] if row else None)
        profiles.append(ColumnProfile(name, data_type, row["rows"] if row else 0, row["non_missing"] if row else 0))
    return profiles


def profiled_on_read(text: DataFrame, first: list[ColumnProfile]) -> tuple[DataFrame, Callable[[], list[ColumnProfile]]]:
    """``text``, and a function that gives its ``column_profiles`` once an action has read all of it.

    ``first`` are the profiles of some of its rows. A column whose cells there are of no
    narrower type is text whatever follows, so its cells are only counted.
    """
    is_text = {p.name for p in first if p.non_missing and isinstance(p.data_type, T.StringType)}
    unsettled = [c for c in text.columns if c not in is_text]
    stripped = F.transform(F.array(*[F.col(f"`{c}`") for c in unsettled]), strip_text)
    fits = F.transform(stripped, lambda cell: F.when(cell.isNotNull(), _fitting_types(cell)))
    seen = Observation()
    watched = text.select(F.struct(*[F.col(f"`{c}`") for c in text.columns]).alias("row"), fits.alias("fits")).observe(
        seen, F.count("*").alias("rows"),
        *[F.count(F.col("row").getField(c)).alias(f"non_missing {c}") for c in text.columns],
        *[F.bit_and(F.get("fits", F.lit(i))).alias(f"fits {c}") for i, c in enumerate(unsettled)])

    def profiles() -> list[ColumnProfile]:
        found = seen.get
        return [ColumnProfile(c, _narrowest(found.get(f"fits {c}")), found["rows"], found[f"non_missing {c}"])
                for c in text.columns]
    return watched.select("row.*"), profiles


def schema_of(profiles: list[ColumnProfile]) -> T.StructType:
    return T.StructType([T.StructField(p.name, p.data_type) for p in profiles])


def inferred_schema(text: DataFrame) -> T.StructType:
    """The schema that ``column_profiles`` finds."""
    return schema_of(column_profiles(text))
