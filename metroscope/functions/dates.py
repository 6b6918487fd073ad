"""Date helpers for monthly and quarterly series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metroscope.functions._util import as_col

# 'YYYYQn' with n in 1..4, nothing else (no white space).
QUARTER_LABEL = r"^[0-9]{4}Q[1-4]\z"


def parse_quarter(col, quarter_as_month: bool = False) -> tuple[Column, Column, Column]:
    """Split a ``2015Q3`` label into (year, quarter, quarter start date).

    Malformed labels give nulls. With ``quarter_as_month`` the quarter digit is
    read as a month number instead (2015Q3 gives 2015-03-01).
    """
    label = as_col(col)
    ok = label.rlike(QUARTER_LABEL)
    year = F.when(ok, F.substring(label, 1, 4).cast("int"))
    quarter = F.when(ok, F.substring(label, 6, 1).cast("int"))
    month = quarter if quarter_as_month else quarter * 3 - 2
    return year, quarter, F.when(ok, F.make_date(year, month, F.lit(1)))


def quarter_sort_key(col) -> Column:
    """Quarter digit of a well-formed label, 9 for malformed ones (sorts them last)."""
    label = as_col(col)
    return F.when(label.rlike(QUARTER_LABEL), F.substring(label, 6, 1).cast("int")).otherwise(F.lit(9))


def parse_date(col, fmt: str | None = None) -> Column:
    """The day that a text names, ISO by default, else in the given pattern; other text fails the job."""
    c = as_col(col)
    day = F.try_to_timestamp(c, F.lit(fmt)).cast("date") if fmt else c.try_cast("date")
    bad = F.raise_error(F.concat(F.lit(f"not a date in the format {fmt or 'yyyy-MM-dd'}: "), c))
    return F.when(c.isNotNull(), F.coalesce(day, bad))


def years_between(start, end) -> Column:
    """Whole days from start to end divided by 365.25."""
    return F.datediff(as_col(end), as_col(start)).cast("double") / F.lit(365.25)


def quarter_index(year, quarter) -> Column:
    """Consecutive quarter number, so 'four quarters back' is a difference of 4."""
    return as_col(year) * 4 + as_col(quarter) - 1
