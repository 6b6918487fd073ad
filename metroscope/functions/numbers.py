"""Numeric parsing and bracketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metroscope.functions._util import as_col
from metroscope.functions.places import strip_text

# A plain decimal number: optional sign, digits, optional fraction.
# Commas, letters, 'nan' and the missing-value tokens never match.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Text that means "no value" in the raw files.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "nan", "NaN", "None", "null", "NULL"]


def finite(col) -> Column:
    """The value when it is a finite double; NaN and +/-infinity become null."""
    c = as_col(col).cast("double")
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def parse_number(col) -> Column:
    """Parse dirty numeric text into a double; anything but a plain number is null.

    Doubles pass through with NaN and infinities nulled.
    """
    c = as_col(col)
    stripped = strip_text(c.cast("string"))
    return F.when(stripped.rlike(PLAIN_NUMBER), stripped.cast("double"))


def is_missing_text(col) -> Column:
    """True for null text or one of the missing-value tokens (after stripping)."""
    stripped = strip_text(as_col(col))
    return stripped.isNull() | stripped.isin(MISSING_TOKENS)


def bucket_floor(col, width: float = 50) -> Column:
    """Lower edge of the ``width``-wide bracket holding a finite value, as bigint."""
    c = finite(col)
    return (F.floor(c / F.lit(float(width))) * F.lit(int(width))).cast("bigint")
