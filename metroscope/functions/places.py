"""Place-name keys: the cleaning that lets company and housing rows meet."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metroscope.functions._util import as_col

# Leading or trailing white space of any kind (tabs, no-break spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Zero-width split points in front of a letter that follows a non-letter:
# each piece then starts a new word for title-casing.
_WORD_START = r"(?<=\P{L})(?=\p{L})"


def strip_text(col) -> Column:
    """Strip leading and trailing white space, tabs included; null stays null."""
    return F.regexp_replace(as_col(col), _EDGE_SPACE, "")


def _title_case(col: Column) -> Column:
    """Upper-case a letter at the start or after a non-letter, lower the rest."""
    pieces = F.split(F.lower(col), _WORD_START)
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "")


def clean_city(col) -> Column:
    """City key: stripped, periods deleted, then title-cased.

    ``" st. louis "`` becomes ``St Louis``, ``winston-salem`` becomes
    ``Winston-Salem`` and ``O'FALLON`` becomes ``O'Fallon``.
    """
    stripped = strip_text(col)
    return _title_case(F.regexp_replace(stripped, r"\.", ""))


def clean_state(col) -> Column:
    """State key: stripped and upper-cased."""
    return F.upper(strip_text(col))


def name_key(col) -> Column:
    """Company-name key: stripped, inner white-space runs collapsed, lower-cased."""
    return F.lower(F.regexp_replace(strip_text(col), r"(?U)\s+", " "))


def split_place(col) -> tuple[Column, Column]:
    """Split ``"City, ST"`` at ``", "`` into (city, state); a missing part is null."""
    parts = F.split(as_col(col), ", ")
    return F.get(parts, 0), F.get(parts, 1)
