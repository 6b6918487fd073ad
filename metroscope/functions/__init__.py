"""Column expressions: text keys, numbers, dates and region lookups.

All of them are built from Spark SQL functions, so they run inside whole
stage code generation on the executors.
"""

from metroscope.functions.numbers import bucket_floor, finite, parse_number
from metroscope.functions.places import clean_city, clean_state, name_key, split_place, strip_text
from metroscope.functions.dates import parse_quarter, quarter_sort_key, years_between

__all__ = [
    "bucket_floor", "clean_city", "clean_state", "finite", "name_key",
    "parse_number", "parse_quarter", "quarter_sort_key", "split_place", "strip_text",
    "years_between",
]
