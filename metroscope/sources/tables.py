"""Declared schemas of the raw input tables and a reader that applies them.

Reading with a declared schema skips inference and fails early when a file
does not carry the expected columns. Catalyst prunes every column a job does
not use, so declaring the full schema costs nothing at scan time.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, DT, TS, B = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                         T.DateType(), T.TimestampType(), T.BooleanType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "state_regions": _schema(("state", S), ("state_name", S), ("region", S)),
    "metro_cities": _schema(("city", S), ("state", S), ("cbsa_code", L), ("county_name", S),
                            ("is_principal", B)),
    "house_price_index": _schema(("City", S), ("State", S), ("Date", DT), ("hpi_index", D)),
    "companies_major": _schema(("company_id", L), ("name", S), ("city", S), ("state", S),
                               ("founded", S), ("size", S), ("industry", S), ("employees", L),
                               ("website", S)),
    "businesses_active": _schema(("business_id", L), ("business_name", S), ("city", S), ("state", S),
                                 ("founded", S), ("industry", S), ("naics_code", S), ("status", S),
                                 ("registered_on", DT), ("updated_at", TS), ("description", S)),
    "company_directory": _schema(("record_id", L), ("name", S), ("domain", S), ("founded", D),
                                 ("industry", S), ("size", S), ("locality", S), ("state", S),
                                 ("country", S), ("employee_estimate", L), ("listed_at", TS),
                                 ("ingested_at", TS)),
    "company_housing": _schema(("company_id", L), ("name", S), ("city_x", S), ("city_y", S),
                               ("state", S), ("size", S), ("industry", S), ("founded", S),
                               ("hpi_index", S), ("earliest_housing_date", DT),
                               ("latest_housing_date", DT), ("pct_change", D)),
    "metro_quarterly": _schema(("cbsa_code", L), ("metro_name", S), ("year", I), ("yq", S),
                               ("firms_founded_yoy", D), ("industry_count_new", D),
                               ("top_industry_share_new", D), ("fhfa_yoy", D), ("zillow_yoy", D),
                               ("fhfa_index", D), ("zillow_price_q", D)),
}

# Identifier columns of the wide monthly price table; every other column is
# one month of prices named p_YYYY_MM_DD after the month-end date.
PRICE_ID_SCHEMA = _schema(("RegionID", L), ("SizeRank", L), ("RegionName", S), ("RegionType", S),
                          ("StateName", S))
PRICE_ID_COLUMNS = [f.name for f in PRICE_ID_SCHEMA.fields]
MONTH_COLUMN = re.compile(r"^p_(\d{4})_(\d{2})_(\d{2})$")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    if name == "region_prices":
        return read_wide_prices(spark, table_path(data_dir, name))
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def month_columns(columns: list[str]) -> list[tuple[str, str]]:
    """Validate the value columns of a wide price table.

    Returns (column, ISO date) pairs in column order. Raises ``ValueError``
    when a value column does not name a valid month-end date.
    """
    import datetime

    months = []
    for name in columns:
        if name in PRICE_ID_COLUMNS:
            continue
        match = MONTH_COLUMN.match(name)
        if not match:
            raise ValueError(f"price column {name!r} does not name a date (p_YYYY_MM_DD)")
        try:
            day = datetime.date(*(int(g) for g in match.groups()))
        except ValueError as exc:
            raise ValueError(f"price column {name!r} names an invalid date") from exc
        months.append((name, day.isoformat()))
    return months


def read_wide_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read the wide monthly price table, declaring its id and month columns.

    The month columns are taken from the Parquet footer, checked to name
    dates, and declared as doubles.
    """
    footer = spark.read.parquet(path).columns
    missing = [c for c in PRICE_ID_COLUMNS if c not in footer]
    if missing:
        raise ValueError(f"price table lacks id columns {missing}")
    months = month_columns(footer)
    schema = T.StructType(PRICE_ID_SCHEMA.fields + [T.StructField(c, D, True) for c, _ in months])
    return spark.read.schema(schema).parquet(path)
