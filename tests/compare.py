"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["state_regions", "metro_cities", "region_prices", "house_price_index", "companies_major",
          "businesses_active", "company_directory", "company_housing", "metro_quarterly"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(data_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    a = sorted((tuple(_norm(v, digits) for v in r) for r in s_rows), key=_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in d_rows), key=_key)
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
