"""Write small hand-made tables, with the declared schemas, into a folder the jobs read."""

import datetime

from pyspark.sql import types as T

from metroscope.sources.tables import PRICE_ID_SCHEMA, TABLE_SCHEMAS

DAY = lambda n: datetime.datetime(2024, 1, n)


def write_tables(spark, folder: str, **tables) -> str:
    for name, rows in tables.items():
        if name == "region_prices":
            rows, months = rows
            schema = T.StructType(PRICE_ID_SCHEMA.fields + [T.StructField(m, T.DoubleType()) for m in months])
        else:
            schema = TABLE_SCHEMAS[name]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def panel_row(cbsa, year, q, name="Metro", **metrics):
    cols = ["firms_founded_yoy", "industry_count_new", "top_industry_share_new", "fhfa_yoy", "zillow_yoy",
            "fhfa_index", "zillow_price_q"]
    return (cbsa, name, year, f"{year}Q{q}", *[metrics.get(c) for c in cols])


def business(number, status="active", day=1, name="Alder Co", city="Alder", state="TX", founded=None, industry=None,
             registered=None):
    return (number, name, city, state, founded, industry, None, status, registered, DAY(day), None)


def listing(number, name, city, founded=None, industry=None, size=None):
    return (number, name, None, founded, industry, size, city, "tx", "united states", 5, DAY(1), DAY(2))
