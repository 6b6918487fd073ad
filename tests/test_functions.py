"""Column functions on small hand-made rows, including odd ones."""

import datetime

import pytest

from metroscope.functions import (bucket_floor, clean_city, clean_state, finite, name_key,
                                  parse_number, parse_quarter, split_place, strip_text, years_between)


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr("v").alias("out")).first()["out"]


@pytest.mark.parametrize("raw, want", [
    (" st. louis ", "St Louis"), ("winston-salem", "Winston-Salem"), ("O'FALLON", "O'Fallon"),
    ("McAllen", "Mcallen"), ("29palms", "29Palms"), ("\tharbor point", "Harbor Point"),
    ("HARBOR POINT .", "Harbor Point "), ("são paulo", "São Paulo"), ("", ""), (None, None),
])
def test_clean_city(spark, raw, want):
    assert _one(spark, clean_city, raw) == want


def test_strip_and_state(spark):
    assert _one(spark, strip_text, " \t a b \t") == "a b"
    assert _one(spark, clean_state, " ny\t") == "NY"
    assert _one(spark, clean_state, None) is None
    assert _one(spark, name_key, "  Acme   Widgets\tInc ") == "acme widgets inc"


@pytest.mark.parametrize("raw, want", [
    ("1990.0", 1990.0), (" 12 ", 12.0), ("-3.5", -3.5), ("1,200", None), ("unknown", None), ("nan", None),
    ("12d", None), ("NaN", None), ("", None), (None, None), ("est. 2001", None), ("19xx", None),
])
def test_parse_number(spark, raw, want):
    assert _one(spark, parse_number, raw) == want


def test_finite_and_bucket(spark):
    rows = spark.createDataFrame([(49.9,), (50.0,), (-1.0,), (float("nan"),), (None,), (float("inf"),)], "v double")
    got = [r[0] for r in rows.select(bucket_floor("v", 50)).collect()]
    assert got == [0, 50, -50, None, None, None]
    assert [r[0] for r in rows.select(finite("v")).collect()][3:] == [None, None, None]


def test_parse_quarter(spark):
    df = spark.createDataFrame([("2015Q3",), ("junk",), ("2015-3",), ("2015Q5",), (None,)], "yq string")
    y, q, start = parse_quarter("yq")
    rows = df.select(y, q, start).collect()
    assert tuple(rows[0]) == (2015, 3, datetime.date(2015, 7, 1))
    assert all(tuple(r) == (None, None, None) for r in rows[1:])
    _, _, as_month = parse_quarter("yq", quarter_as_month=True)
    assert df.select(as_month).first()[0] == datetime.date(2015, 3, 1)


def test_split_place_and_years(spark):
    df = spark.createDataFrame([("Alder, TX",), ("Nationwide",), ("A, B, C",)], "n string")
    city, state = split_place("n")
    assert [tuple(r) for r in df.select(city, state).collect()] == [("Alder", "TX"), ("Nationwide", None), ("A", "B")]
    d = spark.createDataFrame([(datetime.date(2000, 1, 1), datetime.date(2004, 1, 1))], "a date, b date")
    assert d.select(years_between("a", "b")).first()[0] == pytest.approx(1461 / 365.25)


def test_csv_round_trip(spark, scratch):
    from pyspark.sql import types as T

    from metroscope.functions.dates import parse_date
    from metroscope.sources.files import csv_scan, csv_sink, select_present, trim_headers
    # made-up rows with padded text, quotes and missing-value tokens
    df = spark.createDataFrame([(1, ' a "q" ', "2020-01-31", "1.5"), (2, "NA", "2020-02-29", "nan")],
                               "id int, name string, day string, x string")
    csv_sink(df, f"{scratch}/t", order_by=["id"])
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("day", T.DateType()), T.StructField("x", T.DoubleType())])
    back = csv_scan(spark, f"{scratch}/t", schema).orderBy("id").collect()
    assert tuple(back[0]) == (1, ' a "q" ', __import__("datetime").date(2020, 1, 31), 1.5)
    assert tuple(back[1])[1] is None and tuple(back[1])[3] is None
    padded = spark.createDataFrame([(1, 2)], "` a ` int, `b\t` int")
    assert trim_headers(padded).columns == ["a", "b"]
    assert select_present(trim_headers(padded), ["b", "zzz", "a"]).columns == ["b", "a"]
    assert df.select(parse_date("day")).first()[0] == __import__("datetime").date(2020, 1, 31)


def test_csv_columns_match_by_header(spark, scratch):
    from pyspark.sql import types as T

    from metroscope.sources.files import csv_scan
    # made-up file: reversed and padded headers, a missing-value token, and a number with a letter
    (spark.createDataFrame([('x "y",\nz\\', "7"), ("NA", "12d")], "` b ` string, ` a` string")
     .write.option("header", True).option("escape", '"').csv(f"{scratch}/t"))
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType()),
                           T.StructField("c", T.DateType())])
    assert sorted(map(tuple, csv_scan(spark, f"{scratch}/t", schema).collect()), key=str) == [
        (7, 'x "y",\nz\\', None), (None, None, None)]


def test_quarter_label_takes_no_line_break(spark):
    from metroscope.functions.dates import parse_quarter
    df = spark.createDataFrame([("2015Q3",), ("2015Q3\n",)], "q string")
    assert [r[0] for r in df.select(parse_quarter("q")[0]).collect()] == [2015, None]
