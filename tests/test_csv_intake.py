"""CSV files of unknown types, differing headers and stated date formats. All cells are made up for the tests."""

import datetime

import pytest

from metroscope.operators.reshape import crosstab
from metroscope.plans import intake, summaries
from metroscope.sources.files import csv_layouts, csv_scan
from tests.tables import write_tables

LONG_MAX = (1 << 63) - 1
COLUMNS = {  # column: cells, type that fits them all
    "flag": (["true", " FALSE ", "NA", ""], "boolean"),
    "whole": (["+5", "-12", str(LONG_MAX), "null"], "bigint"),
    "too_large": (["5", str(LONG_MAX + 1), "1", "2"], "double"),
    "number": (["1", "2.5E-3", "-Infinity", "nan"], "double"),
    "day": (["2024-02-29", "2023-01-01", "N/A", "2000-12-31"], "date"),
    "no_day": (["2023-02-29", "2023-01-01", "", ""], "string"),
    "moment": (["2024-02-29T10:00:00.123456Z", "2024-01-01 10:00:00", "2024-01-01T10:00:00+02:00", ""], "timestamp"),
    "mixed": (["2024-01-01", "2024-01-01 10:00:00", "", ""], "string"),
    "late": (["1", "2", "3", "x"], "string"),
    "tokens": (["NA", "", "None", "NULL"], "string"),
    "blank": (["1", " ", "2", "3"], "string"),
    "grouped": (["1,204", "5", "6", "7"], "string"),
}


def _csv(path, columns, rows):
    quoted = lambda cells: ",".join('"' + str(c).replace('"', '""') + '"' for c in cells)
    path.write_text("\n".join(map(quoted, [columns, *rows])) + "\n")
    return str(path)


def test_each_column_gets_the_first_type_that_fits_all_cells(spark, tmp_path):
    path = _csv(tmp_path / "a.csv", [f" {c} " for c in COLUMNS], list(zip(*(cells for cells, _ in COLUMNS.values()))))
    rows = csv_scan(spark, path)
    assert {f.name: f.dataType.simpleString() for f in rows.schema} == {c: kind for c, (_, kind) in COLUMNS.items()}
    got = rows.collect()
    assert [r["flag"] for r in got] == [True, False, None, None] and got[2]["whole"] == LONG_MAX
    assert [r["number"] for r in got] == [1.0, 0.0025, float("-inf"), None]
    assert got[0]["day"] == datetime.date(2024, 2, 29) and got[1]["blank"] == " " and got[0]["grouped"] == "1,204"


def test_files_of_one_layout_share_a_scan(spark, tmp_path):
    (tmp_path / "some files").mkdir()
    for i in range(4):
        _csv(tmp_path / "some files" / f"{i}.csv", ["b", "a"] if i % 2 else ["a", 'c "x"\nd'], [[i, i + 0.5]])
    (tmp_path / "some files" / "empty.csv").write_text("")
    layouts = csv_layouts(spark, str(tmp_path / "some files"))
    assert [(names, len(files)) for names, files in layouts] == [(["a", 'c "x"\nd'], 2), (["b", "a"], 2)]
    rows = csv_scan(spark, str(tmp_path / "some files"))
    assert rows.dtypes == [("a", "double"), ('c "x"\nd', "double"), ("b", "bigint")]
    assert sorted(map(tuple, rows.collect()), key=str) == [(0.0, 0.5, None), (1.5, None, 1), (2.0, 2.5, None), (3.5, None, 3)]


def test_untyped_load_reports_types_and_gaps(spark, tmp_path):
    full = _csv(tmp_path / "full.csv", ["id", "note"], [[1, "NA"], [2, "a\nb"], [3, ""]])
    bare = _csv(tmp_path / "bare.csv", ["x"], [])
    report = intake.load_untyped(spark, {"full": full, "bare": bare}, str(tmp_path / "out"))
    assert sorted(map(tuple, report.collect())) == [("bare", "x", 1, "string", 0, 0), ("full", "id", 1, "bigint", 3, 3),
                                                    ("full", "note", 2, "string", 3, 1)]
    stored = spark.read.parquet(str(tmp_path / "out" / "full"))
    assert sorted(map(tuple, stored.collect()), key=str) == [(1, None), (2, "a\nb"), (3, None)]


def test_untyped_load_reads_a_delivery_once_unless_a_late_cell_changes_a_type(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(intake, "FIRST_ROWS", 2)
    profiled, written = [], []
    profiles, write = intake.column_profiles, intake.write_table
    monkeypatch.setattr(intake, "column_profiles", lambda text: profiled.append(text.count()) or profiles(text))
    monkeypatch.setattr(intake, "write_table", lambda df, path: written.append(path.rpartition("/")[2]) or write(df, path))
    head = ["id", 'a "b".c', "day", "sparse", "fits", "row"]
    even = [[1, "x", "2024-01-01", "NA", "true", 1.5], [2, "7", "", "", "FALSE", 2], [" 3 ", "", "2024-02-29", "", "", 1], [3, "", "", "", "", ""]]
    late = [*even, ["4.5", "8", "2024-02-30", "12", "no", "NaN"]]
    paths = {"even": _csv(tmp_path / "even.csv", head, even), "late": _csv(tmp_path / "late.csv", head, late)}
    report = intake.load_untyped(spark, paths, str(tmp_path / "out"))
    found = {name: [tuple(r)[1:] for r in report.collect() if r["table_name"] == name] for name in paths}
    assert found["even"] == [("id", 1, "bigint", 4, 4), ('a "b".c', 2, "string", 4, 2), ("day", 3, "date", 4, 2),
                             ("sparse", 4, "string", 4, 0), ("fits", 5, "boolean", 4, 2), ("row", 6, "double", 4, 3)]
    assert found["late"] == [("id", 1, "double", 5, 5), ('a "b".c', 2, "string", 5, 3), ("day", 3, "string", 5, 3),
                             ("sparse", 4, "bigint", 5, 1), ("fits", 5, "string", 5, 3), ("row", 6, "double", 5, 3)]
    assert profiled == [2, 2] and written == ["even", "late", "late"]
    stored = spark.read.parquet(str(tmp_path / "out" / "late")).where("id = 4.5").collect()
    assert [tuple(r) for r in stored] == [(4.5, "8", "2024-02-30", 12, "no", None)]
    monkeypatch.setattr(intake, "MOST_CHECKED_COLUMNS", 5)
    wide = intake.load_untyped(spark, {"late": paths["late"]}, str(tmp_path / "wide"))
    assert [tuple(r)[1:] for r in wide.collect()] == found["late"] and profiled[2:] == [5] and written[3:] == ["late"]


def test_a_bad_date_leaves_the_stored_index_unchanged(spark, tmp_path):
    head, out = ["City", "State", "Date", "hpi_index"], str(tmp_path / "out")
    good = _csv(tmp_path / "good.csv", head, [[" Alder", "NA", "03/31/2015", "NaN"], ["nan", "tx ", "", "101.5"]])
    expected = [(" Alder", None, datetime.date(2015, 3, 31), None), (None, "tx ", None, 101.5)]
    for _ in range(2):
        assert sorted(map(tuple, intake.price_index_from_csv(spark, good, out_dir=out).collect()), key=str) == expected
    for i, day in enumerate(["2015-03-31", "13/01/2015", "02/30/2015", "NA", " 03/31/2015", "3/31/2015"]):
        bad = _csv(tmp_path / f"bad{i}.csv", head, [["Birch", "TX", "03/31/2015", 1], ["Birch", "TX", day, 2]])
        with pytest.raises(Exception, match="not a date"):
            intake.price_index_from_csv(spark, bad, out_dir=out)
    assert sorted(map(tuple, spark.read.parquet(f"{out}/house_price_index").collect()), key=str) == expected


def test_crosstab_counts_every_pair(spark):
    df = spark.createDataFrame([("x", "b"), ("x", "b"), ("y", "a"), (None, "c"), ("y", None)], "r string, c string")
    counts = crosstab(df, "r", "c", ["b"])
    assert counts.columns == ["r", "b", "a", "c"]
    assert sorted(map(tuple, counts.collect()), key=str) == [("x", 2, 0, 0), ("y", 0, 1, 0), (None, 0, 0, 1)]
    with pytest.raises(ValueError, match="over 2"):
        crosstab(df, "r", "c", most=2)
    assert crosstab(df.limit(0), "r", "c").collect() == []


def test_size_cost_matrix_has_bands_in_size_order(spark, scratch):
    company = lambda i, size, index: (i, "x", None, None, None, size, None, None, index, None, None, None)
    rows = [company(1, "10001+", "120"), company(2, "51 - 200", "149.9"), company(3, "51-200", "100"),
            company(4, "1k-5k", "260"), company(5, "self-employed", "120"), company(6, "10K+", "missing")]
    matrix = summaries.size_cost_matrix(spark, write_tables(spark, scratch, company_housing=rows))
    assert matrix.columns == ["hpi_bin", "51-200", "1K-5K", "10K+"]
    assert sorted(map(tuple, matrix.collect())) == [(100, 2, 0, 1), (250, 0, 1, 0)]
