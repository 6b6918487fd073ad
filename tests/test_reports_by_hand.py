"""Reports and intakes on small tables whose results were worked out by hand; names and figures are made up for the tests."""

import csv
import datetime

import pytest

from metroscope.plans import companies, housing, panel, scoring, validation
from metroscope.sources.tables import TABLE_SCHEMAS
from tests.tables import business, listing, panel_row, write_tables

DAY = lambda *d: datetime.date(*d)
NAN = float("nan")


def test_opportunity_report_writes_three_tables_of_the_same_metros(spark, scratch):
    quarters = [(2010 + i // 4, i % 4 + 1) for i in range(8)]
    rows = [panel_row(1, *q, "A", firms_founded_yoy=1.0 + i, fhfa_yoy=8.0 - i, industry_count_new=10.0, zillow_price_q=100.0)
            for i, q in enumerate(quarters)]
    rows += [panel_row(2, *q, "B", firms_founded_yoy=2.0 + i, fhfa_yoy=1.0 + i, industry_count_new=20.0, zillow_price_q=300.0)
             for i, q in enumerate(quarters)]
    rows += [panel_row(3, 2010, 1, "C", firms_founded_yoy=0.5, zillow_yoy=2.5, fhfa_index=200.0),
             # never scored for want of firm growth, yet the bounds of the other components count it
             panel_row(4, 2010, 1, "D", firms_founded_yoy=NAN, fhfa_yoy=0.5, industry_count_new=40.0, zillow_price_q=500.0),
             panel_row(5, 2009, 4, "E", firms_founded_yoy=99.0, fhfa_yoy=99.0, industry_count_new=99.0, zillow_price_q=1.0)]
    data = write_tables(spark, scratch, metro_quarterly=rows)
    card = scoring.metro_opportunity_report(spark, data, out_dir=f"{scratch}/out")
    found = {r["metro_name"]: r for r in card.collect()}
    scaled = {"A": (0.8, 0.25, 1.0, 1.0), "B": (1.0, 0.5, 1.0, 0.5), "C": (0.0, 0.0, 0.5, 0.75)}
    assert found.keys() == scaled.keys()
    for name, parts in scaled.items():
        row = found[name]
        assert [row[c] for c in scoring.SCALED] == pytest.approx(parts)
        assert row["composite_score"] == pytest.approx(sum(parts) / 4)
    assert {n: (r["firm_housing_corr"], r["corr_rank"]) for n, r in found.items()} == {
        "A": (pytest.approx(-1.0), 2), "B": (pytest.approx(1.0), 1), "C": (None, 3)}
    order = lambda name: [tuple(r) for r in spark.read.parquet(f"{scratch}/out/{name}").select("rank", "metro_name")
                          .orderBy("rank").collect()]
    assert order("metro_rank_by_score") == [(1, "A"), (2, "B"), (3, "C")]
    assert order("metro_rank_by_correlation") == [(1, "B"), (2, "A"), (3, "C")]
    assert spark.read.parquet(f"{scratch}/out/metro_scorecard").count() == 3


def test_audit_counts_missing_values_before_and_after_the_fill(spark, scratch):
    months = ["p_2020_01_31", "p_2020_02_29", "p_2020_03_31"]
    regions = [(1, 1, "A, TX", "city", "TX", None, 5.0, None), (2, 2, "B, TX", "city", "TX", None, None, None)]
    repeated = panel_row(1, 2010, 1, firms_founded_yoy=NAN, fhfa_yoy=0.1)
    rows = [repeated, repeated, panel_row(1, 2011, 1, firms_founded_yoy=0.2, fhfa_yoy=float("inf")), panel_row(1, 2009, 1)]
    data = write_tables(spark, scratch, region_prices=(regions, months), metro_quarterly=rows)
    assert {tuple(r) for r in validation.missing_value_audit(spark, data).collect()} == {
        ("melted_prices", 6, 5), ("filled_prices", 6, 4), ("panel_firm_growth", 3, 2), ("panel_fhfa_growth", 3, 1)}


def test_cities_whose_index_ends_early(spark, scratch):
    index = [("St. Alder", "tx", DAY(2020, 6, 30), 1.0), ("st alder", "TX", DAY(2020, 3, 31), 1.0),
             ("Birch", "OH", DAY(2019, 3, 31), 1.0), ("Birch", "OH", DAY(2020, 6, 30), None)]
    data = write_tables(spark, scratch, house_price_index=index)
    assert {tuple(r) for r in housing.city_latest_housing_staleness(spark, data).collect()} == {
        ("St Alder", "TX", DAY(2020, 6, 30), 0), ("Birch", "OH", DAY(2019, 3, 31), 5)}


def test_companies_get_their_citys_index_span(spark, scratch):
    first, last = DAY(2019, 3, 31), DAY(2020, 3, 31)
    index = [("St Alder", "TX", first, 50.0), ("St Alder", "TX", last, 100.0), ("st. alder", "tx", last, 110.0),
             ("St Alder", None, last, 7.0)]
    major = (1, "A", " st. alder", "tx", None, "1-10", None, 1, None)
    data = write_tables(spark, scratch, house_price_index=index, businesses_active=[business(2, city="Elm")],
                        companies_major=[major, major, (4, "A", "st alder", None, None, None, None, 1, None)],
                        company_directory=[listing(3, "B", None, size="11-50")])
    got = housing.company_housing_rebuild(spark, data, f"{scratch}/out").collect()
    matched = ("companies_major", 1, "St Alder", "TX", "1-10", 105.0, first, last, pytest.approx(110.0))
    none = (None,) * 4
    assert sorted((tuple(r) for r in got), key=lambda r: r[1]) == [
        matched, matched, ("businesses_active", 2, "Elm", "TX", None, *none),
        ("company_directory", 3, None, "TX", "11-50", *none), ("companies_major", 4, "St Alder", None, None, *none)]


def test_size_labels_find_their_bands(spark, scratch):
    major = lambda size: (1, "A", "x", "TX", None, size, None, 1, None)
    matched = (1, "A", None, None, "TX", "about 40", *[None] * 6)
    data = write_tables(spark, scratch, companies_major=[major(s) for s in ("1k-5k", "51 - 200", "10001+", None)],
                        businesses_active=[business(1)], company_housing=[matched],
                        company_directory=[listing(i, "B", "x", size=s) for i, s in enumerate(("self-employed", "11-50", "11-50"))])
    assert {tuple(r) for r in companies.company_size_normalization(spark, data).collect()} == {
        ("companies_major", "1k-5k", "1K-5K", 1, True), ("companies_major", "51 - 200", "51-200", 1, True),
        ("companies_major", "10001+", "10K+", 1, True), ("companies_major", None, None, 1, False),
        ("company_directory", "self-employed", "1-10", 1, True), ("company_directory", "11-50", "11-50", 2, False),
        ("company_housing", "about 40", None, 1, False)}


def test_metro_prices_come_from_metro_regions(spark, scratch):
    months = ["p_2019_01_31", "p_2019_02_28", "p_2020_03_31"]
    regions = [(1, 1, "Alder, TX", "msa", None, 100.0, 300.0, 400.0), (2, 1, "Alder, TX", "city", "TX", 1.0, 1.0, 1.0),
               (3, 1, "Birch", "msa", "OH", None, 50.0, None), (4, 1, "Elm, WA", "msa", "WA", 9.0, 9.0, 9.0)]
    crosswalk = [("alder", "tx", 10, "x", True), ("Birch", "OH", 20, "x", True), ("Elm", "WA", 30, "x", False)]
    data = write_tables(spark, scratch, region_prices=(regions, months), metro_cities=crosswalk)
    assert {tuple(r) for r in panel.metro_price_quarterly(spark, data).collect()} == {
        (10, 2019, 1, 200.0, None), (10, 2020, 1, 400.0, 1.0), (20, 2019, 1, 50.0, None)}


def test_company_housing_file_is_typed_by_its_headers(spark, scratch):
    names = TABLE_SCHEMAS["company_housing"].fieldNames()
    records = [dict(company_id="1", name=" Alder, Co ", founded=" 1998 ", hpi_index="1,204.5", pct_change="-2.5",
                    earliest_housing_date="2019-03-31", state="N/A", city_x="none"),
               dict(company_id="2", name="É", founded="12d", hpi_index="-7.25", pct_change="NaN", size="1-10")]
    with open(f"{scratch}/delivered.csv", "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out)
        writer.writerow([f"  {n} " for n in reversed(names)])
        writer.writerows([[r.get(n, "") for n in reversed(names)] for r in records])
    typed = housing.company_housing_from_csv(spark, f"{scratch}/delivered.csv", f"{scratch}/out")
    got = {r["company_id"]: {n: v for n, v in r.asDict().items() if v is not None} for r in typed.collect()}
    assert got == {1: dict(company_id=1, name=" Alder, Co ", founded=1998.0, pct_change=-2.5, city_x="none",
                           earliest_housing_date=DAY(2019, 3, 31)),
                   2: dict(company_id=2, name="É", hpi_index=-7.25, size="1-10")}
