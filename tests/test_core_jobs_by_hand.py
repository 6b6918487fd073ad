"""Core jobs on small tables whose results were worked out by hand; names and figures are made up for the tests."""

import datetime

import pytest

from metroscope.plans import companies, housing, prices, summaries, validation
from tests.tables import business, listing, panel_row, write_tables

DAY = lambda *d: datetime.date(*d)
NAN = float("nan")


def test_panel_bounds_set_unusable_values_aside(spark, scratch):
    rows = [panel_row(1, 2010, 1, fhfa_yoy=0.5), panel_row(1, 2010, 1, fhfa_yoy=0.5), panel_row(2, 2011, 2, fhfa_yoy=-1.0),
            panel_row(3, 2012, 1, fhfa_yoy=NAN, zillow_yoy=float("inf")), panel_row(4, 2009, 1, fhfa_yoy=99.0)]
    got = {r["metric"]: tuple(r)[1:] for r in
           validation.panel_metric_bounds(spark, write_tables(spark, scratch, metro_quarterly=rows)).collect()}
    assert len(got) == 7 and got["fhfa_yoy"] == (-1.0, 0.5, 3, 1)
    assert got["zillow_yoy"] == (None, None, 0, 1) and got["fhfa_index"] == (None, None, 0, 0)


def test_only_exact_quarter_labels_have_dates(spark, scratch):
    labels = ["2015Q3", "2015Q3", "2015Q5", "2015-3", " 2015Q1", "2016Q4\n", None]
    rows = [(1, "M", 2015, label, *[None] * 7) for label in labels]
    got = {r["yq"]: tuple(r)[1:] for r in
           validation.panel_quarter_dates(spark, write_tables(spark, scratch, metro_quarterly=rows)).collect()}
    assert got == {"2015Q3": (2015, 3, DAY(2015, 7, 1), 2), **{yq: (None, None, None, 1) for yq in
                                                             ("2015Q5", "2015-3", " 2015Q1", "2016Q4\n")}}


def test_yearly_price_growth_never_skips_a_quarter(spark, scratch):
    months = ["p_2019_01_31", "p_2019_02_28", "p_2019_06_30", "p_2020_03_31", "p_2020_09_30", "p_2021_03_31"]
    rows = [(1, 1, "A", "city", None, 100.0, 300.0, 50.0, 220.0, 70.0, 110.0),
            (2, 1, "A", "city", None, 0.0, NAN, None, 5.0, None, None)]
    got = prices.quarterly_price_yoy(spark, write_tables(spark, scratch, region_prices=(rows, months))).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {
        (1, 2019, 1): (200.0, None), (1, 2019, 2): (50.0, None), (1, 2020, 1): (220.0, pytest.approx(0.1)),
        (1, 2020, 3): (70.0, None), (1, 2021, 1): (110.0, -0.5), (2, 2019, 1): (0.0, None), (2, 2020, 1): (5.0, None)}


def test_names_of_several_regions_are_listed(spark, scratch):
    rows = [(3, 1, " Alder, TX", "city", "TX ", 1.0), (1, 1, "Alder, TX\t", "msa", "TX", 1.0), (2, 1, "Alder, TX", "city", None, 1.0),
            (4, 1, "alder, tx", "city", "TX", 1.0), (5, 1, None, "city", "TX", 1.0), (6, 1, None, "city", "TX", 1.0)]
    data = write_tables(spark, scratch, region_prices=(rows, ["p_2020_01_31"]))
    assert [tuple(r) for r in prices.region_name_collisions(spark, data).collect()] == [
        ("Alder, TX", [1, 2, 3], ["city", "msa"], 1)]


def test_latest_housing_overall_and_per_city(spark, scratch):
    old, new = DAY(2020, 3, 31), DAY(2020, 6, 30)
    index = [("St Alder", "tx", new, 10.0), ("St. Alder ", "TX", new, 11.0), ("St Alder", "tx", old, 9.0), ("Birch", "OH", old, 20.0)]
    region = [(7, 2, "Birch, OH", "city", "OH", 5.0, None), (8, 3, "Cedar", "city", None, 6.0, 7.0)]
    data = write_tables(spark, scratch, house_price_index=index, region_prices=(region, ["p_2020_03_31", "p_2020_06_30"]))
    rows = lambda df: sorted(((r["city"], r["state"], r["date"], r["hpi_index"], r["price"]) for r in df.collect()), key=str)
    # the gap of region 7 is filled, so its price reaches the newest month
    latest = [("Birch", "OH", new, None, 5.0), ("Cedar", None, new, None, 7.0), ("St Alder", "TX", new, 10.0, None),
              ("St Alder", "TX", new, 11.0, None)]
    assert rows(housing.latest_housing_snapshot(spark, data)) == latest
    assert rows(housing.latest_housing_per_city(spark, data)) == latest
    region = [(8, 3, "Cedar", "city", None, 6.0, 7.0)]
    data = write_tables(spark, f"{scratch}/b", house_price_index=index, region_prices=(region, ["p_2020_03_31", "p_2020_06_30"]))
    assert rows(housing.latest_housing_snapshot(spark, data)) == latest[1:]
    assert rows(housing.latest_housing_per_city(spark, data)) == [("Birch", "OH", old, 20.0, None), *latest[1:]]


def test_cities_under_several_spellings(spark, scratch):
    a, b = DAY(2020, 3, 31), DAY(2020, 6, 30)
    index = [("St. Alder", "TX", a, 1.0), ("st alder", " tx", a, 2.0), ("st alder", " tx", b, None), ("Birch", "OH", a, 1.0),
             ("Birch", "oh", a, 1.0)]
    data = write_tables(spark, scratch, house_price_index=index)
    assert [tuple(r) for r in housing.hpi_spelling_conflicts(spark, data).collect()] == [
        ("St Alder", "TX", ["St. Alder", "st alder"], 3, 2)]


def test_company_rows_are_stacked_and_counted_by_year(spark, scratch):
    major = [(1, "A", " st. alder", "tx", f, None, None, 1, None) for f in ("1998", " 1998.0 ", "1,998", "unknown", "nan")]
    data = write_tables(spark, scratch, companies_major=major, businesses_active=[business(1, founded="1998"), business(1, founded="N/A")],
                        company_directory=[listing(1, "B", "o'neil city", founded=1998.0), listing(1, "B", None, founded=NAN)])
    master = companies.company_master(spark, data, f"{scratch}/out").collect()
    assert len(master) == 9 and {(r["source"], r["city"], r["state"]) for r in master} == {
        ("companies_major", "St Alder", "TX"), ("businesses_active", "Alder", "TX"), ("company_directory", "O'Neil City", "TX"),
        ("company_directory", None, "TX")}
    assert sorted(str(r["founded"]) for r in master if r["source"] == "company_directory") == ["1998.0", "None"]
    assert [tuple(r) for r in companies.companies_per_founding_year(spark, data).collect()] == [(1998.0, 4)]


def test_regional_medians_are_interpolated_and_ordered(spark, scratch):
    company = lambda i, state, index: (i, "x", None, None, state, None, None, None, index, None, None, None)
    cells = [("TX", "100"), ("TX", " 200.5 "), ("TX", "n/a"), ("OH", "300"), ("OH", "100"), ("OH", "120"), ("tx", "999"), ("TX", "1,000"),
             ("WA", "150.25"), (None, "5")]
    data = write_tables(spark, scratch, company_housing=[company(i, *c) for i, c in enumerate(cells)],
                        state_regions=[("TX", "Texas", "South"), ("OH", "Ohio", "Midwest"), ("WA", "Washington", "West")])
    assert sorted(tuple(r) for r in summaries.region_median_index(spark, data).collect()) == [
        (1, "South", 150.25, 2), (2, "West", 150.25, 1), (3, "Midwest", 120.0, 3)]
