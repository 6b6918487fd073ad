"""Audit, coverage and summary jobs on small made-up tables, worked out by hand."""

import datetime

import pytest

from metroscope.plans import companies, housing, panel, scoring, summaries, validation
from tests.tables import business, listing, panel_row, write_tables

D = datetime.date


def major(number, name, city=None, state=None, founded=None, industry=None):
    return (number, name, city, state, founded, None, industry, None, None)


@pytest.fixture()
def folder(spark, scratch):
    return write_tables(
        spark, scratch,
        house_price_index=[("St. Alder", "TX", D(2020, 3, 31), 100.0), ("Birch", "OH", D(2019, 12, 31), 90.0)],
        region_prices=([(1, 1, "Cedar, WA", "city", "WA", 5.0)], ["p_2020_03_31"]),
        companies_major=[major(1, "Oak  Co", " st alder", "tx", industry="Retail"),
                         major(2, "Elm", "Cedar", "WA", industry="Energy"), major(3, "Fir", None, "ZZ", industry="Energy")],
        businesses_active=[business(4, name="oak co ", city="St. Alder", industry="Retail"),
                           business(5, name="Solo", city="Birch", state="OH")],
        company_directory=[listing(6, "Oak Co", "st. alder", industry="Energy")] * 2,
        company_housing=[(1, "Oak", "St Alder", None, "TX", *[None] * 7)],
        metro_cities=[("St Alder", "TX", 10, "C", True), ("st. alder", "tx", 11, "D", False)],
        state_regions=[("TX", "Texas", "South"), ("WA", "Washington", "West"), ("OH", "Ohio", "Midwest")])


def test_places_are_mapped_and_looked_up(spark, folder):
    alder, birch = ("St Alder", "TX"), ("Birch", "OH")
    assert {tuple(r)[:3]: tuple(r)[3:] for r in housing.place_name_normalization(spark, folder).collect()} == {
        ("hpi", "St. Alder", "TX"): (*alder, 1, True), ("hpi", "Birch", "OH"): (*birch, 1, False),
        ("companies_major", " st alder", "tx"): (*alder, 1, True),
        ("companies_major", "Cedar", "WA"): ("Cedar", "WA", 1, False),
        ("companies_major", None, "ZZ"): (None, "ZZ", 1, False),
        ("businesses_active", "St. Alder", "TX"): (*alder, 1, True),
        ("businesses_active", "Birch", "OH"): (*birch, 1, False),
        ("company_directory", "st. alder", "tx"): (*alder, 2, True),
        ("company_housing", "St Alder", "TX"): (*alder, 1, True)}


def test_coverage_counts_rows_with_housing_at_the_latest_date(spark, folder):
    assert {tuple(r) for r in housing.housing_key_coverage(spark, folder).collect()} == {
        ("companies_major", 3, 2, 2 / 3), ("businesses_active", 2, 1, 0.5), ("company_directory", 2, 2, 1.0)}


def test_companies_by_region_source_and_industry(spark, folder):
    assert {tuple(r) for r in companies.company_region_counts(spark, folder).collect()} == {
        ("South", 4, 1), ("West", 1, 1), ("Midwest", 1, 1), (None, 1, 1)}
    assert [tuple(r) for r in companies.cross_source_company_duplicates(spark, folder).collect()] == [
        ("oak co", "St Alder", "TX", ["businesses_active", "companies_major", "company_directory"], 4)]
    assert {tuple(r) for r in panel.metro_industry_hhi(spark, folder).collect()} == {(10, 4, 2, 0.5), (11, 4, 2, 0.5)}


def test_unreadable_founding_years_are_quarantined(spark, scratch):
    folder = write_tables(
        spark, scratch,
        companies_major=[major(i, "a", founded=f) for i, f in enumerate([" 1999 ", "about 2001", "N/A", "1,999", None])],
        businesses_active=[business(5, founded="-12.5"), business(6, founded="2001x"), business(6, day=2, founded="2001x")],
        company_directory=[listing(7, "b", None, founded=float("inf")), listing(8, "c", None, founded=float("nan"))],
        company_housing=[(9, "d", *[None] * 5, "19 99", *[None] * 4)])
    assert sorted(tuple(r) for r in companies.founded_validation(spark, folder, out_dir=f"{scratch}/o").collect()) == [
        ("businesses_active", 6, "2001x"), ("businesses_active", 6, "2001x"), ("companies_major", 1, "about 2001"),
        ("companies_major", 3, "1,999"), ("company_directory", 7, "Infinity"), ("company_housing", 9, "19 99")]


def test_panel_rows_are_reported_once_per_reason(spark, scratch):
    labelled = lambda row, yq: (*row[:3], yq, *row[4:])
    folder = write_tables(spark, scratch, metro_quarterly=[
        *[panel_row(1, 2015, 1)] * 3, labelled(panel_row(2, 2015, 1), "2015Q5"), labelled(panel_row(3, 2014, 1), "2015Q3"),
        panel_row(4, 2015, 2, fhfa_yoy=float("inf")), labelled(panel_row(5, 2013, 1, fhfa_yoy=float("nan")), "2014Q1")])
    assert sorted(tuple(r) for r in validation.metro_panel_validation(spark, folder, out_dir=f"{scratch}/o").collect()) == [
        (1, "2015Q1", 2015, "repeated_row", 3), (1, "2015Q1", 2015, "repeated_row", 3),
        (2, "2015Q5", 2015, "malformed_yq", 1), (3, "2015Q3", 2014, "year_mismatch", 1),
        (4, "2015Q2", 2015, "non_finite", 1), (5, "2014Q1", 2013, "non_finite", 1), (5, "2014Q1", 2013, "year_mismatch", 1)]


def test_index_level_stands_in_after_scaling(spark, scratch):
    same = dict(firms_founded_yoy=0.1, industry_count_new=5.0, fhfa_yoy=0.1)
    folder = write_tables(spark, scratch, metro_quarterly=[
        panel_row(1, 2015, 1, "M1", zillow_price_q=100.0, fhfa_index=40.0, **same),
        panel_row(2, 2015, 1, "M2", zillow_price_q=300.0, fhfa_index=10.0, **same),
        panel_row(3, 2015, 1, "M3", fhfa_index=25.0, **same)])
    assert {r["metro_name"]: (r["rank"], r["housing_affordability_n"]) for r in
            scoring.metro_rank_scale_before_fallback(spark, folder).collect()} == {"M1": (1, 1.0), "M3": (2, 0.5), "M2": (3, 0.0)}


def test_growth_lines_of_the_first_companies(spark, scratch):
    row = lambda i, city, start, end, change: (i, "a", None, city, *[None] * 5, start, end, change)
    folder = write_tables(spark, scratch, company_housing=[
        row(3, "C", D(2016, 1, 1), D(2020, 1, 1), 1.0), row(1, "A", D(2016, 1, 1), D(2020, 1, 1), 50.0),
        row(2, None, None, D(2020, 1, 1), None)])
    assert sorted(tuple(r) for r in summaries.growth_segments(spark, folder, n=2).collect()) == [
        (1, "A", 4.0, 100.0, 150.0), (2, None, None, 100.0, None)]
