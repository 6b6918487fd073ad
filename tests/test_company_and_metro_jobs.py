"""Company, registration, reconciliation and forecast jobs on small made-up tables, worked out by hand."""

import datetime

import pytest

from metroscope.operators.joins import null_safe_join
from metroscope.operators.series import change_vs_lag
from metroscope.plans import companies, forecast, housing, intake, panel, scoring, summaries
from tests.tables import DAY, business, listing, panel_row, write_tables


def test_clashing_columns_get_suffixes(spark):
    left = spark.createDataFrame([(None, 1)], "k string, v int")
    right = spark.createDataFrame([(None, 2), ("b", 3)], "k string, v int")
    assert [r.asDict() for r in null_safe_join(left, right, ["k"]).collect()] == [{"k": None, "v_x": 1, "v_y": 2}]
    assert null_safe_join(left, right, ["k"], "full").columns == ["k", "v_x", "v_y"]


def test_change_skips_no_gap_and_matches_null_keys(spark):
    rows = spark.createDataFrame([(None, 1, 2.0), (None, 5, 3.0), ("a", 1, 0.0), ("a", 5, 1.0), ("a", 6, 4.0)],
                                 "k string, period int, v double")
    got = {(r["k"], r["period"]): r["c"] for r in change_vs_lag(rows, ["k"], "period", "v", 4, "c").collect()}
    assert got == {(None, 1): None, (None, 5): 0.5, ("a", 1): None, ("a", 5): None, ("a", 6): None}


def test_status_history_has_a_period_per_change(spark, scratch):
    folder = write_tables(spark, scratch, businesses_active=[
        business(1, " Active", 1), business(1, "active", 3), business(1, "INACTIVE", 5), business(1, "active", 7),
        business(2, "pending", 2)])
    rows = companies.business_status_history(spark, folder, out_dir=f"{scratch}/o").collect()
    assert sorted(tuple(r) for r in rows if r["business_id"] == 1 and r["valid_to"]) == [
        (1, "active", DAY(1), DAY(5), 2), (1, "inactive", DAY(5), DAY(7), 1)]
    assert sorted(tuple(r) for r in rows if r["valid_to"] is None) == [
        (1, "active", DAY(7), None, 1), (2, "pending", DAY(2), None, 1)]


def test_companies_are_resolved_across_sources(spark, scratch):
    folder = write_tables(
        spark, scratch,
        companies_major=[(7, "ALDER  co", "alder", "tx ", "unknown", None, None, None, None),
                         (8, "No Place", None, "TX", "2001", "1-10", "Retail", None, None)],
        businesses_active=[business(3, day=1, founded="1990", industry="Old"), business(3, day=2, founded="1998")],
        company_directory=[listing(5, " alder co", "ALDER", 2005.0, "Energy", "11-50")] * 2
        + [listing(6, "No Place", None)])
    found = companies.unique_companies(spark, folder, out_dir=f"{scratch}/u").collect()
    assert {(r["source"], r["source_id"]): tuple(r)[2:] for r in found} == {
        ("companies_major", 7): ("ALDER  co", "Alder", "TX", 1998.0, "Energy", "11-50",
                                 ["businesses_active", "companies_major", "company_directory"], 3),
        ("companies_major", 8): ("No Place", None, "TX", 2001.0, "Retail", "1-10", ["companies_major"], 1),
        ("company_directory", 6): ("No Place", None, "TX", None, None, None, ["company_directory"], 1)}
    beside = {r["company_id"]: r for r in companies.major_companies_with_directory(spark, folder).collect()}
    assert len(beside) == 2 and beside[8]["record_id"] is None
    assert (beside[7]["record_id"], beside[7]["founded_x"], beside[7]["founded_y"], beside[7]["city"]) == (
        5, "unknown", 2005.0, "Alder")


def test_index_at_registration(spark, scratch):
    d = datetime.date
    folder = write_tables(
        spark, scratch,
        house_price_index=[("Alder", "TX", d(2020, 3, 31), 100.0), ("Alder", "TX", d(2020, 6, 30), 120.0),
                           ("alder ", "tx", d(2020, 9, 30), 150.0)],
        businesses_active=[business(1, registered=d(2020, 7, 1)), business(2, registered=d(2020, 3, 30)),
                           business(3, registered=d(2020, 3, 31)), business(4), business(5, city=None)])
    got = {r["business_id"]: tuple(r)[4:] for r in housing.housing_index_at_registration(spark, folder).collect()}
    assert got == {1: (d(2020, 6, 30), 120.0, 150.0, pytest.approx(25.0)), 2: (None, None, 150.0, None),
                   3: (d(2020, 3, 31), 100.0, 150.0, pytest.approx(50.0)), 4: (None, None, 150.0, None),
                   5: (None, None, None, None)}


def test_size_spellings_count_in_their_band(spark, scratch):
    row = lambda i, size, index: (i, "a", None, None, None, size, None, None, index, None, None, None)
    folder = write_tables(spark, scratch, company_housing=[
        row(1, "51 - 200", "101"), row(2, "51-200", "149.5"), row(3, "10001+", "20"), row(4, "self-employed", "20"),
        row(5, "1k-5k", "missing")])
    assert sorted(map(tuple, summaries.size_cost_counts_normalized(spark, folder).collect())) == [
        (0, "10K+", 1), (0, "51-200", 0), (100, "10K+", 0), (100, "51-200", 2)]


def test_yearly_ranks_and_moves(spark, scratch):
    same = dict(industry_count_new=5.0, fhfa_yoy=0.1, fhfa_index=100.0)
    folder = write_tables(spark, scratch, metro_quarterly=[
        panel_row(1, 2015, 1, "A", firms_founded_yoy=0.3, **same), panel_row(2, 2015, 1, None, firms_founded_yoy=0.1, **same),
        panel_row(1, 2016, 1, "A2", firms_founded_yoy=0.1, **same), panel_row(2, 2016, 1, "B", firms_founded_yoy=0.5, **same),
        panel_row(1, 2018, 1, None, firms_founded_yoy=0.1, **same), panel_row(2, 2018, 1, "B")])
    got = {(r["year"], r["cbsa_code"]): tuple(r)[1:2] + tuple(r)[3:] for r in
           scoring.metro_rank_history(spark, folder).collect()}
    assert got == {(2015, 1): (1, "A", 0.625, None, None), (2015, 2): (2, "B", 0.375, None, None),
                   (2016, 1): (2, "A", 0.375, 1, -1), (2016, 2): (1, "B", 0.625, 2, 1), (2018, 1): (1, "A", 0.5, None, None)}


def test_forecast_finds_a_linear_law(spark, scratch):
    """Price growth is made to follow 0.01 + 0.5 * firm growth - 0.2 * top share of the year before."""
    rows, share = [], lambda m, y: ((m * 7 + y * 3) % 5) / 10
    firms = lambda m, y: ((m * 3 + y * y) % 7) / 10
    grown = lambda m, y: 0.01 + 0.5 * firms(m, y - 1) - 0.2 * share(m, y - 1)
    for m in range(1, 7):
        rows += [panel_row(m, y, 1, firms_founded_yoy=firms(m, y), industry_count_new=float((m + y) % 4),
                           top_industry_share_new=share(m, y), fhfa_yoy=grown(m, y)) for y in range(2011, 2020)]
    folder = write_tables(spark, scratch, metro_quarterly=rows + rows[:3] + [panel_row(9, 2015, 1)])
    got = forecast.metro_growth_forecast(spark, folder).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 7)) and {r["base_yq"] for r in got} == {"2019Q1"}
    assert all(r["predicted_fhfa_yoy"] == pytest.approx(grown(r["cbsa_code"], 2020)) for r in got)
    year, error = forecast.past_error(forecast.forecast_rows(spark.read.parquet(f"{folder}/metro_quarterly.parquet")))
    assert year == 2018 and error == pytest.approx(0, abs=1e-9)


def test_reconciliation_keeps_what_either_panel_has(spark, scratch):
    d = datetime.date
    folder = write_tables(
        spark, scratch, metro_cities=[("Alder", "TX", 1, "C", True)], businesses_active=[], company_directory=[],
        companies_major=[(1, "a", "Alder", "TX", "2015", None, "Retail", None, None)],
        house_price_index=[("Alder", "TX", d(2015, 3, 31), 100.0)],
        region_prices=([(1, 1, "Alder, TX", "msa", "TX", 10.0), (2, 2, "Alder", "msa", "TX", 99.0)], ["p_2014_01_31"]),
        metro_quarterly=[panel_row(1, 2015, 1, fhfa_index=90.0, fhfa_yoy=float("inf"))] * 2 + [panel_row(2, 2015, 1, zillow_yoy=0.5)])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in panel.metro_panel_reconciliation(spark, folder).collect()}
    firms = {(1, f"2015Q{q}", m): (1.0, None, None) for q in range(1, 5) for m in ("industry_count_new", "top_industry_share_new")}
    assert got == firms | {(1, "2015Q1", "fhfa_index"): (100.0, 90.0, 10.0), (1, "2014Q1", "zillow_price_q"): (10.0, None, None),
                           (2, "2015Q1", "zillow_yoy"): (None, 0.5, None)}


def test_panel_files_with_differing_columns(spark, scratch):
    files = {"a": "yq,cbsa_code,metro_name,fhfa_yoy\n2001Q2,1,N/A,NaN\n2001-2,2, B ,Infinity\n",
             "b": " date ,cbsa_code,yq\n2015-07-01,3,2015Q3\n,4,2015Q4\n"}
    for name, text in files.items():
        with open(f"{scratch}/{name}.csv", "w") as out:
            out.write(text)
    rows = intake.panel_from_csv(spark, [f"{scratch}/{n}.csv" for n in files], out_dir=f"{scratch}/o").collect()
    assert {r["cbsa_code"]: (r["metro_name"], r["date"], r["fhfa_yoy"]) for r in rows} == {
        1: (None, datetime.date(2001, 4, 1), None), 2: (" B ", None, float("inf")),
        3: (None, datetime.date(2015, 7, 1), None), 4: (None, None, None)}
