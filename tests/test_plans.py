"""Physical plans: no Python evaluation and no single-partition exchange on row-level data."""

import datetime

import pytest

from metroscope.plans import companies, housing, panel, prices, scoring, summaries
from metroscope.sources.tables import read_table
from tests.tables import business, listing, write_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "name_filled_prices": lambda s, d: prices.name_filled_from(read_table(s, d, "region_prices")),
    "filled_prices_by_region": prices.filled_prices_by_region,
    "combined_housing": housing.combined_housing,
    "city_housing_summary": housing.city_housing_summary,
    "hpi_year_over_year": housing.hpi_year_over_year,
    "metro_quarterly_index": housing.metro_quarterly_index,
    "metro_industry_hhi": panel.metro_industry_hhi,
    "metro_firm_formation": panel.metro_firm_formation,
    "cross_source_company_duplicates": companies.cross_source_company_duplicates,
    "current_business_status": companies.current_business_status_from,
    "metro_metrics": scoring.metro_metrics,
    "metro_firm_housing_corr": scoring.metro_firm_housing_corr,
    "size_cost_counts": summaries.size_cost_counts,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_distributed_and_in_the_jvm(name, spark, data_root):
    folder = f"{data_root}/sf0.001"
    fn = JOBS[name]
    df = fn(read_table(spark, folder, "businesses_active")) if name == "current_business_status" else fn(spark, folder)
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_wide_price_scan_prunes_and_stays_columnar(spark, data_root):
    from metroscope.session import RECOMMENDED_CONF
    before = spark.conf.get("spark.sql.codegen.maxFields")
    spark.conf.set("spark.sql.codegen.maxFields", RECOMMENDED_CONF["spark.sql.codegen.maxFields"])
    try:
        df = prices.quarterly_price_levels(spark, f"{data_root}/sf0.001")
        df.collect()  # an adaptive plan shows its final form once its own execution has run
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.codegen.maxFields", before)
    assert "ColumnarToRow" in plan
    meta = scoring.metro_metrics(spark, f"{data_root}/sf0.001")
    assert "GreaterThanOrEqual(year,2010)" in _plan(meta)


def test_company_match_broadcasts_checked_snapshot(spark, data_root, scratch):
    merged = housing.companies_with_housing_from(
        companies.read_sources(spark, f"{data_root}/sf0.001"),
        read_table(spark, f"{data_root}/sf0.001", "house_price_index"),
        read_table(spark, f"{data_root}/sf0.001", "region_prices"))
    plan = _plan(merged)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_company_match_without_broadcast_gives_the_same_rows(spark, data_root):
    # above the broadcast bound the match is a shuffle join; the hot city must not change the result
    folder = f"{data_root}/sf0.01"
    args = (companies.read_sources(spark, folder), read_table(spark, folder, "house_price_index"),
            read_table(spark, folder, "region_prices"))
    key = ["company_id", "business_id", "record_id", "city", "state", "date", "RegionID", "hpi_index", "price"]
    broadcast = housing.companies_with_housing_from(*args)
    a = sorted(map(repr, (tuple(r) for r in broadcast.select(*key).collect())))
    settings = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in settings}
    for k in settings:
        spark.conf.set(k, "-1")
    try:
        shuffled = housing.companies_with_housing_from(*args)
        assert "SortMergeJoin" in _plan(shuffled)
        b = sorted(map(repr, (tuple(r) for r in shuffled.select(*key).collect())))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert a == b


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_old_housing_rows_go_before_the_shuffle_to_each_citys_latest_date(spark, broadcast_limit):
    row = lambda city, state, day, index: (city, state, day and datetime.date(2020, day, 1), index, *[None] * 6)
    rows = [row("alder", "tx", 1, 1.0), row("Alder ", "TX", 3, 2.0), row("alder", "tx", 3, 3.0), row("alder", "tx", 3, 3.0),
            row("Birch", "OH", 1, 4.0), row("Birch", "OH", None, 5.0), row("Cedar", "OH", None, 6.0),
            row(None, None, 1, 7.0), row(None, None, 3, 8.0), row(None, "TX", 1, 9.0), row("Alder", None, 2, 10.0)]
    combined = spark.createDataFrame(rows, "city string, state string, date date, hpi_index double, RegionID long, SizeRank long, "
                                           "RegionName string, RegionType string, StateName string, price double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    try:
        latest = housing.latest_snapshot_from(combined, per_city=True)
        found, plan = latest.collect(), _plan(latest)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert latest.columns == housing.HOUSING_COLUMNS
    assert sorted((r["hpi_index"], r["city"], r["state"]) for r in found) == [
        (2.0, "Alder", "TX"), (3.0, "Alder", "TX"), (3.0, "Alder", "TX"), (4.0, "Birch", "OH"), (8.0, None, None),
        (9.0, None, "TX"), (10.0, "Alder", None)]
    assert "LeftSemi" in plan and ("hashpartitioning(_gk" in plan) == (broadcast_limit == "-1")


def test_resolved_companies_shuffle_source_numbers_grouped_by_place(spark, scratch):
    listings = [listing(5, "Alder Co", " alder"), listing(5, "Alder Co", " alder"), listing(6, None, "Alder"), listing(7, "Birch", None, industry="Retail"),
                listing(8, "birch", None)]
    feed = [business(3, name="ALDER co", day=1, industry="Old"), business(3, name="alder  co", day=2), business(4, name="")]
    folder = write_tables(spark, scratch, companies_major=[], businesses_active=feed, company_directory=listings)
    found = companies.unique_companies_from(companies.read_sources(spark, folder))
    assert sorted((r["source"], r["source_id"], r["name"], r["industry"], r["sources"], r["rows"]) for r in found.collect()) == [
        ("businesses_active", 3, "alder  co", None, ["businesses_active", "company_directory"], 2),
        ("businesses_active", 4, "", None, ["businesses_active"], 1),
        ("company_directory", 6, None, None, ["company_directory"], 1),
        ("company_directory", 7, "Birch", "Retail", ["company_directory"], 1),
        ("company_directory", 8, "birch", None, ["company_directory"], 1)]
    plan = _plan(found)
    assert "Exchange hashpartitioning(state" in plan and "partial_collect_set(nth" in plan
