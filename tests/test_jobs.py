"""Jobs on small hand-made tables with answers worked out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from metroscope.plans import housing, prices, scoring, summaries, validation, companies
from tests.tables import panel_row, write_tables

MONTHS = ["p_2020_01_31", "p_2020_02_29", "p_2020_03_31"]
D1, D2, D3 = datetime.date(2020, 1, 31), datetime.date(2020, 2, 29), datetime.date(2020, 3, 31)


@pytest.fixture()
def price_dir(spark, scratch):
    rows = [(1, 1, "Nationwide", "country", None, 200.0, 210.0, 220.0),
            (2, 2, " Alder, TX ", "city", "TX", None, 100.0, None),
            (3, 3, "Birch, OH", "city", "OH", 50.0, None, 70.0),
            (4, 4, "Birch, OH", "msa", "OH", 90.0, None, None),
            (5, 5, "Cedar, WA", "city", "WA", None, None, float("nan"))]
    return write_tables(spark, scratch, region_prices=(rows, MONTHS))


def test_fill_and_average_by_hand(spark, price_dir, scratch):
    assert prices.long_prices(spark, price_dir).count() == 15
    cleaned = prices.clean_price_series(spark, price_dir, out_dir=f"{scratch}/o1")
    assert cleaned.count() == 11
    avg = {(r["city"], r["date"]): r["average_price"]
           for r in prices.average_region_prices(spark, price_dir, out_dir=f"{scratch}/o2").collect()}
    assert len(avg) == 12
    assert [avg[("Alder, TX", d)] for d in (D1, D2, D3)] == [None, 100.0, 100.0]
    assert [avg[("Birch, OH", d)] for d in (D1, D2, D3)] == [70.0, 90.0, 70.0]
    assert [avg[("Cedar, WA", d)] for d in (D1, D2, D3)] == [None, None, None]
    assert avg[("Nationwide", D1)] == 200.0
    own = {(r["RegionID"], r["date"]): r["price_filled"]
           for r in prices.filled_prices_by_region(spark, price_dir).collect()}
    assert own[(4, D3)] == 90.0 and own[(3, D2)] == 50.0 and own[(2, D1)] is None
    limited = {(r["RegionID"], r["date"]): r["price_filled"]
               for r in prices.filled_prices_by_region(spark, price_dir, limit=1).collect()}
    assert limited[(4, D2)] == 90.0 and limited[(4, D3)] is None


def test_header_validation(spark, scratch):
    bad = write_tables(spark, scratch, region_prices=([(1, 1, "A, TX", "city", "TX", 1.0)], ["p_2020_02_30"]))
    with pytest.raises(ValueError):
        prices.housing_price_cleaning(spark, bad, out_dir=f"{scratch}/o")


def test_company_housing_merge_by_hand(spark, scratch):
    folder = write_tables(
        spark, scratch,
        region_prices=([(10, 1, "St. Louis, MO", "city", "MO", 200.0), (11, 2, "Alder, TX", "city", "TX", 100.0)],
                       ["p_2020_03_31"]),
        house_price_index=[("St Louis", "MO", D3, 180.0), ("Alder", "TX", D3, 240.0),
                           ("Dover", "DE", datetime.date(2019, 12, 31), 150.0)],
        companies_major=[(1, "a", " st. louis ", "mo", "2001", None, None, None, None),
                         (2, "b", "ALDER", " tx", "1999.0", None, None, None, None),
                         (3, "c", "Dover", "DE", "unknown", None, None, None, None),
                         (4, "d", None, None, "2001", None, None, None, None)],
        businesses_active=[], company_directory=[])
    merged = housing.companies_with_latest_housing(spark, folder, out_dir=f"{scratch}/m")
    got = sorted(((r["name"], r["hpi_index"], r["price"]) for r in merged.collect()), key=repr)
    assert got == sorted([("a", None, 200.0), ("a", 180.0, None), ("b", 240.0, 100.0), ("c", None, None),
                          ("d", None, None)], key=repr)
    curve = {r["founded"]: r["cumulative"] for r in summaries.founding_curve(spark, folder).collect()}
    assert curve == {1999.0: 1, 2001.0: 4}
    # with keys cleaned first the two St Louis spellings combine into one housing row
    first = housing.companies_with_housing_clean_keys_first(spark, folder, out_dir=f"{scratch}/m2")
    assert sorted((r["name"], r["hpi_index"], r["price"]) for r in first.collect() if r["name"] == "a") == [
        ("a", 180.0, 200.0)]
    # each city's own latest date lets Dover match
    per_city = housing.companies_with_housing_per_city(spark, folder, out_dir=f"{scratch}/m3")
    assert [r["hpi_index"] for r in per_city.collect() if r["name"] == "c"] == [150.0]


def _score_panel(spark, scratch):
    rows = []
    metros = {
        1: dict(firms_founded_yoy=0.1, industry_count_new=10.0, fhfa_yoy=0.02, fhfa_index=200.0, zillow_price_q=100000.0),
        2: dict(firms_founded_yoy=0.3, industry_count_new=20.0, zillow_yoy=0.06, fhfa_index=300.0, zillow_price_q=300000.0),
        3: dict(firms_founded_yoy=0.2, fhfa_yoy=0.04, fhfa_index=250.0, zillow_price_q=200000.0),
        4: dict(industry_count_new=40.0, fhfa_yoy=0.10, fhfa_index=400.0, zillow_price_q=500000.0),
        5: dict(),
    }
    for cbsa, metrics in metros.items():
        rows.append(panel_row(cbsa, 2015, 1, name=f"M{cbsa}", **metrics))
    rows.append(panel_row(1, 2009, 1, name="old", firms_founded_yoy=99.0))
    return write_tables(spark, scratch, metro_quarterly=rows)


def test_composite_score_by_hand(spark, scratch):
    folder = _score_panel(spark, scratch)
    ranked = scoring.metro_rank_by_score(spark, folder, out_dir=f"{scratch}/o")
    got = {r["metro_name"]: (r["rank"], r["composite_score"]) for r in ranked.collect()}
    assert got == {"M2": (1, pytest.approx(0.625)), "M3": (2, pytest.approx(0.375)), "M1": (3, pytest.approx(0.3125))}
    scaled = {r["cbsa_code"]: r for r in scoring.scaled_metro_components(spark, folder).collect()}
    assert set(scaled) == {1, 2, 3, 4}
    assert scaled[4]["industry_diversity_n"] == 1.0 and scaled[3]["industry_diversity_n"] == 0.0


def test_correlation_ranking_by_hand(spark, scratch):
    rows = []
    for x in range(1, 9):
        base = dict(industry_count_new=10.0, fhfa_index=200.0, zillow_price_q=100000.0)
        rows += [panel_row(1, 2010 + x, 1, "M1", firms_founded_yoy=float(x), fhfa_yoy=2.0 * x, **base),
                 panel_row(2, 2010 + x, 1, "M2", firms_founded_yoy=float(x), fhfa_yoy=2.0 * x, **base),
                 panel_row(3, 2010 + x, 1, "M3", firms_founded_yoy=float(x), fhfa_yoy=-float(x), **base),
                 panel_row(4, 2010 + x, 1, "M4", firms_founded_yoy=float(x), fhfa_yoy=None if x == 8 else float(x),
                           **base),
                 panel_row(5, 2010 + x, 1, "M5", firms_founded_yoy=float(x), fhfa_yoy=5.0, **base)]
    folder = write_tables(spark, scratch, metro_quarterly=rows)
    card = {r["cbsa_code"]: (r["firm_housing_corr"], r["corr_rank"])
            for r in scoring.metro_scorecard(spark, folder, out_dir=f"{scratch}/c").collect()}
    assert card[1][1] == 1 and card[2][1] == 1 and card[3][1] == 3 and card[4] == (None, 4) and card[5] == (None, 4)
    ranked = {r["metro_name"]: r["rank"] for r in
              scoring.metro_rank_by_correlation(spark, folder, out_dir=f"{scratch}/r").collect()}
    assert ranked == {"M1": 1, "M2": 2, "M3": 3, "M4": 4, "M5": 5}


def test_rankings_are_permutations(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    for fn in (scoring.metro_rank_by_zscore, scoring.metro_rank_top_share_diversity,
               scoring.metro_rank_penalized_affordability):
        ranks = sorted(r["rank"] for r in fn(spark, folder).collect())
        assert ranks == list(range(1, len(ranks) + 1))
    per = {}
    for r in scoring.metro_rank_scenarios(spark, folder).collect():
        per.setdefault(r["scenario"], []).append(r["rank"])
    assert set(per) == {"equal", "growth", "affordable"}
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per.values())


def test_chart_laws(spark, data_root):
    folder = f"{data_root}/sf0.01"
    shares = summaries.size_cost_shares(spark, folder)
    sums = {r["size"]: r["s"] for r in shares.groupBy("size").agg(F.sum("pct").alias("s")).collect()}
    assert all(v == pytest.approx(100.0) for v in sums.values())
    curve = [r["cumulative"] for r in summaries.founding_curve(spark, folder).orderBy("founded").collect()]
    assert curve == sorted(curve)
    counts = summaries.size_cost_counts(spark, folder).agg(F.sum("companies")).first()[0]
    kept = summaries.sized_index_rows(spark.read.parquet(f"{folder}/company_housing.parquet")).count()
    assert counts == kept


def test_approx_queries_within_stated_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    approx = {(r["city"], r["state"]): r for r in companies.approx_companies_per_city(spark, folder).collect()}
    from metroscope.functions import clean_city, clean_state
    d = spark.read.parquet(f"{folder}/company_directory.parquet").where(F.col("locality").isNotNull())
    exact = d.groupBy(clean_city("locality").alias("c"), clean_state("state").alias("s")).agg(
        F.countDistinct("name").alias("n"), F.count("*").alias("rows")).collect()
    within = sum(abs(approx[(r["c"], r["s"])]["approx_names"] - r["n"]) <= 0.05 * r["n"] for r in exact)
    assert within >= 0.95 * len(exact)
    assert all(approx[(r["c"], r["s"])]["rows"] == r["rows"] for r in exact)
    box = {r["region"]: r for r in summaries.region_box_stats_approx(spark, folder).collect()}
    exact_box = {r["region"]: r for r in summaries.region_box_stats(spark, folder).collect()}
    assert box.keys() == exact_box.keys()
    assert all(box[k]["n"] == exact_box[k]["n"] for k in box)


def test_column_profiles_brute_force(spark, data_root):
    import pyarrow.parquet as pq
    folder = f"{data_root}/sf0.001"
    got = {(r["table_name"], r["column_name"]): r for r in validation.column_profiles(spark, folder).collect()}
    for table in validation.PROFILED_TABLES:
        t = pq.read_table(f"{folder}/{table}.parquet")
        for i, name in enumerate(t.column_names):
            row = got[(table, name)]
            assert row["position"] == i + 1 and row["rows"] == t.num_rows
            assert row["non_null"] == t.num_rows - t.column(name).null_count


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = f"{data_root}/sf0.01"
    first = sorted(tuple(r) for r in housing.city_housing_summary(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(tuple(r) for r in housing.city_housing_summary(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == again


def test_assembled_panel_agrees_with_its_parts(spark, data_root, scratch):
    from metroscope.plans import panel
    from metroscope.sources.tables import TABLE_SCHEMAS
    folder = f"{data_root}/sf0.01"
    built = panel.build_metro_panel(spark, folder, out_dir=f"{scratch}/p")
    assert built.columns == [f.name for f in TABLE_SCHEMAS["metro_quarterly"].fields]
    assert built.where(~F.col("yq").rlike(r"^[0-9]{4}Q[1-4]$")).count() == 0
    assert built.groupBy("cbsa_code", "yq").count().where("count > 1").count() == 0
    index = {(r["cbsa_code"], r["year"], r["quarter"]): r["fhfa_index"]
             for r in housing.metro_quarterly_index(spark, folder).collect()}
    for r in built.where(F.col("fhfa_index").isNotNull()).collect():
        assert index[(r["cbsa_code"], r["year"], int(r["yq"][-1]))] == pytest.approx(r["fhfa_index"])
    firms = {(r["cbsa_code"], r["year"]): r["industry_count"] for r in panel.metro_firm_formation(spark, folder).collect()}
    for r in built.where(F.col("industry_count_new").isNotNull()).collect():
        assert firms[(r["cbsa_code"], r["year"])] == r["industry_count_new"]


def test_raw_to_rankings_outputs_agree(spark, data_root, scratch):
    from metroscope.plans import panel
    folder = f"{data_root}/sf0.01"
    card = panel.raw_to_rankings(spark, folder, out_dir=f"{scratch}/r")
    metros = {r["metro_name"] for r in card.collect()}
    by_score = spark.read.parquet(f"{scratch}/r/metro_rank_by_score")
    by_corr = spark.read.parquet(f"{scratch}/r/metro_rank_by_correlation")
    assert {r["metro_name"] for r in by_score.collect()} == metros == {r["metro_name"] for r in by_corr.collect()}
    assert sorted(r["rank"] for r in by_score.collect()) == list(range(1, len(metros) + 1))


def test_company_housing_report_writes_every_table(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    merged = summaries.company_housing_report(spark, folder, out_dir=f"{scratch}/rep")
    direct = housing.companies_with_latest_housing(spark, folder, out_dir=f"{scratch}/m")
    assert merged.count() == direct.count()
    for table in ["founding_curve", "growth_segments", "size_cost_counts", "size_cost_shares",
                  "region_box_stats", "region_outliers"]:
        assert spark.read.parquet(f"{scratch}/rep/{table}").columns
    boxes = spark.read.parquet(f"{scratch}/rep/region_box_stats").orderBy("position").collect()
    assert [r["median"] for r in boxes] == sorted((r["median"] for r in boxes), reverse=True)
