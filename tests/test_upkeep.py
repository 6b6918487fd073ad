"""Incremental and streaming upkeep: resumes, replays and restarts leave the same table."""

import datetime

from pyspark.sql import functions as F

from metroscope.plans import incremental, prices
from metroscope.plans.companies import current_business_status_from
from metroscope.sources.tables import TABLE_SCHEMAS
from metroscope.streaming import business_status, company_intake, hpi_latest
from tests.tables import panel_row, write_tables


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_panel_deliveries_resume_and_replay(spark, scratch):
    rows = [panel_row(1, 2010, 1, "A", fhfa_yoy=0.1), panel_row(1, 2010, 1, "A", fhfa_yoy=0.1),
            panel_row(1, 2011, 2, "A", fhfa_yoy=0.2), panel_row(2, 2012, 3, None, fhfa_yoy=None)]
    panel = write_tables(spark, scratch, metro_quarterly=rows)
    df = spark.read.parquet(f"{panel}/metro_quarterly.parquet")
    deliveries = [(str(y), df.where(F.col("year") == y)) for y in (2010, 2011, 2012)]
    store = f"{scratch}/store"
    incremental.apply_panel_deliveries(spark, deliveries[:2], store)  # stopped after two deliveries
    done = incremental.apply_panel_deliveries(spark, deliveries, store)  # resumed
    want = sorted(set(rows))
    assert sorted(tuple(r) for r in done.select(*df.columns).collect()) == want
    again = incremental.apply_panel_deliveries(spark, deliveries, store)  # replayed
    assert sorted(tuple(r) for r in again.select(*df.columns).collect()) == want


def test_price_releases_match_full_clean_series(spark, scratch):
    months = [f"p_{y}_{m:02d}_28" for y in (2020, 2021) for m in range(1, 13)]
    values = [None, 5.0, None, None, 7.0, None] + [None] * 6 + [None, 9.0] + [None] * 10
    rows = [(1, 1, "Birch, OH", "city", "OH", *values),
            (2, 2, " Birch, OH", "msa", "OH", *([3.0] + [None] * 23)),
            (3, 3, "Cedar, WA", "city", "WA", *([None] * 13 + [4.0] + [None] * 10))]
    folder = write_tables(spark, scratch, region_prices=(rows, months))
    wide = spark.read.parquet(f"{folder}/region_prices.parquet")
    ids = ["RegionID", "SizeRank", "RegionName", "RegionType", "StateName"]
    store = f"{scratch}/store"
    first = wide.select(*ids, *months[:12])
    incremental.apply_price_release(spark, store, "2020", 0, first)  # stopped after the first release
    got = incremental.incremental_price_refresh(spark, folder, store=store)  # resumed with both releases
    want = prices.clean_price_series_from(prices.name_filled_from(wide))
    order = ["RegionID", "date"]
    assert _rows(got, order) == _rows(want, order)
    again = incremental.incremental_price_refresh(spark, folder, store=store)
    assert _rows(again, order) == _rows(want, order)


def _feed_files(spark, folder, batches, schema, start=0):
    """Add one new file per batch; files already delivered are never rewritten."""
    for i, rows in enumerate(batches[start:], start):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part={i:03d}")


def _ts(day, hour=0):
    return datetime.datetime(2024, 1, day, hour)


def test_business_status_stream_restarts(spark, scratch):
    schema = TABLE_SCHEMAS["businesses_active"]

    def row(bid, status, day, city="X"):
        return (bid, f"biz {bid}", city, "NY", "2001", "retail", None, status, None, _ts(day), None)

    # made-up change feed: business 1's newest row arrives first, an older one later
    batches = [[row(1, "ACTIVE ", 5), row(2, "pending", 1)], [row(2, "Active", 3)],
               [row(1, "dissolved", 2, city="Y"), row(3, "inactive", 4)]]
    source, store = f"{scratch}/feed", f"{scratch}/store"
    _feed_files(spark, source, batches[:2], schema)
    business_status.run_business_status(spark, source, store, max_files_per_trigger=1)
    _feed_files(spark, source, batches, schema, start=2)  # the rest arrives after a stop
    got = business_status.run_business_status(spark, source, store, max_files_per_trigger=1)
    want = current_business_status_from(spark.createDataFrame([r for b in batches for r in b], schema))
    assert _rows(got, ["business_id"]) == _rows(want, ["business_id"])
    assert {r["business_id"]: r["status"] for r in got.collect()} == {1: "active", 2: "active", 3: "inactive"}
    rerun = business_status.run_business_status(spark, source, store)
    assert _rows(rerun, ["business_id"]) == _rows(want, ["business_id"])
    # compacting the change log leaves the current table as it was
    compacted = business_status.run_business_status(spark, source, store, compact_every=1)
    assert _rows(compacted, ["business_id"]) == _rows(want, ["business_id"])
    _feed_files(spark, source, batches + [[row(3, "active", 9)]], schema, start=3)
    later = {r["business_id"]: (r["status"], r["versions"])
             for r in business_status.run_business_status(spark, source, store).collect()}
    assert later[3] == ("active", 2) and later[1] == ("active", 2)


def test_hpi_latest_stream_keeps_latest_date(spark, scratch):
    schema = TABLE_SCHEMAS["house_price_index"]
    d1, d2 = datetime.date(2024, 3, 31), datetime.date(2024, 6, 30)
    batches = [[("St. Alder", "TX", d2, 100.0), ("St Alder", "tx ", d2, 110.0)],
               [("st alder", "TX", d1, 50.0), ("St. Alder", "TX", d2, 100.0), ("Birch", None, d1, 7.0)],
               [("Birch", None, d1, 9.0), ("Cedar", "WA", d1, None), (None, "WA", d1, 3.0)]]
    source, store = f"{scratch}/hpi", f"{scratch}/store"
    _feed_files(spark, source, batches[:1], schema)
    hpi_latest.run_hpi_latest(spark, source, store)
    _feed_files(spark, source, batches, schema, start=1)
    got = {(r["city"], r["state"]): (r["latest_date"], r["hpi_index"], r["rows_seen"])
           for r in hpi_latest.run_hpi_latest(spark, source, store, max_files_per_trigger=1).collect()}
    assert got == {("St Alder", "TX"): (d2, 105.0, 4), ("Birch", None): (d1, 8.0, 2)}


def test_company_intake_stream_drops_repeats(spark, scratch):
    schema = TABLE_SCHEMAS["company_directory"]

    def rec(rid, day, founded=1999.0):
        return (rid, f"co {rid}", None, founded, "retail", "1-10", "x", "NY", "united states", 5,
                _ts(1), _ts(day))

    batches = [[rec(1, 2), rec(1, 2), rec(2, 3, float("nan"))], [rec(2, 3, float("nan")), rec(3, 9)],
               [rec(4, 20), rec(3, 9)]]
    source, store = f"{scratch}/dir", f"{scratch}/store"
    _feed_files(spark, source, batches[:2], schema)
    company_intake.run_company_intake(spark, source, store, max_files_per_trigger=1)
    _feed_files(spark, source, batches, schema, start=2)
    got = company_intake.run_company_intake(spark, source, store, max_files_per_trigger=1)
    assert sorted(r["record_id"] for r in got.collect()) == [1, 2, 3, 4]
    assert [r["founded"] for r in got.where("record_id = 2").collect()] == [None]


def test_company_intake_keeps_very_late_records(spark, scratch):
    schema = TABLE_SCHEMAS["company_directory"]
    rec = lambda rid, day: (rid, f"co {rid}", None, 1999.0, "retail", "1-10", "x", "NY", "united states", 5,
                            _ts(1), _ts(day))
    source, store = f"{scratch}/dir", f"{scratch}/store"
    batches = [[rec(1, 30)], [rec(2, 5), rec(1, 30)]]  # made-up records; the second is 25 days behind the first
    _feed_files(spark, source, batches, schema)
    for _ in range(2):
        got = company_intake.run_company_intake(spark, source, store, max_files_per_trigger=1)
        assert sorted(r["record_id"] for r in got.collect()) == [1, 2]


def test_price_refresh_takes_later_months_and_new_regions(spark, scratch):
    months = [f"p_2020_{m:02d}_28" for m in range(1, 13)]
    order = ["RegionID", "date"]
    old = [(1, 1, "Birch, OH", "city", "OH", None, 5.0, None, None, 7.0, *([None] * 7))]
    new = old + [(2, 2, " Birch, OH", "msa", "OH", 3.0, *([None] * 11)), (3, 3, "Elm, TX", "city", "TX", *([1.0] * 12))]
    store = f"{scratch}/store"
    for i, (rows, known) in enumerate([(old, 3), (old, 6), (new, 6), (new, 12), (new, 12)]):
        folder = write_tables(spark, f"{scratch}/{i}", region_prices=([r[:5 + known] for r in rows], months[:known]))
        got = incremental.incremental_price_refresh(spark, folder, store=store)
        wide = spark.read.parquet(f"{folder}/region_prices.parquet")
        want = prices.clean_price_series_from(prices.name_filled_from(wide))
        assert _rows(got, order) == _rows(want, order), i


def test_panel_upsert_takes_revisions_and_later_quarters(spark, scratch):
    store = f"{scratch}/store"
    first = [panel_row(1, 2010, 1, "A", fhfa_yoy=0.1)]
    later = [panel_row(1, 2010, 1, "A", fhfa_yoy=0.3), panel_row(1, 2010, 2, "A", fhfa_yoy=0.2)]
    for i, rows in enumerate([first, later, later]):
        folder = write_tables(spark, f"{scratch}/{i}", metro_quarterly=rows)
        got = incremental.incremental_panel_upsert(spark, folder, store=store)
        assert sorted(tuple(r) for r in got.collect()) == sorted(rows)
    assert len(incremental.applied_log(spark, store)) == 2  # the repeated delivery wrote nothing


def test_panel_upsert_applies_years_in_order(spark, scratch):
    store, rows = f"{scratch}/store", [panel_row(1, y, q, "A", fhfa_yoy=0.1) for y in (2012, 2010, 2011) for q in (1, 2)]
    data = write_tables(spark, scratch, metro_quarterly=rows + rows[:2])
    for _ in range(2):
        assert incremental.incremental_panel_upsert(spark, data, store=store).count() == 6
    assert [d for _, d in incremental.applied_log(spark, store)] == ["change0-2010", "change0-2011", "change0-2012"]


def test_one_delivery_alone_follows_those_before(spark, scratch):
    store = f"{scratch}/store"
    folder = write_tables(spark, scratch, metro_quarterly=[panel_row(1, 2010, 1, "A", fhfa_yoy=0.1)])
    df = spark.read.parquet(f"{folder}/metro_quarterly.parquet")
    for name, value in (("a", 0.1), ("b", 0.2), ("c", 0.3)):
        got = incremental.apply_panel_deliveries(spark, [(name, df.withColumn("fhfa_yoy", F.lit(value)))], store)
        assert [r["fhfa_yoy"] for r in got.collect()] == [value]


def test_business_status_writes_only_changes(spark, scratch):
    from metroscope.plans.companies import current_business_status
    store = f"{scratch}/store"
    row = lambda bid, status, day: (bid, f"biz {bid}", "X", "NY", "2001", "retail", None, status, None, _ts(day), None)
    feeds = [[row(1, "active", 1), row(2, "active", 1)], [row(1, "active", 1), row(2, "active", 1), row(2, "dissolved", 3)]]
    for i, rows in enumerate(feeds):
        folder = write_tables(spark, f"{scratch}/{i}", businesses_active=rows)
        got = {r["business_id"]: r["status"] for r in current_business_status(spark, folder, store=store).collect()}
    assert got == {1: "active", 2: "dissolved"}
    parts = spark.read.parquet(f"{store}/parts")
    assert parts.where("delivery = 'change1'").select("business_id").collect() == [(2,)]


def test_price_release_log_records_months(spark, scratch):
    months = [f"p_2020_{m:02d}_28" for m in range(1, 13)] + [f"p_2021_{m:02d}_28" for m in range(1, 4)]
    folder = write_tables(spark, scratch, region_prices=([(1, 1, "A, TX", "city", "TX", *([1.0] * 15))], months))
    store = f"{scratch}/store"
    incremental.incremental_price_refresh(spark, folder, store=store)
    assert [d for _, d in incremental.applied_log(spark, store)] == ["2020", "2021"]
    recorded = incremental.applied_months(spark, store)
    assert recorded == [f"2020-{m:02d}-28" for m in range(1, 13)] + [f"2021-{m:02d}-28" for m in range(1, 4)]
