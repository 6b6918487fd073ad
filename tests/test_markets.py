"""Market jobs on small hand-worked tables; all names and figures are made up for the tests."""

import datetime

import pytest

from metroscope.plans import markets
from tests.tables import business, listing, panel_row, write_tables

DAY = lambda *d: datetime.date(*d)
MONTHS = [f"p_2020_{m:02d}_28" for m in range(1, 9)]


def _region(number, name, prices, kind="city"):
    return (number, 1, name, kind, None, *[float(p) if p is not None else None for p in prices])


def test_drawdown_runs_from_the_last_peak_to_its_recovery(spark, scratch):
    nan = float("nan")
    rows = [_region(1, "A", [100, 120, 120, 90, 60, 110, 119, 121]), _region(2, "A", [None, 5, 6, nan, 7, 7, 8, 9]),
            _region(3, "B", [10, 8, 10, 8, 9, -1, 0, 9.9]), _region(4, "C", [None] * 8)]
    data = write_tables(spark, scratch, region_prices=(rows, MONTHS))
    got = {r["RegionID"]: tuple(r)[1:] for r in markets.price_drawdowns(spark, data).collect()}
    assert got == {1: (-0.5, DAY(2020, 3, 28), DAY(2020, 5, 28), DAY(2020, 8, 28)), 2: (0.0, None, None, None),
                   3: (pytest.approx(-0.2), DAY(2020, 1, 28), DAY(2020, 2, 28), DAY(2020, 3, 28))}


def test_prices_that_follow_firms_have_a_positive_best_lag(spark, scratch):
    growth = [0.1, 0.5, -0.2, 0.3, 0.0, 0.7, -0.4, 0.2, 0.6, -0.1, 0.4, 0.25, 0.05, 0.33]
    rows = [panel_row(1, 2012 + i // 4, i % 4 + 1, firms_founded_yoy=g, fhfa_yoy=growth[i - 2] if i > 1 else None)
            for i, g in enumerate(growth)] + [panel_row(2, 2012, 1, firms_founded_yoy=1.0)]
    found = markets.metro_lead_lag(spark, write_tables(spark, scratch, metro_quarterly=rows + rows[:3])).collect()
    assert len(found) == 34 and [(r["cbsa_code"], r["lag"]) for r in found if r["is_best"]] == [(1, 2)]
    best = next(r for r in found if r["is_best"])
    assert best["pairs"] == 12 and best["correlation"] == pytest.approx(1.0)
    assert all(r["correlation"] is None for r in found if r["cbsa_code"] == 2 or r["pairs"] < 8)


def test_churn_counts_openings_closures_and_quiet_quarters(spark, scratch):
    dates = [DAY(2023, 1, 5), DAY(2023, 2, 1), DAY(2024, 2, 9), None, DAY(2024, 3, 1), DAY(2024, 1, 2)]
    feed = [business(i, registered=d) for i, d in enumerate(dates)]
    feed += [business(0, " Dissolved", 5, registered=dates[0]), business(1, "dissolved", 3, registered=dates[1]),
             business(1, "active", 4, registered=dates[1]), business(2, "dissolved", 7, registered=dates[2]),
             business(5, "active", 9, city="Nowhere", registered=dates[5])]
    cities = [("Alder", "TX", 10, "C", True), ("alder ", "tx", 10, "C", False), ("Alder", "TX", 20, "D", False)]
    data = write_tables(spark, scratch, businesses_active=feed, metro_cities=cities)
    got = sorted(tuple(r) for r in markets.metro_business_churn(spark, data).collect())
    quarters = [(2023, 1, 2, 0, 2, None), (2023, 2, 0, 0, 2, None), (2023, 3, 0, 0, 2, None), (2023, 4, 0, 0, 2, None),
                (2024, 1, 2, 2, 2, 0.0)]
    assert got == [(metro, *q) for metro in (10, 20) for q in quarters]


def test_hubs_and_city_profiles(spark, scratch):
    major = [(i, f"M{i}", city, "TX", None, None, industry, 1, None) for i, (city, industry) in enumerate(
        [("Alder", "mining"), ("Alder", "mining"), ("alder", "retail"), ("Birch", "retail"), ("Birch", "retail"),
         ("Birch", "mining"), ("Birch", None), ("Cedar", "retail"), (None, "retail")])]
    data = write_tables(
        spark, scratch, companies_major=major, businesses_active=[business(1, name="M0")],
        company_directory=[listing(1, "Solo", "birch", industry="art")],
        metro_cities=[("Alder", "TX", 10, "C", True), ("Birch", "TX", 20, "C", True)],
        house_price_index=[("Alder", "TX", DAY(2020, 3, 31), 100.0), ("Alder", "TX", DAY(2021, 3, 31), 110.0)],
        region_prices=([_region(1, " Alder, TX", [1, 2, None, None, None, None, None, None]), _region(2, "alder, tx", [9, 4] + [None] * 6),
                        _region(3, "Dogwood, TX", [7] * 8), _region(4, "Alder, TX, US", [8] * 8),
                        _region(5, "Alder, TX", [8] * 8, "msa")], MONTHS))
    hubs = {(r["industry"], r["cbsa_code"]): tuple(r) for r in markets.industry_hubs(spark, data, 2, f"{scratch}/h").collect()}
    assert {k: (v[1], v[3]) for k, v in hubs.items()} == {
        ("mining", 10): (1, 2), ("mining", 20): (None, 1), ("retail", 10): (None, 1), ("retail", 20): (1, 2), ("art", 20): (None, 1)}
    assert hubs["mining", 10][4:] == pytest.approx((2 / 3, 3 / 7, 14 / 9))
    profile = {r["city"]: tuple(r)[2:] for r in markets.city_market_profile(spark, data, f"{scratch}/p").collect()}
    assert profile == {
        "Alder": (3, 2, "mining", DAY(2021, 3, 31), 110.0, pytest.approx(0.1), DAY(2020, 2, 28), 3.0),
        "Birch": (5, 3, "retail", None, None, None, None, None), "Cedar": (1, 1, "retail", None, None, None, None, None),
        "Dogwood": (0, 0, None, None, None, None, DAY(2020, 8, 28), 7.0)}
