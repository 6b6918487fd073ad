"""City housing: combine the price index with the price series, snapshot it,
summarise it per city and match companies to it.

The index and the series meet on (city, state, date) with a full outer join
whose null keys match each other. Company rows are then left-joined to the
housing rows of a snapshot on cleaned city and state.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.functions.dates import quarter_index
from metroscope.functions.places import clean_city, clean_state, split_place, strip_text
from metroscope.operators.joins import null_safe_join, stored_side
from metroscope.operators.series import change_vs_lag
from metroscope.plans.companies import SOURCES, newest_businesses, read_sources, stack_companies, with_clean_keys
from metroscope.plans.prices import clean_price_series_from, name_filled_from
from metroscope.session import default_output_dir
from metroscope.sources.files import csv_scan, csv_sink, report_count, store, write_table
from metroscope.sources.tables import TABLE_SCHEMAS, read_table

log = logging.getLogger("metroscope")

HOUSING_COLUMNS = ["city", "state", "date", "hpi_index", "RegionID", "SizeRank", "RegionName", "RegionType",
                   "StateName", "price"]


def index_rows(hpi: DataFrame) -> DataFrame:
    return hpi.select(F.col("City").alias("city"), F.col("State").alias("state"), F.col("Date").alias("date"),
                      "hpi_index")


def series_rows(series: DataFrame) -> DataFrame:
    """Cleaned price series keyed by the city and state split from its name."""
    city, state = split_place("RegionName")
    return series.select(city.alias("city"), state.alias("state"), "date", "RegionID", "SizeRank", "RegionName",
                         "RegionType", "StateName", "price")


def combined_housing_from(hpi: DataFrame, series: DataFrame, clean_keys_first: bool = False) -> DataFrame:
    """Index and price series in one table keyed by city, state and date.

    Keys keep their raw spelling unless ``clean_keys_first``, in which case
    both sides are cleaned before they meet so spelling variants combine.
    """
    left, right = index_rows(hpi), series_rows(series)
    if clean_keys_first:
        left, right = with_clean_keys(left), with_clean_keys(right)
    return null_safe_join(left, right, ["city", "state", "date"], "full").select(*HOUSING_COLUMNS)


def latest_snapshot_from(combined: DataFrame, per_city: bool = False) -> DataFrame:
    """Housing rows at the latest date, with cleaned keys.

    By default one table-wide latest date (a scalar subquery) applies; with
    ``per_city`` each cleaned (city, state) keeps its own latest date.

    Most housing rows are history. The dates that are the latest of any city are few,
    as the calendar bounds them, so rows of other dates go before the join to the
    cities, which shuffles the housing rows only if the cities are too many to broadcast.
    """
    housing = with_clean_keys(combined)
    if not per_city:
        return housing.where(F.col("date") == housing.agg(F.max("date")).scalar())
    keyed = housing.withColumn("_gk", F.struct("city", "state")).drop("city", "state")
    latest = stored_side(keyed.groupBy("_gk").agg(F.max("date").alias("date")))
    dates = F.broadcast(latest.select("date").distinct())
    found = keyed.join(dates, "date", "left_semi").join(latest, ["_gk", "date"])
    return found.select("_gk.*", *HOUSING_COLUMNS[2:])


def latest_housing_from(hpi: DataFrame, series: DataFrame, clean_keys_first: bool = False) -> DataFrame:
    """The combined housing rows at the latest date of both sources, with cleaned keys.

    Both sources are cut to that date before they are joined, which gives the
    same rows, as the date is a join key. ``series`` should be a stored table.
    """
    latest = hpi.select("Date").union(series.select("date")).agg(F.max("Date")).first()[0]
    combined = combined_housing_from(hpi.where(F.col("Date") == F.lit(latest)),
                                     series.where(F.col("date") == F.lit(latest)), clean_keys_first)
    return with_clean_keys(combined)


def attach_housing(companies: DataFrame, housing: DataFrame) -> DataFrame:
    """Left-join company rows to housing rows on cleaned city and state, nulls matching.

    A company matching several housing rows appears once per match. ``housing``
    should be a stored table: Spark broadcasts it within its own size limit,
    otherwise adaptive execution splits the hot keys of a shuffle join.
    """
    return null_safe_join(companies, housing, ["city", "state"], "left")


def companies_with_housing_from(sources: dict[str, DataFrame], hpi: DataFrame, wide: DataFrame,
                                mode: str = "latest") -> DataFrame:
    """Every stacked company with its city's housing rows at the chosen snapshot.

    The snapshot is stored, so that Spark knows its size for the join.

    ``mode``: 'latest' (one table-wide latest date), 'per_city' (each city's
    own latest date) or 'clean_keys_first' (keys cleaned before the index and
    series are joined, then the table-wide latest date).
    """
    series = store(clean_price_series_from(name_filled_from(wide)), "price-series")
    if mode == "per_city":
        snapshot = latest_snapshot_from(store(combined_housing_from(hpi, series), "combined-housing"), per_city=True)
    else:
        snapshot = latest_housing_from(hpi, series, clean_keys_first=(mode == "clean_keys_first"))
    snapshot = store(snapshot, "housing-snapshot")
    companies = with_clean_keys(stack_companies(sources))
    return attach_housing(companies, snapshot)


def city_daily_index(hpi: DataFrame) -> DataFrame:
    """Mean index per cleaned city, state and date over distinct index rows."""
    rows = hpi.where(F.col("hpi_index").isNotNull() & F.col("City").isNotNull()).dropDuplicates()
    keyed = rows.select(clean_city("City").alias("city"), clean_state("State").alias("state"),
                        F.col("Date").alias("date"), "hpi_index")
    return keyed.groupBy("city", "state", "date").agg(F.avg("hpi_index").alias("hpi_index"))


def city_housing_summary_from(hpi: DataFrame) -> DataFrame:
    """Per city: index span, first and latest index, percent change, quarters."""
    daily = city_daily_index(hpi)
    span = daily.groupBy("city", "state").agg(
        F.min("date").alias("earliest_housing_date"), F.max("date").alias("latest_housing_date"),
        F.min_by("hpi_index", "date").alias("first_index"), F.max_by("hpi_index", "date").alias("hpi_index"),
        F.count("*").alias("quarters"))
    change = 100 * (F.try_divide(F.col("hpi_index"), F.nullif(F.col("first_index"), F.lit(0.0))) - 1)
    return span.select("city", "state", "earliest_housing_date", "latest_housing_date", "first_index",
                       "hpi_index", change.alias("pct_change"), "quarters")


def hpi_year_over_year_from(hpi: DataFrame) -> DataFrame:
    """Each city's quarterly index against the same quarter a year earlier."""
    daily = city_daily_index(hpi).withColumn("_q", quarter_index(F.year("date"), F.quarter("date")))
    yoy = change_vs_lag(daily, ["city", "state"], "_q", "hpi_index", 4, "hpi_yoy")
    return yoy.select("city", "state", "date", "hpi_index", "hpi_yoy")


def index_at_registration_from(feed: DataFrame, hpi: DataFrame) -> DataFrame:
    """Per business: its city's index when it registered, and the change since.

    A city's index history (one value per quarter) is one array, so each business
    joins one row and looks its date up there; a hot city needs no wide window.
    """
    history = city_daily_index(hpi).groupBy("city", "state").agg(
        F.collect_list(F.struct("date", "hpi_index")).alias("_history"))
    businesses = with_clean_keys(newest_businesses(feed, ["city", "state", "registered_on"]))
    joined = businesses.join(stored_side(history), ["city", "state"], "left")
    then = F.array_max(F.filter("_history", lambda x: x["date"] <= F.col("registered_on")))
    found = joined.select("business_id", "city", "state", "registered_on", then.alias("_then"),
                          F.array_max("_history").getField("hpi_index").alias("index_now"))
    change = 100 * (F.try_divide(F.col("index_now"), F.nullif(F.col("index_then"), F.lit(0.0))) - 1)
    return found.select("business_id", "city", "state", "registered_on", F.col("_then.date").alias("index_date"),
                        F.col("_then.hpi_index").alias("index_then"), "index_now").withColumn("pct_change", change)


def city_latest_housing_staleness_from(hpi: DataFrame) -> DataFrame:
    """Per cleaned city: its latest index date and how many quarters it trails the newest date.

    Cities that trail match no company in the table-wide latest snapshot.
    """
    daily = city_daily_index(hpi)
    latest = daily.groupBy("city", "state").agg(F.max("date").alias("latest_date"))
    newest = latest.agg(F.max("latest_date")).scalar()
    lag = (quarter_index(F.year(newest), F.quarter(newest))
           - quarter_index(F.year("latest_date"), F.quarter("latest_date")))
    return latest.select("city", "state", "latest_date", lag.cast("int").alias("quarters_behind"))


def crosswalk_keys(crosswalk: DataFrame) -> DataFrame:
    """Distinct cleaned (city, state, cbsa_code) rows of the city-to-metro table."""
    return crosswalk.select(clean_city("city").alias("city"), clean_state("state").alias("state"),
                            "cbsa_code").distinct()


def metro_quarterly_index_from(hpi: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Metro quarterly mean index over its cities, and its year-over-year change."""
    daily = city_daily_index(hpi)
    cities = stored_side(crosswalk_keys(crosswalk))
    mapped = daily.join(cities, ["city", "state"])
    quarterly = mapped.groupBy("cbsa_code", F.year("date").alias("year"), F.quarter("date").alias("quarter")).agg(
        F.avg("hpi_index").alias("fhfa_index"), F.count("*").alias("cities"))
    quarterly = quarterly.withColumn("_q", quarter_index("year", "quarter"))
    yoy = change_vs_lag(quarterly, ["cbsa_code"], "_q", "fhfa_index", 4, "fhfa_yoy")
    return yoy.select("cbsa_code", "year", "quarter", "fhfa_index", "cities", "fhfa_yoy")


def place_name_normalization_from(hpi: DataFrame, sources: dict[str, DataFrame], company_housing: DataFrame,
                                  crosswalk: DataFrame) -> DataFrame:
    """Every raw (city, state) spelling per source, its cleaned key, and crosswalk coverage."""
    raw = [hpi.select(F.lit("hpi").alias("source"), F.col("City").alias("raw_city"),
                      F.col("State").alias("raw_state"))]
    for name in SOURCES:
        city = "locality" if name == "company_directory" else "city"
        raw.append(sources[name].select(F.lit(name).alias("source"), F.col(city).alias("raw_city"),
                                        F.col("state").alias("raw_state")))
    raw.append(company_housing.select(F.lit("company_housing").alias("source"), F.col("city_x").alias("raw_city"),
                                      F.col("state").alias("raw_state")))
    stacked = raw[0]
    for df in raw[1:]:
        stacked = stacked.unionByName(df)
    pairs = stacked.groupBy("source", "raw_city", "raw_state").agg(F.count("*").alias("rows"))
    keyed = pairs.select("source", "raw_city", "raw_state", clean_city("raw_city").alias("city"),
                         clean_state("raw_state").alias("state"), "rows")
    known = stored_side(crosswalk_keys(crosswalk).select("city", "state").distinct()
                               .withColumn("_known", F.lit(True)))
    joined = keyed.join(known, ["city", "state"], "left")
    return joined.select("source", "raw_city", "raw_state", "city", "state", "rows",
                         F.coalesce(F.col("_known"), F.lit(False)).alias("in_crosswalk"))


def hpi_spelling_conflicts_from(hpi: DataFrame) -> DataFrame:
    """Cleaned city keys that the index lists under two or more raw spellings."""
    rows = hpi.where(F.col("City").isNotNull()).select(
        clean_city("City").alias("city_key"), clean_state("State").alias("state_key"),
        F.col("City").alias("raw_city"), "Date")
    grouped = rows.groupBy("city_key", "state_key").agg(
        F.sort_array(F.collect_set("raw_city")).alias("spellings"), F.count("*").alias("rows"),
        F.countDistinct("Date").alias("dates"))
    return grouped.where(F.size("spellings") >= 2).select(
        F.col("city_key").alias("city"), F.col("state_key").alias("state"), "spellings", "rows", "dates")


def housing_key_coverage_from(sources: dict[str, DataFrame], snapshot: DataFrame) -> DataFrame:
    """Per company source: rows, rows whose cleaned key is in the snapshot, and the share."""
    keys = store(snapshot.select(F.struct("city", "state").alias("_gk")).distinct()
            .withColumn("_matched", F.lit(1)), "snapshot-keys")
    frames = []
    for name in SOURCES:
        city = "locality" if name == "company_directory" else "city"
        frames.append(sources[name].select(F.lit(name).alias("source"),
                                           F.struct(clean_city(city).alias("city"),
                                                    clean_state("state").alias("state")).alias("_gk")))
    stacked = frames[0].unionByName(frames[1]).unionByName(frames[2])
    joined = stacked.join(stored_side(keys), "_gk", "left")
    agg = joined.groupBy("source").agg(F.count("*").alias("rows"), F.count("_matched").alias("matched"))
    return agg.withColumn("share", F.col("matched") / F.col("rows"))


# ---- jobs over the raw tables -------------------------------------------------

def _hpi(spark, data_dir):
    return read_table(spark, data_dir, "house_price_index")


def _series(spark, data_dir):
    return clean_price_series_from(name_filled_from(read_table(spark, data_dir, "region_prices")))


def combined_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and cleaned price series combined on raw city, state and date."""
    return combined_housing_from(_hpi(spark, data_dir), _series(spark, data_dir))


def latest_housing_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined housing rows at the single latest date, keys cleaned."""
    return latest_housing_from(_hpi(spark, data_dir), store(_series(spark, data_dir), "price-series"))


def latest_housing_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined housing rows at each cleaned city's own latest date."""
    return latest_snapshot_from(store(combined_housing(spark, data_dir), "combined-housing"), per_city=True)


def _merge_job(spark: SparkSession, data_dir: str, mode: str, job: str, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or default_output_dir(spark, job)
    merged = companies_with_housing_from(read_sources(spark, data_dir), _hpi(spark, data_dir),
                                         read_table(spark, data_dir, "region_prices"), mode)
    stored = write_table(merged, f"{out_dir}/companies_with_housing")
    report_count(f"{job} rows", stored)
    return stored


def companies_with_latest_housing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The company-housing merge at the table-wide latest housing date; written."""
    return _merge_job(spark, data_dir, "latest", "companies_with_latest_housing", out_dir)


def companies_with_housing_clean_keys_first(spark: SparkSession, data_dir: str,
                                            out_dir: str | None = None) -> DataFrame:
    """The company-housing merge with keys cleaned before the housing sources meet."""
    return _merge_job(spark, data_dir, "clean_keys_first", "companies_with_housing_clean_keys_first", out_dir)


def companies_with_housing_per_city(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The company-housing merge at each city's own latest housing date."""
    return _merge_job(spark, data_dir, "per_city", "companies_with_housing_per_city", out_dir)


def city_housing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: first and last index date, latest index, percent change."""
    return city_housing_summary_from(_hpi(spark, data_dir))


def city_latest_housing_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarters each city's index trails the newest index date."""
    return city_latest_housing_staleness_from(_hpi(spark, data_dir))


def housing_index_at_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """House price index of every business's city when it registered and now."""
    return index_at_registration_from(read_table(spark, data_dir, "businesses_active"), _hpi(spark, data_dir))


def hpi_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly year-over-year index change per city."""
    return hpi_year_over_year_from(_hpi(spark, data_dir))


def metro_quarterly_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly index level and growth per metro through the crosswalk."""
    return metro_quarterly_index_from(_hpi(spark, data_dir), read_table(spark, data_dir, "metro_cities"))


def place_name_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw place spellings per source with cleaned keys and crosswalk coverage."""
    return place_name_normalization_from(_hpi(spark, data_dir), read_sources(spark, data_dir),
                                         read_table(spark, data_dir, "company_housing"),
                                         read_table(spark, data_dir, "metro_cities"))


def hpi_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index cities listed under several raw spellings."""
    return hpi_spelling_conflicts_from(_hpi(spark, data_dir))


def housing_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each company source's rows that find housing at the latest date."""
    return housing_key_coverage_from(read_sources(spark, data_dir), latest_housing_snapshot(spark, data_dir))


def company_housing_rebuild_from(sources: dict[str, DataFrame], hpi: DataFrame) -> DataFrame:
    """Stacked companies with their city's index span, latest index and change.

    The summary has one row per key and nulls never match, so this is a
    plain equi-join; the summary side is broadcast when checked small.
    """
    companies = with_clean_keys(stack_companies(sources, with_source=True))
    source_id = F.coalesce("company_id", "business_id", "record_id")
    companies = companies.select("source", source_id.alias("source_id"), "city", "state", "size")
    summary = city_housing_summary_from(hpi).select("city", "state", "hpi_index", "earliest_housing_date",
                                                    "latest_housing_date", "pct_change")
    return companies.join(stored_side(summary), ["city", "state"], "left").select(
        "source", "source_id", "city", "state", "size", "hpi_index", "earliest_housing_date",
        "latest_housing_date", "pct_change")


def company_housing_rebuild(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the matched company-housing table from raw companies and index; written."""
    out_dir = out_dir or default_output_dir(spark, "company_housing_rebuild")
    rebuilt = company_housing_rebuild_from(read_sources(spark, data_dir), _hpi(spark, data_dir))
    return write_table(rebuilt, f"{out_dir}/company_housing")


# Columns of hand-kept text in the delivered company-housing file; all others are typed.
HAND_KEPT = ("founded", "hpi_index")
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def company_housing_from_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load a delivered company-housing CSV file as a typed table and write that as CSV.

    Columns are found by their trimmed header names in any order. Founding years
    and index values that are no plain decimal number become null.
    """
    out_dir = out_dir or default_output_dir(spark, "company_housing_from_csv")
    rows = csv_scan(spark, path, TABLE_SCHEMAS["company_housing"])
    decimal = lambda c: F.when(strip_text(c).rlike(PLAIN_DECIMAL), strip_text(c).try_cast("double")).alias(c)
    typed = store(rows.select(*[decimal(c) if c in HAND_KEPT else F.col(c) for c in rows.columns]),
                  "company-housing-csv")
    csv_sink(typed, f"{out_dir}/company_housing_typed")
    return typed
