"""Company records from three sources: stacking, keys, validation and status.

The three sources differ in schema (the directory calls the city
``locality`` and holds founding years as doubles). They are stacked by
column name with every row kept, and city and state are cleaned into the
keys that meet the housing data.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroscope.functions.numbers import finite, is_missing_text, parse_number
from metroscope.functions.places import clean_city, clean_state, name_key, strip_text
from metroscope.operators.joins import stack_by_name, with_suffixes
from metroscope.plans.incremental import store_for, upsert_changed
from metroscope.session import default_output_dir
from metroscope.sources.files import write_table
from metroscope.sources.tables import read_table

log = logging.getLogger("metroscope")

SOURCES = ["companies_major", "businesses_active", "company_directory"]
SOURCE_ID = {"companies_major": "company_id", "businesses_active": "business_id",
             "company_directory": "record_id", "company_housing": "company_id"}


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in SOURCES}


def stack_companies(sources: dict[str, DataFrame], with_source: bool = False) -> DataFrame:
    """Stack the sources by name: locality becomes city, absent columns null.

    ``founded`` becomes text in every source (directory doubles as e.g.
    '1998.0', NaN as null). Every row is kept.
    """
    frames = []
    for name in SOURCES:
        df = sources[name]
        if "locality" in df.columns:
            df = df.withColumnRenamed("locality", "city")
        if with_source:
            df = df.select(F.lit(name).alias("source"), "*")
        frames.append(df)
    return stack_by_name(frames)


def with_clean_keys(df: DataFrame, city: str = "city", state: str = "state") -> DataFrame:
    return df.withColumn(city, clean_city(city)).withColumn(state, clean_state(state))


def company_master_from(sources: dict[str, DataFrame]) -> DataFrame:
    """The stacked companies with a source label and cleaned city and state."""
    return with_clean_keys(stack_companies(sources, with_source=True))


def companies_per_founding_year_from(sources: dict[str, DataFrame]) -> DataFrame:
    stacked = stack_companies(sources).select(parse_number("founded").alias("founded"))
    return stacked.where(F.col("founded").isNotNull()).groupBy("founded").agg(F.count("*").alias("companies"))


def company_region_counts_from(sources: dict[str, DataFrame], state_regions: DataFrame) -> DataFrame:
    """Company rows per census region of the cleaned state (null region for the rest).

    The region table is fixed at one row per state, so it is broadcast.
    """
    states = stack_companies(sources).select(clean_state("state").alias("state"))
    regions = F.broadcast(state_regions.select("state", "region"))
    joined = states.join(regions, "state", "left")
    return joined.groupBy("region").agg(F.count("*").alias("companies"),
                                        F.countDistinct("state").alias("states"))


def cross_source_company_duplicates_from(sources: dict[str, DataFrame]) -> DataFrame:
    """Companies (name, city, state keys) listed in two or more sources."""
    name_cols = {"companies_major": "name", "businesses_active": "business_name", "company_directory": "name"}
    city_cols = {"companies_major": "city", "businesses_active": "city", "company_directory": "locality"}
    frames = [sources[s].select(F.lit(s).alias("source"), name_key(name_cols[s]).alias("name_key"),
                                clean_city(city_cols[s]).alias("city"), clean_state("state").alias("state"))
              for s in SOURCES]
    keyed = frames[0].unionByName(frames[1]).unionByName(frames[2]).dropna(subset=["name_key", "city", "state"])
    grouped = keyed.groupBy("name_key", "city", "state").agg(
        F.sort_array(F.collect_set("source")).alias("sources"), F.count("*").alias("rows"))
    return grouped.where(F.size("sources") >= 2)


def founded_checks(sources: dict[str, DataFrame]) -> DataFrame:
    """(source, source_id, raw_founded, founded, present) for every source row."""
    frames = []
    for name, df in sources.items():
        raw = F.col("founded")
        if dict(df.dtypes)["founded"] == "double":
            text = F.when(~F.isnan(raw), raw.cast("string"))
            value = finite(raw)
            present = raw.isNotNull() & ~F.isnan(raw)
        else:
            text = raw
            value = parse_number(raw)
            present = ~is_missing_text(raw)
        frames.append(df.select(F.lit(name).alias("source"), F.col(SOURCE_ID[name]).alias("source_id"),
                                text.alias("raw_founded"), value.alias("founded"), present.alias("present")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def founded_validation_from(sources: dict[str, DataFrame]) -> DataFrame:
    """Source rows whose founding year is present but not a plain number."""
    checks = founded_checks(sources)
    return checks.where(F.col("present") & F.col("founded").isNull()).select("source", "source_id", "raw_founded")


# Canonical company size bands, smallest first.
SIZE_BANDS = ["1-10", "11-50", "51-200", "201-500", "501-1000", "1K-5K", "5K-10K", "10K+"]


def size_band(col) -> F.Column:
    """Canonical size band of a raw size label, or null when it names none.

    White space is dropped and 'k' upper-cased ('1k-5k', '51 - 200');
    '10001+' means more than ten thousand and 'self-employed' one person.
    """
    compact = F.upper(F.regexp_replace(F.col(col), r"(?U)\s+", ""))
    # the bands hold no lower-case letters, so an upper-cased compact label equals its band
    return (F.when(compact.isin(SIZE_BANDS), compact)
            .when(compact == "10001+", F.lit("10K+"))
            .when(compact == "SELF-EMPLOYED", F.lit("1-10")))


def company_size_normalization_from(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source and raw size label: its canonical band, row count and whether it changed."""
    frames = [sources[name].select(F.lit(name).alias("source"), F.col("size").alias("raw_size"))
              for name in ("companies_major", "company_directory", "company_housing")]
    stacked = frames[0].unionByName(frames[1]).unionByName(frames[2])
    labels = stacked.groupBy("source", "raw_size").agg(F.count("*").alias("rows"))
    band = size_band("raw_size")
    return labels.select("source", "raw_size", band.alias("size_band"), "rows",
                         (band.isNotNull() & (band != F.col("raw_size"))).alias("recovered"))


def current_business_status_from(feed: DataFrame) -> DataFrame:
    """One current row per business: its newest version, plus version count and first sighting."""
    latest = F.max_by(F.struct("business_name", "city", "state", "founded", "industry", "status", "updated_at"),
                      "updated_at")
    agg = feed.groupBy("business_id").agg(latest.alias("_v"), F.count("*").alias("versions"),
                                          F.min("updated_at").alias("first_seen"))
    return agg.select("business_id", "_v.business_name", "_v.city", "_v.state", "_v.founded", "_v.industry",
                      F.lower(strip_text("_v.status")).alias("status"), "_v.updated_at", "versions", "first_seen")


def business_status_history_from(feed: DataFrame) -> DataFrame:
    """Periods of equal status per business, from its first row on until the next period.

    A period starts where the status differs from the row before. Everything
    follows from row numbers in one order per business, so the feed is shuffled once.
    """
    mine = Window.partitionBy("business_id")
    rows = feed.select("business_id", F.lower(strip_text("status")).alias("status"),
                       F.col("updated_at").alias("valid_from"))
    in_time = mine.orderBy("valid_from", "status")
    numbered = rows.select("*", F.row_number().over(in_time).alias("_at"), F.count("*").over(mine).alias("_rows"),
                           F.lag("status").over(in_time).alias("_before"))
    starts = numbered.where((F.col("_at") == 1) | ~F.col("status").eqNullSafe(F.col("_before")))
    following = mine.orderBy("_at")
    until = F.coalesce(F.lead("_at").over(following), F.col("_rows") + 1)
    return starts.select("business_id", "status", "valid_from", F.lead("valid_from").over(following).alias("valid_to"),
                         (until - F.col("_at")).cast("long").alias("versions"))


def newest_businesses(feed: DataFrame, columns: list[str]) -> DataFrame:
    """``business_id`` and ``columns`` of each business's newest row."""
    newest = feed.groupBy("business_id").agg(F.max_by(F.struct(*columns), "updated_at").alias("_v"))
    return newest.select("business_id", "_v.*")


def unique_companies_from(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per company: rows of any source with equal name, city and state keys are one.

    A row without a full key is a company of its own. Values come from the first
    row that has them, by source and then id.

    Nearly every row is a company of its own and is shuffled, so rows carry the number
    of their source, not its name, and are grouped by place first: rows next to each
    other then share it, and the shuffle compresses better.
    """
    current = {**sources,
               "businesses_active": newest_businesses(sources["businesses_active"],
                                                      ["business_name", "city", "state", "founded", "industry"])
               .withColumnRenamed("business_name", "name"),
               "company_directory": sources["company_directory"].dropDuplicates(["record_id"])}
    stacked = stack_companies(current, with_source=True)
    names = F.array(*[F.lit(s) for s in SOURCES])
    rows = with_clean_keys(stacked).select(
        F.array_position(names, F.col("source")).cast("int").alias("nth"),
        F.coalesce("company_id", "business_id", "record_id").alias("source_id"), "name",
        name_key("name").alias("name_key"), "city", "state", parse_number("founded").alias("founded"), "industry", "size")
    whole = F.col("name_key").isNotNull() & F.col("city").isNotNull() & F.col("state").isNotNull()
    rows = rows.withColumn("alone", F.when(~whole, F.struct("nth", "source_id")))
    known = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct("nth", "source_id", c)))[c].alias(c)
    found = rows.groupBy("state", "city", "name_key", "alone").agg(
        F.min(F.struct("nth", "source_id", "name")).alias("_first"), known("founded"), known("industry"), known("size"),
        F.collect_set("nth").alias("_sources"), F.count("*").alias("rows"))
    source = lambda nth: F.element_at(names, nth)
    return found.select(source(F.col("_first.nth")).alias("source"), "_first.source_id", "_first.name", "city", "state",
                        "founded", "industry", "size", F.sort_array(F.transform("_sources", source)).alias("sources"), "rows")


def major_companies_with_directory_from(major: DataFrame, directory: DataFrame) -> DataFrame:
    """Every large company beside each directory listing with its name, city and state.

    Columns of both sources carry the suffixes _x (company) and _y (listing).
    """
    keys = ["name_key", "city", "state"]
    left = with_clean_keys(major.withColumn("name_key", name_key("name")))
    right = with_clean_keys(directory.dropDuplicates(["record_id"]).withColumnRenamed("locality", "city")
                            .withColumn("name_key", name_key("name")).withColumn("founded", F.nanvl("founded", F.lit(None))))
    left, right = with_suffixes(left, right, keys)
    return left.join(right, keys, "left").select(
        "company_id", "city", "state", "name_x", "founded_x", "size_x", "industry_x", "employees", "website", "record_id",
        "name_y", "founded_y", "size_y", "industry_y", "domain", "country", "employee_estimate", "listed_at", "ingested_at")


def approx_companies_per_city_from(directory: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct company names per cleaned city and state (mergeable sketch)."""
    rows = directory.where(F.col("locality").isNotNull()).select(
        clean_city("locality").alias("city"), clean_state("state").alias("state"), "name")
    return rows.groupBy("city", "state").agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("approx_names"), F.count("*").alias("rows"))


# ---- jobs over the raw tables -------------------------------------------------

def company_master(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stacked company table with source label and cleaned keys; written and returned."""
    out_dir = out_dir or default_output_dir(spark, "company_master")
    return write_table(company_master_from(read_sources(spark, data_dir)), f"{out_dir}/company_master")


def companies_per_founding_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company rows per parsed founding year across the three sources."""
    return companies_per_founding_year_from(read_sources(spark, data_dir))


def company_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company rows per census region of the cleaned state."""
    return company_region_counts_from(read_sources(spark, data_dir), read_table(spark, data_dir, "state_regions"))


def cross_source_company_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies listed in more than one source (counted several times when stacked)."""
    return cross_source_company_duplicates_from(read_sources(spark, data_dir))


def founded_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split founding years into typed rows and a quarantine; both written.

    Logs the valid and quarantined counts per source. Returns the quarantine.
    """
    out_dir = out_dir or default_output_dir(spark, "founded_validation")
    sources = read_sources(spark, data_dir)
    sources["company_housing"] = read_table(spark, data_dir, "company_housing")
    checks = founded_checks(sources)
    valid = write_table(checks.where(F.col("founded").isNotNull()).select("source", "source_id", "founded"),
                        f"{out_dir}/founded_valid")
    bad = write_table(checks.where(F.col("present") & F.col("founded").isNull())
                      .select("source", "source_id", "raw_founded"), f"{out_dir}/founded_quarantine")
    counts = (valid.groupBy("source").agg(F.count("*").alias("valid"))
              .join(bad.groupBy("source").agg(F.count("*").alias("quarantined")), "source", "full"))
    for row in counts.collect():  # at most one row per source table
        log.info("founded %s: %s valid, %s quarantined", row["source"], row["valid"] or 0, row["quarantined"] or 0)
    return bad


def current_business_status(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Upsert the newest version of every business; only changed businesses are written."""
    store = store or store_for(spark, "current_business_status", data_dir)
    current = current_business_status_from(read_table(spark, data_dir, "businesses_active"))
    return upsert_changed(spark, store, current, ["business_id"])


def business_status_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which status each business had from when to when; written and returned."""
    out_dir = out_dir or default_output_dir(spark, "business_status_history")
    return write_table(business_status_history_from(read_table(spark, data_dir, "businesses_active")),
                       f"{out_dir}/business_status_history")


def unique_companies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One record per company across the three sources; written and returned."""
    out_dir = out_dir or default_output_dir(spark, "unique_companies")
    return write_table(unique_companies_from(read_sources(spark, data_dir)), f"{out_dir}/unique_companies")


def major_companies_with_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large companies beside their directory listings, to show where the two disagree."""
    return major_companies_with_directory_from(read_table(spark, data_dir, "companies_major"),
                                               read_table(spark, data_dir, "company_directory"))


def company_size_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw company size labels mapped to canonical bands, with what each mapping recovers."""
    sources = read_sources(spark, data_dir)
    sources["company_housing"] = read_table(spark, data_dir, "company_housing")
    return company_size_normalization_from(sources)


def approx_companies_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct company names per city in the directory."""
    return approx_companies_per_city_from(read_table(spark, data_dir, "company_directory"))
