"""What a market looks like: its companies, hubs, openings and closures, prices and their falls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroscope.functions.dates import parse_quarter, quarter_index
from metroscope.functions.numbers import finite
from metroscope.functions.places import clean_city, clean_state, strip_text
from metroscope.operators.joins import stored_side
from metroscope.operators.series import change_vs_lag
from metroscope.operators.stats import group_corr
from metroscope.plans.companies import (business_status_history_from, newest_businesses, read_sources,
                                        unique_companies_from)
from metroscope.plans.housing import hpi_year_over_year_from
from metroscope.plans.prices import long_prices_from
from metroscope.session import default_output_dir
from metroscope.sources.files import write_table
from metroscope.sources.tables import read_table

SAME = 9  # values equal to this many places tie


def price_drawdowns_from(wide: DataFrame) -> DataFrame:
    """Per region: the deepest fall from an earlier peak, and its peak, trough and recovery months.

    A region's window is as long as the calendar, and all steps share one shuffle by region.
    """
    mine = Window.partitionBy("RegionID")
    prices = (long_prices_from(wide).select("RegionID", "date", finite("price").alias("price"))
              .where(F.col("price") > 0))
    rows = prices.withColumn("top", F.max(F.struct("price", "date")).over(mine.orderBy("date")))
    rows = rows.withColumn("fall", F.col("price") / F.col("top.price") - 1)
    deepest = F.min(F.when(F.col("fall") < 0, F.struct(F.round("fall", SAME), "date", "top"))).over(mine)
    rows = rows.withColumn("low", deepest)
    regained = (F.col("date") > F.col("low.date")) & (F.col("price") >= F.col("low.top.price"))
    return rows.groupBy("RegionID").agg(
        F.min("fall").alias("drawdown"), F.first("low.top.date").alias("peak_date"),
        F.first("low.date").alias("trough_date"), F.min(F.when(regained, F.col("date"))).alias("recovered_date"))


def metro_lead_lag_from(panel: DataFrame, min_year: int = 2010, max_lag: int = 8, min_pairs: int = 8) -> DataFrame:
    """Per metro and lag: how firm growth correlates with the price growth so many quarters later.

    The later values come from range windows over a metro's quarters, so no join is needed.
    """
    year, quarter, _ = parse_quarter("yq")
    rows = (panel.where((F.col("year") >= min_year) & year.isNotNull())
            .groupBy("cbsa_code", quarter_index(year, quarter).alias("q"))
            .agg(F.max(finite("firms_founded_yoy")).alias("firms"), F.max(finite("fhfa_yoy")).alias("prices")))
    in_time = Window.partitionBy("cbsa_code").orderBy("q")
    later = [F.struct(F.lit(lag).alias("lag"), F.max("prices").over(in_time.rangeBetween(lag, lag)).alias("then"))
             for lag in range(-max_lag, max_lag + 1)]
    pairs = rows.select("cbsa_code", "firms", F.array(*later).alias("later")).select("cbsa_code", "firms", F.inline("later"))
    found = group_corr(pairs, ["cbsa_code", "lag"], "firms", "then", min_pairs, pairs_col="pairs", corr_col="correlation")
    order = F.when(F.col("correlation").isNotNull(),
                   F.struct(F.round("correlation", SAME), -F.abs("lag"), F.col("lag")))
    best = F.max(order).over(Window.partitionBy("cbsa_code"))
    return found.select("cbsa_code", "lag", "pairs", "correlation", F.coalesce(order == best, F.lit(False)).alias("is_best"))


def metro_keys(crosswalk: DataFrame) -> DataFrame:
    """Every cleaned city and state of the crosswalk with its metros, each once; stored for joins."""
    rows = crosswalk.select(clean_city("city").alias("city"), clean_state("state").alias("state"), "cbsa_code")
    return stored_side(rows.distinct())


def metro_business_churn_from(feed: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Openings, closures and standing businesses per metro and quarter, quiet quarters included.

    A business closes when its last status is 'dissolved', on the day it became so.
    """
    newest = newest_businesses(feed, ["city", "state", "registered_on"]).where(F.col("registered_on").isNotNull())
    ended = (business_status_history_from(feed).where(F.col("valid_to").isNull() & (F.col("status") == "dissolved"))
             .select("business_id", F.to_date(F.to_utc_timestamp("valid_from", F.current_timezone())).alias("ended")))
    businesses = newest.join(ended, "business_id", "left").select(
        clean_city("city").alias("city"), clean_state("state").alias("state"), "registered_on",
        F.when(F.col("ended").isNotNull(), F.greatest("ended", "registered_on")).alias("ended"))
    quarter = lambda day: quarter_index(F.year(day), F.quarter(day)).alias("q")
    events = F.array(F.struct(quarter("registered_on"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                     F.struct(quarter("ended"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    counts = (businesses.join(metro_keys(crosswalk), ["city", "state"]).select("cbsa_code", F.inline(events))
              .where(F.col("q").isNotNull()).groupBy("cbsa_code", "q")
              .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    in_time = Window.partitionBy("cbsa_code").orderBy("q")
    until = F.coalesce(F.lead("q").over(in_time) - 1, F.col("q"))
    every = counts.withColumn("until", until).select(
        "cbsa_code", F.col("q").alias("first"), F.explode(F.sequence("q", "until")).alias("q"), "opened", "closed")
    busy = F.col("q") == F.col("first")
    every = every.select("cbsa_code", "q", *[F.when(busy, F.col(c)).otherwise(0).alias(c) for c in ("opened", "closed")])
    standing = F.sum(F.col("opened") - F.col("closed")).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    grown = change_vs_lag(every.withColumns({"standing": standing, "_opened": F.col("opened").cast("double")}),
                          ["cbsa_code"], "q", "_opened", 4, "opened_yoy")
    return grown.select("cbsa_code", F.floor(F.col("q") / 4).cast("int").alias("year"),
                        (F.col("q") % 4 + 1).cast("int").alias("quarter"), "opened", "closed", "standing", "opened_yoy")


def industry_hubs_from(companies: DataFrame, crosswalk: DataFrame, min_companies: int = 10) -> DataFrame:
    """Per industry and metro: how much larger the industry's share is there than in all metros.

    ``companies`` has one row per company with cleaned city and state. Metros with fewer
    than ``min_companies`` companies of the industry have no rank.
    """
    counts = (companies.where(F.col("industry").isNotNull()).join(metro_keys(crosswalk), ["city", "state"])
              .groupBy("industry", "cbsa_code").agg(F.count("*").alias("companies")))
    counts = stored_side(counts)
    in_metro = F.sum("companies").over(Window.partitionBy("cbsa_code"))
    in_industry = F.sum("companies").over(Window.partitionBy("industry"))
    shares = (counts.withColumn("metro_share", F.col("companies") / in_metro)
              .withColumn("overall_share", in_industry / counts.agg(F.sum("companies")).scalar())
              .withColumn("specialization", F.col("metro_share") / F.col("overall_share")))
    enough = F.col("companies") >= min_companies
    order = Window.partitionBy("industry", enough).orderBy(F.round("specialization", SAME).desc(), "cbsa_code")
    return shares.select("industry", F.when(enough, F.row_number().over(order)).alias("rank"), "cbsa_code", "companies",
                         "metro_share", "overall_share", "specialization")


def city_market_profile_from(companies: DataFrame, hpi: DataFrame, wide: DataFrame) -> DataFrame:
    """One row per city found among companies, index rows or city prices, with the newest figures of each.

    The three parts are reduced to one row per city first and then meet in one aggregation.
    """
    city = ["city", "state"]
    per_industry = companies.groupBy(*city, "industry").agg(F.count("*").alias("n"))
    known = F.col("industry").isNotNull()
    business = per_industry.groupBy(*city).agg(
        F.sum("n").alias("companies"), F.count("industry").alias("industries"),
        F.min(F.when(known, F.struct(-F.col("n"), "industry")))["industry"].alias("top_industry"))
    index = hpi_year_over_year_from(hpi).groupBy(*city).agg(F.max(F.struct("date", "hpi_index", "hpi_yoy")).alias("i"))
    index = index.select(*city, F.col("i.date").alias("index_date"), "i.hpi_index", "i.hpi_yoy")
    parts = F.split(strip_text("RegionName"), ", ")
    monthly = (long_prices_from(wide.where(F.col("RegionType") == "city")).where(F.col("price").isNotNull())
               .withColumn("parts", parts).where(F.size("parts") == 2)
               .groupBy(clean_city(F.get("parts", F.lit(0))).alias("city"), clean_state(F.get("parts", F.lit(1))).alias("state"),
                        "date").agg(F.avg("price").alias("price")))
    prices = monthly.groupBy(*city).agg(F.max(F.struct("date", "price")).alias("p"))
    prices = prices.select(*city, F.col("p.date").alias("price_date"), F.col("p.price").alias("home_price"))
    both = business.unionByName(index, allowMissingColumns=True).unionByName(prices, allowMissingColumns=True)
    merged = both.where(F.col("city").isNotNull() & F.col("state").isNotNull()).groupBy(*city).agg(
        *[F.max(c).alias(c) for c in both.columns if c not in city])
    return merged.na.fill(0, ["companies", "industries"])


# ---- jobs over the raw tables -------------------------------------------------

def price_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's deepest fall in home price from an earlier peak."""
    return price_drawdowns_from(read_table(spark, data_dir, "region_prices"))


def metro_lead_lag(spark: SparkSession, data_dir: str, min_year: int = 2010, max_lag: int = 8) -> DataFrame:
    """Whether house price growth follows firm formation or precedes it, per metro and lag."""
    return metro_lead_lag_from(read_table(spark, data_dir, "metro_quarterly"), min_year, max_lag)


def metro_business_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business openings, closures and standing businesses per metro and quarter."""
    return metro_business_churn_from(read_table(spark, data_dir, "businesses_active"),
                                     read_table(spark, data_dir, "metro_cities"))


def industry_hubs(spark: SparkSession, data_dir: str, min_companies: int = 10, out_dir: str | None = None) -> DataFrame:
    """Metros ranked by how strongly each industry is concentrated there; written and returned."""
    out_dir = out_dir or default_output_dir(spark, "industry_hubs")
    hubs = industry_hubs_from(unique_companies_from(read_sources(spark, data_dir)),
                              read_table(spark, data_dir, "metro_cities"), min_companies)
    return write_table(hubs, f"{out_dir}/industry_hubs")


def city_market_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Companies, newest index and newest home price of every city; written and returned."""
    out_dir = out_dir or default_output_dir(spark, "city_market_profile")
    profile = city_market_profile_from(unique_companies_from(read_sources(spark, data_dir)),
                                       read_table(spark, data_dir, "house_price_index"),
                                       read_table(spark, data_dir, "region_prices"))
    return write_table(profile, f"{out_dir}/city_market_profile")
