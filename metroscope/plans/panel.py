"""Assemble the metro-quarter panel from raw companies, index, prices and crosswalk.

The scoring jobs read a prepared panel. This module derives that panel from
the raw tables so the whole chain can run from source data:

* firm formation per metro and founding year (companies mapped to metros
  through the city crosswalk), with industry count, top industry share and
  year-over-year growth; year-only figures repeat across the year's quarters;
* the metro quarterly index level and its growth, from the city index;
* the metro quarterly price level and its growth, from the monthly price
  series of the metro's principal-city region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.functions.dates import quarter_index
from metroscope.functions.numbers import finite, parse_number
from metroscope.functions.places import clean_city, clean_state, split_place
from metroscope.operators.joins import stored_side
from metroscope.operators.series import change_vs_lag
from metroscope.plans.companies import read_sources, stack_companies, with_clean_keys
from metroscope.plans.housing import metro_quarterly_index_from
from metroscope.plans.prices import quarterly_price_levels_from
from metroscope.plans.scoring import METRICS, rank_by_correlation_from, rank_desc, SCALED, scorecard_from
from metroscope.session import default_output_dir
from metroscope.sources.files import report_count, write_table
from metroscope.sources.tables import read_table


def company_metros(sources: dict[str, DataFrame], crosswalk: DataFrame) -> DataFrame:
    """Stacked company rows with the metro of every crosswalk row their key matches.

    A company row joins every crosswalk row with the same cleaned key;
    unmatched rows drop out. The crosswalk is broadcast after a size check,
    so the hot city on the company side never concentrates in one task.
    """
    companies = with_clean_keys(stack_companies(sources)).select("city", "state", "founded", "industry")
    rows = crosswalk.select(clean_city("city").alias("city"), clean_state("state").alias("state"), "cbsa_code")
    cities = stored_side(rows)
    return companies.join(cities, ["city", "state"])


def metro_industry_hhi_from(sources: dict[str, DataFrame], crosswalk: DataFrame) -> DataFrame:
    """Per metro: companies, distinct industries and 1 - sum of squared industry shares.

    Two aggregation levels: counts per (metro, industry) are combined
    map-side first, then summed per metro.
    """
    rows = company_metros(sources, crosswalk).where(F.col("industry").isNotNull())
    per_industry = rows.groupBy("cbsa_code", "industry").agg(F.count("*").alias("_n"))
    n = F.col("_n").cast("double")
    agg = per_industry.groupBy("cbsa_code").agg(F.sum("_n").alias("companies"), F.count("*").alias("industries"),
                                                F.sum(n * n).alias("_sq"))
    hhi = 1 - F.col("_sq") / (F.col("companies").cast("double") * F.col("companies").cast("double"))
    return agg.select("cbsa_code", "companies", "industries", hhi.alias("hhi_diversity"))


def metro_firm_formation_from(sources: dict[str, DataFrame], crosswalk: DataFrame) -> DataFrame:
    """New firms per metro and founding year, industry mix and year-over-year growth."""
    rows = company_metros(sources, crosswalk).withColumn("_f", parse_number("founded"))
    whole = F.col("_f").isNotNull() & (F.col("_f") == F.floor("_f"))
    rows = rows.where(whole & F.col("industry").isNotNull()).withColumn("year", F.col("_f").try_cast("int"))
    rows = rows.where(F.col("year").isNotNull())
    per_industry = rows.groupBy("cbsa_code", "year", "industry").agg(F.count("*").alias("_n"))
    per_year = per_industry.groupBy("cbsa_code", "year").agg(
        F.sum("_n").alias("firms"), F.count("*").alias("industry_count"), F.max("_n").alias("_top"))
    per_year = per_year.withColumn("top_industry_share", F.col("_top") / F.col("firms")).drop("_top")
    per_year = per_year.withColumn("_firms", F.col("firms").cast("double"))
    grown = change_vs_lag(per_year, ["cbsa_code"], "year", "_firms", 1, "firms_founded_yoy")
    return grown.select("cbsa_code", "year", "firms", "industry_count", "top_industry_share", "firms_founded_yoy")


def metro_price_quarterly_from(wide: DataFrame, crosswalk: DataFrame, full_names_only: bool = False) -> DataFrame:
    """Quarterly price level and growth per metro from its metro-type regions.

    A metro-type region carries its principal city's name, so the name's
    cleaned city and state find the metro through the crosswalk's principal
    cities. A name without a state takes the region's StateName, or with
    ``full_names_only`` finds no metro.
    """
    city, state = split_place("RegionName")
    wide = wide.where(F.col("RegionType") == "msa")
    state = state if full_names_only else F.coalesce(state, F.col("StateName"))
    regions = wide.select("RegionID", clean_city(city).alias("city"), clean_state(state).alias("state"))
    principal = crosswalk.where(F.col("is_principal")).select(
        clean_city("city").alias("city"), clean_state("state").alias("state"), "cbsa_code").distinct()
    region_metro = regions.join(principal, ["city", "state"]).select("RegionID", "cbsa_code")
    levels = quarterly_price_levels_from(wide).join(stored_side(region_metro), "RegionID")
    metro = levels.groupBy("cbsa_code", "year", "quarter").agg(F.avg("price_q").alias("zillow_price_q"))
    metro = metro.withColumn("_q", quarter_index("year", "quarter"))
    return change_vs_lag(metro, ["cbsa_code"], "_q", "zillow_price_q", 4, "zillow_yoy").drop("_q")


def metro_names(crosswalk: DataFrame) -> DataFrame:
    """Metro name as its principal city, 'City, ST' (the alphabetically first if several)."""
    principal = crosswalk.where(F.col("is_principal"))
    return principal.groupBy("cbsa_code").agg(
        F.min(F.concat_ws(", ", clean_city("city"), clean_state("state"))).alias("metro_name"))


def build_metro_panel_from(sources: dict[str, DataFrame], hpi: DataFrame, wide: DataFrame,
                           crosswalk: DataFrame) -> DataFrame:
    """The metro-quarter panel in the layout the scoring jobs read."""
    index = metro_quarterly_index_from(hpi, crosswalk).select("cbsa_code", "year", "quarter", "fhfa_index",
                                                              "fhfa_yoy")
    prices = metro_price_quarterly_from(wide, crosswalk)
    quarters = index.join(prices, ["cbsa_code", "year", "quarter"], "full")
    firms = metro_firm_formation_from(sources, crosswalk).select(
        "cbsa_code", "year", "firms_founded_yoy", F.col("industry_count").cast("double").alias("industry_count_new"),
        F.col("top_industry_share").alias("top_industry_share_new"))
    names = stored_side(metro_names(crosswalk))
    # a year with new firms but no housing quarter still has its four quarters
    bare = (firms.select("cbsa_code", "year").join(quarters.select("cbsa_code", "year"), ["cbsa_code", "year"], "left_anti")
            .withColumn("quarter", F.explode(F.sequence(F.lit(1), F.lit(4)))))
    quarters = quarters.unionByName(bare, allowMissingColumns=True)
    panel = quarters.join(firms, ["cbsa_code", "year"], "left").join(names, "cbsa_code", "left")
    yq = F.concat(F.col("year").cast("string"), F.lit("Q"), F.col("quarter").cast("string"))
    return panel.select("cbsa_code", "metro_name", F.col("year").cast("int").alias("year"), yq.alias("yq"),
                        *[F.col(m).cast("double").alias(m) for m in METRICS])


def _metric_rows(rows: DataFrame, metrics: dict[str, str], side: str) -> DataFrame:
    """One row per metro, quarter and known metric; ``metrics`` maps metric names to columns."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), finite(c).alias(side)) for m, c in metrics.items()])
    return rows.select("cbsa_code", "yq", F.inline(pairs)).where(F.col(side).isNotNull())


def panel_reconciliation_from(sources: dict[str, DataFrame], hpi: DataFrame, wide: DataFrame, crosswalk: DataFrame,
                              delivered: DataFrame) -> DataFrame:
    """Every metric of a metro and quarter as assembled from raw tables and as delivered.

    Both panels become long and meet in one aggregation, so a value that only one of them has stays.
    """
    label = F.concat(F.col("year").cast("string"), F.lit("Q"), F.col("quarter").cast("string"))
    dated = lambda df: df.where(F.col("year").between(1000, 9999)).withColumn("yq", label)
    firms = metro_firm_formation_from(sources, crosswalk).withColumn("quarter", F.explode(F.sequence(F.lit(1), F.lit(4))))
    parts = [(firms, {"firms_founded_yoy": "firms_founded_yoy", "industry_count_new": "industry_count",
                      "top_industry_share_new": "top_industry_share"}),
             (metro_quarterly_index_from(hpi, crosswalk), {"fhfa_index": "fhfa_index", "fhfa_yoy": "fhfa_yoy"}),
             (metro_price_quarterly_from(wide, crosswalk, full_names_only=True),
              {"zillow_price_q": "zillow_price_q", "zillow_yoy": "zillow_yoy"})]
    rows = _metric_rows(delivered, {m: m for m in METRICS}, "delivered")
    for part, metrics in parts:
        rows = rows.unionByName(_metric_rows(dated(part), metrics, "assembled"), allowMissingColumns=True)
    both = rows.groupBy("cbsa_code", "yq", "metric").agg(F.max("assembled").alias("assembled"),
                                                         F.max("delivered").alias("delivered"))
    return both.withColumn("difference", F.col("assembled") - F.col("delivered"))


def _raw(spark: SparkSession, data_dir: str):
    return (read_sources(spark, data_dir), read_table(spark, data_dir, "house_price_index"),
            read_table(spark, data_dir, "region_prices"), read_table(spark, data_dir, "metro_cities"))


# ---- jobs over the raw tables -------------------------------------------------

def metro_industry_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry diversity (1 - HHI) of each metro's companies."""
    return metro_industry_hhi_from(read_sources(spark, data_dir), read_table(spark, data_dir, "metro_cities"))


def metro_firm_formation(spark: SparkSession, data_dir: str) -> DataFrame:
    """New firms per metro and founding year with industry mix and growth."""
    return metro_firm_formation_from(read_sources(spark, data_dir), read_table(spark, data_dir, "metro_cities"))


def metro_price_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly metro price level and its year-over-year growth, from metro-type regions."""
    prices = metro_price_quarterly_from(read_table(spark, data_dir, "region_prices"),
                                        read_table(spark, data_dir, "metro_cities"))
    return prices.select("cbsa_code", "year", "quarter", "zillow_price_q", "zillow_yoy")


def metro_panel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the panel assembled from raw tables with the delivered one, metric by metric."""
    return panel_reconciliation_from(*_raw(spark, data_dir), read_table(spark, data_dir, "metro_quarterly"))


def build_metro_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Assemble the metro-quarter panel from raw tables; written and returned."""
    out_dir = out_dir or default_output_dir(spark, "build_metro_panel")
    return write_table(build_metro_panel_from(*_raw(spark, data_dir)), f"{out_dir}/metro_panel")


def raw_to_rankings(spark: SparkSession, data_dir: str, min_year: int = 2010, out_dir: str | None = None) -> DataFrame:
    """From raw companies and housing to the panel, both rankings and the scorecard.

    The assembled panel is stored first, and the scorecard once; both
    rankings are derived from the stored scorecard. Returns the scorecard.
    """
    out_dir = out_dir or default_output_dir(spark, "raw_to_rankings")
    panel = write_table(build_metro_panel_from(*_raw(spark, data_dir)), f"{out_dir}/metro_panel")
    card = write_table(scorecard_from(panel, min_year), f"{out_dir}/metro_scorecard")
    by_score = rank_desc(card, "composite_score").select("rank", "metro_name", "composite_score", *SCALED)
    write_table(by_score, f"{out_dir}/metro_rank_by_score", order_by=["rank"])
    write_table(rank_by_correlation_from(card), f"{out_dir}/metro_rank_by_correlation", order_by=["rank"])
    report_count("metros scored from raw tables", card)
    return card
