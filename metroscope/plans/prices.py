"""Monthly home price series: reshape, gap-fill, average and roll up.

The wide table carries one row per priced region and one column per month.
It is unpivoted once into (region, month) rows; gaps are forward-filled
within each region name (regions sharing a name fill each other, in date
then region-id order), and the filled series feeds the averages per name and
state, the cleaned long series used by the company merge, and quarterly
levels and growth.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.functions.dates import quarter_index
from metroscope.functions.places import strip_text
from metroscope.operators.fill import forward_fill
from metroscope.operators.reshape import melt_months
from metroscope.operators.series import change_vs_lag
from metroscope.session import default_output_dir
from metroscope.sources.files import report_count, store, write_table
from metroscope.sources.tables import PRICE_ID_COLUMNS, read_table

log = logging.getLogger("metroscope")

LONG_COLUMNS = [*PRICE_ID_COLUMNS, "date", "price"]


def long_prices_from(wide: DataFrame) -> DataFrame:
    """One row per region and month column, ids unchanged, NaN as null."""
    return melt_months(wide, PRICE_ID_COLUMNS)


def stripped_long_from(wide: DataFrame) -> DataFrame:
    """The long series with RegionName and StateName stripped of white space."""
    long = long_prices_from(wide)
    return long.withColumn("RegionName", strip_text("RegionName")).withColumn("StateName", strip_text("StateName"))


def name_filled_from(wide: DataFrame) -> DataFrame:
    """Long series with prices forward-filled within each stripped region name.

    Order within a name is date, then RegionID; leading gaps stay null. The
    fill is split by year so a name carried by many regions stays parallel.
    """
    long = stripped_long_from(wide)
    filled = forward_fill(long, ["RegionName"], ["date", "RegionID"], "price", bucket=F.year("date"))
    return filled.select(*LONG_COLUMNS)


def average_region_prices_from(filled: DataFrame) -> DataFrame:
    """Mean filled price per (name, state, month); all-null groups kept."""
    return (filled.groupBy("RegionName", "StateName", "date").agg(F.avg("price").alias("average_price"))
            .select(F.col("RegionName").alias("city"), F.col("StateName").alias("state"), "date",
                    "average_price"))


def clean_price_series_from(filled: DataFrame) -> DataFrame:
    """Filled rows that carry a price: one row per RegionID and month."""
    return filled.where(F.col("price").isNotNull()).select(*LONG_COLUMNS)


def filled_prices_by_region_from(wide: DataFrame, limit: int | None = None) -> DataFrame:
    """Each region's own series filled forward, at most ``limit`` months back."""
    if limit is not None and limit < 1:
        raise ValueError("limit must be a positive number of months")
    long = long_prices_from(wide).select("RegionID", "date", "price")
    months = F.year("date") * 12 + F.month("date")
    filled = forward_fill(long, ["RegionID"], ["date"], "price", out_col="price_filled",
                          bucket=F.year("date"), limit=limit, position=months)
    return filled.select("RegionID", "date", "price", "price_filled",
                         (F.col("price").isNull() & F.col("price_filled").isNotNull()).alias("was_filled"))


def quarterly_price_levels_from(wide: DataFrame) -> DataFrame:
    """Mean of the non-null monthly prices per region and calendar quarter."""
    long = long_prices_from(wide).where(F.col("price").isNotNull())
    return (long.groupBy("RegionID", F.year("date").alias("year"), F.quarter("date").alias("quarter"))
            .agg(F.avg("price").alias("price_q"), F.count("*").alias("months")))


def quarterly_price_yoy_from(wide: DataFrame) -> DataFrame:
    """Quarterly level against the same quarter one year earlier."""
    levels = quarterly_price_levels_from(wide).withColumn("_q", quarter_index("year", "quarter"))
    yoy = change_vs_lag(levels, ["RegionID"], "_q", "price_q", 4, "price_yoy")
    return yoy.select("RegionID", "year", "quarter", "price_q", "price_yoy")


def region_name_collisions_from(wide: DataFrame) -> DataFrame:
    """Stripped region names held by two or more RegionIDs."""
    regions = wide.select("RegionID", strip_text("RegionName").alias("region_name"), "RegionType",
                          strip_text("StateName").alias("state")).where(F.col("region_name").isNotNull())
    grouped = regions.groupBy("region_name").agg(
        F.sort_array(F.collect_set("RegionID")).alias("region_ids"),
        F.sort_array(F.collect_set("RegionType")).alias("region_types"),
        F.countDistinct("state").alias("states"))
    return grouped.where(F.size("region_ids") >= 2)


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_prices")


# ---- jobs over the raw tables -------------------------------------------------

def long_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide monthly price table as one row per region and month."""
    return long_prices_from(_wide(spark, data_dir))


def average_region_prices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gap-filled average price per region name, state and month; written and returned."""
    out_dir = out_dir or default_output_dir(spark, "average_region_prices")
    averages = average_region_prices_from(name_filled_from(_wide(spark, data_dir)))
    return write_table(averages, f"{out_dir}/average_region_prices")


def clean_price_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Long gap-filled series without leading gaps; written, removed rows logged."""
    out_dir = out_dir or default_output_dir(spark, "clean_price_series")
    filled = store(name_filled_from(_wide(spark, data_dir)), "filled-prices")
    removed = filled.where(F.col("price").isNull()).count()
    log.info("rows removed after the fill: %d", removed)
    return write_table(clean_price_series_from(filled), f"{out_dir}/clean_price_series")


def filled_prices_by_region(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """Each region's own monthly series, forward-filled with an optional gap limit."""
    return filled_prices_by_region_from(_wide(spark, data_dir), limit)


def quarterly_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly mean price level per region."""
    return quarterly_price_levels_from(_wide(spark, data_dir))


def quarterly_price_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly price growth per region against four quarters earlier."""
    return quarterly_price_yoy_from(_wide(spark, data_dir))


def region_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region names carried by several region ids (which the name-keyed fill merges)."""
    return region_name_collisions_from(_wide(spark, data_dir))


def housing_price_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole price run: validate headers, fill once, write both outputs.

    The filled long series is stored once; the averages and the cleaned
    series are both derived from the stored rows. Returns the cleaned series.
    """
    out_dir = out_dir or default_output_dir(spark, "housing_price_cleaning")
    wide = _wide(spark, data_dir)  # raises unless every value column names a date
    filled = store(name_filled_from(wide), "filled-prices")
    write_table(average_region_prices_from(filled), f"{out_dir}/average_region_prices")
    cleaned = write_table(clean_price_series_from(filled), f"{out_dir}/clean_price_series")
    removed = filled.where(F.col("price").isNull()).count()
    log.info("melted rows still empty after the fill (removed): %d", removed)
    report_count("cleaned price rows", cleaned)
    return cleaned
