"""Summary tables behind the company and housing charts.

Each chart is re-aimed as a table: the cumulative founding curve, rebased
growth lines, companies per housing-cost bracket and size band (counts and
shares), and box-plot figures of the housing index per census region.
Regional quantiles are exact and computed from per-value counts, so a
region never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.functions.dates import years_between
from metroscope.functions.numbers import bucket_floor, parse_number
from metroscope.operators.ranking import prefix_sum, sequential_rank
from metroscope.operators.reshape import crosstab, zero_filled_grid
from metroscope.operators.stats import approx_quantiles, box_whiskers, exact_quantiles, value_counts
from metroscope.plans.companies import read_sources, size_band
from metroscope.plans.housing import companies_with_housing_from
from metroscope.session import default_output_dir
from metroscope.sources.files import report_count, store, write_table
from metroscope.sources.tables import read_table

# Size bands shown by the housing-cost charts, in display (size) order;
# the 501-1000 band is left out.
SIZE_BANDS = ["51-200", "201-500", "1K-5K", "5K-10K", "10K+"]
BRACKET_WIDTH = 50
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def founding_curve_from(merged: DataFrame) -> DataFrame:
    """Cumulative rows by founding year over the company-housing merge."""
    years = merged.select(parse_number("founded").alias("founded")).where(F.col("founded").isNotNull())
    counts = years.groupBy("founded").agg(F.count("*").alias("_n"))
    cum = prefix_sum(counts, [F.col("founded")], "_n")
    return cum.select("founded", (F.col("_before") + F.col("_n")).cast("bigint").alias("cumulative"))


def growth_segments_from(company_housing: DataFrame, n: int = 10) -> DataFrame:
    """Growth lines from (0, 100) to (years elapsed, 100 + percent change).

    The first ``n`` companies by id: a distributed top-n, not a full sort.
    """
    first = company_housing.orderBy("company_id").limit(n)
    return first.select("company_id", F.col("city_y").alias("city"),
                        years_between("earliest_housing_date", "latest_housing_date").alias("years_elapsed"),
                        F.lit(100.0).alias("start_index"), (100 + F.col("pct_change")).alias("end_index"))


def sized_index_rows(company_housing: DataFrame, bands=SIZE_BANDS) -> DataFrame:
    rows = company_housing.select("size", parse_number("hpi_index").alias("idx"))
    rows = rows.where(F.col("idx").isNotNull() & F.col("size").isin(list(bands)))
    return rows.select("size", bucket_floor("idx", BRACKET_WIDTH).alias("hpi_bin"))


def size_cost_counts_from(company_housing: DataFrame, bands=SIZE_BANDS) -> DataFrame:
    """Companies per index bracket and size band over observed brackets and bands, zero-filled."""
    counts = sized_index_rows(company_housing, bands).groupBy("hpi_bin", "size").agg(
        F.count("*").alias("companies"))
    return zero_filled_grid(counts, "hpi_bin", "size", "companies", list(bands))


def size_cost_shares_from(grid: DataFrame, bands=SIZE_BANDS) -> DataFrame:
    """Percent of each size band's companies in each bracket of a stored grid of counts."""
    totals = grid.groupBy("size").agg(F.sum("companies").alias("_total"))
    order = F.array(*[F.lit(b) for b in bands])
    return grid.join(F.broadcast(totals), "size").select(
        "hpi_bin", "size", F.array_position(order, F.col("size")).cast("int").alias("size_position"),
        (100.0 * F.col("companies") / F.col("_total")).alias("pct"))


def regional_index(company_housing: DataFrame, state_regions: DataFrame) -> DataFrame:
    """(region, parsed index) for rows whose raw state is exactly a region's state.

    The region table has one row per state (fixed size), so it is broadcast.
    """
    rows = company_housing.select("state", parse_number("hpi_index").alias("hpi_index"))
    regions = F.broadcast(state_regions.select("state", "region"))
    return rows.join(regions, "state").where(F.col("hpi_index").isNotNull()).select("region", "hpi_index")


def _position_by_median(stats: DataFrame) -> DataFrame:
    return sequential_rank(stats, [F.col("median").desc(), F.col("region").asc()], "position")


def region_box_figures(company_housing: DataFrame, state_regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(counts per region and index value, exact quartiles and whiskers per region).

    The counts are stored once: the quantiles, the whiskers and the
    outliers all read them.
    """
    counts = store(value_counts(regional_index(company_housing, state_regions), ["region"], "hpi_index"),
                   "region-index-counts")
    stats = box_whiskers(counts, exact_quantiles(counts, ["region"], "hpi_index", QUARTILES), ["region"],
                         "hpi_index")
    return counts, stats


def box_stats_table(stats: DataFrame) -> DataFrame:
    return _position_by_median(stats).select("position", "region", "n", "q1", "median", "q3", "whisker_lo",
                                             "whisker_hi")


def outliers_table(counts: DataFrame, stats: DataFrame) -> DataFrame:
    fences = F.broadcast(stats.select("region", "whisker_lo", "whisker_hi"))
    beyond = counts.join(fences, "region").where(
        (F.col("hpi_index") < F.col("whisker_lo")) | (F.col("hpi_index") > F.col("whisker_hi")))
    return beyond.select("region", "hpi_index", F.col("_c").alias("n"))


def region_box_stats_from(company_housing: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Exact quartiles, whiskers and position by median per census region."""
    return box_stats_table(region_box_figures(company_housing, state_regions)[1])


def region_outliers_from(company_housing: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Distinct index values beyond each region's whiskers, with their row counts."""
    return outliers_table(*region_box_figures(company_housing, state_regions))


def region_median_index_from(company_housing: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Exact median index per region, most expensive first."""
    counts = store(value_counts(regional_index(company_housing, state_regions), ["region"], "hpi_index"),
                   "region-index-counts")
    stats = exact_quantiles(counts, ["region"], "hpi_index", {"median": 0.5})
    return _position_by_median(stats).select("position", "region", "median", "n")


def region_box_stats_approx_from(company_housing: DataFrame, state_regions: DataFrame,
                                 accuracy: int = 10_000) -> DataFrame:
    """Box-plot figures from mergeable quantile sketches (rank error n / accuracy)."""
    rows = regional_index(company_housing, state_regions)
    # stored, so that whiskers and result follow the same sketch
    stats = store(approx_quantiles(rows, ["region"], "hpi_index", QUARTILES, accuracy), "approx-quartiles")
    counts = value_counts(rows, ["region"], "hpi_index")
    stats = box_whiskers(counts, stats, ["region"], "hpi_index")
    return _position_by_median(stats).select("position", "region", "n", "q1", "median", "q3", "whisker_lo",
                                             "whisker_hi")


# ---- jobs over the raw tables -------------------------------------------------

def _company_housing(spark, data_dir):
    return read_table(spark, data_dir, "company_housing")


def _regions(spark, data_dir):
    return read_table(spark, data_dir, "state_regions")


def founding_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative companies by founding year over the company-housing merge."""
    merged = companies_with_housing_from(read_sources(spark, data_dir), read_table(spark, data_dir, "house_price_index"),
                                         read_table(spark, data_dir, "region_prices"))
    return founding_curve_from(merged)


def growth_segments(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Rebased growth lines of the first n matched companies."""
    return growth_segments_from(_company_housing(spark, data_dir), n)


def size_cost_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies per 50-point index bracket and size band, zero-filled."""
    return size_cost_counts_from(_company_housing(spark, data_dir))


def size_cost_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each size band per 50-point index bracket."""
    return size_cost_shares_from(store(size_cost_counts(spark, data_dir), "size-cost-counts"))


def size_cost_counts_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size and cost grid over canonical size bands, whatever spelling a company's size has."""
    return size_cost_counts_from(_company_housing(spark, data_dir).withColumn("size", size_band("size")))


def size_cost_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size and cost grid as a heat map shows it: index brackets down, canonical size bands across."""
    rows = sized_index_rows(_company_housing(spark, data_dir).withColumn("size", size_band("size")))
    return crosstab(rows, "hpi_bin", "size", SIZE_BANDS)


def region_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot figures of matched companies' index per census region."""
    return region_box_stats_from(_company_housing(spark, data_dir), _regions(spark, data_dir))


def region_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index values beyond each region's whiskers."""
    return region_outliers_from(_company_housing(spark, data_dir), _regions(spark, data_dir))


def region_median_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median index per census region, most expensive first."""
    return region_median_index_from(_company_housing(spark, data_dir), _regions(spark, data_dir))


def region_box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate regional box-plot figures for very large tables."""
    return region_box_stats_approx_from(_company_housing(spark, data_dir), _regions(spark, data_dir))


def company_housing_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One run from raw files to the merged table and all six chart tables.

    The merge is written first; the founding curve reads it back, and the
    other charts read the matched company-housing table. Every output is
    written under ``out_dir``; returns the merged table.
    """
    out_dir = out_dir or default_output_dir(spark, "company_housing_report")
    merged = write_table(companies_with_housing_from(read_sources(spark, data_dir),
                                                     read_table(spark, data_dir, "house_price_index"),
                                                     read_table(spark, data_dir, "region_prices")),
                         f"{out_dir}/companies_with_housing")
    report_count("merged company rows", merged)
    ch, regions = _company_housing(spark, data_dir), _regions(spark, data_dir)
    write_table(founding_curve_from(merged), f"{out_dir}/founding_curve", order_by=["founded"])
    write_table(growth_segments_from(ch), f"{out_dir}/growth_segments")
    grid = write_table(size_cost_counts_from(ch), f"{out_dir}/size_cost_counts")
    write_table(size_cost_shares_from(grid), f"{out_dir}/size_cost_shares")
    counts, stats = region_box_figures(ch, regions)
    stats = store(stats, "region-box-stats")  # read by both tables below
    write_table(box_stats_table(stats), f"{out_dir}/region_box_stats", order_by=["position"])
    write_table(outliers_table(counts, stats), f"{out_dir}/region_outliers")
    return merged
