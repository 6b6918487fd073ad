"""Checks on read: profiles, audits, quarter labels and panel quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.functions.dates import QUARTER_LABEL, parse_quarter
from metroscope.functions.numbers import finite
from metroscope.plans.prices import long_prices_from, name_filled_from
from metroscope.plans.scoring import METRICS
from metroscope.session import default_output_dir
from metroscope.sources.files import write_table
from metroscope.sources.tables import read_table, table_path

PROFILED_TABLES = ["region_prices", "house_price_index", "companies_major", "businesses_active",
                   "company_directory", "company_housing", "metro_quarterly", "metro_cities", "state_regions"]


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Name, position, type, row count and non-null count of every column.

    One aggregation pass over the table (NaN counts as a value); the
    per-column counts are then turned into rows with a generator.
    """
    fields = df.schema.fields
    agg = df.selectExpr("count(1) AS rows", *[f"count(`{f.name}`) AS c{i}" for i, f in enumerate(fields)])
    entries = ", ".join(f"'{f.name}', {i + 1}, '{f.dataType.simpleString()}', c{i}"
                        for i, f in enumerate(fields))
    return agg.selectExpr(f"'{table_name}' AS table_name", "rows",
                          f"stack({len(fields)}, {entries}) AS (column_name, position, data_type, non_null)"
                          ).select("table_name", "column_name", F.col("position").cast("int"), "data_type",
                                   "rows", F.col("non_null").cast("bigint"))


def panel_metric_bounds_from(panel: DataFrame, min_year: int = 2010) -> DataFrame:
    """Per metric: min, max and count of usable values, and how many were non-finite."""
    rows = panel.where(F.col("year") >= min_year)
    entries = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in METRICS)
    long = rows.selectExpr(f"stack({len(METRICS)}, {entries}) AS (metric, raw)")
    usable = finite("raw")
    return long.groupBy("metric").agg(
        F.min(usable).alias("min_value"), F.max(usable).alias("max_value"),
        F.count(usable).alias("non_null"),
        F.count_if(F.col("raw").isNotNull() & usable.isNull()).alias("non_finite"))


def panel_quarter_dates_from(panel: DataFrame) -> DataFrame:
    """Each distinct year-quarter label with its parsed year, quarter and start date."""
    labels = panel.where(F.col("yq").isNotNull()).groupBy("yq").agg(F.count("*").alias("rows"))
    year, quarter, start = parse_quarter("yq")
    return labels.select("yq", year.alias("year"), quarter.alias("quarter"), start.alias("quarter_start"), "rows")


def panel_problems(panel: DataFrame) -> DataFrame:
    """Distinct panel rows with their copy count and problem flags.

    Grouping by every column finds exact copies in one aggregation; the
    flags are computed once per distinct row.
    """
    cols = panel.columns
    grouped = panel.groupBy(*cols).agg(F.count("*").alias("copies"))
    yq = F.col("yq")
    well_formed = yq.isNotNull() & yq.rlike(QUARTER_LABEL)
    non_finite = F.lit(False)
    for m in METRICS:
        if m in cols:
            non_finite = non_finite | (F.col(m).isNotNull() & finite(m).isNull())
    return grouped.select(
        "*", (~well_formed).alias("_malformed"),
        (well_formed & (F.substring(yq, 1, 4).cast("int") != F.col("year"))).alias("_year_mismatch"),
        non_finite.alias("_non_finite"))


def metro_panel_validation_from(panel: DataFrame) -> DataFrame:
    """One row per panel row and problem: malformed_yq, year_mismatch, repeated_row, non_finite.

    Of k identical rows, k - 1 are reported as repeated; the other reasons
    are reported once per row, copies included.
    """
    flagged = panel_problems(panel)
    reasons = F.array(
        F.when(F.col("_malformed"), F.struct(F.lit("malformed_yq").alias("reason"), F.col("copies").alias("times"))),
        F.when(F.col("_year_mismatch"), F.struct(F.lit("year_mismatch").alias("reason"),
                                                 F.col("copies").alias("times"))),
        F.when(F.col("copies") > 1, F.struct(F.lit("repeated_row").alias("reason"),
                                             (F.col("copies") - 1).alias("times"))),
        F.when(F.col("_non_finite"), F.struct(F.lit("non_finite").alias("reason"), F.col("copies").alias("times"))))
    exploded = flagged.select("cbsa_code", "yq", "year", "copies", F.explode(reasons).alias("r")).where(
        F.col("r").isNotNull())
    repeated = exploded.select("cbsa_code", "yq", "year", "copies", "r.reason",
                               F.explode(F.sequence(F.lit(1), F.col("r.times").cast("int"))).alias("_i"))
    return repeated.select("cbsa_code", "yq", "year", "reason", "copies")


def valid_panel_rows(panel: DataFrame) -> DataFrame:
    """One copy of every panel row with no problem."""
    flagged = panel_problems(panel)
    ok = ~(F.col("_malformed") | F.col("_year_mismatch") | F.col("_non_finite"))
    return flagged.where(ok).select(*panel.columns)


def missing_value_audit_from(wide: DataFrame, panel: DataFrame, min_year: int = 2010) -> DataFrame:
    """Row and missing counts of the melted and filled prices and two panel measures."""
    melted = long_prices_from(wide).agg(F.lit("melted_prices").alias("check"), F.count("*").alias("rows"),
                                        F.count_if(F.col("price").isNull()).alias("missing"))
    filled = name_filled_from(wide).agg(F.lit("filled_prices").alias("check"), F.count("*").alias("rows"),
                                        F.count_if(F.col("price").isNull()).alias("missing"))
    recent = panel.where(F.col("year") >= min_year)
    firm = recent.agg(F.lit("panel_firm_growth").alias("check"), F.count("*").alias("rows"),
                      F.count_if(finite("firms_founded_yoy").isNull()).alias("missing"))
    fhfa = recent.agg(F.lit("panel_fhfa_growth").alias("check"), F.count("*").alias("rows"),
                      F.count_if(finite("fhfa_yoy").isNull()).alias("missing"))
    return melted.unionByName(filled).unionByName(firm).unionByName(fhfa)


# ---- jobs over the raw tables -------------------------------------------------

def column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of every column that the files of the input tables hold, declared or not."""
    frames = [profile_table(spark.read.parquet(table_path(data_dir, t)), t) for t in PROFILED_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def panel_metric_bounds(spark: SparkSession, data_dir: str, min_year: int = 2010) -> DataFrame:
    """Panel-wide bounds and usable counts of the seven metrics."""
    return panel_metric_bounds_from(read_table(spark, data_dir, "metro_quarterly"), min_year)


def panel_quarter_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter start dates of the panel's year-quarter labels."""
    return panel_quarter_dates_from(read_table(spark, data_dir, "metro_quarterly"))


def metro_panel_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine problem rows of the panel; valid rows and quarantine both written."""
    out_dir = out_dir or default_output_dir(spark, "metro_panel_validation")
    panel = read_table(spark, data_dir, "metro_quarterly")
    write_table(valid_panel_rows(panel), f"{out_dir}/metro_panel_valid")
    return write_table(metro_panel_validation_from(panel), f"{out_dir}/metro_panel_quarantine")


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and missing-value counts of the cleaned outputs."""
    return missing_value_audit_from(read_table(spark, data_dir, "region_prices"),
                                    read_table(spark, data_dir, "metro_quarterly"))
