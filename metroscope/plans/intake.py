"""Loading delivered CSV files as typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroscope.functions.dates import parse_date, parse_quarter
from metroscope.plans.scoring import METRICS
from metroscope.session import default_output_dir
from metroscope.sources.files import (CSV_NULL_TOKENS, csv_layouts, csv_text, known_cells, store, typed, typed_cell,
                                      write_table)
from metroscope.sources.inference import column_profiles, profiled_on_read, schema_of
from metroscope.sources.tables import TABLE_SCHEMAS

# Rows of a delivery that give the types to try first.
FIRST_ROWS = 200
# Checking cells during the write makes every task send the driver about 2 KB per column, too much for wider tables.
MOST_CHECKED_COLUMNS = 100
REPORT = "table_name string, column_name string, position int, data_type string, rows bigint, non_missing bigint"


def load_untyped(spark: SparkSession, deliveries: dict[str, str], out_dir: str | None = None) -> DataFrame:
    """Store CSV deliveries, table name to path, as typed tables without knowing their types.

    Each column's type comes from all its values. A table is written with the types of
    its first rows while all its cells are checked, so most deliveries are read once; if
    a later cell needs another type, the table is written again before the next one.
    Tables of over ``MOST_CHECKED_COLUMNS`` columns are read for their types first.
    Returns one row per table and column with its type and how many of the rows have a value.
    """
    out_dir = out_dir or default_output_dir(spark, "load_untyped")
    report = []
    for name, path in deliveries.items():
        text = None
        for columns, files in csv_layouts(spark, path):
            part = known_cells(csv_text(spark, columns, files))
            text = part if text is None else text.unionByName(part, allowMissingColumns=True)
        if text is None:
            continue
        if len(text.columns) > MOST_CHECKED_COLUMNS:
            profiles, tried = column_profiles(text), None
        else:
            first = column_profiles(spark.createDataFrame(text.head(FIRST_ROWS), text.schema))
            checked, all_profiles = profiled_on_read(text, first)
            tried = schema_of(first)
            write_table(typed(checked, tried), f"{out_dir}/{name}")
            profiles = all_profiles()
        if schema_of(profiles) != tried:
            write_table(typed(text, schema_of(profiles)), f"{out_dir}/{name}")
        report += [(name, p.name, i + 1, p.data_type.simpleString(), p.rows, p.non_missing) for i, p in enumerate(profiles)]
    return spark.createDataFrame(report, REPORT)


def price_index_from_csv(spark: SparkSession, path: str, date_format: str = "MM/dd/yyyy",
                         out_dir: str | None = None) -> DataFrame:
    """Load the city house price index from CSV files with City, State, Date and hpi_index.

    A date that is not in ``date_format`` fails the load before the stored table is
    touched: rows are first written apart, which parses every date.
    """
    out_dir = out_dir or default_output_dir(spark, "price_index_from_csv")
    known = lambda name: F.when(~F.col(name).isin(CSV_NULL_TOKENS), F.col(name)).alias(name.lower())
    rows = spark.createDataFrame([], "city string, state string, date date, hpi_index double")
    for columns, files in csv_layouts(spark, path):
        rows = rows.union(csv_text(spark, columns, files).select(
            known("City"), known("State"), parse_date(F.nullif("Date", F.lit("")), date_format),
            typed_cell(F.col("hpi_index"), T.DoubleType())))
    return write_table(store(rows, "price-index-csv"), f"{out_dir}/house_price_index")


def panel_from_csv(spark: SparkSession, paths: list[str], out_dir: str | None = None) -> DataFrame:
    """Quarterly panel deliveries in CSV files as one written table; files of one layout share a scan.

    Files may differ in columns and their order; what a file lacks is null. ``date`` is
    the file's own date column or, in files without one, the first day of the quarter.
    """
    out_dir = out_dir or default_output_dir(spark, "panel_from_csv")
    fields = TABLE_SCHEMAS["metro_quarterly"].fields
    schema = T.StructType([*fields[:4], T.StructField("date", T.DateType()), *fields[4:]])
    panel = spark.createDataFrame([], schema)
    for columns, files in csv_layouts(spark, paths):
        rows = typed(known_cells(csv_text(spark, columns, files)), schema)
        panel = panel.unionByName(rows if "date" in columns else rows.withColumn("date", parse_quarter("yq")[2]))
    numbers = {m: F.when(~F.isnan(m), F.col(m)) for m in METRICS}
    return write_table(panel.withColumns(numbers), f"{out_dir}/metro_panel")
