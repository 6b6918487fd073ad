"""Always-current latest index value per city from a stream of index rows.

Rows arrive in any order, with repeats and late rows. One built-in running
aggregate per cleaned city and state keeps the distinct index rows (one per
quarter and spelling, so the calendar bounds them) and the count of rows
received. A late row for an earlier date never replaces a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.functions.places import clean_city, clean_state
from metroscope.plans.incremental import store_for
from metroscope.sources.tables import TABLE_SCHEMAS, table_path
from metroscope.streaming.changelog import batch_writer, compact, current_view, run_available, stream_reader


def hpi_latest_stream(rows: DataFrame) -> DataFrame:
    """Streaming aggregate: latest date, mean of its distinct rows, and rows received per city."""
    usable = rows.where(F.col("hpi_index").isNotNull() & F.col("City").isNotNull())
    keyed = usable.select(clean_city("City").alias("city"), clean_state("State").alias("state"),
                          F.struct("Date", F.col("City").alias("raw_city"), F.col("State").alias("raw_state"),
                                   "hpi_index").alias("reading"))
    seen = keyed.groupBy("city", "state").agg(F.sort_array(F.collect_set("reading")).alias("_readings"),
                                              F.count("*").alias("rows_seen"))
    latest = F.element_at("_readings", -1)["Date"]
    newest = F.filter("_readings", lambda r: r["Date"] == latest)
    total = F.aggregate(newest, F.lit(0.0), lambda acc, r: acc + r["hpi_index"])
    return seen.select("city", "state", latest.alias("latest_date"), (total / F.size(newest)).alias("hpi_index"),
                       "rows_seen")


def run_hpi_latest(spark: SparkSession, source: str, store: str, max_files_per_trigger: int | None = None,
                   compact_every: int = 20) -> DataFrame:
    """Process every index file available under ``source``; return the latest-value table."""
    reader, folder = stream_reader(spark, source, TABLE_SCHEMAS["house_price_index"], max_files_per_trigger)
    stream = hpi_latest_stream(reader.parquet(folder))
    run_available(stream.writeStream.outputMode("update").foreachBatch(batch_writer(store)),
                  f"{store}/_checkpoint")
    compact(spark, store, ["city", "state"], compact_every)
    return current_view(spark, store, ["city", "state"])


def streaming_hpi_latest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Read the index as a stream and keep each city's latest value."""
    store = store or store_for(spark, "streaming_hpi_latest", data_dir)
    return run_hpi_latest(spark, table_path(data_dir, "house_price_index"), store)
