"""Current status of every registered business from a change feed stream.

Rows for one business may arrive in any order and late. The running
aggregate per business keeps the newest version (by ``updated_at``), the
version count and the first sighting, so an older row arriving later never
replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.functions.places import strip_text
from metroscope.plans.incremental import store_for
from metroscope.sources.tables import TABLE_SCHEMAS, table_path
from metroscope.streaming.changelog import batch_writer, compact, current_view, run_available, stream_reader

COLUMNS = ["business_id", "business_name", "city", "state", "founded", "industry", "status", "updated_at",
           "versions", "first_seen"]


def business_status_stream(feed: DataFrame) -> DataFrame:
    """Streaming aggregate: one running current row per business."""
    newest = F.max_by(F.struct("business_name", "city", "state", "founded", "industry", "status", "updated_at"),
                      "updated_at")
    agg = feed.groupBy("business_id").agg(newest.alias("_v"), F.count("*").alias("versions"),
                                          F.min("updated_at").alias("first_seen"))
    return agg.select("business_id", "_v.business_name", "_v.city", "_v.state", "_v.founded", "_v.industry",
                      F.lower(strip_text("_v.status")).alias("status"), "_v.updated_at", "versions", "first_seen")


def run_business_status(spark: SparkSession, source: str, store: str, max_files_per_trigger: int | None = None,
                        compact_every: int = 20) -> DataFrame:
    """Process every feed file available under ``source`` and return the current table."""
    reader, folder = stream_reader(spark, source, TABLE_SCHEMAS["businesses_active"], max_files_per_trigger)
    stream = business_status_stream(reader.parquet(folder))
    run_available(stream.writeStream.outputMode("update").foreachBatch(batch_writer(store)),
                  f"{store}/_checkpoint")
    compact(spark, store, ["business_id"], compact_every)
    return current_view(spark, store, ["business_id"]).select(*COLUMNS)


def streaming_business_status(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Read the business feed as a stream and keep the current-business table."""
    store = store or store_for(spark, "streaming_business_status", data_dir)
    return run_business_status(spark, table_path(data_dir, "businesses_active"), store)
