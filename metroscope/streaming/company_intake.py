"""Stream directory records into a stored company table, once per record.

Records may arrive in any order and however late; none is lost. Each micro-batch
is written under its own number and upserts by ``record_id``, so repeats,
replays and restarts leave the same table, and the stream holds no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.plans.incremental import store_for
from metroscope.sources.tables import TABLE_SCHEMAS, table_path
from metroscope.streaming.changelog import batch_writer, compact, current_view, run_available, stream_reader

COLUMNS = [f.name for f in TABLE_SCHEMAS["company_directory"].fields]


def company_intake_stream(records: DataFrame) -> DataFrame:
    cleaned = records.withColumn("founded", F.nanvl(F.col("founded"), F.lit(None).cast("double")))
    return cleaned


def run_company_intake(spark: SparkSession, source: str, store: str, max_files_per_trigger: int | None = None,
                       compact_every: int = 20) -> DataFrame:
    """Ingest every directory file available under ``source``; return the stored table."""
    reader, folder = stream_reader(spark, source, TABLE_SCHEMAS["company_directory"], max_files_per_trigger)
    stream = company_intake_stream(reader.parquet(folder))
    write = batch_writer(store)
    run_available(stream.writeStream.foreachBatch(lambda batch, n: write(batch.dropDuplicates(["record_id"]), n)),
                  f"{store}/_checkpoint")
    compact(spark, store, ["record_id"], compact_every)
    return current_view(spark, store, ["record_id"]).select(*COLUMNS)


def streaming_company_intake(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Read the directory as a stream into the stored company table."""
    store = store or store_for(spark, "streaming_company_intake", data_dir)
    return run_company_intake(spark, table_path(data_dir, "company_directory"), store)
