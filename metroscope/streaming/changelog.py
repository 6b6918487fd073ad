"""Change log written by streaming jobs, the current view over it, and its compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def batch_writer(store: str):
    """foreachBatch sink: write a micro-batch's changed rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{store}/changes/batch={batch_id}")

    return write


def _latest_compaction(spark: SparkSession, store: str) -> int | None:
    """Highest batch id covered by a committed compacted snapshot, if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{store}/compacted")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(root)
            if st.getPath().getName().startswith("upto=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    return max(done) if done else None


def _newest(rows: DataFrame, key: list[str]) -> DataFrame:
    newest = Window.partitionBy(*key).orderBy(F.col("_batch").desc())
    return rows.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1).drop("_r")


def current_view(spark: SparkSession, store: str, key: list[str]) -> DataFrame:
    """Each key's newest row: the latest compacted snapshot plus the batches after it.

    The batch folders are partitions, so batches already compacted are
    pruned at listing time and never read.
    """
    upto = _latest_compaction(spark, store)
    changes = spark.read.parquet(f"{store}/changes")
    if upto is None:
        return _newest(changes.drop("batch"), key).drop("_batch")
    recent = changes.where(F.col("batch") > upto).drop("batch")
    base = spark.read.parquet(f"{store}/compacted/upto={upto}")
    return _newest(base.unionByName(recent), key).drop("_batch")


def compact(spark: SparkSession, store: str, key: list[str], every: int = 20) -> bool:
    """Write the current view as a snapshot once ``every`` batches have piled up since the last one."""
    changes = spark.read.parquet(f"{store}/changes")
    upto = _latest_compaction(spark, store)
    newer = changes if upto is None else changes.where(F.col("batch") > upto)
    top = newer.agg(F.max("batch"), F.countDistinct("batch")).first()  # one row
    if top[0] is None or top[1] < every:
        return False
    rows = newer.drop("batch")
    if upto is not None:
        rows = spark.read.parquet(f"{store}/compacted/upto={upto}").unionByName(rows)
    _newest(rows, key).write.mode("overwrite").parquet(f"{store}/compacted/upto={top[0]}")
    return True


def stream_reader(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None):
    """A file-stream reader for a table folder, or for a table held in one file.

    A one-file table is streamed from its parent folder with a file-name
    filter, since a file stream watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    target = path.rstrip("/")
    files = spark.read.schema(schema).parquet(target).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(target.split("://")[-1].lstrip("/")):
        parent, name = target.rsplit("/", 1)
        return reader.option("pathGlobFilter", name), parent
    return reader, target


def run_available(query_builder, checkpoint: str):
    """Start a stream over everything available now, wait for it, and return it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
