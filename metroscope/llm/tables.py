"""Reading the corpus tables and the fold rules shared by the learned operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of anything but the ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table stored as ``<name>.parquet`` (a file or a folder) in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number per document: CRC-32 of the id's decimal text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def clean_labels(labels: DataFrame, column: str) -> DataFrame:
    """``doc_id, label`` with one 0/1 row per document.

    Null labels and other values are left out. A document labelled more than
    once counts once, with the larger label.
    """
    return (labels.where(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
            .groupBy("doc_id").agg(F.max(F.col(column).cast("double")).alias("label")))


def from_texts(docs: DataFrame, measure: Callable[[list[str | None]], list[pa.Array]], columns: str) -> DataFrame:
    """``doc_id`` and ``columns``, which ``measure`` gives for a list of texts, for every row of ``docs``.

    Ids never leave Arrow, so large ones stay exact beside nulls.
    """
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                yield pa.RecordBatch.from_arrays([part.column(0), *measure(part.column(1).to_pylist())],
                                                 ["doc_id", *names])
    id_type = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {columns}")
