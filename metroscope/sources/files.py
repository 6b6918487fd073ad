"""CSV exchange and table writes."""

from __future__ import annotations

import csv
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroscope.functions.numbers import MISSING_TOKENS
from metroscope.functions.places import strip_text
from metroscope.session import scratch_dir
from metroscope.sources.inference import NUMBER, inferred_schema

log = logging.getLogger("metroscope")

# Tokens the CSV reader turns into null besides empty fields.
CSV_NULL_TOKENS = MISSING_TOKENS


def csv_layouts(spark: SparkSession, paths: str | list[str]) -> list[tuple[list[str], list[str]]]:
    """The different headers of CSV files, names stripped, each with the files that have it.

    Files of one layout can then share one scan. Only the first line of each file is
    read, through the file system that Spark uses; files without a line are left out.
    """
    files = spark.read.option("recursiveFileLookup", True).text(paths).inputFiles()
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop, spark.sparkContext._jsc.hadoopConfiguration()
    java = spark.sparkContext._jvm.java.io

    def header(file: str) -> tuple[str, tuple[str, ...]]:
        path = hadoop.fs.Path(spark.sparkContext._jvm.java.net.URI(file))
        stream = path.getFileSystem(conf).open(path)
        codec = hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        lines = java.BufferedReader(java.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
        try:
            line = lines.readLine() or ""
            while line.count('"') % 2 and (more := lines.readLine()) is not None:  # a name with a line break
                line += "\n" + more
        finally:
            lines.close()
        return path.toString(), tuple(name.strip() for name in next(csv.reader([line.removeprefix("\ufeff")]), []))
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(header, files))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file, names in headers:
        if names:
            layouts.setdefault(tuple(names), []).append(file)
    return [(list(names), found) for names, found in sorted(layouts.items())]


def csv_text(spark: SparkSession, columns: list[str], files: list[str]) -> DataFrame:
    """All cells of headed CSV files of one layout as text; empty cells are null.

    Fields may hold quotes, backslashes and line breaks, and keep their white space.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("nullValue", "").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(files))


def known_cells(text: DataFrame) -> DataFrame:
    """Text columns with the missing-value tokens as nulls."""
    cells = F.transform(F.array(*[F.col(f"`{c}`") for c in text.columns]), lambda c: F.when(~c.isin(CSV_NULL_TOKENS), c))
    known = text.select(cells.alias("cells"))
    return known.select(*[F.get("cells", F.lit(i)).alias(c) for i, c in enumerate(text.columns)])


def csv_scan(spark: SparkSession, paths: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV files by their headers; missing-value tokens become null, then values are typed.

    Header names are matched without outer white space, in any order, and files may
    differ in their columns. With a schema its columns come in its order; one that a
    file lacks is null, and text that is no plain decimal number, date or other value
    of its type is null. Without a schema every column gets the first type that fits
    all its cells, see ``inference.column_profiles``.
    """
    rows = None
    for columns, files in csv_layouts(spark, paths):
        text = csv_text(spark, columns, files)
        part = known_cells(text) if schema is None else typed(known_cells(select_present(text, schema.names)), schema)
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    if rows is None:
        return spark.createDataFrame([], schema or T.StructType())
    return rows if schema is not None else typed(rows, inferred_schema(rows))


def typed_cell(value: Column, data_type: T.DataType) -> Column:
    """Text as another type; text that is no value of it is null."""
    if isinstance(data_type, T.StringType):
        return value
    if isinstance(data_type, T.NumericType):
        value = F.when(strip_text(value).rlike(NUMBER), value)
    return strip_text(value).try_cast(data_type)


def typed(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns as the columns of ``schema``; one that is absent is null. See ``csv_scan``.

    Columns of one type are converted together, as elements of an array: a table may have
    hundreds, and an expression for each would be more code than Spark compiles.
    """
    groups: dict[str, list[str]] = {}
    for field in schema.fields:
        if field.name in text.columns:
            groups.setdefault(field.dataType.simpleString(), []).append(field.name)
    kinds = {f.dataType.simpleString(): f.dataType for f in schema.fields}
    converter = lambda data_type: lambda value: typed_cell(value, data_type)
    cells = text.select(*[F.transform(F.array(*[F.col(f"`{c}`") for c in names]), converter(kinds[kind])).alias(kind)
                          for kind, names in groups.items()])
    place = {c: F.get(F.col(f"`{kind}`"), F.lit(i)) for kind, names in groups.items() for i, c in enumerate(names)}
    return cells.select(*[place.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space from column names (hand-edited CSV headers carry it)."""
    return df.toDF(*[c.strip() for c in df.columns])


def select_present(df: DataFrame, wanted: list[str]) -> DataFrame:
    """Keep the wanted columns that exist, in the wanted order."""
    present = set(df.columns)
    return df.select(*[c for c in wanted if c in present])


def csv_sink(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Overwrite a headed CSV folder; values keep their white space."""
    out = df.orderBy(*order_by) if order_by else df
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def write_table(df: DataFrame, path: str, order_by: list[str] | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame reading it back.

    Reading back cuts the lineage: later steps start from the stored rows
    instead of recomputing the plan, and a lost executor only re-reads files.
    """
    out = df.orderBy(*order_by) if order_by else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder in the shared storage and read it back.

    Used where one intermediate feeds several steps (a size check, a
    subquery and a join), so it is computed once, and where a lineage cut
    lets a lost executor re-read files instead of re-running upstream work.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def report_count(label: str, df: DataFrame) -> int:
    """Log and return the row count of a (stored) table."""
    n = df.count()
    log.info("%s: %d rows", label, n)
    return n
