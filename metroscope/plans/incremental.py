"""Incremental upkeep of stored tables from successive deliveries.

A stored table lives in one folder:

* ``parts/delivery=<id>/`` holds the rows a delivery upserted;
* ``applied/`` is the log: one small marker file per applied delivery,
  named by its order and id and listing the months it applied (for prices).

A delivery's rows are written first (overwriting its own partition, so a
half-written attempt is simply redone), then its marker is written. A rerun or a resume
after a stop reads the log and skips what is already applied, so nothing is
applied twice. The current table resolves each key to its row from the
latest delivery.
"""

from __future__ import annotations

import hashlib
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroscope import __version__
from metroscope.functions.places import strip_text
from metroscope.operators.fill import forward_fill
from metroscope.operators.reshape import melt_months
from metroscope.session import shared_dir
from metroscope.sources.files import store as store_table
from metroscope.sources.tables import PRICE_ID_COLUMNS, month_columns, read_table

log = logging.getLogger("metroscope")

PANEL_KEY = ["cbsa_code", "yq"]


def store_for(spark: SparkSession, job: str, data_dir: str) -> str:
    """Default store folder of a job, separate for every input folder and library version.

    A new version never resumes state written by an older one.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/metroscope-store/{job}/v{__version__}/{tag}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def applied_log(spark: SparkSession, store: str) -> list[tuple[int, str]]:
    """(order, id) of every applied delivery, in order, read from the marker names."""
    fs, root = _fs(spark, f"{store}/applied")
    if not fs.exists(root):
        return []
    entries = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.endswith(".done"):
            seq, delivery = name[:-len(".done")].split("-", 1)
            entries.append((int(seq), delivery))
    return sorted(entries)


def applied_deliveries(spark: SparkSession, store: str) -> set[str]:
    """Ids of the deliveries already applied to a store (a short list)."""
    return {delivery for _, delivery in applied_log(spark, store)}


def applied_months(spark: SparkSession, store: str) -> list[str]:
    """Months recorded by the applied price releases, in order."""
    months = []
    for seq, delivery in applied_log(spark, store):
        fs, path = _fs(spark, f"{store}/applied/{seq:06d}-{delivery}.done")
        stream = fs.open(path)
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        months += [m for m in text.splitlines() if m]
    return months


def _record(spark: SparkSession, store: str, delivery: str, seq: int, months: list[str] | None = None) -> None:
    """Write the delivery's marker; it only appears once its rows are committed."""
    fs, path = _fs(spark, f"{store}/applied/{seq:06d}-{delivery}.done")
    out = fs.create(path, True)
    try:
        out.write(bytearray("\n".join(months or []).encode()))
    finally:
        out.close()


def _write_parts(batch: DataFrame, store: str) -> None:
    """Write rows into their delivery partitions, replacing only those partitions."""
    (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery")
     .parquet(f"{store}/parts"))


def upsert_deliveries(spark: SparkSession, store: str, rows: DataFrame, order: list[str],
                      key: list[str]) -> list[str]:
    """Apply the deliveries in ``rows`` (tagged by a ``delivery`` column) that the log lacks.

    ``order`` lists delivery ids in delivery order; new ones follow those in the
    log, whether or not those are listed again. Pending deliveries
    are written together, one partition each, in a single job; then their
    markers are written in order. After a stop between the two, the rerun
    rewrites the same partitions. Returns the ids applied.
    """
    applied = applied_log(spark, store)
    done = {d for _, d in applied}
    first = applied[-1][0] + 1 if applied else 0
    pending = list(enumerate((d for d in order if d not in done), first))
    if not pending:
        return []
    seq_of = F.create_map(*[x for seq, d in pending for x in (F.lit(d), F.lit(seq))])
    batch = rows.where(F.col("delivery").isin([d for _, d in pending])).withColumn(
        "_seq", F.element_at(seq_of, F.col("delivery")))
    _write_parts(batch.dropDuplicates(["delivery", *key]), store)
    for seq, d in pending:
        _record(spark, store, d, seq)
    return [d for _, d in pending]


def current_rows(spark: SparkSession, store: str, key: list[str]) -> DataFrame:
    """Each key's row from the latest applied delivery."""
    applied = sorted(applied_deliveries(spark, store))
    parts = spark.read.parquet(f"{store}/parts").where(F.col("delivery").cast("string").isin(applied))
    latest = Window.partitionBy(*key).orderBy(F.col("_seq").desc())
    return (parts.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
            .drop("_r", "_seq", "delivery"))


def upsert_changed(spark: SparkSession, store: str, rows: DataFrame, key: list[str],
                   period: str | None = None) -> DataFrame:
    """Write only the rows that the store lacks or holds differently; returns the current table.

    They are applied as one delivery, or one for each value of the column ``period``
    in ascending order. Rows that are equal in ``key`` are copies. Without any change
    nothing is written; after a stop the next run applies the periods that are left.
    """
    wanted = rows.dropDuplicates(key)
    applied = applied_log(spark, store)
    seq = applied[-1][0] + 1 if applied else 0
    if applied:
        wanted = wanted.subtract(current_rows(spark, store, key).select(*rows.columns))
    changed = store_table(wanted, "changed-rows")
    when = F.col(period) if period else F.lit(None)
    name = F.concat_ws("-", F.lit(f"change{seq}"), when.cast("string"))
    periods = changed.select(when.alias("period"), name.alias("delivery")).distinct().orderBy("period").collect()
    upsert_deliveries(spark, store, changed.withColumn("delivery", name), [r["delivery"] for r in periods], key)
    return current_rows(spark, store, key).select(*rows.columns)


# ---- panel deliveries --------------------------------------------------------

def apply_panel_deliveries(spark: SparkSession, deliveries: list[tuple[str, DataFrame]], store: str) -> DataFrame:
    """Merge panel deliveries, given as (id, rows) in delivery order, into the stored table."""
    tagged = reduce(DataFrame.unionByName, [rows.withColumn("delivery", F.lit(d)) for d, rows in deliveries])
    upsert_deliveries(spark, store, tagged, [d for d, _ in deliveries], PANEL_KEY)
    return current_rows(spark, store, PANEL_KEY)


def incremental_panel_upsert(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Upsert the delivered panel, year by year, into a stored table keyed by metro and quarter.

    New quarters and revised rows are found by comparing with the store, so a
    delivery may bring later quarters of a known year.
    """
    store = store or store_for(spark, "incremental_panel_upsert", data_dir)
    return upsert_changed(spark, store, read_table(spark, data_dir, "metro_quarterly"), PANEL_KEY, "year")


# ---- monthly price releases --------------------------------------------------

def _last_per_name(rows: DataFrame) -> DataFrame:
    return rows.groupBy("RegionName").agg(
        F.max_by(F.struct("date", "RegionID", "price"), F.struct("date", "RegionID")).alias("_l")).select(
        "RegionName", "_l.date", "_l.RegionID", "_l.price")


def apply_price_releases(spark: SparkSession, store: str, releases: list[tuple[str, list[str]]],
                         wide: DataFrame) -> list[str]:
    """Fill the pending releases of month columns, continuing each name's last known price.

    ``releases`` lists (id, month columns) in delivery order; the ones the log
    does not hold yet are applied together in one pass. Returns their ids.
    """
    done = {d for _, d in applied_log(spark, store)}
    pending = [(seq, rid, cols) for seq, (rid, cols) in enumerate(releases) if rid not in done]
    return _apply_pending_prices(spark, store, pending, wide)


def apply_price_release(spark: SparkSession, store: str, release: str, seq: int, wide_release: DataFrame) -> bool:
    """Apply one release (``seq`` is its place in delivery order) unless already applied."""
    if release in applied_deliveries(spark, store):
        return False
    cols = [col for col, _ in month_columns(wide_release.columns)]
    return bool(_apply_pending_prices(spark, store, [(seq, release, cols)], wide_release))


def _apply_pending_prices(spark: SparkSession, store: str, pending: list[tuple[int, str, list[str]]],
                          wide: DataFrame) -> list[str]:
    """Fill pending releases in one pass from the carry table of the last applied release.

    The carry table (one row per region name: its last filled price in
    date, RegionID order) is all a refresh reads of the stored history. Each
    release's rows go to its own partition; the carry table of the newest
    release is written, then the markers in order.
    """
    if not pending:
        log.info("every price release already applied")
        return []
    applied = applied_log(spark, store)
    if applied and max(seq for seq, _ in applied) > pending[0][0]:
        raise ValueError("price releases must be applied in order")
    labels = {col: rid for _, rid, cols in pending for col in cols}
    long = melt_months(wide.select(*PRICE_ID_COLUMNS, *labels), PRICE_ID_COLUMNS, labels=labels,
                       label_name="delivery")
    long = long.withColumn("RegionName", strip_text("RegionName")).withColumn("StateName", strip_text("StateName"))
    filled = forward_fill(long, ["RegionName"], ["date", "RegionID"], "price",
                          bucket=F.year("date") * 100 + F.month("date"))
    previous = _previous_carry(spark, store)
    if previous is not None:
        carry = previous.select("RegionName", F.col("price").alias("_carry"))
        filled = filled.join(carry, "RegionName", "left").withColumn(
            "price", F.coalesce(F.col("price"), F.col("_carry"))).drop("_carry")
    rows = filled.where(F.col("price").isNotNull()).select(*PRICE_ID_COLUMNS, "date", "price", "delivery")
    _write_parts(rows, store)
    ids = [rid for _, rid, _ in pending]
    written = spark.read.parquet(f"{store}/parts").where(F.col("delivery").cast("string").isin(ids))
    last = _last_per_name(written.select(*PRICE_ID_COLUMNS, "date", "price"))
    if previous is not None:
        last = _last_per_name(previous.unionByName(last))
    last.write.mode("overwrite").parquet(f"{store}/carry/delivery={ids[-1]}")
    for seq, rid, cols in pending:
        _record(spark, store, rid, seq, [day for _, day in month_columns(list(cols))])
    return ids


def _previous_carry(spark: SparkSession, store: str) -> DataFrame | None:
    log_entries = applied_log(spark, store)
    if not log_entries:
        return None
    return spark.read.parquet(f"{store}/carry/delivery={log_entries[-1][1]}")


def _known_regions(spark: SparkSession, store: str) -> DataFrame:
    fs, path = _fs(spark, f"{store}/regions")
    return (spark.read.parquet(f"{store}/regions").select("RegionID").distinct() if fs.exists(path)
            else spark.createDataFrame([], "RegionID long"))


def _refill_names(spark: SparkSession, store: str, wide: DataFrame, columns: list[str],
                  names: DataFrame) -> None:
    """Fill the whole series of ``names`` again; readers then skip what they had before.

    Regions that share a name fill each other, so a new region can change all of them.
    """
    entries = applied_log(spark, store)
    seq = entries[-1][0] + 1
    delivery = f"names{seq}"
    long = melt_months(wide.select(*PRICE_ID_COLUMNS, *columns), PRICE_ID_COLUMNS)
    long = (long.withColumn("RegionName", strip_text("RegionName")).withColumn("StateName", strip_text("StateName"))
            .join(names, "RegionName", "left_semi"))
    filled = forward_fill(long, ["RegionName"], ["date", "RegionID"], "price",
                          bucket=F.year("date") * 100 + F.month("date")).where(F.col("price").isNotNull())
    rows = store_table(filled.select(*PRICE_ID_COLUMNS, "date", "price"), "refilled")
    _write_parts(rows.withColumn("delivery", F.lit(delivery)), store)
    names.write.mode("overwrite").parquet(f"{store}/refilled/delivery={delivery}")
    carry = (_previous_carry(spark, store).select("RegionName", "date", "RegionID", "price")
             .join(names, "RegionName", "left_anti").unionByName(_last_per_name(rows)))
    carry.write.mode("overwrite").parquet(f"{store}/carry/delivery={delivery}")
    known = set(applied_months(spark, store))
    _record(spark, store, delivery, seq, [day for _, day in month_columns(columns) if day not in known])


def stored_prices(spark: SparkSession, store: str) -> DataFrame:
    """The stored long price table: every applied release, with refilled names taken from their last refill."""
    entries = applied_log(spark, store)
    seq_of = F.create_map(*[F.lit(x) for seq, d in entries for x in (d, seq)])
    seq = F.element_at(seq_of, F.col("delivery").cast("string"))
    parts = spark.read.parquet(f"{store}/parts").withColumn("_seq", seq).where(F.col("_seq").isNotNull())
    fs, path = _fs(spark, f"{store}/refilled")
    if fs.exists(path):
        since = (spark.read.parquet(f"{store}/refilled").withColumn("_since", seq).groupBy("RegionName")
                 .agg(F.max("_since").alias("_since")))
        parts = (parts.join(since, "RegionName", "left")
                 .where(F.col("_seq") >= F.coalesce("_since", F.lit(0))))
    return parts.select(*PRICE_ID_COLUMNS, "date", "price")


def incremental_price_refresh(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Keep the long gap-filled price table current as months and regions arrive.

    Pending work is what the store lacks: later months continue each name's last
    price; new regions, and months before the latest stored one, refill the names
    that they touch. The stored table ends equal to the cleaned price series of
    the full table; reapplying or resuming changes nothing.
    """
    store = store or store_for(spark, "incremental_price_refresh", data_dir)
    wide = read_table(spark, data_dir, "region_prices")
    months = month_columns(wide.columns)
    done = set(applied_months(spark, store))
    regions = wide.select("RegionID", strip_text("RegionName").alias("RegionName"))
    new = store_table(regions.join(_known_regions(spark, store), "RegionID", "left_anti"), "new-regions")
    if done:
        late = any(day not in done and day < max(done) for _, day in months)
        names = store_table((regions if late else new).select("RegionName").where("RegionName is not null")
                            .distinct(), "refill-names")
        if not names.isEmpty():
            _refill_names(spark, store, wide, [c for c, day in months if day <= max(done)], names)
            done = set(applied_months(spark, store))
    used = {d for _, d in applied_log(spark, store)}
    by_year: dict[str, list[str]] = {}
    for col, day in months:
        if day not in done:
            by_year.setdefault(day[:4], []).append(col)
    first = max((seq for seq, _ in applied_log(spark, store)), default=-1) + 1
    pending = [(seq, year if year not in used else f"{year}part{seq}", by_year[year])
               for seq, year in enumerate(sorted(by_year), first)]
    _apply_pending_prices(spark, store, pending, wide)
    if not new.isEmpty():
        new.select("RegionID").write.mode("append").parquet(f"{store}/regions")
    return stored_prices(spark, store)
