"""Session settings and the shared storage folder used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins
# and coalesces or splits shuffle partitions from runtime sizes, so a hot
# city or metro key is split instead of landing in one task.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # the wide monthly price table has a column per month; keep its Parquet
    # scan columnar and code-generated past the default 100-field limit
    "spark.sql.codegen.maxFields": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "metroscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and default outputs below it, so every
    executor can read them back after a failure. The setting is read from
    the session. Only a local-mode session without it gets a private
    temporary folder; on a cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for "
                "checkpoints and job outputs")
        # a single-machine session has no cluster to share with: use a private folder
        path = tempfile.mkdtemp(prefix="metroscope-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def default_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job when the caller passes none."""
    return f"{shared_dir(spark)}/metroscope-output/{job}-{uuid.uuid4().hex}"


# Scratch folders created by this process, so release_scratch removes only those.
_CREATED: list[str] = []


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder in the shared storage for one run."""
    path = f"{shared_dir(spark)}/metroscope-scratch/{purpose}-{uuid.uuid4().hex}"
    _CREATED.append(path)
    return path


def release_scratch(spark: SparkSession) -> int:
    """Delete the scratch folders this process created; returns how many existed.

    Call it once the results that read them have been written or collected:
    stored intermediates back lazily evaluated DataFrames until then.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _CREATED:
        path = jvm.org.apache.hadoop.fs.Path(_CREATED.pop())
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            fs.delete(path, True)
            removed += 1
    return removed
