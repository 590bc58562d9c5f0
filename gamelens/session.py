"""Spark session and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "gamelens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on.

    The session time zone must be UTC: dates and hours are derived from UTC
    instants everywhere.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_FALLBACK_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only when neither is set (a local test session) a private
    temporary folder is made once per application and registered as the
    checkpoint folder, so that later calls agree on it.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = _FALLBACK_DIRS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="gamelens-"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    path = base.rstrip("/") + f"/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def materialize(df):
    """Write ``df`` once as a Parquet table under the shared folder and read it back.

    Used for small reduced intermediates that a plan reads many times (a
    series per account, a model's assignments): later branches read the
    written rows instead of re-deriving them, and the lineage is cut, so a
    lost executor does not trigger the whole derivation again.  (An eager
    ``checkpoint()`` would compute its input twice: once to count, once to
    write.)
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "stage")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
