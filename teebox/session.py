"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings that every job relies on: UTC time, ANSI-safe parsing helpers, and
# adaptive execution so that joins switch to broadcast only when the runtime
# size is small and skewed partitions are split.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # checkpoints go when nothing refers to them any more
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "teebox",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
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


def shared_folder(spark: SparkSession) -> str:
    """The URI of the shared folder named by ``spark.checkpoint.dir``, as it is set.

    Streaming checkpoints, table versions and lineage cuts live below it, so it
    must be on storage every executor can reach. Jobs never choose it
    themselves; the cluster (or a test) sets it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that keep state need a shared folder")
        # a single-machine session has no cluster storage: give it a fresh folder of its own
        root = tempfile.mkdtemp(prefix="teebox-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """The shared folder as a plain path, without a leading ``file:``."""
    root = shared_folder(spark)
    return root[len("file:"):] if root.startswith("file:") else root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder."""
    return os.path.join(work_root(spark), *parts)


def use_utc(spark: SparkSession) -> None:
    """Landed timestamps are UTC instants; show and parse them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
