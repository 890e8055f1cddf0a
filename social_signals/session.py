"""Session construction and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Small shuffles feeding per-file or per-text work (partitioned writes,
    # n-grams) are coalesced no further than 256 KiB per task, so they still
    # use every core; large shuffles are unaffected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streaming de-duplication keeps every key seen; RocksDB holds that state
    # on local disk instead of executor memory, and changelog checkpoints
    # upload only what changed in each batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(master: str | None = None, app_name: str = "social_signals",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if LISTING_PARALLELISM not in (conf or {}):
        # Reading back a partitioned archive lists one folder per subject and
        # day; one listing task per folder costs more than the listing itself,
        # so each task lists a share of the folders, one task per core.
        spark.conf.set(LISTING_PARALLELISM, str(spark.sparkContext.defaultParallelism))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write snapshots and stream checkpoints below it, so they survive
    the loss of an executor. The folder must be set by whoever runs the job.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running jobs that write snapshots")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/social_signals/{job}-{uuid.uuid4().hex[:12]}"
