"""Session settings and the shared folder where jobs keep checkpoints and written tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and partition counts
# from runtime sizes, splits skewed join partitions, and broadcasts only what it measured small.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # shuffle partitions are merged towards this size after each stage, so one setting of
    # spark.sql.shuffle.partitions (high enough for the largest stage) serves every scale
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}

# Streaming state kept in RocksDB on local disk (checkpointed to the shared folder), so window
# and de-duplication state larger than executor memory does not pressure the JVM heap. Set it
# before a query's first run: a checkpoint keeps the provider it was created with.
STREAMING_CONF: dict[str, str] = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession, overrides: dict[str, str] | None = None,
              streaming: bool = False) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` (and :data:`STREAMING_CONF` for streaming jobs, plus
    ``overrides``) to a session."""
    conf = {**RECOMMENDED_CONF, **(STREAMING_CONF if streaming else {}), **(overrides or {})}
    for key, value in conf.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), or a folder in the
    warehouse where that is not set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or join(spark.conf.get("spark.sql.warehouse.dir"), "_runs")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return join(shared_root(spark), "wardflow", f"{job}-{uuid.uuid4().hex}")


def join(base: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
