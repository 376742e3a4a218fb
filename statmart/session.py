"""Session helpers: building a session and locating shared storage.

Jobs never pick machine-local folders. Published tables live under the
session's warehouse directory and streaming checkpoints under the cluster's
``spark.checkpoint.dir``; a fallback under the warehouse is used only when the
session names no checkpoint directory (as in local tests).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "statmart", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Streaming state (deduplicated lines, latest value per series period) grows with the
        # data; RocksDB keeps it off the JVM heap and checkpoints it incrementally.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of published tables: the session's warehouse directory."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none, a folder under the warehouse directory is
    registered as the checkpoint directory, so ``DataFrame.checkpoint`` and
    streaming checkpoints share one place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = warehouse_root(spark) + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def input_tag(*parts: str) -> str:
    """Short stable tag naming state that belongs to a given set of inputs."""
    digest = hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()
    return digest[:12]
