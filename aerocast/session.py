"""Session settings and the shared working folder for checkpoints and written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def create_session(app_name: str = "aerocast", master: str | None = None,
                   shuffle_partitions: int | None = None, rocksdb_state: bool = False) -> SparkSession:
    """A session with the settings every job expects: UTC, AQE with skew handling, no UI.

    ``rocksdb_state`` keeps streaming join state in RocksDB instead of executor memory,
    the setting for live jobs whose state outgrows the heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Settings a job relies on for exact results: UTC session time and AQE."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, upsert batches and intermediate tables are written under
    it, so that they survive the loss of any executor or of the driver host.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
            "(SparkContext.setCheckpointDir or --conf spark.checkpoint.dir=...)"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/aerocast/{name}-{uuid.uuid4().hex[:12]}"
