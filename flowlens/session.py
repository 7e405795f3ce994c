"""Session helpers: a local session for development and the shared work folder.

Jobs that must cut lineage or hand a result to a later step write into the
folder named by ``spark.checkpoint.dir``. On a cluster that folder is shared
storage configured by the operator; it is only created here when the session
runs in local mode and nobody configured one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Streaming state (one entry per deduplication key) is kept in RocksDB, off the JVM heap.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def local_session(cores: int = 8, app_name: str = "flowlens", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with settings suited to analysis jobs on one machine."""
    partitions = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.default.parallelism", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("FLOWLENS_DRIVER_MEMORY", "16g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared work folder, creating a private one only in local mode."""
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage visible to every executor"
        )
    folder = tempfile.mkdtemp(prefix="flowlens-work-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_output_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the work folder for one result table."""
    base = ensure_checkpoint_dir(spark)
    return f"{base}/{name}/{uuid.uuid4().hex}"
