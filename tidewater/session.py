"""Session construction and the shared working folder used for checkpoints and job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (seen ids, running counts) kept in RocksDB on local disk with
    # checkpointed changelogs, so it is not bounded by executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tidewater", master: str | None = None,
                  shuffle_partitions: int | None = None, max_partition_bytes: str | None = None,
                  **conf: str) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time.

    ``master`` is left to ``spark-submit`` when not given. On a cluster, size
    ``shuffle_partitions`` so that one shuffle partition holds roughly 100-200 MB, and
    ``max_partition_bytes`` (for example ``"256m"``) to bound what one scan task reads.
    """
    builder = SparkSession.builder.appName(app_name)
    if max_partition_bytes is not None:
        builder = builder.config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. Only where it is unset in a local session is a
    private folder created and registered, so that
    ``DataFrame.checkpoint`` and streaming state have somewhere to live.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tidewater-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
