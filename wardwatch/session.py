"""Session helpers: building a session and finding the shared work folder."""
from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are written for: adaptive execution for runtime
# re-planning (coalescing, skew splits, broadcast conversion), UTC so that
# timestamp-with-zone conversions never shift wall-clock times, and the
# RocksDB state store so live reports over an open set of places keep their
# state on local disk instead of the executor heap.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    # An object with a repeated key is one document; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def scaled_conf(input_bytes: int, cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition settings for reading ``input_bytes`` on ``cores`` executor cores.

    Scans split files into ``partition_bytes`` pieces; shuffles start with
    about one partition per piece of input (at least two waves of tasks over
    the cores), and adaptive execution coalesces the small ones and splits
    skewed ones at run time.
    """
    shuffle = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(app_name: str = "wardwatch", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder where jobs keep their tables, models and checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the
    context's checkpoint folder), so every executor and a restarted driver see
    the same files. When neither is set, a ``wardwatch`` folder in the
    session's table warehouse (``spark.sql.warehouse.dir``, shared storage on
    a cluster) is used.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/wardwatch_work"
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: name a checkpoint folder only when none is set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_dir(spark)}/checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/wardwatch/{job}/{uuid.uuid4().hex}"
