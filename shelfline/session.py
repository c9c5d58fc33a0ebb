"""Session settings shared by the jobs.

On a cluster the session comes from the platform and these helpers only read it. ``local_session``
builds a small local session with the settings the jobs expect (AQE on, UTC session time zone).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Streaming state (one row per product or user) in RocksDB on local disk, not the JVM heap.
    STATE_STORE: ROCKSDB,
}

MB = 1024 * 1024


def settings_for_input(input_bytes: int, target_partition_bytes: int = 256 * MB) -> dict[str, str]:
    """Partition sizing for a job reading ``input_bytes``.

    Shuffles start with enough partitions that each holds about ``target_partition_bytes`` of
    the input (at least 200); AQE then coalesces small ones toward the same size instead of
    toward the core count, and splits skewed join partitions above five times the median. File
    splits match the target, so scan tasks and shuffle tasks have similar sizes.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes * 4),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on a session (e.g. from ``settings_for_input``)."""
    for key, value in settings.items():
        spark.conf.set(key, value)


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, whatever the session's own setting, which stays as it is.

    A stream copies the session's settings when it starts. Streams that hold timers or several
    values for a key need this store; Spark's default one refuses them.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "shelfline") -> SparkSession:
    """A local session for development and tests; the web UI stays off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def state_dir(spark: SparkSession) -> str:
    """Folder for job state and scratch tables: the session's checkpoint folder.

    On a local master without one (development runs), a fresh temporary folder is set; on a
    cluster the setting is required, since a machine-local folder would not survive a lost executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        return use_checkpoint_dir(spark, tempfile.mkdtemp(prefix="shelfline-state-"))
    raise RuntimeError("spark.checkpoint.dir is not set; jobs that keep state need a shared folder")


def use_checkpoint_dir(spark: SparkSession, path: str) -> str:
    """Set the checkpoint folder only where the session has none (as in tests)."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")
