"""Session helpers: building a session and locating the shared scratch folder.

Jobs that write files (releases, streaming checkpoints, staged tables) put them
under the folder the cluster names in ``spark.checkpoint.dir``, so that every
executor and a restarted driver see the same files.  Each run takes a new
sub-folder and never deletes anything outside what it wrote itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "cohortforge",
                  shuffle_partitions: int = 8, max_partition_bytes: str = "128m",
                  advisory_partition_bytes: str = "128m", extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the operators assume.

    Adaptive execution re-plans joins, splits skewed join partitions and
    coalesces shuffle partitions towards `advisory_partition_bytes` at run
    time, so `shuffle_partitions` is an upper bound sized for the largest
    shuffle; `max_partition_bytes` sizes the input splits of file scans.  The
    session time zone is pinned to UTC because all timestamps of the cohort
    tables are UTC.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Streaming state lives in RocksDB on local disk, not on the JVM
        # heap, and is checkpointed incrementally.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for files a job writes.

    It is ``spark.checkpoint.dir`` of the session.  When the setting is absent
    on a local-mode session, a fresh folder under the system temp directory
    is named and recorded as the session's checkpoint folder; on a cluster an
    absent setting is an error, because a machine-local folder is not shared.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder name under the scratch root for one run of a job."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, resolved as Spark's readers and writers do:
    a path without a scheme is on the session's default file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists."""
    fs, hpath = _hadoop_path(spark, path)
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is a single file (not a folder)."""
    fs, hpath = _hadoop_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty when absent)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))
