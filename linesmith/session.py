"""Session construction and shared scratch locations.

Jobs that write files or cut lineage need a folder every executor can reach. The cluster names it
in ``spark.checkpoint.dir``; this module reads that setting and only falls back to a fresh local
folder when nothing is configured (a laptop or a unit test).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in the package relies on: UTC times, adaptive execution with skew handling,
# streaming state kept in RocksDB on local disk (the distinct-line and edge states grow with the
# data and would not fit in executor memory), and no web UI.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


#: Scratch folders named in this run.
_made: set[str] = set()


def build_session(master: str | None = None, app_name: str = "linesmith",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults; ``master`` is only set when given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the session's checkpoint directory, then ``spark.checkpoint.dir``; only when neither is
    set does it create a local temporary folder and register it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="linesmith-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing path under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/linesmith-{purpose}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def shuffle_partitions(spark: SparkSession) -> int:
    """The configured number of shuffle partitions, the default width of range exchanges."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``scratch_path`` named in this run (and nothing else)."""
    if path not in _made:
        raise ValueError(f"refusing to delete {path!r}: not a scratch folder of this run")
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
