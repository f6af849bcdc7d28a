"""Session settings and the shared work folder.

Jobs that write (ingest, derived tables, streaming checkpoints) need a folder
that every executor can reach.  They use the folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a fresh scratch folder of its own, since there the local disk is the cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}
"""Settings the jobs are tuned for: adaptive execution (runtime broadcast of
small join sides, partition coalescing, skew-join splitting), UTC time, and
a RocksDB state store so streaming state (file-name deduplication, running
token counts) lives on disk rather than in executor memory."""


def build_session(master: str = "local[*]", app_name: str = "credscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder set with
    ``SparkContext.setCheckpointDir``).  A local-mode session without one gets
    a fresh folder under the system temp folder; on a cluster the setting is
    required, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="credscope-ckpt-"))
    return sc.getCheckpointDir()


def fresh_name(label: str) -> str:
    """A folder name that no other run uses."""
    return f"{label}-{uuid.uuid4().hex[:12]}"


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared checkpoint folder, for one job run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{fresh_name(label)}"


def stored_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    For the small side of a join whose size Spark would estimate from the large table it comes from: the
    stored table has its true size, so it is broadcast if it is small and the large side stays where it is.
    """
    path = fresh_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local helpers can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")
