"""A store of the seven base tables that grows by committed batches.

Parquet files offer no transactions, so a batch becomes visible only when
its commit marker is written, after all its data and ledger rows:

* ``base_dir`` (optional, never modified) holds a snapshot of the tables as
  ``<table>.parquet``;
* ``work_dir/<table>/batch=<n>/attempt=<a>/`` holds the rows attempt ``a``
  of batch ``n`` added, with provenance columns (source ``filename`` and
  list ``position``);
* ``work_dir/_commits/batch=<n>/`` is batch ``n``'s one-row commit marker,
  naming the attempt that counts.

Readers union the snapshot with the committed attempts, read by explicit
paths, so a batch that was stopped half-way is never listed.  A retry writes
a new attempt (or a new batch number); nothing already written is
overwritten or deleted.  The ledger's current row for a file is its latest
outcome.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credscope.schemas import BASE_TABLES, CHILD_KINDS, table_schema
from credscope.sources.tables import table_path

COMMITS = "_commits"
WITHDRAWN = "withdrawn_files"
"""Names of loaded files whose rows no longer count; their ledger rows do."""

COMMIT_SCHEMA = T.StructType([
    T.StructField("batch", T.LongType(), False),
    T.StructField("run_id", T.StringType()),
    T.StructField("files_seen", T.LongType()),
    T.StructField("records_inserted", T.LongType()),
    T.StructField("files_with_errors", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


def _fs_path(spark: SparkSession, path: str):
    """The file system Spark itself uses for ``path`` (the cluster's default one without a scheme), and the path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return fs.exists(jpath)


def _list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


class Store:
    """Base tables in ``base_dir`` plus batches committed under ``work_dir``."""

    def __init__(self, spark: SparkSession, work_dir: str, base_dir: str | None = None):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.base_dir = base_dir
        self._committed: dict[int, str] | None = None

    # Reading

    def commits(self) -> DataFrame:
        path = f"{self.work_dir}/{COMMITS}"
        if not _path_exists(self.spark, path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(path)

    def committed_batches(self) -> list[int]:
        """Numbers of the committed batches (one small row per batch), read once per commit.

        The store assumes a single writer: this object's own commits refresh
        the list; another writer's commits are seen after ``refresh()``.
        """
        return sorted(self._attempts())

    def _attempts(self) -> dict[int, str]:
        if self._committed is None:
            self._committed = {r["batch"]: r["run_id"] for r in self.commits().select("batch", "run_id").collect()}
        return self._committed

    def refresh(self) -> None:
        self._committed = None

    def next_batch(self) -> int:
        """A batch number above every batch started so far, committed or not."""
        highest = -1
        for name in BASE_TABLES + (COMMITS,):
            for entry in _list_names(self.spark, f"{self.work_dir}/{name}"):
                if entry.startswith("batch="):
                    highest = max(highest, int(entry.split("=", 1)[1]))
        return highest + 1

    def _base(self, name: str) -> DataFrame | None:
        if self.base_dir is None:
            return None
        path = table_path(self.base_dir, name)
        if not _path_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path)

    def increments(self, name: str, batches: list[int] | None = None) -> DataFrame | None:
        """Rows added by committed batches, with provenance and ``batch`` columns."""
        attempts = self._attempts()
        batches = sorted(attempts) if batches is None else [b for b in batches if b in attempts]
        paths = [self._increment_path(name, b, attempts[b]) for b in batches]
        paths = [p for p in paths if _path_exists(self.spark, p)]
        if not paths:
            return None
        return self.spark.read.option("basePath", f"{self.work_dir}/{name}").parquet(*paths).drop("attempt")

    def attempt_rows(self, name: str, batch: int, attempt: str) -> DataFrame:
        """Rows one attempt wrote, committed or not (for the attempt's own bookkeeping)."""
        return self.spark.read.parquet(self._increment_path(name, batch, attempt))

    def _increment_path(self, name: str, batch: int, attempt: str) -> str:
        return f"{self.work_dir}/{name}/batch={batch}/attempt={attempt}"

    def table(self, name: str) -> DataFrame:
        """The current content of one base table.

        For the ledger, a file's current row is its latest outcome: the
        latest row per name among the batches, plus the snapshot's rows of
        names no batch processed (an anti join on names, so the large
        snapshot is filtered, not sorted).
        """
        schema = table_schema(name)
        cols = [f.name for f in schema.fields]
        base = self._base(name)
        base = None if base is None else base.select(*cols)
        inc = self.increments(name)
        if inc is not None and name == "processed_files":
            latest = Window.partitionBy("filename").orderBy(F.col("batch").desc())
            inc = inc.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1)
            inc = inc.select(*cols)
            if base is not None:
                base = base.join(inc.select("filename"), "filename", "left_anti")
        elif inc is not None:
            withdrawn = self.increments(WITHDRAWN)
            if withdrawn is not None:
                inc = inc.join(withdrawn.select("filename"), "filename", "left_anti")
            inc = inc.select(*cols)
        parts = [p for p in (base, inc) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return functools.reduce(DataFrame.unionByName, parts)

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in BASE_TABLES}

    def base_tables(self):
        from credscope.sources.tables import BaseTables
        return BaseTables(*(self.table(n) for n in ("records",) + CHILD_KINDS))

    # Writing

    def write_increment(self, batch: int, name: str, df: DataFrame, attempt: str) -> None:
        """Write one table's rows of one attempt at a batch; visible once that attempt commits."""
        df.write.mode("errorifexists").parquet(self._increment_path(name, batch, attempt))

    def is_committed(self, batch: int) -> bool:
        return _path_exists(self.spark, f"{self.work_dir}/{COMMITS}/batch={batch}")

    def batches_of(self, prefix: str) -> list[int]:
        """Committed batches of runs whose id starts with ``prefix``."""
        return [batch for batch, run_id in self._attempts().items() if run_id.startswith(prefix)]

    def commit(self, batch: int, run_id: str, files_seen: int, records_inserted: int,
               files_with_errors: int) -> None:
        """Make attempt ``run_id`` of ``batch`` visible, with its run figures."""
        row = [(batch, run_id, files_seen, records_inserted, files_with_errors,
                dt.datetime.now(dt.timezone.utc))]
        marker = self.spark.createDataFrame(row, COMMIT_SCHEMA).drop("batch").coalesce(1)
        marker.write.mode("errorifexists").parquet(f"{self.work_dir}/{COMMITS}/batch={batch}")
        self._committed = None

    def row_counts(self) -> DataFrame:
        """(table_name, row_count) of the seven base tables."""
        counts = None
        for name in BASE_TABLES:
            c = self.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count")
            counts = c if counts is None else counts.unionByName(c)
        return counts
