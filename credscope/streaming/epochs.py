"""Idempotent per-epoch outputs of a ``foreachBatch`` stream."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credscope.plans.store import _list_names, _path_exists


class EpochSink:
    """Outputs of micro-batch ``n`` live under ``<root>/<name>/epoch=<n>/attempt=<a>``.

    A replayed epoch writes a new attempt beside any earlier, possibly
    half-written one; readers take one completed attempt per epoch (a replay
    reads the same input files, so completed attempts are equal), so each
    epoch's rows count exactly once however often it ran.  Nothing is deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, epoch: int, name: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}/epoch={epoch}/attempt={uuid.uuid4().hex}")

    def epochs(self, name: str) -> list[int]:
        return sorted(int(e.split("=", 1)[1]) for e in _list_names(self.spark, f"{self.root}/{name}")
                      if e.startswith("epoch="))

    def read(self, name: str, epochs: list[int] | None = None) -> DataFrame | None:
        """All epochs of one output (or those in ``epochs``), with an ``epoch`` column."""
        paths = []
        for e in self.epochs(name) if epochs is None else epochs:
            folder = f"{self.root}/{name}/epoch={e}"
            done = sorted(a for a in _list_names(self.spark, folder)
                          if a.startswith("attempt=") and _path_exists(self.spark, f"{folder}/{a}/_SUCCESS"))
            if done:
                paths.append(f"{folder}/{done[-1]}")
        if not paths:
            return None
        return self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*paths).drop("attempt")

    def latest_per_key(self, name: str, keys: list[str]) -> DataFrame | None:
        """For update-mode outputs: each key's row from its latest epoch."""
        df = self.read(name)
        if df is None:
            return None
        best = df.groupBy(*keys).agg(F.max("epoch").alias("epoch"))
        return df.join(best, keys + ["epoch"]).drop("epoch")


def query_id(batch: DataFrame) -> str:
    """The id of the streaming query that hands out ``batch``.

    Spark keeps it in the query's checkpoint: the same after a restart, another for a new checkpoint at the same path.
    """
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def run_available_now(stream_writer, checkpoint: str) -> str:
    """Start a query that processes everything available, then stops; wait for it and return its id."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query.id
