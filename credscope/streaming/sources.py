"""Streaming sources of drop-listing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from credscope.schemas import RECORD_FILES


def listing_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Parquet files of drop-listing rows landing in ``path``, read oldest file first."""
    return (spark.readStream.schema(RECORD_FILES)
            .option("maxFilesPerTrigger", str(max_files_per_trigger))
            .option("latestFirst", "false")
            .parquet(path))
