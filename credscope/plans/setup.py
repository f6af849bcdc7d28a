"""Set a study up from nothing: base tables, the loaded drop, derived tables and views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credscope.operators.files import DEFAULT_START
from credscope.plans.concurrency import run_all
from credscope.plans.ingest import ingest_drop
from credscope.plans.maintenance import init_tables, publish_tables
from credscope.plans.store import Store
from credscope.schemas import BASE_TABLES
from credscope.session import fresh_name
from credscope.sources.tables import table_path


def set_up_study(record_files: DataFrame, folder: str, database: str, start: int = DEFAULT_START) -> DataFrame:
    """Create, load and publish a study in ``folder``; (object_name, kind, row_count) of its 24 tables and views.

    Empty base tables are created where there are none, and the drop is loaded
    into them.  What is loaded is then saved as one set of tables, from which the derived tables and
    the views of the catalog ``database`` are made.  Run again over the same drop, it loads nothing
    twice; run again after a stop, it goes on with the files not loaded yet.
    """
    spark = record_files.sparkSession
    init_tables(spark, f"{folder}/created")
    store = Store(spark, f"{folder}/loads", base_dir=f"{folder}/created")
    ingest_drop(store, record_files, start)
    saved = f"{folder}/{fresh_name('tables')}"
    run_all([lambda n=name, t=table: t.write.parquet(table_path(saved, n)) for name, table in store.tables().items()])
    published = publish_tables(spark, saved, f"{folder}/published", database, refresh=True)
    objects = published.withColumn("kind", F.when(F.col("kind") == "table", "derived").otherwise(F.col("kind")))
    for name in BASE_TABLES:
        count = spark.read.parquet(table_path(saved, name)).agg(F.count("*").alias("row_count"))
        objects = objects.union(count.select(F.lit(name), F.lit("base"), "row_count"))
    return objects
