"""Derived tables and views as text files for dashboard tools.

The files are comma-separated UTF-8 with column names in the first line.  A
missing value is an empty field and an empty text a pair of quotes; quotes inside
a value are doubled, and nothing else is escaped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credscope.plans.concurrency import run_all
from credscope.plans.maintenance import derived_tables, views
from credscope.sources.tables import BaseTables

_FORMAT = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
ROWS_PER_FILE = 1_000_000
"""Most rows in a file; a file with line breaks inside values is read by one task."""


def write_text(df: DataFrame, path: str) -> None:
    """Write a table of plain columns as text files.  A single column may hold no nulls: its rows would be blank lines."""
    df.write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(path, nullValue="", emptyValue='""', **_FORMAT)


def read_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files of :func:`write_text`, values unchanged.

    Spark turns values that equal its null marker into nulls, so the marker is drawn at random for each read.
    """
    return spark.read.csv(path, schema=schema, multiLine=True, nullValue=uuid.uuid4().hex, emptyValue="", **_FORMAT)


def measure_text(name: str, df: DataFrame) -> DataFrame:
    """(object_name, row_count, null_values, empty_values, characters) of one table."""
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]

    def total(columns: list, value) -> Column:
        parts = [F.coalesce(F.sum(value(F.col(c))), F.lit(0)) for c in columns]
        return sum(parts, F.lit(0)).cast("long")

    return df.agg(F.count("*").alias("row_count"), total(df.columns, lambda c: c.isNull().cast("long")).alias("null_values"),
                  total(texts, lambda c: (c == "").cast("long")).alias("empty_values"),
                  total(texts, lambda c: F.length(c).cast("long")).alias("characters")) \
        .select(F.lit(name).alias("object_name"), "*")


def export_for_dashboards(tables: BaseTables, out_dir: str) -> DataFrame:
    """Write the ten derived tables and seven views as text under ``out_dir``; their measures as read back."""
    spark = tables.records.sparkSession
    objects = {**derived_tables(tables), **views(tables)}
    run_all([lambda d=df, n=name: write_text(d, f"{out_dir}/{n}") for name, df in objects.items()])
    found = None
    for name, df in objects.items():
        rows = measure_text(name, read_text(spark, f"{out_dir}/{name}", df.schema))
        found = rows if found is None else found.unionByName(rows)
    return found
