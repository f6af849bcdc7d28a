"""Reading stored tables.

A store is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a single file or a folder of part files).  Reads are
lazy; Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from credscope.schemas import CHILD_KINDS, known_table, table_schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of a store folder.

    Known tables are read with their declared schema, so no Parquet footer is
    opened on the driver to infer one.
    """
    if known_table(name):
        return spark.read.schema(table_schema(name)).parquet(table_path(root, name))
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class BaseTables:
    """The loaded device records and their five child tables."""

    records: DataFrame
    passwords: DataFrame
    domain_names: DataFrame
    services: DataFrame
    usernames: DataFrame
    email_addresses: DataFrame

    def child(self, kind: str) -> DataFrame:
        return getattr(self, kind)

    def children(self) -> dict[str, DataFrame]:
        return {k: self.child(k) for k in CHILD_KINDS}


def load_base_tables(spark: SparkSession, root: str) -> BaseTables:
    """Records and the five child tables of a store folder."""
    return BaseTables(*(read_table(spark, root, n) for n in ("records",) + CHILD_KINDS))


def load_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The file ledger ``processed_files``."""
    return read_table(spark, root, "processed_files")


def load_record_files(spark: SparkSession, root: str) -> DataFrame:
    """A drop folder listing stored as a table of (filename, modified_at, size_bytes, content)."""
    return read_table(spark, root, "record_files")


def load_country_codes(spark: SparkSession, root: str) -> DataFrame:
    """ISO 3166-1 alpha-2 codes with English short names."""
    return read_table(spark, root, "country_codes")


def load_ecosystem_domains(spark: SparkSession, root: str) -> DataFrame:
    """Vendor ecosystems by base domain."""
    return read_table(spark, root, "ecosystem_domains")
