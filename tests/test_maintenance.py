"""Derived tables, publishing, purge and refresh after ingest."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from credscope import jobs
from credscope.operators import facts
from credscope.plans.ingest import ingest_drop
from credscope.plans.maintenance import build_derived_tables, publish_tables, purge_records, views
from credscope.plans.store import Store
from credscope.schemas import BASE_TABLES, CHILD_KINDS
from credscope.sources.tables import load_base_tables, load_record_files, read_table
from tests.conftest import data_dir
from tests.duckdb_compare import duckdb_rows

COUNTS = {"passwords": "password_count", "domain_names": "domain_count", "services": "service_count",
          "usernames": "username_count", "email_addresses": "email_count"}


def test_derived_tables_obey_count_laws(spark, scratch):
    d = data_dir("odd")
    tables = load_base_tables(spark, d)
    sizes = {r.table_name: r.row_count for r in build_derived_tables(tables, scratch).collect()}
    assert len(sizes) == 10 and sizes["record_aggregates"] == tables.records.count()
    agg = spark.read.parquet(os.path.join(scratch, "record_aggregates.parquet"))
    assert agg.where(F.col("has_weak_password").isNull()).count() == 0
    ids = tables.records.select(F.col("id").alias("record_id"))
    for kind, col in COUNTS.items():
        child = tables.child(kind)
        orphans = child.where(F.col("record_id").isNull()).count() + child.where(
            F.col("record_id").isNotNull()).join(ids, "record_id", "left_anti").count()
        assert agg.agg(F.sum(col)).first()[0] + orphans == child.count()


def test_publish_keeps_snapshots_unless_refreshed(spark, scratch):
    full, location = f"{scratch}/base", f"{scratch}/published"
    tables = load_base_tables(spark, data_dir("odd"))

    def store(records):
        records.write.mode("append").parquet(f"{full}/records.parquet")

    store(tables.records.where("id % 2 = 0"))
    for kind in CHILD_KINDS:
        tables.child(kind).write.parquet(f"{full}/{kind}.parquet")

    def publish(**options):
        return {r.object_name: r.row_count
                for r in publish_tables(spark, full, location, "test_published", **options).collect()}

    first = publish()
    assert len(first) == 17 and first["record_aggregates"] == tables.records.where("id % 2 = 0").count()
    store(tables.records.where("id % 2 = 1").withColumn("country", F.concat("country", F.lit("!"))))
    kept = publish()
    assert kept["record_aggregates"] == first["record_aggregates"] and kept["vw_country_stats"] > first["vw_country_stats"]
    assert publish(refresh=True)["record_aggregates"] == tables.records.count()
    other = spark.newSession()
    assert other.table("test_published.record_aggregates").count() == tables.records.count()
    for name, view in views(load_base_tables(spark, full)).items():
        assert sorted(map(tuple, other.table(f"test_published.{name}").collect()), key=str) \
            == sorted(map(tuple, view.collect()), key=str), name


def test_purge_counts_match_sql(spark, scratch):
    d = data_dir("odd")
    got = {r.table_name: (r.rows_removed, r.rows_kept)
           for r in purge_records({n: read_table(spark, d, n) for n in BASE_TABLES}, "2019-01-01", scratch).collect()}
    removed = "SELECT id FROM records WHERE timestamp IS NOT NULL AND timestamp < DATE '2019-01-01'"
    want = {}
    for name in BASE_TABLES:
        if name == "records":
            cond = f"id IN ({removed})"
        elif name == "processed_files":
            cond = "false"
        else:
            cond = f"record_id IS NOT NULL AND record_id IN ({removed})"
        _, rows = duckdb_rows(f"SELECT count(*) FILTER (WHERE {cond}), count(*) FILTER (WHERE NOT ({cond})) "
                              f"FROM {name}", d)
        want[name] = tuple(rows[0])
    assert got == want
    kept = spark.read.parquet(os.path.join(scratch, "records.parquet"))
    assert kept.where(F.col("timestamp") < F.lit("2019-01-01").cast("date")).count() == 0


def test_refresh_after_ingest_equals_recompute(spark, scratch):
    d = data_dir("odd")
    store = Store(spark, scratch, base_dir=d)
    ingest_drop(store, load_record_files(spark, d))
    got = sorted(map(tuple, jobs.refresh_after_ingest(spark, d).collect()), key=str)
    assert got == sorted(map(tuple, facts.flag_weak_records(store.base_tables()).collect()), key=str)
    assert len(got) > read_table(spark, d, "records").count()
