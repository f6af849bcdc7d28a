"""Withdrawing a delivery, and setting a study up from nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from credscope.operators.files import contiguous_run, numbered_listing
from credscope.plans.ingest import ingest_drop
from credscope.plans.setup import set_up_study
from credscope.plans.store import Store
from credscope.plans.withdraw import withdraw_delivery
from credscope.schemas import BASE_TABLES, CHILD_KINDS
from credscope.sources.tables import load_record_files
from tests.conftest import data_dir

UTC = dt.timezone.utc
SINCE, UNTIL = dt.datetime(2025, 7, 10, tzinfo=UTC), dt.datetime(2025, 7, 15, tzinfo=UTC)


def contents(store: Store) -> dict[str, list]:
    """Rows of the data tables, child rows without their own ids."""
    tables = {name: store.table(name) for name in ("records", *CHILD_KINDS)}
    return {name: sorted((tuple(r) for r in (t if name == "records" else t.drop("id")).collect()), key=repr)
            for name, t in tables.items()}


def with_later_copies(files):
    """The drop, and after its last loadable file copies of ten that will be withdrawn, changed after that time."""
    run = contiguous_run(numbered_listing(files))
    last = run.agg(F.max("file_no")).first()[0]
    names = [r.filename for r in run.where(F.col("modified_at").between(SINCE, UNTIL)).orderBy("file_no").limit(10).collect()]
    number = F.lit(last) + F.array_position(F.array(*map(F.lit, names)), F.col("filename"))
    copies = files.where(F.col("filename").isin(names)).withColumn("filename", F.format_string("%07d.json", number)) \
        .withColumn("modified_at", F.lit(UNTIL))
    free = files.join(copies.select("filename"), "filename", "left_anti")
    return free.select(*files.columns).union(copies.select(*files.columns))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_end_as_if_withdrawn_files_had_been_invalid(spark, scratch, folder):
    files = with_later_copies(load_record_files(spark, data_dir(folder)))
    store = Store(spark, f"{scratch}/loaded", base_dir=data_dir(folder))
    ingest_drop(store, files)
    before, ledger = contents(store), store.table("processed_files").count()
    kept_ids = {r.id for r in spark.read.parquet(f"{data_dir(folder)}/records.parquet").select("id").collect()}
    found = {r.id: (r.record_outcome, r.child_rows_removed)
             for r in withdraw_delivery(store, files, SINCE, UNTIL).collect()}

    chosen = F.col("modified_at").between(SINCE, UNTIL - dt.timedelta(microseconds=1))
    broken = files.withColumn("content", F.when(chosen, F.lit(b"{")).otherwise(F.col("content")))
    expected = Store(spark, f"{scratch}/expected", base_dir=data_dir(folder))
    ingest_drop(expected, broken)
    after = contents(store)
    assert after == contents(expected) and after != before
    assert store.table("processed_files").count() == ledger

    removed = sum(len(before[kind]) - len(after[kind]) for kind in CHILD_KINDS)
    assert sum(n for _, n in found.values()) == removed
    old, new = {r[0] for r in before["records"]}, {r[0] for r in after["records"]}
    assert {i for i, (outcome, _) in found.items() if outcome == "removed"} == old - new
    assert all(found[i][0] == "kept" for i in found if i in kept_ids)
    assert {"replaced", "removed"} <= {outcome for outcome, _ in found.values()}

    assert withdraw_delivery(store, files, SINCE, UNTIL).count() == 0 and contents(store) == after
    assert ingest_drop(store, files).first()["records_inserted"] == 0 and contents(store) == after


def test_nothing_loaded_nothing_withdrawn(spark, scratch):
    store = Store(spark, scratch)
    assert withdraw_delivery(store, load_record_files(spark, data_dir("odd")), SINCE, UNTIL).collect() == []


def test_study_from_nothing(spark, scratch):
    files = load_record_files(spark, data_dir("odd"))

    def run(name, **options):
        rows = set_up_study(files, f"{scratch}/{name}", f"test_{name}", **options).collect()
        assert len(rows) == 24
        return {r.object_name: (r.kind, r.row_count) for r in rows}

    first = run("study")
    assert first == run("study")
    loaded = Store(spark, f"{scratch}/plain")
    ingest_drop(loaded, files)
    assert {n: first[n] for n in BASE_TABLES} == {n: ("base", loaded.table(n).count()) for n in BASE_TABLES}
    assert first["record_aggregates"] == ("derived", first["records"][1]) and first["records"][1] > 0
    assert first["vw_country_stats"][0] == "view"
    assert {n for _, n in run("empty", start=1).values()} == {0}
