"""Jobs over whole studies: reports from saved facts, text exports, and what a drop changes or leaves behind.

Capture files built here, with their passwords and names, are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from credscope import jobs
from credscope.operators.cooccurrence import top_cooccurring_domains
from credscope.operators.files import file_number_gaps
from credscope.plans.exports import export_for_dashboards, measure_text, read_text, write_text
from credscope.plans.ingest import IngestStopped, ingest_drop, retry_failed_files
from credscope.plans.maintenance import derived_tables, views
from credscope.plans.store import Store
from credscope.plans.study import REPORT_KEYS, measures, study_report, study_reports
from credscope.schemas import PROCESSED_FILES, RECORD_FILES
from credscope.sources.tables import (
    load_base_tables, load_country_codes, load_ecosystem_domains,
)
from tests.conftest import data_dir

LANDED = dt.datetime(2025, 1, 1)


def drop(spark, contents: dict[str, bytes]):
    return spark.createDataFrame([(n, LANDED, len(c), c) for n, c in contents.items()], RECORD_FILES)


def ledger(spark, names: dict[str, bool]):
    return spark.createDataFrame([(n, LANDED, ok, None) for n, ok in names.items()], PROCESSED_FILES)


def test_study_gives_the_numbers_of_each_report_alone(spark, scratch):
    d = data_dir("odd")
    tables, codes, ecosystems = load_base_tables(spark, d), load_country_codes(spark, d), load_ecosystem_domains(spark, d)
    got = {tuple(r) for r in study_report(tables, codes, ecosystems, scratch).collect()}
    want = {tuple(r) for name, key in REPORT_KEYS.items()
            for r in measures(name, getattr(jobs, name)(spark, d), key).collect()}
    assert {name for name, *_ in got} >= {"weak_flag_counts", "password_count_stats", "focus_top_domains"}
    rounded = lambda rows: sorted((a, str(b), c, None if v is None else round(v, 9)) for a, b, c, v in rows)
    assert rounded(got) == rounded(want)
    saved = spark.read.parquet(f"{scratch}/record_aggregates.parquet")
    cohort = study_reports(saved, tables, codes, ecosystems)
    for name in ("top_countries", "weak_flag_counts", "weak_share_by_country", "password_count_stats", "focus_weak_share"):
        assert not [f for f in cohort[name].inputFiles() if "passwords" in f or "/records.parquet" in f]


def test_text_exports_read_back_unchanged(spark, scratch):
    texts = [None, "", " ", " a ", "a,b", '"', '""', 'a"b', "\\", '\\"', "a\\", "\n", "\r", "\r\n", "x\r\ny\n\n", "é🙂", "null", "\\N", "#", "\t",
             "\x00", " "]
    rows = [(t, (1 << 63) - 1 - i, t, None) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "a string, n long, `b c` string, d date")
    write_text(frame, f"{scratch}/odd")
    assert sorted(read_text(spark, f"{scratch}/odd", frame.schema).collect(), key=str) == sorted(frame.collect(), key=str)
    tables = load_base_tables(spark, data_dir("odd"))
    got = {tuple(r) for r in export_for_dashboards(tables, f"{scratch}/all").collect()}
    objects = {**derived_tables(tables), **views(tables)}
    assert got == {tuple(measure_text(name, df).first()) for name, df in objects.items()} and len(got) == 17


def test_failed_files_are_loaded_once_they_are_repaired(spark, scratch):
    base = f"{scratch}/base"
    ledger(spark, {"0000001.json": False, "0000002.json": True, "0000005.json": False, "0000009.json": False,
                   "99999999999999999.json": False}).write.parquet(f"{base}/processed_files.parquet")
    good = b'{"id":%d,"passwords":["a",null,""],"usernames":["u"]}'
    files = {"0000001.json": good % 7, "0000002.json": good % 8, "0000003.json": good % 9, "0000005.json": good % 7,
             "99999999999999999.json": b'{"id":'}
    store = Store(spark, f"{scratch}/store", base_dir=base)
    with pytest.raises(IngestStopped):
        retry_failed_files(store, drop(spark, files), stop_after_tables=3)
    got = {tuple(r) for r in retry_failed_files(store, drop(spark, files)).collect()}
    assert got == {("0000001.json", True, True, 4), ("0000005.json", True, False, 4), ("99999999999999999.json", False, False, 0)}
    again = {tuple(r) for r in retry_failed_files(store, drop(spark, {**files, "99999999999999999.json": good % 10})).collect()}
    assert again == {("99999999999999999.json", True, True, 4)}
    assert sorted(r.id for r in store.table("records").collect()) == [7, 10]
    ids = [r.id for r in store.table("passwords").collect()]
    assert len(ids) == len(set(ids)) == 9
    outcomes = {r.filename: r.success for r in store.table("processed_files").collect()}
    assert outcomes == {"0000001.json": True, "0000002.json": True, "0000005.json": True, "0000009.json": False,
                        "99999999999999999.json": True}


def test_gaps_of_file_numbers(spark):
    def gaps(numbers, start):
        files = drop(spark, {f"{n:07d}.json": b"" for n in numbers})
        return sorted(tuple(r) for r in file_number_gaps(files, ledger(spark, {"0000012.json": True}), start).collect())

    top = (1 << 63) - 1
    assert gaps([3, 10, 11, 12, 20, top], 5) == [(5, 9, 3, 2), (13, 19, 1, 1), (21, top - 1, 1, 1)]
    assert gaps([5, 6], 5) == gaps([1], 5) == gaps([], 5) == []


def test_pairs_of_domains_need_no_limit_per_device(spark):
    rows = [(1, f"d{i:04d}.test") for i in range(700)] + [(2, "d0000.test"), (2, "d0699.test"), (None, "d0001.test"), (None, "d0002.test")]
    services = spark.createDataFrame([(i, r, u) for i, (r, u) in enumerate(rows)], "id long, record_id long, service_url string")
    for common in (2, 500):
        got = [tuple(r) for r in top_cooccurring_domains(services, k=4, common=common).collect()]
        assert got == [("d0000.test", "d0699.test", 2)] + [("d0000.test", f"d000{i}.test", 1) for i in (1, 2, 3)]
