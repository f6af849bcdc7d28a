"""Streaming jobs against their batch equivalents, over a small landing folder built here."""

from __future__ import annotations

import datetime as dt
import json
import os
import time
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from credscope.operators.files import file_number, validate_files
from credscope.plans.store import Store
from credscope.schemas import RECORD_FILES
from credscope.sources.tables import load_record_files, read_table
from credscope.streaming import drop_streams
from credscope.streaming.sources import listing_stream
from tests.conftest import data_dir


def _landing(spark, scratch, folder="sf0.01", slices=4):
    """Write the drop listing as Parquet slices in landing-time order."""
    rf = load_record_files(spark, data_dir(folder))
    rows = sorted(rf.select("modified_at").collect())
    cuts = [rows[len(rows) * i // slices].modified_at for i in range(1, slices)]
    bounds = [dt.datetime.min] + cuts + [dt.datetime.max]
    for i in range(slices):
        part = rf.where((F.col("modified_at") >= F.lit(bounds[i])) & (F.col("modified_at") < F.lit(bounds[i + 1])))
        part.coalesce(1).write.parquet(f"{scratch}/landing/slice={i:03d}")
    return listing_stream(spark, f"{scratch}/landing/*"), rf


def test_password_frequency_stream_equals_batch(spark, scratch):
    stream, rf = _landing(spark, scratch)
    got = {r.password: (r.occurrences, r.devices)
           for r in drop_streams.password_frequency(stream, f"{scratch}/out", f"{scratch}/ckpt").collect()}
    occ, devs = Counter(), defaultdict(set)
    for r in validate_files(rf).where("is_valid").collect():
        for p in r.passwords:
            if p not in (None, ""):
                occ[p] += 1
                devs[p].add(r.id)
    assert got == {p: (n, len(devs[p])) for p, n in occ.items()}


def test_country_hourly_stream_equals_batch(spark, scratch):
    stream, rf = _landing(spark, scratch)
    got = {(r.window_start, r.country_clean): r.files
           for r in drop_streams.country_arrivals_hourly(stream, f"{scratch}/out", f"{scratch}/ckpt").collect()}
    times = {r.filename: r.modified_at for r in rf.select("filename", "modified_at").collect()}
    want = Counter()
    for r in validate_files(rf).where("is_valid").collect():
        c = (r.country or "").strip(" ") or "UNKNOWN"
        want[(times[r.filename].replace(minute=0, second=0, microsecond=0), c)] += 1
    assert got == dict(want)


def test_weak_alerts_stream_equals_replay(spark, scratch):
    stream, rf = _landing(spark, scratch)
    threshold = 40
    initial = (read_table(spark, data_dir("sf0.01"), "passwords").where("password IS NOT NULL AND password <> ''")
               .groupBy("password").agg(F.count(F.lit(1)).alias("initial")))
    counts = {r.password: r.initial for r in initial.collect()}
    got = {r.password: r.crossing_file
           for r in drop_streams.weak_password_alerts(stream, initial, f"{scratch}/out", f"{scratch}/ckpt",
                                                      threshold=threshold).collect()}
    times = {r.filename: r.modified_at for r in rf.select("filename", "modified_at").collect()}
    want = {}
    valid = sorted(validate_files(rf).where("is_valid").collect(), key=lambda r: (times[r.filename], r.file_no))
    for r in valid:
        for p, n in Counter(p for p in r.passwords if p not in (None, "")).items():
            before = counts.get(p, 0)
            counts[p] = before + n
            if before <= threshold < counts[p]:
                want[p] = r.filename
    assert want and got == want


def test_ingest_stream_inserts_each_new_id_once(spark, scratch):
    stream, rf = _landing(spark, scratch)
    base = data_dir("sf0.01")
    store = Store(spark, f"{scratch}/store", base_dir=base)
    got = {r.id: r.filename for r in drop_streams.ingest_stream(stream, store, f"{scratch}/ckpt").collect()}
    tried = {r.filename for r in read_table(spark, base, "processed_files").select("filename").collect()}
    stored = {r.id for r in read_table(spark, base, "records").select("id").collect()}
    times = {r.filename: r.modified_at for r in rf.select("filename", "modified_at").collect()}
    best = {}
    for r in validate_files(rf).where("is_valid").collect():
        if r.filename in tried or r.id in stored:
            continue
        key = (times[r.filename], r.file_no)
        if r.id not in best or key < best[r.id][0]:
            best[r.id] = (key, r.filename)
    assert got == {i: f for i, (_, f) in best.items()}
    processed = store.increments("processed_files").select("filename").collect()
    assert len(processed) == len({r.filename for r in processed})


def _slices(spark, folder="sf0.01", slices=4):
    rf = load_record_files(spark, data_dir(folder))
    rows = sorted(rf.select("modified_at").collect())
    cuts = [rows[len(rows) * i // slices].modified_at for i in range(1, slices)]
    bounds = [dt.datetime.min] + cuts + [dt.datetime.max]
    return rf, [rf.where((F.col("modified_at") >= F.lit(bounds[i])) & (F.col("modified_at") < F.lit(bounds[i + 1])))
                for i in range(slices)]


def test_password_frequency_restart_does_not_double_count(spark, scratch):
    rf, parts = _slices(spark)
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{scratch}/landing/slice={i:03d}")
    stream = listing_stream(spark, f"{scratch}/landing/*")
    drop_streams.password_frequency(stream, f"{scratch}/out", f"{scratch}/ckpt")
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(f"{scratch}/landing/slice={i:03d}")
    resumed = drop_streams.password_frequency(listing_stream(spark, f"{scratch}/landing/*"),
                                              f"{scratch}/out", f"{scratch}/ckpt")
    got = {r.password: (r.occurrences, r.devices) for r in resumed.collect()}
    occ, devs = Counter(), defaultdict(set)
    for r in validate_files(rf).where("is_valid").collect():
        for p in r.passwords:
            if p not in (None, ""):
                occ[p] += 1
                devs[p].add(r.id)
    assert got == {p: (n, len(devs[p])) for p, n in occ.items()}


def test_ingest_stream_restart_processes_each_file_once(spark, scratch):
    base = data_dir("sf0.01")
    rf, parts = _slices(spark)
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{scratch}/landing/slice={i:03d}")
    store = Store(spark, f"{scratch}/store", base_dir=base)
    drop_streams.ingest_stream(listing_stream(spark, f"{scratch}/landing/*"), store, f"{scratch}/ckpt")
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(f"{scratch}/landing/slice={i:03d}")
    resumed = Store(spark, f"{scratch}/store", base_dir=base)
    got = sorted(r.id for r in drop_streams.ingest_stream(
        listing_stream(spark, f"{scratch}/landing/*"), resumed, f"{scratch}/ckpt").collect())

    once = Store(spark, f"{scratch}/once", base_dir=base)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{scratch}/landing_once/slice={i:03d}")
    want = sorted(r.id for r in drop_streams.ingest_stream(
        listing_stream(spark, f"{scratch}/landing_once/*"), once, f"{scratch}/ckpt_once").collect())
    assert got == want and len(got) == len(set(got))
    ledger = resumed.increments("processed_files").select("filename").collect()
    assert len(ledger) == len({r.filename for r in ledger})
    counts = {r.table_name: r.row_count for r in resumed.row_counts().collect()}
    assert counts == {r.table_name: r.row_count for r in once.row_counts().collect()}


def test_stream_after_a_batch_run_and_with_a_new_checkpoint_loses_nothing(spark, scratch):
    base = data_dir("sf0.01")
    _, parts = _slices(spark)
    parts[3].coalesce(1).write.parquet(f"{scratch}/landing/slice=000")
    parts[0].coalesce(1).write.parquet(f"{scratch}/later/slice=000")
    store = Store(spark, f"{scratch}/store", base_dir=base)
    store.commit(0, "batch-run", 0, 0, 0)
    for folder in ("landing", "later"):
        drop_streams.ingest_stream(listing_stream(spark, f"{scratch}/{folder}/*"), store, f"{scratch}/ckpt-{folder}")
    known = {r.filename for r in read_table(spark, base, "processed_files").select("filename").collect()}
    listed = {r.filename for p in (parts[0], parts[3]) for r in p.where(file_number().isNotNull()).collect()}
    assert {r.filename for r in store.increments("processed_files").collect()} == listed - known


def _drop_slice(spark, folder, files, landed=dt.datetime(2025, 1, 1)):
    """Capture files made up for the test, as one slice of a drop."""
    rows = [(name, landed, len(content), content) for name, content in files.items()]
    spark.createDataFrame(rows, RECORD_FILES).coalesce(1).write.parquet(folder)


def test_new_checkpoint_at_a_used_path_loads_its_files(spark, scratch):
    """Two streams whose checkpoints have the same path, one after the other, into one store."""
    store = Store(spark, f"{scratch}/store")
    ids = []
    for number in (1, 2):
        _drop_slice(spark, f"{scratch}/landing-{number}/slice=0", {f"000000{number}.json": b'{"id":%d}' % number})
        rows = drop_streams.ingest_stream(listing_stream(spark, f"{scratch}/landing-{number}/*"), store, f"{scratch}/ckpt").collect()
        ids.append([r.id for r in rows])
        os.rename(f"{scratch}/ckpt", f"{scratch}/used-{number}")
    assert ids == [[1], [2]] and sorted(r.id for r in store.table("records").collect()) == [1, 2]


def test_quarantine_keeps_every_bad_file_once(spark, scratch):
    base = data_dir("odd")
    rf, parts = _slices(spark, "odd", 3)
    known = {r.filename for r in read_table(spark, base, "processed_files").select("filename").collect()}
    want = {r.filename for r in validate_files(rf).where("not is_valid").collect()} - known
    store = Store(spark, f"{scratch}/store", base_dir=base)
    for i, part in enumerate([parts[2], parts[0], parts[1].union(parts[0])]):
        part.coalesce(1).write.parquet(f"{scratch}/landing/slice={i:03d}")
        got = drop_streams.quarantine_stream(listing_stream(spark, f"{scratch}/landing/*"), store, f"{scratch}/ckpt").collect()
    assert sorted(r.filename for r in got) == sorted(want) and any(r.size_bytes == 0 for r in got)
    assert all(r.error_msg for r in got)
    ledger = store.increments("processed_files").collect()
    assert {(r.filename, r.success) for r in ledger} == {(name, False) for name in want} and len(ledger) == len(want)


def test_daily_counts_are_of_devices_and_leave_out_late_days(spark, scratch):
    day = b'{"id":%d,"timestamp":"%s"}'
    slices = [{"0000001.json": day % (1, b"2020-05-01"), "0000002.json": day % (1, b"2020-05-01"), "0000003.json": day % (2, b"2020-05-01"),
               "0000004.json": day % (3, b"2020-08-01")},
              {"0000005.json": day % (4, b"2020-05-01"), "0000006.json": day % (3, b"2020-08-01"), "0000007.json": day % (4, b"2020-07-20")}]
    for i, files in enumerate(slices):
        _drop_slice(spark, f"{scratch}/landing/slice={i}", files)
        got = drop_streams.capture_daily_watermarked(listing_stream(spark, f"{scratch}/landing/*"), f"{scratch}/out", f"{scratch}/ckpt")
    assert {str(r.capture_date): r.devices for r in got.collect()} == {"2020-05-01": 2, "2020-08-01": 1, "2020-07-20": 1}


def test_weak_alerts_of_many_tokens_continue_after_a_restart(spark, scratch):
    """Nine micro-batches, the last four after a restart, with many tokens that never alert.  All passwords are made up."""
    threshold, began = 7, time.monotonic()
    counts, want = Counter({"old": 8, "near": 7}), {}
    initial = spark.createDataFrame(list(counts.items()), "password string, initial long")
    for e in range(9):
        words = ["old", "near", *["slow"] * (e % 3), *["fast"] * 5, *[f"t{n}" for n in range(e, 240_000, 4)]]
        at = dt.datetime(2024, 1, 1 + e)
        content = json.dumps({"id": e, "passwords": words}).encode()
        spark.createDataFrame([(f"{e:07d}.json", at, len(content), content)], RECORD_FILES).coalesce(1) \
            .write.parquet(f"{scratch}/landing/slice={e}")
        for word in words:
            counts[word] += 1
            if counts[word] == threshold + 1:
                want[word] = (f"{e:07d}.json", at)
        if e in (4, 8):
            got = drop_streams.weak_password_alerts(listing_stream(spark, f"{scratch}/landing/*"), initial, f"{scratch}/out",
                                                    f"{scratch}/ckpt", threshold=threshold).collect()
            assert sorted((r.password, r.crossing_file, r.crossed_at) for r in got) == sorted((k, *v) for k, v in want.items())
    assert set(want) == {"near", "slow", "fast"}
    assert time.monotonic() - began < 120
