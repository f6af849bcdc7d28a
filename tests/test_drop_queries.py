"""Drop-folder queries against brute-force Python versions built on the independent validator."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest

from credscope import jobs
from credscope.sources.tables import load_record_files, read_table
from tests.conftest import data_dir
from tests.test_validation import LISTS, brute_force


def _numbered(name):
    m = re.fullmatch(r"([0-9]{7,})\.json", name)
    return int(m.group(1)) if m and f"{int(m.group(1)):07d}.json" == name else None


def _drop(spark, folder):
    rows = {}
    for r in load_record_files(spark, data_dir(folder)).collect():
        rows[r.filename] = (r.modified_at, r.size_bytes, bytes(r.content))
    return rows


def _utc_date(ts: dt.datetime) -> dt.date:
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc)
    return ts.date()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_arrival_daily(spark, folder):
    drop = _drop(spark, folder)
    want = defaultdict(lambda: [0, 0, 0, 0])
    for name, (ts, size, body) in drop.items():
        w = want[_utc_date(ts)]
        w[0] += 1
        w[2] += size
        if _numbered(name) is not None:
            w[1] += 1
            w[3] += brute_force(body) is None
    got = {r.arrival_date: [r.files, r.numbered_files, r.bytes, r.invalid_files]
           for r in jobs.file_arrival_daily(spark, data_dir(folder)).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_failed_files_in_drop(spark, folder):
    drop = _drop(spark, folder)
    ledger = read_table(spark, data_dir(folder), "processed_files").collect()
    want = {r.filename: (r.processed_at, brute_force(drop[r.filename][2]) is not None)
            for r in ledger if r.success is False and r.filename in drop and _numbered(r.filename) is not None}
    got = {r.filename: (r.processed_at, r.valid_now) for r in jobs.failed_files_in_drop(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_device_ids(spark, folder):
    drop = _drop(spark, folder)
    stored = {r.id for r in read_table(spark, data_dir(folder), "records").select("id").collect()}
    files = defaultdict(list)
    for name, (_, _, body) in drop.items():
        n = _numbered(name)
        parsed = brute_force(body) if n is not None else None
        if parsed is not None:
            files[parsed[0]].append((n, name))
    want = {i: (len(f), i in stored, min(f)[1]) for i, f in files.items() if len(f) >= 2 or i in stored}
    got = {r.id: (r.files, r.already_stored, r.first_file)
           for r in jobs.duplicate_device_ids(spark, data_dir(folder)).collect()}
    assert got == want


def _pending_valid(spark, folder, start=414700):
    drop = _drop(spark, folder)
    tried = {r.filename for r in read_table(spark, data_dir(folder), "processed_files").collect()}
    numbers = {_numbered(n): n for n in drop if _numbered(n) is not None}
    run, n = [], start
    while n in numbers:
        run.append(numbers[n])
        n += 1
    return [(name, _numbered(name), brute_force(drop[name][2])) for name in run if name not in tried]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_insert_new_records_and_children(spark, folder):
    stored = {r.id for r in read_table(spark, data_dir(folder), "records").select("id").collect()}
    pending = [(name, n, p) for name, n, p in _pending_valid(spark, folder) if p is not None]
    winners = {}
    for name, n, p in sorted(pending, key=lambda t: t[1]):
        if p[0] not in stored and p[0] not in winners:
            winners[p[0]] = (p[1], p[2], p[3], p[4], name)
    got = {r.id: (r.device_ip_addr, r.timestamp, r.country, r.keyboard, r.filename)
           for r in jobs.insert_new_records(spark, data_dir(folder)).collect()}
    assert got == winners
    want_children = {}
    for name, n, p in pending:
        for kind, values in zip(LISTS, p[5:]):
            for pos, v in enumerate(values):
                want_children[(kind, name, pos)] = (p[0], v)
    rows = jobs.explode_children(spark, data_dir(folder)).collect()
    assert {(r.child_table, r.filename, r.position): (r.record_id, r.value) for r in rows} == want_children
    for kind in LISTS:
        ids = [r.id for r in rows if r.child_table == kind]
        old = {r.id for r in read_table(spark, data_dir(folder), kind).select("id").collect()}
        assert len(ids) == len(set(ids)) and not (set(ids) & old)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_summary(spark, folder):
    drop = _drop(spark, folder)
    numbers = {_numbered(n) for n in drop if _numbered(n) is not None}
    seen, n = 0, 414700
    while n in numbers:
        seen += 1
        n += 1
    stored = {r.id for r in read_table(spark, data_dir(folder), "records").select("id").collect()}
    pending = _pending_valid(spark, folder)
    new_ids = {p[0] for _, _, p in pending if p is not None} - stored
    errors = sum(p is None for _, _, p in pending)
    got = jobs.ingest_record_files(spark, data_dir(folder)).first()
    assert (got.files_seen, got.records_inserted, got.files_with_errors) == (seen, len(new_ids), errors)


@pytest.mark.parametrize("bits", [0, 2, 5])
def test_late_files_across_buckets(spark, bits):
    from credscope.operators.files import LATE_FILES_SQL, late_files
    from tests.duckdb_compare import assert_same_rows
    d = data_dir("sf0.01")
    assert_same_rows(late_files(load_record_files(spark, d), bucket_bits=bits), LATE_FILES_SQL, d)
