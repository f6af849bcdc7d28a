"""Batch ingest: a small golden run, reruns, and a stopped-then-resumed run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from credscope.operators.files import pending_files
from credscope.plans.ingest import IngestStopped, ingest_drop
from credscope.plans.store import Store
from credscope.schemas import RECORD_FILES
from credscope.sources.tables import load_ledger, load_record_files
from tests.conftest import data_dir

# Made-up capture files for the test; password values are invented opaque tokens.
GOLDEN = {
    1: '{"id":"1","device_ip_addr":"192.0.2.1","timestamp":"2020-03-01","country":"US","keyboard":"en-US",'
       '"passwords":["hA","hA","hB"],"domain_names":[" WWW.Google.com ","gmail.com"],'
       '"services":["https://accounts.google.com/signin","https://gmail.com/"],"usernames":["u1"],'
       '"email_addresses":[" A@Example.com"]}',
    2: '{"id":2,"timestamp":"2022-12-31","country":"US","passwords":["hB","",null],"domain_names":["login.gov","  "],'
       '"services":["HTTPS://Example.com/a"]}',
    3: '{"id":3,"timestamp":"2019-1-1","country":"us","passwords":["hA"],"services":["http://m.facebook.com/"],'
       '"usernames":null}',
    4: '{"id":4,"timestamp":"03/01/2020","country":" "}',
    5: '{"id":2,"timestamp":"2021-01-01","country":"DE","passwords":["hC"]}',
    6: '{"id":6,',
    7: '{"country":"FR","passwords":["hA"]}',
    9: '{"id":9}',
}


def golden_drop(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [(f"{n:07d}.json", t0 + dt.timedelta(hours=n), len(b), b.encode()) for n, b in GOLDEN.items()]
    return spark.createDataFrame(rows, RECORD_FILES)


def test_missing_start_processes_nothing(spark, scratch):
    store = Store(spark, scratch)
    summary = ingest_drop(store, golden_drop(spark), start=100).first()
    assert tuple(summary) == (0, 0, 0)


def _sorted(rows):
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def _snapshot(store):
    """Table contents; child row ids are left out, as only their uniqueness is promised."""
    out = {"records": _sorted(tuple(r) for r in store.table("records").collect())}
    for name in ("passwords", "domain_names", "services", "usernames", "email_addresses"):
        out[name] = _sorted(tuple(r) for r in store.table(name).drop("id").collect())
    out["processed_files"] = _sorted((r.filename, r.success, r.error_msg)
                                     for r in store.table("processed_files").collect())
    return out


@pytest.mark.parametrize("stop_after", [0, 4])
def test_stopped_run_resumes_to_the_same_tables(spark, scratch, stop_after):
    base = data_dir("sf0.01")
    drop = load_record_files(spark, base)
    whole = Store(spark, f"{scratch}/whole", base_dir=base)
    ingest_drop(whole, drop)
    resumed = Store(spark, f"{scratch}/resumed", base_dir=base)
    ingest_drop(resumed, drop, max_files_per_batch=120, max_batches=1)
    with pytest.raises(IngestStopped):
        ingest_drop(resumed, drop, max_files_per_batch=120, stop_after_tables=stop_after)
    ingest_drop(resumed, drop, max_files_per_batch=120)
    assert _snapshot(resumed) == _snapshot(whole)
    ids = resumed.table("passwords").groupBy("id").count().where(F.col("count") > 1).count()
    assert ids == 0


def test_ingest_processes_exactly_the_pending_files(spark, scratch):
    base = data_dir("odd")
    drop = load_record_files(spark, base)
    pending = {r.filename for r in pending_files(drop, load_ledger(spark, base)).collect()}
    store = Store(spark, scratch, base_dir=base)
    ingest_drop(store, drop)
    outcomes = store.increments("processed_files")
    got = set() if outcomes is None else {r.filename for r in outcomes.collect()}
    assert got == pending


def test_upsert_ledger_replaces_only_this_runs_files(spark):
    from credscope.plans.ingest import upsert_ledger
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    schema = "filename string, processed_at timestamp, success boolean, error_msg string"
    ledger = spark.createDataFrame([("a.json", t0, True, None), ("b.json", t0, False, "bad"),
                                    ("c.json", None, False, "old")], schema)
    outcomes = spark.createDataFrame([("b.json", t1, True, None), ("d.json", t1, False, "empty file")], schema)
    got = {r.filename: tuple(r)[1:] for r in upsert_ledger(ledger, outcomes).collect()}
    assert got == {"a.json": (t0, True, None), "b.json": (t1, True, None), "c.json": (None, False, "old"),
                   "d.json": (t1, False, "empty file")}
