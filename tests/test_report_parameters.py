"""Reports with small made-up tables: thresholds, bounds, empty and degenerate cohorts."""

from __future__ import annotations

import datetime as dt

import pytest

from credscope.operators import facts
from credscope.sources.tables import BaseTables
from tests.conftest import data_dir

REC = "id long, device_ip_addr string, timestamp date, country string, keyboard string"


def _tables(spark, records, passwords=()):
    empty = "id long, record_id long, {} string"
    return BaseTables(
        spark.createDataFrame(records, REC),
        spark.createDataFrame(list(passwords), empty.format("password")),
        spark.createDataFrame([], empty.format("domain")),
        spark.createDataFrame([], empty.format("service_url")),
        spark.createDataFrame([], empty.format("username")),
        spark.createDataFrame([], empty.format("email")))


def test_weak_threshold_is_strict(spark):
    # Made-up tokens: 'x' appears 501 times on one device, 'y' exactly 500 times.
    pw = [(i, 1, "x") for i in range(501)] + [(1000 + i, 2, "y") for i in range(500)]
    t = _tables(spark, [(1, None, None, "US", None), (2, None, None, "US", None), (3, None, None, "US", None)], pw)
    weak = {r.password: (r.occurrences, r.distinct_records) for r in facts.weak_passwords(t.passwords).collect()}
    assert weak == {"x": (501, 1)}
    flags = {r.record_id: r.has_weak_password for r in facts.flag_weak_records(t).collect()}
    assert flags == {1: True, 2: False, 3: False}
