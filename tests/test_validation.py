"""Capture-file validation against an independent Python implementation of the rules."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from credscope.operators.files import file_number, validate_files
from credscope.sources.tables import load_record_files
from tests.conftest import data_dir

LISTS = ("passwords", "domain_names", "services", "usernames", "email_addresses")
SCALARS = ("device_ip_addr", "timestamp", "country", "keyboard")


def _reject_constant(name):
    raise ValueError(name)


def brute_force(content: bytes):
    """(is_valid, id, scalars..., lists...) by the documented rules, using Python's json module."""
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return None
    if text.startswith("﻿"):
        return None
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict):
        return None
    raw_id = obj.get("id")
    if isinstance(raw_id, bool) or raw_id is None:
        return None
    if isinstance(raw_id, int):
        ident = raw_id
    elif isinstance(raw_id, str) and re.fullmatch(r"[+-]?[0-9]+", raw_id):
        ident = int(raw_id)
    else:
        return None
    if not -(2 ** 63) <= ident < 2 ** 63:
        return None
    scalars = []
    for f in SCALARS:
        v = obj.get(f)
        if v is not None and not isinstance(v, str):
            return None
        scalars.append(v)
    lists = []
    for k in LISTS:
        v = obj.get(k)
        if v is None:
            v = []
        if not isinstance(v, list) or any(x is not None and not isinstance(x, str) for x in v):
            return None
        lists.append(v)
    ts = scalars[1]
    date = None
    if ts is not None and re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", ts):
        y, m, d = (int(x) for x in ts.split("-"))
        try:
            date = dt.date(y, m, d) if y >= 1 else None
        except ValueError:
            date = None
    scalars[1] = date
    return (ident, *scalars, *lists)


def _numbered(name: str):
    m = re.fullmatch(r"([0-9]{7,})\.json", name)
    return m is not None and f"{int(m.group(1)):07d}.json" == name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_brute_force(spark, folder):
    rf = load_record_files(spark, data_dir(folder))
    got = {r.filename: r for r in validate_files(rf).collect()}
    raw = {r.filename: bytes(r.content) for r in rf.select("filename", "content").collect()}
    expected_names = {n for n in raw if _numbered(n)}
    assert set(got) == expected_names
    for name in expected_names:
        want = brute_force(raw[name])
        row = got[name]
        if want is None:
            assert not row.is_valid and row.error_msg and len(row.error_msg) <= 1000, name
            assert row.id is None and row.passwords is None, name
        else:
            assert row.is_valid and row.error_msg is None, (name, row.error_msg)
            have = (row.id, *[row[f] for f in SCALARS], *[list(row[k]) for k in LISTS])
            assert have == want, name


def test_file_number_rule(spark):
    names = ["0414700.json", "414700.json", "00414700.json", "0414700.JSON", "0414700.json.tmp",
             "12345678.json", "0000001.json", "README.txt", "0000000.json"]
    df = spark.createDataFrame([(n,) for n in names], "filename string")
    got = {r.filename: r.n for r in df.select("filename", file_number().alias("n")).collect()}
    assert got == {"0414700.json": 414700, "414700.json": None, "00414700.json": None, "0414700.JSON": None,
                   "0414700.json.tmp": None, "12345678.json": 12345678, "0000001.json": 1, "README.txt": None,
                   "0000000.json": 0}


def test_strict_json_cases(spark):
    # Made-up file bodies for the test, covering each rejection reason.
    bodies = [b'{"id":1}', b' {"id":"7"} \n', b'{"id":1}{"id":2}', b'{"id":1} x', b"{'id':1}", b'\xef\xbb\xbf{"id":1}',
              b'[{"id":1}]', b'null', b'{"id":1,"id":2}', b'{"id":12.7}', b'{"id":true}', b'{"id":1,"passwords":"ab"}',
              b'{"id":1,"passwords":["a",1]}', b'{"id":1,"country":5}', b'{"id":NaN}', b'', b'{"id":"\xff"}',
              b'{"country":"FR"}', b'{"id":null}', b'{"id":"99999999999999999999"}', b'{"id":007}',
              b'{"id":1,"passwords":[null,""],"x":{"y":[1,{"z":2}]}}', b'{"id":"-5","keyboard":null}']
    rows = [(f"{i:07d}.json", dt.datetime(2025, 1, 1), len(b), b) for i, b in enumerate(bodies, start=1)]
    rf = spark.createDataFrame(rows, "filename string, modified_at timestamp, size_bytes long, content binary")
    got = {r.filename: r for r in validate_files(rf).collect()}
    for name, _, _, body in rows:
        want = brute_force(body)
        assert got[name].is_valid == (want is not None), (body, got[name].error_msg)
        if want is not None:
            assert got[name].id == want[0]


def test_a_list_may_be_longer_than_128_megabytes(spark):
    """One made-up file of 140 MB with 1,400,000 tokens."""
    if spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory() < 6 << 30:
        pytest.skip("needs a heap of 6 GB: start with PYSPARK_SUBMIT_ARGS='--driver-memory 8g pyspark-shell'")
    body = "concat('{\"id\":1,\"passwords\":[\"\"', repeat(concat(',\"', repeat('x', 97), '\"'), 1400000), ']}')"
    files = spark.range(1).selectExpr("'0000001.json' AS filename", f"CAST({body} AS BINARY) AS content")
    row = validate_files(files, dedupe=False).selectExpr("is_valid", "error_msg", "size(passwords) AS n").first()
    assert (row.is_valid, row.error_msg, row.n) == (True, None, 1400001)
