"""The field profile of a drop against Python's own JSON parser; all files are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from credscope.operators.field_profile import LOADED_FIELDS, drop_field_profile
from credscope.schemas import RECORD_FILES
from credscope.sources.tables import load_record_files
from tests.conftest import data_dir

KINDS = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", list: "array", dict: "object"}

CONTENTS = [
    b'{"id":1,"id":"x","b\\u0041 ":[1],"c":{"id":2,"id":3},"e":null,"f":true,"g":1.5}', b"{}", b' \n{"a":1}\t', b'{"a":1}x',
    b'{"a":1}{"b":2}', b'{"a":1,}', b"{'a':1}", b"[1]", b"null", b"", b'{"a":1', b'{"a":"\\x"}', b'{"a":"b\tc"}', b'{"":1}',
    b'{"a":"\\"}{\\\\","b":":","c":["]",",",{"d":":"}]}', b'{"a":"\xff"}', b'\xef\xbb\xbf{"a":1}', b'{"a":1e5,"A":-0.5,"a ":false}',
    b'{"q\\"":"","t":"true","n":"null","o":"{","z":"[1]","\xc3\xa9":" "}', b'{"a":"\\u12"}', b'{"a" : "x" , "b" :\n[ "y" ] }',
    b'{"a":"' + b"\\n" * 100_000 + b'"}', b'{"passwords":["' + b'","'.join([b"x" * 90] * 200_000) + b'"],"a":[]}',
]


def plain_profile(contents: list[bytes]) -> Counter:
    found = Counter()
    for content in contents:
        try:
            value = json.loads(content.decode())
        except ValueError:
            continue
        if isinstance(value, dict):
            found.update((field, KINDS[type(v)]) for field, v in value.items())
    return found


def profile(files) -> dict:
    rows = drop_field_profile(files).collect()
    assert all(r.loaded == (r.field in LOADED_FIELDS) for r in rows)
    return {(r.field, r.value_type): r.files for r in rows}


def test_profile_matches_a_json_parser(spark):
    landed = dt.datetime(2025, 1, 1)
    rows = [(f"{i:07d}.json", landed, len(c), c) for i, c in enumerate(CONTENTS)]
    rows += [rows[0], ("note.json", landed, 7, b'{"a":1}')]
    assert profile(spark.createDataFrame(rows, RECORD_FILES).repartition(3)) == plain_profile(CONTENTS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_of_a_drop(spark, folder):
    files = load_record_files(spark, data_dir(folder))
    names = {r.filename: bytes(r.content) for r in files.where(r"filename rlike '^[0-9]{7,}\\.json$'").collect()}
    assert profile(files) == plain_profile([c for n, c in names.items() if len(n) == 12 or n[0] != "0"])
