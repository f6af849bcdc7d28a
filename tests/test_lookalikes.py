"""Lookalike domains against a comparison of all pairs, on made-up names of every length class."""

from __future__ import annotations

import random

from credscope.operators.lookalikes import LONGEST_SPELT, lookalike_domains

SCHEMA = "id long, record_id long, domain string"


def one_change(a: str, b: str) -> bool:
    """Whether inserting, deleting or replacing one character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1:] or a[at + 1:] == b[at + 1:] and len(a) == len(b))


def test_finds_all_pairs_one_change_apart(spark):
    rng = random.Random(3)
    names = {"ab.com", "ba.com", "é🙂.com", "é.com", "nodot", "a", "b"}
    for size in (3, 9, LONGEST_SPELT - 2, LONGEST_SPELT - 1, LONGEST_SPELT, LONGEST_SPELT + 1, LONGEST_SPELT + 2, 5000):
        name = "".join(rng.choices("abc🙂", k=size - 2)) + ".c"
        names.add(name)
        for _ in range(12):
            at = rng.randrange(size - 2)
            names.add(name[:at] + rng.choice(["", "x", name[at] + "y"]) + name[at + 1:])
    devices = {name: rng.choice([1, 2, 9, 10, 20, 100]) for name in sorted(names)}
    rows = [(0, device, rng.choice(["", " "]) + name.upper()) for name, n in devices.items() for device in range(n)]
    rows += [(0, None, "ab.com"), (0, 1, None), (0, 1, "")] + rows[:50]
    found = [tuple(r) for r in lookalike_domains(spark.createDataFrame(rows, SCHEMA)).collect()]
    lower = {name.upper().lower(): n for name, n in devices.items()}
    expected = {(a, b, m, n) for a, m in lower.items() for b, n in lower.items()
                if n >= 10 and n >= 10 * m and one_change(a, b)}
    assert len(found) == len(set(found)) and set(found) == expected
    assert {len(b) for _, b, _, _ in expected} & {LONGEST_SPELT, LONGEST_SPELT + 1, 5000}


def test_no_domains(spark):
    assert lookalike_domains(spark.createDataFrame([], SCHEMA)).collect() == []
