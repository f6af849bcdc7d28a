"""Dropping shared lines, against a plain version over all lines; all texts are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from credscope.llm.repeated_lines import drop_repeated_lines, perfect_hash

WHITE = " \t\n\x0b\x0c\r"
NOTICE = "Copying this page is allowed, as long as it stays whole"


def plain_key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def plain_version(rows: list[tuple]) -> list[tuple]:
    """(text, lines, dropped) for every row, from a dictionary of all keys."""
    held = defaultdict(list)
    for name, text in rows:
        for key in {plain_key(line) for line in (text or "").split("\n")}:
            held[key].append(-1 if name is None else name)
    keeper = {key: max(names) for key, names in held.items() if len(key) >= 40 and len(names) >= 5}
    out = []
    for name, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if keeper.get(plain_key(x), name) in (name, -1 if name is None else name)]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_shared_lines_go_as_in_a_plain_version(spark):
    rng = random.Random(4)
    shared = [f"{i} " + NOTICE[:rng.randint(36, 50)] + rng.choice("Éß🙂") for i in range(30)]
    rows = [(i, "\n".join(rng.choice([s, s.upper(), f"\t{s} \r", s[:20], f"own {i} {rng.random()}" * 3, ""])
                          for s in rng.choices(shared, k=rng.randint(1, 12)))) for i in range(200)]
    rows += [(None, NOTICE), (None, NOTICE), (300, None), (301, ""), (302, "\n\n"), (303, NOTICE), (303, NOTICE + "\nb"),
             (304, f"{NOTICE}\n{NOTICE}\nc"), (305, "long " * 200_000 + "\n" + shared[0])]
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows],
                                 "doc_id long, text string, key string, n_lines long").repartition(4)
    got = drop_repeated_lines(docs).collect()
    key = lambda row: (row[0] is None, row[0] or 0, *row[1:])
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got), key=key) \
        == sorted(((name, *want) for (name, _), want in zip(rows, plain_version(rows))), key=key)
    assert {r.most_docs for r in got if r.doc_id == 303} == {5}


def test_no_documents_give_no_rows(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("size", [1, 2, 5, 700])
def test_every_line_has_a_place_of_its_own(size):
    rng = random.Random(size)
    lines = [(rng.randrange(-1 << 63, 1 << 63), rng.randrange(-1 << 63, 1 << 63)) for _ in range(size)]
    assert sorted(perfect_hash(lines)[1]) == list(range(size))
