"""Hard negatives against a plain ranking of all rows."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from credscope.llm.hard_negatives import best_columns, integer_scores, mine_hard_negatives

COLUMNS = "vec_id long, embedding array<double>, label int, anchor string, vector string"


def plain_version(rows: list[tuple]) -> set[tuple]:
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if label is not None and v is not None and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)]
    want = set()
    for anchor, own, vector in usable:
        if anchor % 10:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, label) for i, label, v in usable)
        for p, positive, _ in [r for r in ranked if r[2] == own and r[1] != anchor][:5]:
            window = [(n, i) for n, i, label in ranked if label != own and -30 * p <= -100 * n <= -90 * p][:10]
            want |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(window, 1)}
    return want


def test_negatives_match_a_plain_ranking(spark):
    rng = np.random.default_rng(8)
    rows = [(i, (rng.normal(size=6) + (i % 3 == 0)).round(1).tolist(), i % 3) for i in range(150)]
    rows += [(i, rows[3][1], i % 3) for i in range(150, 190)]
    rows += [(200, None, 1), (210, [1.0] * 6, None), (220, [0.0] * 6, 0), (230, [math.nan] + [1.0] * 5, 0),
             (240, [None] + [1.0] * 5, 0), (250, [math.inf] + [1.0] * 5, 0), (260, [1.0], 0), (270, [], 0), (280, [1.0] * 6, 77)]
    frame = spark.createDataFrame([(*row, "x", "y") for row in rows], COLUMNS).repartition(3)
    got = list(map(tuple, mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()))
    assert len(got) == len(set(got)) > 100 and set(got) == plain_version(rows)


def test_no_rows_and_no_anchors_give_no_rows(spark):
    frame = spark.createDataFrame([(1, [1.0], 0, "", "")], COLUMNS)
    assert mine_hard_negatives(frame, F.col("vec_id") < 0).collect() == []
    assert mine_hard_negatives(frame.limit(0), F.lit(True)).collect() == []


def test_scores_are_exact_for_large_numbers():
    rng = np.random.default_rng(2)
    for size, largest in ((3, 1 << 29), (300, 1 << 26), (1000, 300)):
        a, b = (rng.integers(-largest, largest, (7, size)) for _ in range(2))
        assert (integer_scores(a, b) == a.astype(object) @ b.astype(object).T).all()


def test_ties_go_to_the_first_columns():
    scores = np.array([[5, 7, 5, 5, 7], [1, 1, 1, 1, 1]])
    assert list(zip(*(x.tolist() for x in best_columns(scores, 3)))) == [(0, 0), (0, 1), (0, 4), (1, 0), (1, 1), (1, 2)]
