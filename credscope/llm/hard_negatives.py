"""Hard negatives for contrastive training, by exact integer scores.

Vectors are scaled to integers, so scores have no rounding and ties are real.
All anchors are compared with all rows in blocks of bounded size.  Integer
matrix products are slow, so a block is multiplied in single precision modulo
several small primes, each product small enough to be exact, and the signed
scores are put together again from their remainders (Chinese remaindering).

Two passes: the first finds each anchor's positives, the second the negatives
whose scores lie in the window below each positive.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credscope.session import stored_once

SCALE = 256
BLOCK_ROWS = 8192
"""Rows or anchors in a block, on average."""
_SLICE = 256
"""Vector components multiplied at a time, and anchors scored at a time."""
_PRIMES = [509, 503, 499, 491, 487, 479, 467, 463]
"""Remainders lie within +-254, so sums of 256 products stay below 2**24, where single precision is exact."""
_LEAST = np.iinfo(np.int64).min


def integer_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All inner products of two matrices of integers, exactly, if they fit 62 bits."""
    bound = 2 * anchors.shape[1] * int(np.abs(anchors).max(initial=0)) * int(np.abs(rows).max(initial=0)) + 1
    total, radix = np.zeros((len(anchors), len(rows)), np.int64), 1
    for prime in _PRIMES:
        left, right = (((m + prime // 2) % prime - prime // 2).astype(np.float32) for m in (anchors, rows))
        rest = np.zeros(total.shape, np.int64)
        for i in range(0, anchors.shape[1], _SLICE):
            rest += (left[:, i:i + _SLICE] @ right[:, i:i + _SLICE].T).astype(np.int64)
        digit = (rest - total) % prime * pow(radix, -1, prime) % prime
        digit -= prime * (digit > prime // 2)
        total += digit * radix
        radix *= prime
        if radix > bound:
            break
    return total


def best_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ``k`` largest scores of each row, ties to the first columns; least ones never."""
    if scores.shape[1] > k:
        kth = np.partition(scores, -k, axis=1)[:, -k, None]
        tie = scores == kth
        room = k - (scores > kth).sum(axis=1, keepdims=True)
        chosen = (scores > kth) | (tie & (np.cumsum(tie, axis=1) <= room))
    else:
        chosen = np.ones(scores.shape, bool)
    return np.nonzero(chosen & (scores > _LEAST))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    numbers = column.combine_chunks().flatten().to_numpy().astype(np.int64)
    return numbers.reshape(len(column), len(numbers) // max(1, len(column)))


def _blocks(rows: DataFrame) -> int:
    return max(1, -(-rows.count() // BLOCK_ROWS))


def _paired(anchors: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Anchors and rows dealt into blocks by id, each block repeated for all blocks of the other side."""
    across, down = _blocks(rows), _blocks(anchors)

    def dealt(side: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    return dealt(anchors, "down", down, "across", across).groupBy("down", "across"), \
        dealt(rows, "across", across, "down", down).groupBy("down", "across")


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _positives(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    rows = rows.sort_by("id")
    ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"])
    names, own, queries = anchors["id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["vector"])
    found = []
    for i in range(0, len(names) if len(ids) else 0, _SLICE):
        part = slice(i, i + _SLICE)
        other = (own[part, None] != labels) | (names[part, None] == ids)
        scores = np.where(other, _LEAST, integer_scores(queries[part], vectors))
        row, column = best_columns(scores, k)
        found.append((names[part][row], ids[column], scores[row, column]))
    return pa.table([np.concatenate([f[j] for f in found] or [ids[:0]]).astype(np.int64) for j in range(3)],
                    ["anchor", "id", "score"])


def _negatives(anchors: pa.Table, rows: pa.Table, k: int, low: int, high: int) -> pa.Table:
    rows = rows.sort_by("id")
    ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"])
    names, own, queries = anchors["id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["vector"])
    positives, found = anchors["positives"].to_pylist(), []
    for i in range(0, len(names) if len(ids) else 0, _SLICE):
        part = slice(i, i + _SLICE)
        scores = np.where(own[part, None] == labels, _LEAST, integer_scores(queries[part], vectors))
        asked = [(row, p["id"], p["score"]) for row, own_positives in enumerate(positives[part]) for p in own_positives]
        for j in range(0, len(asked), _SLICE):
            row, positive, score = (np.array(x) for x in zip(*asked[j:j + _SLICE]))
            lowest, highest = -(-low * score // 100), high * score // 100
            window = scores[row]
            window[(window < lowest[:, None]) | (window > highest[:, None])] = _LEAST
            at, column = best_columns(window, k)
            found.append((names[part][row[at]], positive[at], score[at], ids[column], window[at, column]))
    return pa.table([np.concatenate([f[j] for f in found] or [ids[:0]]).astype(np.int64) for j in range(5)],
                    ["anchor", "positive", "positive_score", "id", "score"])


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, label: str | Column = "label", positives: int = 5,
                        negatives: int = 10, low: int = 30, high: int = 90, id_col: str = "vec_id",
                        vector_col: str = "embedding") -> DataFrame:
    """Rows of another label that score ``low`` to ``high`` percent of a positive of the same label.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score).  Components are multiplied by 256 and rounded down; a
    score is the integer inner product with the anchor.  Higher scores come
    first, ties by smaller id.  An anchor's positives are its first
    ``positives`` other rows of the same label, and each gets its first
    ``negatives`` rows within the window, if there are that many.  Ids are integers.

    Rows with a null id, label, vector or component take no part, nor do
    components that are not finite or so large that a score might not fit 62
    bits, nor vectors of another length than most.  Rows that share an anchor's id are never its
    positives; other rows with equal ids count one by one.  Other columns are not read.
    """
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
    largest = F.sqrt(F.lit(2.0 ** 61) / F.greatest(F.size(vector_col), F.lit(1)))
    fits = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) * SCALE < largest), F.lit(False)))
    label = F.col(label) if isinstance(label, str) else label
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), label.cast("long").alias("label"), scaled.alias("vector"),
                            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), fits.alias("fits")) \
        .where("id is not null and label is not null and fits").drop("fits")
    usual = usable.groupBy(F.size("vector").alias("n")).count().agg(F.max_by("n", F.struct("count", "n")).alias("n"))
    rows = stored_once(usable.where(F.size("vector") == usual.scalar()), "integer-vectors")
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    left, right = _paired(anchors, rows)
    near = left.cogroup(right).applyInArrow(lambda a, b: _positives(a, b, positives), "anchor long, id long, score long")
    chosen = _first(near, ["anchor"], positives).groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = stored_once(anchors.join(chosen, anchors["id"] == chosen["anchor"]).drop("anchor"), "anchors")

    left, right = _paired(asked, rows)
    hard = left.cogroup(right).applyInArrow(lambda a, b: _negatives(a, b, negatives, low, high),
                                            "anchor long, positive long, positive_score long, id long, score long")
    return _first(hard, ["anchor", "positive"], negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
