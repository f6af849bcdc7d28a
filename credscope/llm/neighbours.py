"""Approximate nearest neighbours by learned partitions.

On a bounded sample the neighbour graph is built exactly and divided into
partitions of equal size that keep neighbours together.  A small network learns
the partition of a vector from the vector itself.  It then places every vector
in its most probable partition and sends each query to several; the candidates
there are ranked by their true inner product.  How many partitions a query
visits is set on the sample, so that the wanted share of neighbours is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 8192
"""Most vectors that the partitions are learnt from, chosen by a hash of the id; all vectors are indexed."""
PARTITIONS = 64
WANTED_RECALL = 0.97
BLOCK_ROWS = 8192
_HIDDEN = 128
_SLACK = 1e-9


def _nearest(vectors: np.ndarray, k: int) -> np.ndarray:
    """Indices of each row's ``k`` largest inner products with other rows."""
    out = np.empty((len(vectors), k), np.int64)
    for i in range(0, len(vectors), 1024):
        scores = vectors[i:i + 1024] @ vectors.T
        scores[np.arange(len(scores)), np.arange(i, i + len(scores))] = -np.inf
        out[i:i + 1024] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return out


def balanced_partition(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Partition of each node of a neighbour graph, of nearly equal sizes.

    Halving along the direction of most spread gives a balanced start.  Then
    nodes move to the partition of most of their neighbours, those with most to
    gain first, as long as it has room.
    """
    part = np.zeros(len(vectors), np.int64)
    for level in range(int(np.log2(parts))):
        for p in range(1 << level):
            own = np.flatnonzero(part == p)
            centred = vectors[own] - vectors[own].mean(axis=0) if len(own) else vectors[own]
            axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[own[np.argsort(centred @ axis, kind="stable")[len(own) // 2:]]] += 1 << level
    room = int(np.ceil(1.1 * len(vectors) / parts))
    rows = np.repeat(np.arange(len(vectors)), graph.shape[1])
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts), np.int32)
        np.add.at(votes, (rows, part[graph.ravel()]), 1)
        best = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(len(part)), part]
        sizes = np.bincount(part, minlength=parts)
        for i in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            if sizes[best[i]] < room:
                sizes[part[i]] -= 1
                sizes[best[i]] += 1
                part[i] = best[i]
    return part


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer from vectors to partitions, and how many partitions a query visits."""

    layers: tuple[np.ndarray, ...]
    visits: int

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        first, shift, second, bias = self.layers
        return np.maximum(vectors @ first + shift, 0) @ second + bias


def _train(vectors: np.ndarray, part: np.ndarray, parts: int, epochs: int = 40, seed: int = 7) -> tuple[np.ndarray, ...]:
    """Fit the network to the partitions by Adam on the cross-entropy."""
    rng, d = np.random.default_rng(seed), vectors.shape[1]
    layers = [rng.normal(0, np.sqrt(2 / d), (d, _HIDDEN)) / np.abs(vectors).std(), np.zeros(_HIDDEN),
              rng.normal(0, np.sqrt(1 / _HIDDEN), (_HIDDEN, parts)), np.zeros(parts)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in layers]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(vectors))
        for i in range(0, len(order), 256):
            x, y = vectors[order[i:i + 256]], part[order[i:i + 256]]
            hidden = np.maximum(x @ layers[0] + layers[1], 0)
            out = hidden @ layers[2] + layers[3]
            p = np.exp(out - out.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(y)), y] -= 1
            p /= len(y)
            back = (p @ layers[2].T) * (hidden > 0)
            step += 1
            for w, m, g in zip(layers, moments, (x.T @ back, back.sum(axis=0), hidden.T @ p, p.sum(axis=0))):
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.001 * (g * g - m[1])
                w -= 0.003 * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
    return tuple(layers)


def fit_router(vectors: np.ndarray, k: int, partitions: int = PARTITIONS, recall: float = WANTED_RECALL) -> Router:
    """Learn partitions of a sample and the visits that find the wanted share of its ``k`` nearest neighbours.

    A sample too small for that many partitions of at least 2 ``k`` rows gets fewer, down to one.
    """
    parts = 1
    while parts < partitions and len(vectors) >= 4 * k * parts:
        parts *= 2
    if parts == 1:
        d = vectors.shape[1]
        return Router((np.zeros((d, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)), 1)
    graph = _nearest(vectors, k)
    layers = _train(vectors, balanced_partition(vectors, graph, parts), parts)
    order = np.argsort(-Router(layers, 1).scores(vectors), axis=1, kind="stable")
    rank = np.argsort(order, axis=1)
    visits_needed = np.sort(rank[np.arange(len(vectors))[:, None], order[:, 0][graph]].ravel())
    return Router(layers, int(visits_needed[int(np.ceil(recall * len(visits_needed))) - 1]) + 1)


def usable(vector: Column) -> Column:
    """Whether a vector can be searched: not null or all zero, with finite components only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of largest inner product found for every query: (query_id, rank, id, score).

    Queries are the rows for which ``is_query`` holds; candidates are all rows
    but those with the query's id.  Ranks start at 1; equal scores are ordered
    by id.  Vectors that are null, zero or not finite take no part, nor do those
    of another length than most.  Rows that share an id count as one item whose
    best score holds.  Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("query")).where(usable(F.col("vector")))
    id_type = rows.schema["id"].dataType.simpleString()
    result = f"query_id {id_type}, rank int, {id_col} {id_type}, score double"
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("vector") == lengths[0]["n"])
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow().column(0)
    sample = sample.combine_chunks().flatten().to_numpy().reshape(-1, lengths[0]["n"])
    router = fit_router(sample, k)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
                order = np.argsort(-router.scores(matrix), axis=1, kind="stable").astype(np.int32)
                visits = [o[:router.visits] if q else o[:0] for o, q in zip(order, batch.column("query").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:2], pa.array(order[:, 0]), pa.array(visits, pa.list_(pa.int32()))],
                    names=["id", "vector", "part", "visits"])

    routed = rows.mapInArrow(route, f"id {id_type}, vector array<double>, part int, visits array<int>")
    blocks = routed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = routed.join(F.broadcast(blocks), "part").select(
        "part", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), "id", "vector", F.lit(False).alias("query"))
    asked = routed.select("id", "vector", F.explode("visits").alias("part")).join(F.broadcast(blocks), "part") \
        .select("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "id", "vector",
                F.lit(True).alias("query"))

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        query, ids = table.column("query").to_numpy(), table.column("id")
        matrix = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(query), -1)
        found = rank_candidates(matrix[query], ids.filter(pa.array(query)).to_numpy(), matrix[~query],
                                ids.filter(pa.array(~query)).to_numpy(), k)
        return pa.table(dict(zip(("query_id", "id", "score"), found)))

    near = placed.union(asked).groupBy("part", "block") \
        .applyInArrow(search, f"query_id {id_type}, id {id_type}, score double") \
        .groupBy("query_id", "id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(id_col), "score")


def rank_candidates(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                    k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, candidate id and score of the ``k`` best candidates of each query, ties to smaller ids.

    Of equal vectors only the ``k`` + 1 smallest ids can be among the best, so
    the others are left out first.  A matrix product finds the few candidates
    in reach; their scores are then summed alike for equal vectors, so that ties stay ties.
    """
    by_id = np.argsort(ids, kind="stable")
    vectors, ids = vectors[by_id], ids[by_id]
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    order = np.argsort(same.ravel(), kind="stable")
    groups = same.ravel()[order]
    nth = np.arange(len(order)) - np.searchsorted(groups, groups)
    kept = np.sort(order[nth <= k])
    vectors, ids = vectors[kept], ids[kept]
    out: list[tuple] = []
    for i in range(0, len(queries) if len(ids) else 0, 256):
        scores = queries[i:i + 256] @ vectors.T
        scores[query_ids[i:i + 256, None] == ids[None, :]] = -np.inf
        reach = np.partition(scores, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
        for query, name, row, least in zip(queries[i:i + 256], query_ids[i:i + 256], scores, reach):
            near = np.flatnonzero((row >= least - _SLACK * max(1.0, abs(least))) & (row > -np.inf)) \
                if np.isfinite(least) else np.flatnonzero(row > -np.inf)
            exact = (vectors[near] * query).sum(axis=1)
            top = np.lexsort((ids[near], -exact))[:k]
            out.append((np.full(len(top), name), ids[near][top], exact[top]))
    if not out:
        return query_ids[:0], ids[:0], np.empty(0)
    return tuple(np.concatenate(column) for column in zip(*out))
