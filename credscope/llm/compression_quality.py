"""Text quality by compression against two dictionaries.

One zstandard dictionary is built from texts labelled good, one from texts
labelled bad.  A text resembles the class whose dictionary compresses it
better, so the difference of the two compressed sizes, over the larger one, is
the evidence.  A logistic curve fitted on other labelled texts turns it into a
probability; as the same difference means more in a long or little compressible
text, the curve also takes the compression ratio and the length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE_PER_CLASS = 2000
"""Most labelled texts of each class that the model is fitted on; half build the dictionaries, half the curve."""
SAMPLE_TEXT_BYTES = 1 << 17
"""Longest text taken into the fitting sample, which bounds its size; scoring has no such limit."""
DICTIONARY_BYTES = 110_000
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights of the logistic curve; small enough to ship with each task."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_evidence(self.good, self.bad, texts) @ np.array(self.weights), -40, 40)))


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-DICTIONARY_BYTES:]


def _evidence(good: bytes, bad: bytes, texts: list[bytes]) -> np.ndarray:
    """For each text: size difference, compression ratio, log length, their products and 1."""
    sizes = np.empty((len(texts), 3))
    coders = [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_dict_id=False,
                                       write_content_size=False) for d in (good, bad)]
    for i, text in enumerate(texts):
        sizes[i] = len(coders[0].compress(text)), len(coders[1].compress(text)), len(text)
    difference = (sizes[:, 1] - sizes[:, 0]) / sizes[:, :2].max(axis=1, initial=1)
    ratio, length = sizes[:, :2].min(axis=1) / np.maximum(sizes[:, 2], 8), np.log1p(sizes[:, 2])
    return np.column_stack([difference, ratio, length, difference * length, ratio * length, ratio ** 2,
                            np.ones(len(texts))])


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weighted logistic regression by Newton steps; the ridge keeps separable classes finite."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        gradient = x.T @ (weight * (p - y)) + ridge * w
        hessian = (x.T * (weight * p * (1 - p))) @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_quality_model(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                      text_col: str = "text", sample_per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on at most ``sample_per_class`` texts labelled 1 and as many labelled 0, chosen by a hash of the id.

    Labels other than 0 and 1 are passed over, and so are labels without a
    text.  The class shares among all labels set the level of the scores.
    With no texts of one class every score is the share of label 1, or 0.5
    without any labels.
    """
    usable = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) \
        .where("id is not null and label in (0, 1)")
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    chosen = [usable.where(F.col("label") == y).orderBy(F.xxhash64("id"), "id").limit(sample_per_class) for y in (0, 1)]
    sample = docs.select(F.col(id_col).alias("id"), F.encode(text_col, "UTF-8").alias("text")) \
        .where(F.octet_length("text").between(1, SAMPLE_TEXT_BYTES)) \
        .join(F.broadcast(chosen[0].union(chosen[1])), "id").select("label", "text", "id").collect()
    rows = sorted((r["label"], r["id"], bytes(r["text"])) for r in sample)
    bad, good = ([text for label, _, text in rows if label == y] for y in (0, 1))
    odds = np.log((counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 0.5))
    if min(len(good), len(bad)) < 2:
        return QualityModel(b"", b"", (0.0,) * 6 + (float(odds),))
    dictionaries = _dictionary(good[::2]), _dictionary(bad[::2])
    rest, y = good[1::2] + bad[1::2], np.repeat([1.0, 0.0], [len(good[1::2]), len(bad[1::2])])
    share = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())) * len(y)
    weights = _logistic(_evidence(*dictionaries, rest), y, share)
    weights[-1] += odds
    return QualityModel(*dictionaries, tuple(map(float, weights)))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that each whole text is good: (id, score), one row per input row.

    A null text counts as empty, and empty texts get a score like any other.
    Equal texts get equal scores.  Other columns are neither read nor returned.
    """
    chosen = docs.select(id_col, F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("__text"))
    schema = T.StructType([chosen.schema.fields[0], T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=schema.names)

    return chosen.mapInArrow(score, schema)


def keep_good(docs: DataFrame, model: QualityModel, least_score: float, text_col: str = "text") -> DataFrame:
    """The rows whose text scores at least ``least_score``, with all their columns; rows are judged one by one."""
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores([(t or "").encode() for t in batch.column(place).to_pylist()])
            yield batch.filter(pa.array(scores >= least_score))

    return docs.mapInArrow(keep, docs.schema)
