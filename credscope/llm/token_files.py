"""Token files: the ids of a corpus in document order, range-coded in checked blocks.

A file set is a folder of Parquet files.  Each row is a segment: whole
documents in ascending id order, their token counts, and their ids as coded
blocks with checksums (see :mod:`credscope.llm.id_coder`).  Segments can be read
in parallel and in part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credscope.llm.id_coder import BLOCK_IDS, decode_ids, encode_ids
from credscope.llm.tokens import tokenizer_at

SEGMENT_IDS = 2 * BLOCK_IDS
_GROUP = 2000


def _segments(id_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("part", T.LongType()), T.StructField("segment", T.LongType()),
        T.StructField("n_ids", T.LongType()), T.StructField("docs", T.ArrayType(id_type)),
        T.StructField("lengths", T.ArrayType(T.LongType())), T.StructField("blocks", T.ArrayType(T.BinaryType())),
        T.StructField("checksums", T.ArrayType(T.LongType()))])


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending id order to a new folder.

    ``tokenizer`` is the path of a tokenizer file that all workers can read,
    with ids below 2**16.  A null text counts as empty and gives the end id
    alone; rows with equal ids are all written, next to each other.  Null ids
    come first.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = _segments(texts.schema["id"].dataType)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = tokenizer_at(tokenizer), end_id.to_bytes(4, "little")
        names: list = []
        held: list[bytes] = []
        segment = size = 0

        def finished(kind: pa.DataType) -> pa.RecordBatch:
            nonlocal segment, size
            ids = np.frombuffer(b"".join(held), "<u4")
            blocks, sums = encode_ids(ids)
            row = [[TaskContext.get().partitionId()], [segment], [len(ids)], [list(names)],
                   [[len(h) // 4 for h in held]], [blocks], [sums]]
            names.clear()
            held.clear()
            segment, size = segment + 1, 0
            types = [pa.int64()] * 3 + [pa.list_(kind), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], names=schema.names)

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for at in range(0, batch.num_rows, _GROUP):
                group = batch.slice(at, _GROUP)
                for name, ids in zip(group.column(0).to_pylist(), encoder.encode(group.column(1).to_pylist())):
                    if held and size + len(ids) // 4 >= SEGMENT_IDS:
                        yield finished(kind)
                    names.append(name)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
        if held:
            yield finished(kind)

    texts.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(encode, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of a token file set: the id, ``start`` (ids of all before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit.  A damaged block raises an error.
    """
    stored = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("ids")) \
        .select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.select("part", "segment", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("shift")) \
        .join(parts, "part").select("part", "segment", (F.col("before") + F.col("shift")).alias("start"))
    schema = T.StructType([T.StructField(id_col, stored.schema["docs"].dataType.elementType),
                           T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids", T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, count, lengths, blocks, sums = (batch.column(c)[i].as_py() for c in range(1, 6))
                ids, ends = decode_ids(blocks, sums, count).tobytes(), np.cumsum([0, *lengths])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i].values, pa.array(ends[:-1] + start), pa.array(lengths, pa.int64()),
                     pa.array([ids[a * 4:b * 4] for a, b in zip(ends, ends[1:])], pa.binary())], names=schema.names)

    return stored.join(starts, ["part", "segment"]) \
        .select("docs", "start", "n_ids", "lengths", "blocks", "checksums").mapInArrow(decode, schema)
