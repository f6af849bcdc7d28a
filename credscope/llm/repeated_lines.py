"""Removing lines that many documents share, such as menus, notices and signatures.

Lines are known by a 128-bit hash.  Those found in enough documents go into an
index of shards.  A shard is a minimal perfect hash function over its lines with
one array each for their fingerprints, numbers of documents and largest document
ids, so a line costs some twenty bytes and has exactly one place where it can
be.  Documents look up the hashes of their lines there; line texts are never
shuffled.  The index is an ordinary table of one row per shard: Spark
broadcasts it if it is small and sends hashes to their shards if it isn't.
"""

from __future__ import annotations

import struct

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscope.session import stored_once

SHARD_LINES = 4096
"""Lines in a shard of the index, on average."""
_BUCKET_LINES = 4
_WHITE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_WHITE)), _UPPER, _UPPER.lower())


def _hash(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("key"), F.xxhash64(F.lit(1), key).alias("print"))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _place(key: int, displacement: int, size: int) -> int:
    """What ``pmod(xxhash64(key, displacement), size)`` gives in Spark."""
    seed = xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
    value = xxhash.xxh64_intdigest(struct.pack("<q", displacement), seed)
    return (value - (value >> 63 << 64)) % size


def perfect_hash(lines: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Displacements that send each of ``lines`` (key, print) to a place of its own, and the line at each place.

    Lines fall into small buckets by print.  The fullest buckets come first;
    each takes the first displacement that moves all its lines to free places.
    """
    buckets: list[list[int]] = [[] for _ in range(-(-len(lines) // _BUCKET_LINES))]
    for i, (_, fingerprint) in enumerate(lines):
        buckets[fingerprint % len(buckets)].append(i)
    displacements, taken = [0] * len(buckets), [-1] * len(lines)
    for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
        places: set[int] = set()
        displacement = -1
        while len(places) < len(buckets[b]) or any(taken[p] >= 0 for p in places):
            displacement += 1
            places = {_place(lines[i][0], displacement, len(lines)) for i in buckets[b]}
        displacements[b] = max(displacement, 0)
        for i in buckets[b]:
            taken[_place(lines[i][0], displacement, len(lines))] = i
    return displacements, taken


def line_index(repeated: DataFrame, shards: int) -> DataFrame:
    """One row per shard over ``repeated`` (key, print, docs, keeper)."""
    keeper = repeated.schema["keeper"].dataType.simpleString()

    def build(table: pa.Table) -> pa.Table:
        displacements, order = perfect_hash(list(zip(table["key"].to_pylist(), table["print"].to_pylist())))
        placed = table.take(pa.array(order))
        return pa.table({"shard": placed["shard"][:1], "displacements": [displacements],
                         **{name: pa.array([placed[c].to_pylist()], pa.list_(placed.schema.field(c).type))
                            for name, c in (("prints", "print"), ("counts", "docs"), ("keepers", "keeper"))}})

    return repeated.withColumn("shard", F.pmod("key", F.lit(shards))).groupBy("shard") \
        .applyInArrow(build, f"shard long, displacements array<long>, prints array<long>, counts array<long>, "
                             f"keepers array<{keeper}>")


def drop_repeated_lines(docs: DataFrame, least_docs: int = 5, least_chars: int = 40, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Texts without lines that ``least_docs`` documents share: (id, text, n_lines, n_dropped, most_docs).

    Lines are compared by :func:`line_key`; keys under ``least_chars`` code
    points stay.  The document of the largest id among those that hold a line
    keeps it, at all its places.  ``n_lines`` counts the lines before dropping;
    ``most_docs`` is the largest number of documents that share one of the
    dropped lines, or null.  A null or empty text is one empty line.  Each row
    counts as a document; rows with the same id keep or lose the same lines,
    and a null id is below all others.  Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keys = F.filter(F.transform(_lines(F.col("text")), line_key), lambda k: F.length(k) >= least_chars)
    held = stored_once(rows.select("id", F.explode(F.array_distinct(F.transform(keys, _hash))).alias("line"))
                       .select("id", "line.*"), "line-hashes")
    repeated = stored_once(held.groupBy("key", "print").agg(F.count("*").alias("docs"), F.max("id").alias("keeper"))
                           .where(F.col("docs") >= least_docs), "repeated-lines")
    shards = max(1, -(-repeated.count() // SHARD_LINES))
    index = stored_once(line_index(repeated, shards), "line-index")

    bucket = F.pmod("print", F.size("displacements")) + 1
    place = F.pmod(F.xxhash64("key", F.element_at("displacements", bucket.cast("int"))), F.size("prints")) + 1
    found = held.withColumn("shard", F.pmod("key", F.lit(shards))).join(index, "shard") \
        .withColumn("place", place.cast("int")) \
        .where((F.element_at("prints", F.col("place")) == F.col("print"))
               & ~F.element_at("keepers", F.col("place")).eqNullSafe(F.col("id"))) \
        .select("id", "print", F.element_at("counts", F.col("place")).alias("docs")) \
        .groupBy("id").agg(F.collect_set("print").alias("dropped"), F.max("docs").alias("most_docs"))
    lines = _lines(F.col("text"))
    rest = F.filter(lines, lambda line: ~F.exists(F.array(line_key(line)), lambda k: (F.length(k) >= least_chars)
                    & F.array_contains("dropped", _hash(k)["print"])))
    joined = rows.join(found.withColumnRenamed("id", "holder"), F.col("id").eqNullSafe(F.col("holder")), "left")
    return joined.select("id", "most_docs", F.size(lines).cast("long").alias("n_lines"), "text",
                         F.when(F.col("dropped").isNotNull(), rest).alias("rest")) \
        .select(F.col("id").alias(id_col), F.coalesce(F.array_join("rest", "\n"), "text").alias("text"), "n_lines",
                F.coalesce(F.col("n_lines") - F.size("rest"), F.lit(0)).cast("long").alias("n_dropped"), "most_docs")
