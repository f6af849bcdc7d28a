"""Exact Jaccard join of word-shingle sets by vertical partitioning.

The global order of shingles, that of their hashes, is cut into fragments.  Two
sets above the threshold differ in a bounded number of shingles, so with more
fragments than that they agree on a whole one; sets are compared only if they
do.  Fragment counts follow the set size, so a fragment holds several shingles
and a passage shared by otherwise different texts does not match one.  Small
sets, which may differ in one shingle, are matched by leaving out each in turn.

Equal sets are merged first.  Among the sets that share a fragment, those whose
parity sketches differ too much for the threshold are told apart at once; this
never parts a similar pair.  What stays together, directly or through others,
forms a family.  Families are cut into blocks, and every pair of blocks
is compared in one task: overlaps are counted fragment by fragment and summed
for each pair.  Only a spanning forest of the links leaves the task, so a group
of thousands of near copies never becomes a list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credscope.llm.shingles import mix, shingle_sets
from credscope.operators.graph import connected_components
from credscope.session import fresh_work_dir

SPARE_FRAGMENTS, SPARE_FRAGMENTS_SMALL, SMALL_SET = 4, 16, 40
"""Fragments beyond the possible differences; empty ones are not matched, and these make up for them.

Sets below ``SMALL_SET`` members leave more fragments empty and get more of them.
"""
BLOCK, BLOCK_SHINGLES = 500, 1 << 20
SKETCH_BLOCK = 5000
"""Holders of one fragment from which their sketches are compared in blocks."""
_COLUMNS = 4096
_GROUP_BYTES = 1 << 21
_LEAST_BITS = 256
_KEY = ["n_shingles", "digest1", "digest2"]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their last column as byte strings, a few megabytes at a time."""
    for batch in batches:
        texts, at, size = batch.column(batch.num_columns - 1).to_pylist(), 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size > _GROUP_BYTES or i + 1 == len(texts):
                yield batch.slice(at, i + 1 - at), texts[at:i + 1]
                at, size = i + 1, 0


def _digests(members: np.ndarray) -> tuple[int, int]:
    return tuple(int(mix(members + np.uint64(i)).sum(dtype=np.uint64).astype(np.int64)) for i in (1, 2))


def parity_sketch(members: np.ndarray) -> bytes:
    """For each residue of the hashes whether an odd number of members has it, as bits.

    Two sketches differ in at most as many bits as the sets differ in members.
    There is about a bit for each member, and the number is a power of two.
    """
    width = max(_LEAST_BITS, 1 << (len(members) - 1).bit_length())
    odd = np.bincount((members & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def possible_links(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """For each set the index of one that it may be linked to, directly or through others; roots name themselves.

    A longer sketch is folded to the length of the shortest, which only merges residues.
    """
    width = min(map(len, sketches)) // 8
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width), axis=0) for s in sketches])
    root, rest = np.arange(len(sizes)), np.arange(len(sizes))
    while len(rest):
        first, rest = rest[0], rest[1:]
        reached = [first]
        while reached and len(rest):
            at = reached.pop()
            differ = np.bitwise_count(bits[rest] ^ bits[at]).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * differ <= (100 - percent) * (sizes[rest] + sizes[at])
            root[rest[near]] = first
            reached += rest[near].tolist()
            rest = rest[~near]
    return root


def signatures(members: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two sets share at least one if their Jaccard similarity reaches ``percent``."""
    n, most, out = len(members), 100 + percent, []
    scrambled = mix(members + np.uint64(1))
    small = -(-most // (100 - percent)) - 1
    if 0 < n <= small:
        total = scrambled.sum(dtype=np.uint64)
        out.append(mix(np.append(total - scrambled, total)))
    first, growth = max(1, small * percent // 100 - 1), 101 / percent
    if n >= first:
        level = int(np.log(n / first) / np.log(growth))
        for own in (level, level + 1):
            largest = int(first * growth ** (own + 1)) + 1
            spare = SPARE_FRAGMENTS_SMALL if largest < SMALL_SET else SPARE_FRAGMENTS
            count = np.uint64(2 * largest * (100 - percent) // most + spare)
            fragment = (members >> np.uint64(32)) * count >> np.uint64(32)
            begins = np.flatnonzero(np.append(True, fragment[1:] != fragment[:-1]))
            sums = np.add.reduceat(scrambled, begins)
            out.append(mix(sums + mix(fragment[begins] + np.uint64((own + 1) << 32))))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def _places(order: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Positions in ``order`` of those members that it holds."""
    at = np.searchsorted(order, members)
    at = at[at < len(order)]
    return at[order[at] == members[:len(at)]]


def linked_members(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``left`` and ``right`` are similar, as a boolean matrix.

    Only shingles found on both sides can add to an overlap.  Those are taken
    in stretches of the global order; overlaps are counted for one stretch after
    the other and summed.
    """
    if left is right:
        order, counts = np.unique(np.concatenate(left), return_counts=True)
        order = order[counts > 1]
    else:
        order = np.intersect1d(np.concatenate(left), np.concatenate(right))
    overlap = np.zeros((len(left), len(right)), np.float32)
    shared = [[_places(order, s) for s in side] for side in (left, right)]
    for begin in range(0, len(order), _COLUMNS):
        present = []
        for side in shared:
            there = np.zeros((len(side), _COLUMNS), np.float32)
            for row, columns in enumerate(side):
                low, high = np.searchsorted(columns, (begin, begin + _COLUMNS))
                there[row, columns[low:high] - begin] = 1
            present.append(there)
        overlap += present[0] @ present[1].T
    both = overlap.astype(np.int64)
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    return 100 * both >= percent * (sizes[0][:, None] + sizes[1][None, :] - both)


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each member of a symmetric link matrix the smallest index in its component."""
    label = np.arange(len(linked))
    while True:
        new = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(axis=1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Groups of near-duplicate texts: (id, n_shingles, component_id), one row per input row.

    Two texts are linked if their sets of distinct ``words``-word shingles, A-Z
    in lower case, have a Jaccard similarity of at least ``percent`` / 100.
    ``component_id`` is the smallest id that can be reached over links, the own
    id included.  A shorter text is one shingle as a whole.  Texts without
    words and null texts have no shingles and are linked with nothing.  Rows
    that share an id are separate texts.  Other columns are not read.  Ids are
    whole numbers.
    """
    spark = docs.sparkSession
    path = fresh_work_dir(spark, "shingle-sets")
    texts = docs.select(F.col(id_col).alias("id"), F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("text"))

    kind = texts.schema["id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group in _groups(batches):
            sets = shingle_sets(group, words)
            first, second = zip(*map(_digests, sets))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                                              pa.array([parity_sketch(s) for s in sets])], names=["id", *_KEY, "bits"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The signatures of each set, named by its digest; a task signs equal sets once."""
        seen: set[int] = set()
        for _, group in _groups(batches):
            sets = {_digests(s)[0]: s for s in shingle_sets(group, words) if len(s)}
            signed = {digest: signatures(s, percent) for digest, s in sets.items() if digest not in seen}
            seen.update(signed)
            if signed:
                counts = [len(x) for x in signed.values()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(list(signed.values())).astype(np.int64)),
                     pa.array(np.repeat(np.array(list(signed), np.int64), counts))], names=["signature", "digest"])

    texts.mapInArrow(sketch, f"id {kind}, n_shingles long, digest1 long, digest2 long, bits binary").write.parquet(path)
    sketches = spark.read.parquet(path)
    same = Window.partitionBy("signature")
    least, most = F.min("digest").over(same), F.max("digest").over(same)
    shared = texts.select("text").mapInArrow(sign, "signature long, digest long") \
        .select("digest", least.alias("least"), most.alias("most"), F.bit_xor("digest").over(same).alias("sum"),
                F.ceil(F.count("*").over(same) / SKETCH_BLOCK).cast("int").alias("blocks")) \
        .where("least <> most").select("digest", F.xxhash64("least", "most", "sum", "blocks").alias("holders"), "blocks") \
        .distinct()
    sketched = sketches.select(F.col("digest1").alias("digest"), "n_shingles", "bits").dropDuplicates(["digest"])

    def relate(table: pa.Table) -> pa.Table:
        root = possible_links(table.column("n_shingles").to_numpy(), table.column("bits").to_pylist(), percent)
        some = np.flatnonzero(root != np.arange(len(root)))
        digests = table.column("digest").to_numpy()
        return pa.table({"a": digests[some], "b": digests[root[some]]})

    related = connected_components(_in_bounded_groups(shared.join(sketched, "digest"), percent)
                                   .groupBy("holders", "level", "low", "high").applyInArrow(relate, "a long, b long"))
    classes = sketches.groupBy(*_KEY).agg(F.min("id").alias("class_id"))
    families = classes.where("n_shingles > 0") \
        .join(related.select(F.col("node").alias("digest1"), F.col("component_id").alias("family")), "digest1") \
        .select(F.col("class_id").alias("id"), F.col("digest1").alias("digest"), "n_shingles", "family").checkpoint()
    found = connected_components(_verified_links(texts, families, words, percent))
    grouped = classes.join(found.select(F.col("node").alias("digest1"), F.col("component_id").alias("group")), "digest1", "left") \
        .withColumn("group", F.coalesce("group", "digest1"))
    lowest = grouped.groupBy("group").agg(F.min("class_id").alias("component_id"))
    return sketches.select("id", *_KEY).join(grouped.join(lowest, "group").select(*_KEY, "component_id"), _KEY).select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def _in_bounded_groups(held: DataFrame, percent: int) -> DataFrame:
    """Sets with the groups (holders, level, low, high) in which their sketches are compared.

    Few holders are one group.  Many are parted by size, where each set is on
    two levels and a similar pair shares one, and then into pairs of blocks.
    """
    many = F.col("blocks") > 1
    level = F.floor(F.log(F.col("n_shingles").cast("double")) / float(np.log(101 / percent))).cast("int")
    block = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    return held.withColumn("level", F.explode(F.when(many, F.array(level, level + 1)).otherwise(F.array(F.lit(-1))))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("digest", "n_shingles", "bits", "holders", "level",
                F.least(block, "other").alias("low"), F.greatest(block, "other").alias("high"))


def _verified_links(texts: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """A spanning forest (a, b) of the links within each family, as digests.

    A block holds a bounded number of sets and, unless one set alone has more, of shingles.
    """
    size = F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    blocks = families.groupBy("family").agg(size.alias("blocks"))
    placed = families.join(blocks, "family").select(
        "id", "digest", "family", "blocks", F.pmod(F.xxhash64("digest"), "blocks").alias("block"))
    chosen = texts.join(placed, "id").select("digest", "family", "blocks", "block", "text")

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sets named by their digests.  Another text that shares the id of a set's text is left out."""
        for batch, group in _groups(batches):
            sets = shingle_sets(group, words)
            own = [i for i, digest in enumerate(batch.column(0).to_pylist()) if _digests(sets[i])[0] == digest]
            members = pa.array([sets[i].tobytes() for i in own], pa.binary())
            rows = batch.take(pa.array(own, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], members], names=["digest", "family", "blocks", "block", "members"])

    sets = chosen.mapInArrow(to_sets, "digest long, family long, blocks long, block long, members binary")
    paired = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def compare(table: pa.Table) -> pa.Table:
        digests, block = table.column("digest"), table.column("block").to_numpy()
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        sets = [np.frombuffer(m, np.uint64) for m in table.column("members").to_pylist()]
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        linked = np.zeros((len(sets), len(sets)), bool)
        if len(left) and len(right):
            first = [sets[i] for i in left]
            second = first if low == high else [sets[i] for i in right]
            linked[np.ix_(left, right)] = linked_members(first, second, percent)
            np.fill_diagonal(linked, False)
        root = _forest(linked | linked.T)
        some = np.flatnonzero(root != np.arange(len(sets)))
        return pa.table({"a": digests.take(pa.array(some)), "b": digests.take(pa.array(root[some]))})

    return paired.select("digest", "block", "family", "low", "high", "members").groupBy("family", "low", "high") \
        .applyInArrow(compare, "a long, b long")
