"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots of nearly equal length.  Slot *i* belongs to the
source whose share of the unit interval holds the *i*-th golden-ratio point, so
every stretch of the mix is close to the target weights.  The texts of each
source are shuffled by a hash and laid end to end on a ring; the slots of the
source, ranked, take one block after the other and go round again when the
source is to be repeated.

Ranks and offsets are running sums within small ranges, shifted by the sums of
the ranges before them, so a source that holds most of the corpus is never
gathered in one task.  Source totals, one row for each source, are all that the
driver sees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credscope.llm.expressions import SPACE
from credscope.session import checkpoint_root

WEIGHTS = (5.0, 2.0, 1.0)
MAX_PASSES = 3.0
SLOT_WORDS = 256

_GRID, _STEP = 1 << 31, 1327217885
"""Golden-ratio points on a grid: the step is the grid size over the golden ratio, made odd."""
_CHUNK = 1 << 16
_BUCKET_ROWS = 2_000
_CELLS = 4096


def share_out(sizes: list[int], weights: list[float], passes: float = MAX_PASSES) -> list[float]:
    """Targets that sum to all sizes, by weight, none above ``passes`` times its own size.

    What a full source leaves is shared among the others by weight.
    """
    targets, left, rest = [0.0] * len(sizes), float(sum(sizes)), sum(weights)
    for i in sorted(range(len(sizes)), key=lambda i: passes * sizes[i] / weights[i]):
        targets[i] = min(passes * sizes[i], left * weights[i] / rest)
        left, rest = left - targets[i], rest - weights[i]
    return targets


def _blocks(start: Column, end: Column) -> Column:
    """Numbers of the ring's blocks that a stretch touches; an empty stretch touches the one it lies in."""
    return F.sequence(F.floor(start / SLOT_WORDS), F.floor(F.greatest(end - 1, start) / SLOT_WORDS))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                weights: tuple[float, ...] = WEIGHTS, passes: float = MAX_PASSES) -> DataFrame:
    """The mix as pieces of documents: which words of which document each slot takes.

    Sizes count words between white space.  Sources in code point order, null
    last, take the ``weights`` in turn.  Columns: the id, ``source``, ``place``
    (numbers the rows of a source, so repeated rows stay apart), ``size``,
    ``source_size``, ``target``, ``slot`` (position in the mix), ``first_word``
    and ``last_word`` (exclusive).  A document or part that no slot takes has a
    row with a null slot.  A null text has size 0.  The same rows give the same
    mix in every run, however they are partitioned.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.coalesce(
        F.regexp_count(text_col, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long").alias("size")).checkpoint()
    totals = sorted(sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect(),
                    key=lambda r: (r[0] is None, r[0]))
    sizes = [r[1] for r in totals]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(totals))], passes)
    all_words, rows, low, shares = max(1, sum(sizes)), sum(r[2] for r in totals), 0.0, []
    for i, (total, target) in enumerate(zip(totals, targets)):
        high = low + target / all_words * _GRID
        shares.append((total[0], i, total[1], target, int(round(target)), int(round(low)), int(round(high))))
        low = high
    sources = spark.createDataFrame(shares, f"source {sized.schema['source'].dataType.simpleString()}, number int, "
                                            "source_size long, target double, words long, low long, high long")

    slots = _slots(sources, -(-all_words // SLOT_WORDS))
    ring = _ring(sized, sources, buckets=rows // _BUCKET_ROWS + 1)
    parts = ring.withColumn("block", F.explode(_blocks(F.col("begin"), F.col("begin") + F.col("size"))))
    first, last = F.greatest("begin", "start"), F.least(F.col("begin") + F.col("size"), F.col("end"))
    joined = parts.join(slots, (parts["number"] == slots["of"]) & (parts["block"] == slots["at"]) & (first < last)
                        & (F.floor(first / SLOT_WORDS) == F.col("block")), "left")
    return joined.select(F.col("id").alias(id_col), "source", "place", "size", "source_size", "target", "slot",
                         F.when(F.col("slot").isNotNull(), first - F.col("begin")).alias("first_word"),
                         F.when(F.col("slot").isNotNull(), last - F.col("begin")).alias("last_word"))


def _slots(sources: DataFrame, count: int) -> DataFrame:
    """Stretches of the sources' rings taken by each slot: (slot, of, start, end, at), a row for each block touched."""
    spark = sources.sparkSession
    width = _GRID // _CELLS
    shares = sources.where("high > low").select(
        F.col("number").alias("of"), "low", "high",
        F.explode(F.sequence(F.floor(F.col("low") / width), F.floor((F.col("high") - 1) / width))).alias("cell"))
    points = spark.range(count).withColumn("point", F.col("id") % _GRID * _STEP % _GRID) \
        .withColumn("cell", F.floor(F.col("point") / width)).join(shares, "cell") \
        .where("low <= point and point < high").select(F.col("id").alias("slot"), "of", F.floor(F.col("id") / _CHUNK).alias("chunk"))
    before = Window.partitionBy("of").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = points.groupBy("of", "chunk").count()
    shifts = counts.select("of", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    ranked = points.withColumn("within", F.row_number().over(Window.partitionBy("of", "chunk").orderBy("slot")) - 1) \
        .join(shifts, ["of", "chunk"]).select("slot", "of", (F.col("shift") + F.col("within")).alias("rank"))
    taking = sources.where("words > 0").select(F.col("number").alias("of"), "words", "source_size").join(
        counts.groupBy("of").agg(F.sum("count").alias("slots")), "of", "left")
    missed = taking.where("slots is null").select((F.lit(count) + F.col("of")).alias("slot"), "of", F.lit(0).alias("rank"))

    def edge(rank: Column) -> Column:
        return F.floor(rank * (F.col("words") / F.col("slots")) + 0.5)

    taken = ranked.unionByName(missed).join(taking.fillna(1, ["slots"]), "of") \
        .select("slot", "of", "source_size", edge(F.col("rank")).alias("from"), edge(F.col("rank") + 1).alias("to"))
    turn = F.explode(F.sequence(F.floor(F.col("from") / F.col("source_size")),
                                F.floor((F.greatest(F.col("to") - 1, F.col("from"))) / F.col("source_size"))))
    turns = taken.where("from < to").withColumn("turn", turn).select(
        "slot", "of", F.greatest(F.col("from") - F.col("turn") * F.col("source_size"), F.lit(0)).alias("start"),
        F.least(F.col("to") - F.col("turn") * F.col("source_size"), F.col("source_size")).alias("end"))
    return turns.withColumn("at", F.explode(_blocks(F.col("start"), F.col("end"))))


def _ring(sized: DataFrame, sources: DataFrame, buckets: int) -> DataFrame:
    """Each document with its first position on its source's ring, in an order set by a hash of the id."""
    spread = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).select(
        "id", sized["source"], "size", "number", "source_size", "target", F.xxhash64("id", F.lit("mix")).alias("hash")) \
        .withColumn("bucket", F.pmod("hash", F.lit(buckets)))
    before = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = spread.groupBy("number", "bucket").agg(F.sum("size").alias("words")).select(
        "number", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy("number", "bucket").orderBy("hash", "id", "size")
    running = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return spread.withColumn("running", running).withColumn(
        "place", F.col("bucket") * (1 << 32) + F.row_number().over(within)) \
        .join(shifts, ["number", "bucket"]).withColumn("begin", F.col("shift") + F.col("running")) \
        .drop("running", "shift", "hash", "bucket")


def mixture_totals(pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Words that the mix takes of each document, repeats counted; one row per document row."""
    taken = F.coalesce(F.sum(F.col("last_word") - F.col("first_word")), F.lit(0)).alias("taken")
    return pieces.groupBy(id_col, "source", "place", "size", "source_size", "target").agg(taken) \
        .select(id_col, "size", "source_size", "target", "taken")


def repeat_to_mixture(docs: DataFrame, pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents as the mix takes them: a row each time that a slot takes a document's first word.

    Documents whose start no slot takes are left out, those of sources with
    high targets come up to as often as the mix passes over them.  Rows that
    share an id share its count evenly, rounded up.
    """
    rows = pieces.groupBy(F.col(id_col).alias("__id")).agg(
        F.ceil(F.count_if(F.col("first_word") == 0) / F.count_distinct(F.struct("source", "place"))).alias("__times"))
    return docs.join(rows.where("__times > 0"), F.col(id_col).eqNullSafe(F.col("__id"))) \
        .withColumn("__time", F.explode(F.sequence(F.lit(1), "__times"))).select(*docs.columns)
