"""Secret scan: credentials in texts, with parts of one credential linked by an interval join.

Strong patterns are reported wherever they occur.  Weak ones look like many
harmless strings: a 40-character key body, an address of a service.  They are
reported only if a complementary part stands within the same scope, at most
``SCOPE`` characters away: a key body needs an access identifier, an address
needs an identifier or an assigned secret.

The join works on cells of ``SCOPE`` characters.  Identifiers and secrets are
first reduced to the first and last position in each cell, so a text full of
them yields a few rows for each cell and never all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscope.llm.expressions import collect_in_order, find_spans, let
from credscope.session import checkpoint_root

SCOPE = 400

ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGN_NAME = r"""(?i)^(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
STRONG = {
    # kind: gate, pattern, part that is removed before the length counts, least length
    "assign": (r"(?i)(?:pass(?:word|wd)|secret|token|api_?key)[\"' :=]", ASSIGN, ASSIGN_NAME, 8),
    "access": ("AKIA", "AKIA[A-Z0-9]{12,}", None, 16),
    "hex": ("[0-9a-f]{32}", "(?<![0-9a-f])[0-9a-f]{32,}", None, 32),
}
WEAK = {
    # kind: gate, pattern, kinds of which one must be near
    "key_body": ("[A-Za-z0-9/+]{40}", "(?<![A-Za-z0-9/+=])(?=[a-z0-9/+]*[A-Z])(?=[A-Z0-9/+]*[a-z])[A-Za-z0-9/+]{40}"
                 "(?![A-Za-z0-9/+=])", ("access",)),
    "endpoint": ("://", r"(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[A-Za-z0-9._~:@%-]+",
                 ("access", "assign")),
}
ORDER = [*STRONG, *WEAK]
"""Kinds in reporting order, for spans that start at the same place."""

_PIECE = 4096

PARTS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _parts(text: Column) -> Column:
    """All strong and weak parts of a text; each pattern runs only where its gate matches."""

    def parts(kind: str, gate: str, pattern: str, name: str | None = None, least: int = 1) -> Column:
        value = (lambda t: F.regexp_replace(t, name, "")) if name else (lambda t: t)
        long = F.filter(find_spans(text, F.lit(pattern)), lambda s: F.length(value(s["text"])) >= least)
        rows = F.transform(long, lambda s: F.struct(s["start"].alias("start"), F.lit(ORDER.index(kind)).alias("rank"),
                                                    F.lit(kind).alias("kind"), s["end"].alias("end")))
        return F.when(text.rlike(gate), rows).otherwise(F.array().cast(PARTS))

    return F.concat(*[parts(kind, *rule) for kind, rule in STRONG.items()],
                    *[parts(kind, gate, pattern) for kind, (gate, pattern, _) in WEAK.items()])


def _scan(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, content, strong, linked), where ``content`` is a hash of the text; one row per input row."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("content"),
                        _parts(text).alias("parts")).checkpoint()
    strong, weak = list(STRONG), list(WEAK)
    near = ["id", "content", "cell"]
    part = found.where(F.exists("parts", lambda p: p["kind"].isin(weak))).distinct() \
        .select("id", "content", F.explode("parts").alias("part")).select("id", "content", "part.*")
    anchors = part.where(F.col("kind").isin(strong)).withColumn("cell", F.floor(F.col("start") / SCOPE)) \
        .groupBy(*near, F.col("kind").alias("other")).agg(F.min("start").alias("first"), F.max("start").alias("last"))
    needs = F.create_map(*[x for kind, rule in WEAK.items() for x in (F.lit(kind), F.array(*map(F.lit, rule[2])))])
    cells = F.sequence(F.floor(F.col("start") / SCOPE) - 1, F.floor(F.col("start") / SCOPE) + 1)
    linked = part.where(F.col("kind").isin(weak)).withColumn("cell", F.explode(cells)).join(anchors, near) \
        .where(F.array_contains(needs[F.col("kind")], F.col("other"))
               & (F.col("last") >= F.col("start") - SCOPE) & (F.col("first") <= F.col("start") + SCOPE)) \
        .groupBy(F.col("id").alias("link_id"), F.col("content").alias("link_content")).agg(F.sort_array(F.collect_set(F.struct("start", "rank", "kind", "end"))).alias("linked"))
    own = F.sort_array(F.filter("parts", lambda p: p["kind"].isin(strong)))
    same = F.col("id").eqNullSafe(F.col("link_id")) & (F.col("content") == F.col("link_content"))
    return found.join(linked, same, "left").select(
        "id", "content", own.alias("strong"), F.coalesce("linked", F.array().cast(PARTS)).alias("linked"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Credential spans of each text: (id, strong, linked).

    Both are arrays of (start, rank, kind, end), sorted by start and then by
    the order of :data:`ORDER`; positions count code points, ends are
    exclusive.  ``strong`` holds the patterns that count anywhere, ``linked``
    the weak ones with a complementary part near them.

    One row is returned per input row.  A null text counts as empty.  Rows that
    share their id are separate texts unless they are equal, and then get equal
    results.  Other columns are not read and not returned.  The spans, not the
    texts, are checkpointed once, so each text is scanned once.
    """
    return _scan(docs, id_col, text_col).select(F.col("id").alias(id_col), "strong", "linked")


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "[REDACTED]") -> DataFrame:
    """The same rows and columns with every span that :func:`scan_secrets` reports replaced by ``mark``.

    Overlapping spans are replaced together.  Texts without spans stay as they are.
    """
    spans = _scan(docs, id_col, text_col).where("size(strong) + size(linked) > 0").select(
        F.col("id").alias("__id"), F.col("content").alias("__content"),
        F.sort_array(F.concat("strong", "linked")).alias("__spans")).dropDuplicates(["__id", "__content"])
    text = F.col(text_col)

    def without_spans(pieces: Column) -> Column:
        """The text, given in pieces of one length, so that a part of it is found without going through all before it."""
        def part(start: Column, end: Column) -> Column:
            first = F.floor(start / _PIECE).cast("int")
            near = F.slice(pieces, first + 1, F.floor(end / _PIECE).cast("int") - first + 1)
            return F.substring(F.array_join(near, ""), start - first * _PIECE + 1, end - start)

        def step(at: Column, span: Column) -> tuple[Column, Column]:
            gap = F.when(span["start"] >= at, F.array(part(at, span["start"]), F.lit(mark)))
            return F.greatest(at, span["end"]), F.coalesce(gap, F.array().cast("array<string>"))

        end = F.array_max(F.transform("__spans", lambda span: span["end"]))
        parts = collect_in_order(F.col("__spans"), F.lit(0), step, "string")
        return F.array_join(F.concat(parts, F.array(part(end, F.length(text)))), "")

    cleaned = let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0)), without_spans)
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("__content"))
    changed = F.when(F.col("__spans").isNull(), text).otherwise(cleaned)
    return docs.join(spans, same, "left").withColumn(text_col, changed).select(*docs.columns)


def secret_report(scanned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts per strong kind, a digest of the strong spans and all spans as text, per scanned text."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scanned.select(id_col, *map(count, STRONG), F.sha2(listed(F.col("strong")), 256).alias("base_sha256"),
                          listed(F.sort_array(F.concat("strong", "linked"))).alias("spans"))
