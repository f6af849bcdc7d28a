"""Quality rules: a table of thresholds compiled into one projection over measured ratios."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscope.llm.expressions import SPACE, let, split_words

STOP_WORDS = {
    "en": ["the", "of", "and", "to", "in", "that", "is", "for", "it", "with", "was", "on", "be", "this", "are"],
    "de": ["der", "die", "und", "das", "von", "zu", "den", "mit", "ist", "ein", "nicht", "für", "auf", "im", "dem"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "est", "que", "pour", "dans", "au"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "del", "las", "un", "por", "con", "una", "para"],
}

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5

RULES = [
    # measure, least, most
    ("mean_word_length", 2.0, 14.0),
    ("symbol_ratio", None, 0.1),
    ("stop_word_ratio", 0.02, None),
    ("duplicate_line_ratio", None, 0.3),
    ("upper_case_ratio", None, 0.5),
]
"""Bounds on measured ratios; a text is kept if it is within all of them."""

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words", "n_upper")


def _repeated_words(words: Column) -> Column:
    """Words in any window of three words that occurs at least twice in the text.

    Windows are sorted by hash with their positions, so equal windows are
    neighbours; the positions found are sorted again and each adds the words
    not covered by the one before it.
    """
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - 2), lambda i: F.struct(
        F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)).alias("hash"), i.alias("at")))

    def repeated(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, i: (x["hash"] == F.get(ordered, i - 1)["hash"])
                         | (x["hash"] == F.get(ordered, i + 1)["hash"]))
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(x - F.get(at, i - 1), F.lit(3)))),
                           F.lit(0), lambda total, x: total + x)

    return F.when(F.size(words) < 4, 0).otherwise(
        let(F.sort_array(windows), lambda ordered: let(repeated(ordered), covered)))


def measure_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over each whole text that the rules are made of: (id, one column for each of :data:`MEASURES`).

    One row per input row; a null text counts as empty, which gives zeros.
    Other columns are neither read nor returned.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def without(text: Column, pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    def from_words(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"))

    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))
    by_line = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"),
                                            (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    pattern = "(?i)(?<![\\p{L}])(?:" + "|".join(sorted({w for ws in STOP_WORDS.values() for w in ws})) + ")(?![\\p{L}])"
    counted = docs.select(
        F.col(id_col), let(split_words(text), from_words).alias("words"), by_line.alias("lines"),
        without(text, "[^#*$%&|<>]+").alias("n_symbols"), without(text, "[^A-Z]+").alias("n_upper"),
        F.regexp_count(text, F.lit(pattern)).alias("n_stop_words"))
    return counted.select(id_col, *[F.col(c).cast("long").alias(c.split(".")[-1]) for c in (
        "words.n_words", "words.word_chars", "n_symbols", "lines.n_dup_lines", "words.n_repeat_words",
        "lines.n_lines", "n_stop_words", "n_upper")])


def apply_quality_rules(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` (too short or mostly repeated) and ``kept`` (within every bound of :data:`RULES`)."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    ratios = {
        "mean_word_length": F.col("word_chars") / words,
        "symbol_ratio": F.col("n_symbols") / words,
        "stop_word_ratio": F.col("n_stop_words") / words,
        "duplicate_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "upper_case_ratio": F.col("n_upper") / chars,
    }
    within = [bound for name, least, most in RULES for bound in (
        ratios[name] >= least if least is not None else None, ratios[name] <= most if most is not None else None)
        if bound is not None]
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & reduce(and_, within))
