"""Column expressions over whole texts, built from Spark functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "\\x20\\x09-\\x0D"
"""White space between words, as the inside of a regular-expression class."""

SPAN = "struct<start:int,end:int,text:string>"
_RUN = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def split_words(text: Column) -> Column:
    """The words between white space; an empty array for an empty text."""
    trimmed = F.regexp_replace(text, f"^[{SPACE}]+|[{SPACE}]+$", "")
    return let(trimmed, lambda t: F.when(t == "", F.array().cast("array<string>"))
               .otherwise(F.split(t, f"[{SPACE}]+", -1)))


def collect_in_order(items: Column, carry: Column, step: Callable[[Column, Column], tuple[Column, Column]],
                     kind: str) -> Column:
    """Go through an array with a value carried from item to item, and collect what each step gives.

    ``step(carry, item)`` returns the new value and an array of ``kind``.
    Appending to one long array again and again would take quadratic time, so
    results are gathered in runs and joined once at the end.
    """
    none = F.array().cast(f"array<{kind}>")

    def extend(state: Column, item: Column) -> Column:
        carried, found = step(state["carry"], item)
        return F.struct(carried.alias("carry"), F.concat(state["found"], found).alias("found"))

    def run(state: Column, first: Column) -> Column:
        start = F.struct(state["carry"].alias("carry"), none.alias("found"))
        return F.aggregate(F.slice(items, first, _RUN), start, extend, lambda own: F.struct(
            own["carry"].alias("carry"), F.concat(state["runs"], F.array(own["found"])).alias("runs")))

    start = F.struct(carry.alias("carry"), F.array().cast(f"array<array<{kind}>>").alias("runs"))
    return F.when(F.size(items) == 0, none).otherwise(F.aggregate(
        F.sequence(F.lit(1), F.size(items), F.lit(_RUN)), start, run, lambda state: F.flatten(state["runs"])))


def find_spans(text: Column, pattern: Column, measure: Callable[[Column], Column] = F.length) -> Column:
    """Every non-overlapping match, leftmost first, as an array of (start, end, text).

    Positions count code points from 0, the end exclusive, or whatever
    ``measure`` counts in a piece of text.  The pattern must not match the empty
    string.  Matches and the pieces between them alternate, so running lengths give the positions.
    """
    pieces, found = F.split(text, pattern, F.lit(-1)), F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.arrays_zip(F.slice(pieces, 1, F.size(found)).alias("gap"), found.alias("text"))

    def place(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + measure(pair["gap"])
        end = start + measure(pair["text"])
        return end, F.array(F.struct(start.alias("start"), end.alias("end"), pair["text"].alias("text")))

    return let(pairs, lambda p: collect_in_order(p, F.lit(0), place, SPAN))
