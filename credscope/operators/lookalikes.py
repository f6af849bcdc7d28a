"""Rare domains that are one character away from a far more common one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscope.operators.frequency import DOMAIN_BASE_USAGE_SQL, domain_base_usage

LONGEST_SPELT = 256
"""Longer names are matched by halves; leaving out each of their characters would take quadratic time."""


def _keys(name: str) -> Column:
    """Hashes of which two names one character apart have at least one in common.

    Up to ``LONGEST_SPELT`` + 1 characters: the name, and the name without each
    of its characters.  From ``LONGEST_SPELT`` on: the first and the last half, because one
    change leaves the other half as it is.  Halves are cut by the length of the
    shorter name, which is the name's own or one less.
    """
    size, text = F.length(name), F.col(name)
    spelt = F.transform(F.sequence(F.lit(1), size), lambda at: F.xxhash64(F.overlay(text, F.lit(""), at, F.lit(1))))
    halves = [F.xxhash64(F.lit(side), shorter, part)
              for shorter in (size, size - 1) for half in [F.floor(shorter / 2).cast("int")]
              for side, part in (("first", F.substr(text, F.lit(1), half)), ("last", F.substr(text, size - half + 1, half)))]
    none = F.array().cast("array<bigint>")
    return F.array_distinct(F.concat(
        F.when(size <= LONGEST_SPELT + 1, F.array_append(spelt, F.xxhash64(text))).otherwise(none),
        F.when(size >= LONGEST_SPELT, F.array(*halves)).otherwise(none)))


def lookalike_domains(domain_names: DataFrame, ratio: int = 10) -> DataFrame:
    """(lookalike, base_domain, lookalike_devices, base_devices) of base domains that differ by one character.

    The common one has at least ``ratio`` devices, and ``ratio`` times as many as
    the other.  Inserting, deleting or replacing a character is one change.
    Only names that share a key are compared, and only similar ones do.
    """
    usage = domain_base_usage(domain_names).select("base_domain", F.col("distinct_records").alias("base_devices"))
    common = usage.where(F.col("base_devices") >= ratio).withColumn("key", F.explode(_keys("base_domain")))
    others = usage.select(F.col("base_domain").alias("lookalike"), F.col("base_devices").alias("lookalike_devices")) \
        .withColumn("key", F.explode(_keys("lookalike")))
    far_more = F.col("base_devices") >= F.col("lookalike_devices") * ratio
    pairs = others.join(common, "key").where(far_more & (F.levenshtein("lookalike", "base_domain", 1) == 1))
    return pairs.select("lookalike", "base_domain", "lookalike_devices", "base_devices").distinct()


# The same result stated as DuckDB SQL, written independently of the Spark code; tests compare the two.

LOOKALIKE_DOMAINS_SQL = f"""
WITH u AS (SELECT base_domain AS d, distinct_records AS n FROM ({DOMAIN_BASE_USAGE_SQL}) x)
SELECT l.d AS lookalike, b.d AS base_domain, l.n AS lookalike_devices, b.n AS base_devices
FROM u l JOIN u b ON b.n >= 10 AND b.n >= 10 * l.n AND l.d <> b.d AND abs(length(l.d) - length(b.d)) <= 1
WHERE len(list_filter(range(1, greatest(length(l.d), length(b.d)) + 1), lambda i:
  CASE length(l.d) - length(b.d)
    WHEN 0 THEN left(l.d, i - 1) = left(b.d, i - 1) AND substr(l.d, i + 1) = substr(b.d, i + 1)
    WHEN 1 THEN left(l.d, i - 1) || substr(l.d, i + 1) = b.d
    ELSE left(b.d, i - 1) || substr(b.d, i + 1) = l.d END)) > 0
"""
