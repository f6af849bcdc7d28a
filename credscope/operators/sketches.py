"""Approximate aggregates for fast dashboards.

* distinct devices for each service domain: a HyperLogLog sketch that lists its
  values while they are few, so the many small domains cost little and are
  counted practically exactly;
* distinct tokens: HyperLogLog++ (``approx_count_distinct``), one fixed-size
  sketch merged across tasks;
* heavy-hitter tokens: frequent-item candidates (a mergeable Misra-Gries
  summary of at most ``1/support`` items, so the candidate set has a proven
  size bound and is broadcast), then an exact count of just those
  candidates;
* quantiles: ``percentile_approx`` (a Greenwald-Khanna style summary with
  rank error ``1/accuracy``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credscope.functions.columns import present
from credscope.operators.facts import device_facts
from credscope.operators.frequency import service_base_domains
from credscope.sources.tables import BaseTables

DEFAULT_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_distinct_devices_per_service_domain(services: DataFrame, log_size: int = 14) -> DataFrame:
    """(base_domain, leak_count, approx_records): exact rows, estimated distinct devices.

    A full sketch has ``2 ** log_size`` registers; 14 gives a standard error below 1%.
    """
    return service_base_domains(services).groupBy("base_domain").agg(
        F.count(F.lit(1)).alias("leak_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("record_id", log_size)).cast("double").alias("approx_records"))


def approx_distinct_passwords(passwords: DataFrame, rsd: float = 0.005) -> DataFrame:
    """(password_rows, approx_distinct) over present tokens."""
    return passwords.where(present("password")).agg(
        F.count(F.lit(1)).alias("password_rows"),
        F.approx_count_distinct("password", rsd).cast("double").alias("approx_distinct"))


def approx_top_passwords(passwords: DataFrame, min_share: float = 0.002, support: float = 0.001) -> DataFrame:
    """(password, est_occurrences) of tokens holding at least ``min_share`` of present rows.

    Candidates are the frequent items above ``support`` (no token above it is
    missed; at most ``1/support`` candidates); they are counted exactly with a
    broadcast semi join, so the full token set is never shuffled.
    """
    tokens = passwords.where(present("password")).select("password")
    candidates = tokens.stat.freqItems(["password"], support).select(
        F.explode("password_freqItems").alias("password"))
    counted = tokens.join(F.broadcast(candidates), "password", "left_semi").groupBy("password").agg(
        F.count(F.lit(1)).alias("n"))
    total = tokens.agg(F.count(F.lit(1)).alias("total")).scalar()
    return counted.where(F.col("n") >= F.lit(min_share) * total).select(
        "password", F.col("n").cast("double").alias("est_occurrences"))


def approx_password_count_quantiles(tables: BaseTables, quantiles=DEFAULT_QUANTILES,
                                    accuracy: int = 10000) -> DataFrame:
    """(q, value): approximate quantiles of passwords per device over all records (0 when none)."""
    counts = device_facts(tables, kinds=("passwords",))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = counts.agg(F.percentile_approx(F.col("password_count").cast("double"), qs, accuracy).alias("v"))
    return values.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))))
