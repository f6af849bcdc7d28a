"""Service base domains that are found together on devices.

Counting every pair of domains would take quadratic time in a device's domains.
The top pairs need far fewer: a pair is on no more devices than its rarer
domain.  Counting the pairs among the most common domains gives a number of
devices that the top pairs reach at least; only domains on that many devices can
be part of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credscope.operators.frequency import SERVICE_BASES_SQL, service_base_domains
from credscope.session import stored_once


def _pair_counts(held: DataFrame) -> DataFrame:
    """(domain_a, domain_b, devices) over rows (record_id, base_domain) without repeats."""
    sets = held.groupBy("record_id").agg(F.array_sort(F.collect_list("base_domain")).alias("domains"))
    firsts = sets.select("domains", F.posexplode("domains").alias("at", "domain_a"))
    rest = F.slice("domains", F.col("at") + 2, F.size("domains"))
    return firsts.select("domain_a", F.explode(rest).alias("domain_b")).groupBy("domain_a", "domain_b") \
        .agg(F.count("*").alias("devices"))


def _first_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return pairs.orderBy(F.desc("devices"), "domain_a", "domain_b").limit(k)


def top_cooccurring_domains(services: DataFrame, k: int = 100, common: int = 500) -> DataFrame:
    """(domain_a, domain_b, devices): the ``k`` pairs of base domains on the most devices, a before b.

    Exact for any number of domains on a device.  Equal counts are ordered by
    domain_a, then domain_b.  Rows without a device are left out.  ``common``
    is the number of domains whose pairs give the first bound; it changes the
    running time only.
    """
    held = stored_once(service_base_domains(services).where("record_id is not null").distinct(), "device-domains")
    spread = stored_once(held.groupBy("base_domain").agg(F.count("*").alias("n")), "domain-devices")
    most = spread.orderBy(F.desc("n"), "base_domain").limit(common).select("base_domain")
    seen = _first_pairs(_pair_counts(held.join(most, "base_domain", "left_semi")), k) \
        .agg(F.count("*").alias("pairs"), F.min("devices").alias("least")).first()
    least = seen["least"] if seen["pairs"] == k else 1
    possible = spread.where(F.col("n") >= least).select("base_domain")
    return _first_pairs(_pair_counts(held.join(possible, "base_domain", "left_semi")), k)


# The same result as DuckDB SQL over all pairs; a test compares the two.
TOP_COOCCURRING_DOMAINS_SQL = f"""
WITH held AS (SELECT DISTINCT record_id, base_domain FROM ({SERVICE_BASES_SQL}) b
              WHERE record_id IS NOT NULL AND base_domain <> '')
SELECT a.base_domain AS domain_a, b.base_domain AS domain_b, count(*) AS devices
FROM held a JOIN held b ON a.record_id = b.record_id AND a.base_domain < b.base_domain
GROUP BY ALL ORDER BY devices DESC, domain_a, domain_b LIMIT 100
"""
