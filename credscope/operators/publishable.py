"""Device statistics that can be published: no group is smaller than a given number of devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credscope.functions.columns import country_clean
from credscope.operators.facts import DEFAULT_WEAK_THRESHOLD, flag_weak_records
from credscope.sources.tables import BaseTables

GROUPING = ("country_clean", "year", "keyboard")
_AMOUNTS = ("devices", "weak_devices", "password_rows")


def publishable_group_counts(tables: BaseTables, k: int = 10, threshold: int = DEFAULT_WEAK_THRESHOLD) -> DataFrame:
    """(level, country_clean, year, keyboard, devices, weak_devices, password_rows), each group with ``k`` devices or more.

    Groups that are too small are merged by leaving out the last grouping
    column, then the one before, until all that remains is one group.  Every
    device is in one group at most; fewer than ``k`` left at the end appear nowhere.
    Devices are grouped once; later levels work on the groups that were too small.
    """
    facts = flag_weak_records(tables, threshold, kinds=("passwords",), extra=("keyboard",))
    groups = facts.groupBy(country_clean("country").alias("country_clean"), F.year("timestamp").alias("year"), "keyboard") \
        .agg(F.count("*").alias("devices"), F.count_if("has_weak_password").alias("weak_devices"),
             F.sum("password_count").alias("password_rows"))
    published = None
    for level in range(1, len(GROUPING) + 2):
        used = GROUPING[:len(GROUPING) + 1 - level]
        if level > 1:
            groups = groups.where(F.col("devices") < k).groupBy(*used).agg(*[F.sum(c).alias(c) for c in _AMOUNTS])
        rows = groups.where(F.col("devices") >= k).select(
            F.lit(level).alias("level"),
            *[F.col(c) if c in used else F.lit(None).cast("int" if c == "year" else "string").alias(c) for c in GROUPING],
            *_AMOUNTS)
        published = rows if published is None else published.union(rows)
    return published


# The same result stated as DuckDB SQL, written independently of the Spark code; tests compare the two.

PUBLISHABLE_GROUP_COUNTS_SQL = """
WITH weak AS (SELECT password FROM passwords WHERE password <> '' GROUP BY 1 HAVING count(*) > 500),
d AS (SELECT coalesce(nullif(trim(country, ' '), ''), 'UNKNOWN') AS c, year(timestamp)::INTEGER AS y, keyboard AS b,
             (SELECT count(*) FROM passwords p WHERE p.record_id = r.id) AS n,
             EXISTS (SELECT 1 FROM passwords p WHERE p.record_id = r.id AND p.password IN (FROM weak)) AS w
      FROM records r),
one AS (SELECT *, count(*) OVER (PARTITION BY c, y, b) AS size FROM d),
two AS (SELECT * EXCLUDE size, count(*) OVER (PARTITION BY c, y) AS size FROM one WHERE size < 10),
three AS (SELECT * EXCLUDE size, count(*) OVER (PARTITION BY c) AS size FROM two WHERE size < 10),
four AS (SELECT * EXCLUDE size, count(*) OVER () AS size FROM three WHERE size < 10),
placed AS (SELECT 1 AS level, c, y, b, n, w FROM one WHERE size >= 10
           UNION ALL SELECT 2, c, y, NULL, n, w FROM two WHERE size >= 10
           UNION ALL SELECT 3, c, NULL, NULL, n, w FROM three WHERE size >= 10
           UNION ALL SELECT 4, NULL, NULL, NULL, n, w FROM four WHERE size >= 10)
SELECT level, c AS country_clean, y AS year, b AS keyboard, count(*) AS devices,
       count(*) FILTER (w) AS weak_devices, sum(n)::BIGINT AS password_rows
FROM placed GROUP BY 1, 2, 3, 4
"""
