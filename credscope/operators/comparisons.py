"""How the study's findings change with its choices: the weak-password threshold and the country in focus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credscope.functions.columns import norm, present, strict_base_domain
from credscope.operators.facts import DEFAULT_WEAK_THRESHOLD, flag_weak_records
from credscope.operators.reports import ANALYSIS_COHORT_SQL, STUDY_END, STUDY_START, cohort_records, in_period, top_k
from credscope.sources.tables import BaseTables


def weak_threshold_curve(tables: BaseTables, start=STUDY_START, end=STUDY_END) -> DataFrame:
    """(threshold, weak_passwords, weak_devices, weak_share_pct) for 0 and every number of occurrences a token has.

    A device is weak up to the occurrences of its most common token, so one
    number per device gives the whole curve.  The running sums go over one row
    per distinct number of occurrences; n such rows need at least n * n / 2
    password rows, so they stay few.
    """
    held = tables.passwords.where(present("password"))
    tokens = held.groupBy("password").agg(F.count("*").alias("threshold"))
    most = held.select("record_id", "password").join(tokens, "password") \
        .groupBy("record_id").agg(F.max("threshold").alias("threshold"))
    cohort = cohort_records(tables.records, start, end).select(F.col("id").alias("record_id"))
    devices = cohort.join(most, "record_id", "left").groupBy(F.coalesce("threshold", F.lit(0)).alias("threshold")) \
        .agg(F.lit(0).alias("tokens"), F.count("*").alias("devices"))
    steps = tokens.groupBy("threshold").agg(F.count("*").alias("tokens"), F.lit(0).alias("devices")) \
        .union(devices.select("threshold", "tokens", "devices")) \
        .union(tokens.sparkSession.range(1).select("id", F.lit(0), F.lit(0))) \
        .groupBy("threshold").agg(F.sum("tokens").alias("tokens"), F.sum("devices").alias("devices"))
    above = Window.orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, -1)
    curve = steps.select(
        "threshold", F.coalesce(F.sum("tokens").over(above), F.lit(0)).alias("weak_passwords"),
        F.coalesce(F.sum("devices").over(above), F.lit(0)).alias("weak_devices"),
        F.sum("devices").over(Window.partitionBy()).alias("all"))
    share = F.when(F.col("all") > 0, F.lit(100.0) * F.col("weak_devices") / F.col("all"))
    return curve.select("threshold", "weak_passwords", "weak_devices", share.alias("weak_share_pct"))


def country_comparison(tables: BaseTables, a: str = "US", b: str = "IN", start=STUDY_START, end=STUDY_END, k: int = 20,
                       threshold: int = DEFAULT_WEAK_THRESHOLD) -> DataFrame:
    """(measure, item, value_a, value_b): two countries side by side, by their exact raw codes.

    Devices, mean number of passwords and share of weak devices have an empty
    item.  ``domain_leaks`` has a row for each base domain among the ``k`` most
    leaked of either country, by the rule of the focus country's report.
    """
    records = tables.records.where(F.col("country").isin(a, b) & in_period(start, end))
    sides = (F.col("country") == a, F.col("country") == b)
    facts = flag_weak_records(tables, threshold, records=records, kinds=("passwords",))
    totals = facts.agg(*[column for i, own in enumerate(sides) for column in (
        F.count_if(own).alias(f"n{i}"), F.avg(F.when(own, F.col("password_count"))).alias(f"mean{i}"),
        F.count_if(own & F.col("has_weak_password")).alias(f"weak{i}"))])

    def measure(name: str, *values: Column) -> Column:
        return F.struct(F.lit(name).alias("measure"), F.lit("").alias("item"),
                        *[v.cast("double").alias(c) for v, c in zip(values, ("value_a", "value_b"))])

    shares = [F.when(F.col(f"n{i}") > 0, F.lit(100.0) * F.col(f"weak{i}") / F.col(f"n{i}")) for i in (0, 1)]
    summary = totals.select(F.inline(F.array(
        measure("devices", F.col("n0"), F.col("n1")), measure("mean_passwords", F.col("mean0"), F.col("mean1")),
        measure("weak_pct", *shares))))

    devices = records.groupBy(F.col("id").alias("record_id")).agg(*[F.max(s).alias(c) for s, c in zip(sides, "ab")])
    leaks = tables.domain_names.where(present("domain")).join(devices, "record_id") \
        .groupBy(strict_base_domain(norm("domain")).alias("item")) \
        .agg(F.count_if("a").alias("value_a"), F.count_if("b").alias("value_b")).where(F.col("item").isNotNull())
    first = [top_k(leaks.where(F.col(c) > 0), k, c, "item") for c in ("value_a", "value_b")]
    domains = first[0].union(first[1]).distinct().select(
        F.lit("domain_leaks").alias("measure"), "item", *[F.col(c).cast("double") for c in ("value_a", "value_b")])
    return summary.union(domains)


# The same results stated as DuckDB SQL, written independently of the Spark code; tests compare the two.

WEAK_THRESHOLD_CURVE_SQL = f"""
WITH tokens AS (SELECT password, count(*) AS n FROM passwords WHERE password <> '' GROUP BY 1),
cohort AS (SELECT row_number() OVER () AS device, record_id FROM ({ANALYSIS_COHORT_SQL}) c),
devices AS (SELECT device, max(n) AS n FROM cohort LEFT JOIN passwords USING (record_id) LEFT JOIN tokens USING (password)
            GROUP BY 1),
steps AS (SELECT 0::BIGINT AS threshold UNION SELECT n FROM tokens)
SELECT threshold, (SELECT count(*) FROM tokens WHERE n > threshold) AS weak_passwords,
       (SELECT count(*) FROM devices WHERE n > threshold) AS weak_devices,
       100.0::DOUBLE * (SELECT count(*) FROM devices WHERE n > threshold) / (SELECT nullif(count(*), 0) FROM devices)
         AS weak_share_pct
FROM steps
"""

COUNTRY_COMPARISON_SQL = """
WITH weak AS (SELECT password FROM passwords WHERE password <> '' GROUP BY 1 HAVING count(*) > 500),
chosen AS (SELECT id, country FROM records
           WHERE country IN ('US', 'IN') AND timestamp BETWEEN DATE '2019-01-01' AND DATE '2022-12-31'),
facts AS (SELECT country, (SELECT count(*) FROM passwords p WHERE p.record_id = c.id) AS passwords,
                 c.id IN (SELECT record_id FROM passwords WHERE password IN (FROM weak) AND record_id IS NOT NULL) AS weak
          FROM chosen c),
per AS (SELECT s.country, count(f.country)::DOUBLE AS devices, avg(f.passwords) AS mean_passwords,
               100.0::DOUBLE * count(*) FILTER (f.weak) / nullif(count(f.country), 0) AS weak_pct
        FROM (VALUES ('US'), ('IN')) s(country) LEFT JOIN facts f USING (country) GROUP BY 1),
names AS (SELECT record_id, lower(trim(domain, ' ')) AS d FROM domain_names WHERE domain <> ''),
bases AS (SELECT record_id, split_part(d, '.', -2) || '.' || split_part(d, '.', -1) AS item
          FROM names WHERE regexp_full_match(d, '[a-z0-9.-]+') AND contains(d, '.')),
leaks AS (SELECT item, count(*) FILTER (record_id IN (SELECT id FROM chosen WHERE country = 'US')) AS a,
                 count(*) FILTER (record_id IN (SELECT id FROM chosen WHERE country = 'IN')) AS b
          FROM bases GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY a DESC, item) AS rank_a, row_number() OVER (ORDER BY b DESC, item) AS rank_b
           FROM leaks)
SELECT 'devices' AS measure, '' AS item, x.devices AS value_a, y.devices AS value_b
FROM per x, per y WHERE x.country = 'US' AND y.country = 'IN'
UNION ALL SELECT 'mean_passwords', '', x.mean_passwords, y.mean_passwords
FROM per x, per y WHERE x.country = 'US' AND y.country = 'IN'
UNION ALL SELECT 'weak_pct', '', x.weak_pct, y.weak_pct
FROM per x, per y WHERE x.country = 'US' AND y.country = 'IN'
UNION ALL SELECT 'domain_leaks', item, a, b FROM ranked WHERE (a > 0 AND rank_a <= 20) OR (b > 0 AND rank_b <= 20)
"""
