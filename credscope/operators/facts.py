"""Per-device facts: child-row counts, frequent (weak) tokens and the weak flag.

``device_facts`` unions the five child tables (only ``record_id`` and
numeric markers) and the device ids holding a weak token, and groups them
once by ``record_id``.  The aggregate is all-numeric, so Spark uses a hash
aggregate with map-side combining: a device with a huge number of child rows
costs one row per map task before the exchange, and no five-way join fan-out
is needed.  Records are then left-joined to the per-device counts; that side
is already partitioned by ``record_id``, so only the records are shuffled.
Child rows whose ``record_id`` is NULL or has no record find no record and
are not counted.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credscope.functions.columns import present
from credscope.operators.frequency import password_frequency
from credscope.schemas import CHILD_KINDS
from credscope.session import stored_once
from credscope.sources.tables import BaseTables

COUNT_COLUMN = {
    "passwords": "password_count",
    "domain_names": "domain_count",
    "services": "service_count",
    "usernames": "username_count",
    "email_addresses": "email_count",
}
"""Name of each child table's per-device count column."""

COUNT_COLUMNS = tuple(COUNT_COLUMN[k] for k in CHILD_KINDS)

DEFAULT_WEAK_THRESHOLD = 500


def child_counts(child: DataFrame, count_name: str) -> DataFrame:
    """(record_id, count_name): raw rows per record_id, NULL record_id included."""
    return child.groupBy("record_id").agg(F.count(F.lit(1)).alias(count_name))


def weak_passwords(passwords: DataFrame, threshold: int = DEFAULT_WEAK_THRESHOLD) -> DataFrame:
    """(password, occurrences, distinct_records) of tokens seen in more than ``threshold`` rows."""
    return password_frequency(passwords).where(F.col("occurrences") > F.lit(threshold))


def weak_tokens(passwords: DataFrame, threshold: int = DEFAULT_WEAK_THRESHOLD) -> DataFrame:
    """Just the weak tokens: a partial-aggregated count per token, filtered and stored."""
    return stored_once(passwords.where(present("password")).groupBy("password")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > F.lit(threshold)).select("password"), "weak-tokens")


def weak_device_ids(passwords: DataFrame, weak: DataFrame) -> DataFrame:
    """record_id of every passwords row holding a weak token (repeats kept).

    ``weak`` is a stored table, so Spark knows its size: a small one is
    broadcast and the large passwords table is not shuffled by token; a large
    one is joined by a shuffle with skew splitting.
    """
    return passwords.join(weak, "password", "left_semi").select("record_id")


def device_facts(tables: BaseTables, weak: DataFrame | None = None, records: DataFrame | None = None,
                 kinds: tuple[str, ...] = CHILD_KINDS, counts: dict[str, DataFrame] | None = None,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per record: raw scalars, five child counts and, with ``weak``, the weak flag.

    ``records`` may be a filtered subset of ``tables.records`` (a cohort); the
    counts still cover all child rows of the kept devices.  ``kinds`` limits
    the counts to some child tables, so a report that needs only the weak flag
    or the password count never scans the other tables.  ``counts`` may give,
    per kind, an already computed (record_id, <kind>_count) table (such as a
    stored ``agg_*`` table), used instead of scanning that child table.
    ``extra`` names further columns of the records to keep.
    """
    records = tables.records if records is None else records
    count_columns = tuple(COUNT_COLUMN[k] for k in kinds)
    zero = F.lit(0).cast("long")

    def part(df: DataFrame, hot: str | None, amount=None) -> DataFrame:
        amount = F.lit(1).cast("long") if amount is None else F.col(amount).cast("long")
        return df.select(
            "record_id",
            *[(amount if c == hot else zero).alias(c) for c in count_columns],
            (F.lit(1) if hot is None else F.lit(0)).alias("is_weak"))

    parts = []
    for kind in kinds:
        col = COUNT_COLUMN[kind]
        if counts is not None and kind in counts:
            parts.append(part(counts[kind], col, col))
        else:
            parts.append(part(tables.child(kind), col))
    if weak is not None:
        parts.append(part(weak_device_ids(tables.passwords, weak), None))

    own = ("record_id", "country", "timestamp", "device_ip_addr", *extra)
    cols = [*own, *count_columns]
    cols += ["has_weak_password"] if weak is not None else []
    base = records.select(F.col("id").alias("record_id"), "country", "timestamp", "device_ip_addr", *extra)
    if not parts:
        return base.select(*cols)
    per_device = functools.reduce(DataFrame.union, parts).groupBy("record_id").agg(
        *[F.sum(c).alias(c) for c in count_columns], F.max("is_weak").alias("is_weak"))
    joined = base.join(per_device, "record_id", "left")
    out = [F.col(c) for c in own]
    out += [F.coalesce(F.col(c), zero).alias(c) for c in count_columns]
    if weak is not None:
        out.append(F.coalesce(F.col("is_weak") == F.lit(1), F.lit(False)).alias("has_weak_password"))
    return joined.select(*out)


def record_aggregates(tables: BaseTables) -> DataFrame:
    """The fact table: records with their five raw child-row counts (0 when none)."""
    return device_facts(tables)


def flag_weak_records(tables: BaseTables, threshold: int = DEFAULT_WEAK_THRESHOLD,
                      records: DataFrame | None = None, kinds: tuple[str, ...] = CHILD_KINDS,
                      extra: tuple[str, ...] = ()) -> DataFrame:
    """The fact table plus a never-null ``has_weak_password``.

    The weak set is always computed over all passwords, even when ``records``
    restricts the devices reported.
    """
    return device_facts(tables, weak=weak_tokens(tables.passwords, threshold), records=records, kinds=kinds,
                        extra=extra)


def devices_without_credentials(tables: BaseTables) -> DataFrame:
    """(id, country, timestamp) of records with no child row of any kind.

    Device ids are combined before the shuffle, so a device with very many child rows costs one row per task.
    """
    ids = None
    for kind in CHILD_KINDS:
        part = tables.child(kind).select(F.col("record_id").alias("id")).where(F.col("id").isNotNull())
        ids = part if ids is None else ids.unionByName(part)
    return tables.records.join(ids.distinct(), "id", "left_anti").select("id", "country", "timestamp")


def within_device_password_reuse(passwords: DataFrame) -> DataFrame:
    """(record_id, password_rows, distinct_passwords, max_repeats) of devices repeating a token.

    Two aggregations, both keyed by device: first rows per (device, token)
    with map-side combining, then per device.
    """
    per_token = (passwords.where(present("password") & F.col("record_id").isNotNull())
                 .groupBy("record_id", "password").agg(F.count(F.lit(1)).alias("n")))
    per_device = per_token.groupBy("record_id").agg(
        F.sum("n").cast("long").alias("password_rows"),
        F.count(F.lit(1)).alias("distinct_passwords"),
        F.max("n").alias("max_repeats"))
    return per_device.where(F.col("distinct_passwords") < F.col("password_rows"))


# The same results stated as DuckDB SQL, written independently of the Spark code; tests compare the two.

def _agg_sql(table: str, count_name: str) -> str:
    return f"SELECT record_id, count(*) AS {count_name} FROM {table} GROUP BY record_id"


AGG_PASSWORDS_SQL = _agg_sql("passwords", "password_count")
AGG_DOMAINS_SQL = _agg_sql("domain_names", "domain_count")
AGG_SERVICES_SQL = _agg_sql("services", "service_count")
AGG_USERNAMES_SQL = _agg_sql("usernames", "username_count")
AGG_EMAILS_SQL = _agg_sql("email_addresses", "email_count")

RECORD_AGGREGATES_SQL = """
SELECT r.id AS record_id, r.country, r.timestamp, r.device_ip_addr,
  coalesce((SELECT count(*) FROM passwords c WHERE c.record_id = r.id), 0) AS password_count,
  coalesce((SELECT count(*) FROM domain_names c WHERE c.record_id = r.id), 0) AS domain_count,
  coalesce((SELECT count(*) FROM services c WHERE c.record_id = r.id), 0) AS service_count,
  coalesce((SELECT count(*) FROM usernames c WHERE c.record_id = r.id), 0) AS username_count,
  coalesce((SELECT count(*) FROM email_addresses c WHERE c.record_id = r.id), 0) AS email_count
FROM records r
"""

WEAK_PASSWORDS_SQL = """
SELECT password, count(*) AS occurrences, count(DISTINCT record_id) AS distinct_records
FROM passwords WHERE password IS NOT NULL AND password <> ''
GROUP BY 1 HAVING count(*) > 500
"""

FLAG_WEAK_RECORDS_SQL = f"""
WITH facts AS ({RECORD_AGGREGATES_SQL}),
weak AS (SELECT password FROM passwords WHERE password IS NOT NULL AND password <> ''
         GROUP BY 1 HAVING count(*) > 500)
SELECT f.*, EXISTS (SELECT 1 FROM passwords p JOIN weak w USING (password)
                    WHERE p.record_id = f.record_id) AS has_weak_password
FROM facts f
"""

DEVICES_WITHOUT_CREDENTIALS_SQL = """
SELECT id, country, timestamp FROM records r
WHERE NOT EXISTS (SELECT 1 FROM passwords c WHERE c.record_id = r.id)
  AND NOT EXISTS (SELECT 1 FROM domain_names c WHERE c.record_id = r.id)
  AND NOT EXISTS (SELECT 1 FROM services c WHERE c.record_id = r.id)
  AND NOT EXISTS (SELECT 1 FROM usernames c WHERE c.record_id = r.id)
  AND NOT EXISTS (SELECT 1 FROM email_addresses c WHERE c.record_id = r.id)
"""

WITHIN_DEVICE_PASSWORD_REUSE_SQL = """
WITH t AS (SELECT record_id, password, count(*) AS n FROM passwords
           WHERE record_id IS NOT NULL AND password IS NOT NULL AND password <> '' GROUP BY 1, 2)
SELECT record_id, sum(n)::BIGINT AS password_rows, count(*) AS distinct_passwords, max(n) AS max_repeats
FROM t GROUP BY 1 HAVING count(*) < sum(n)
"""
