"""Store maintenance: health, constraint audit, purge, derived tables and publishing.

Jobs that write never overwrite a table they read: outputs go to a new
location, and results are read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credscope.operators import clean, facts, frequency
from credscope.operators.reports import as_date
from credscope.plans.concurrency import run_all
from credscope.plans.store import _path_exists
from credscope.schemas import BASE_TABLES, CHILD_KINDS
from credscope.sources.tables import BaseTables, load_base_tables, table_path

DERIVED_TABLES = (
    "agg_passwords", "agg_domains", "agg_services", "agg_usernames", "agg_emails",
    "domain_names_clean", "email_addresses_clean", "passwords_clean", "record_aggregates", "weak_passwords",
)

VIEWS = (
    "vw_top_domains", "vw_password_frequency", "vw_country_stats", "vw_service_usage",
    "vw_service_host_usage", "vw_service_domain_usage", "vw_domain_base_usage",
)

_AGG_NAMES = {
    "passwords": ("agg_passwords", "password_count"),
    "domain_names": ("agg_domains", "domain_count"),
    "services": ("agg_services", "service_count"),
    "usernames": ("agg_usernames", "username_count"),
    "email_addresses": ("agg_emails", "email_count"),
}


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _count_as(df: DataFrame, **labels) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "row_count")


def init_tables(spark: SparkSession, root: str) -> list[str]:
    """Create each of the seven base tables that does not exist yet, empty; returns the names created.

    Existing tables are left untouched.
    """
    from credscope.schemas import table_schema
    created = []
    for name in BASE_TABLES:
        path = table_path(root, name)
        if not _path_exists(spark, path):
            spark.createDataFrame([], table_schema(name)).write.mode("errorifexists").parquet(path)
            created.append(name)
    return created


def table_health(spark: SparkSession, root: str, names=BASE_TABLES) -> DataFrame:
    """(table_name, present, row_count) for each expected table of a store folder."""
    parts = []
    for name in names:
        path = table_path(root, name)
        if _path_exists(spark, path):
            parts.append(_count_as(spark.read.parquet(path), table_name=name).select(
                "table_name", F.lit(True).alias("present"), "row_count"))
        else:
            parts.append(spark.range(1).select(F.lit(name).alias("table_name"), F.lit(False).alias("present"),
                                               F.lit(None).cast("long").alias("row_count")))
    return _union_all(parts)


def _key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL plus all rows of keys occurring more than once."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = per_key.where(F.col(key).isNull() | (F.col("n") > F.lit(1)))
    return bad.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, violations): primary keys, foreign keys and the one NOT NULL rule."""
    parts = []
    for name, key in [("records", "id")] + [(k, "id") for k in CHILD_KINDS] + [("processed_files", "filename")]:
        parts.append(_key_violations(tables[name], key).select(
            F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), "violations"))
    record_ids = tables["records"].select(F.col("id").alias("record_id"))
    for kind in CHILD_KINDS:
        orphans = tables[kind].where(F.col("record_id").isNotNull()).join(record_ids, "record_id", "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(kind).alias("table_name"), F.lit("foreign_key").alias("rule"), "violations"))
    parts.append(tables["processed_files"].agg(F.count_if(F.col("success").isNull()).alias("violations")).select(
        F.lit("processed_files").alias("table_name"), F.lit("not_null").alias("rule"), "violations"))
    return _union_all(parts)


def purge_records(tables: dict[str, DataFrame], before, out_dir: str) -> DataFrame:
    """Remove records captured before ``before`` and their child rows; write the kept rows to ``out_dir``.

    Returns (table_name, rows_removed, rows_kept), counted from the inputs
    and from what was written.  The ledger is copied unchanged.
    """
    records = tables["records"]
    removed = records.where(F.col("timestamp").isNotNull() & (F.col("timestamp") < as_date(before)))
    removed_ids = removed.select(F.col("id").alias("record_id"))
    kept = {"records": records.join(removed.select("id"), "id", "left_anti")}
    for kind in CHILD_KINDS:
        kept[kind] = tables[kind].join(removed_ids, "record_id", "left_anti")
    kept["processed_files"] = tables["processed_files"]
    spark = records.sparkSession
    run_all([lambda d=kept[name], p=table_path(out_dir, name): d.write.mode("errorifexists").parquet(p)
             for name in BASE_TABLES])
    parts = []
    for name in BASE_TABLES:
        path = table_path(out_dir, name)
        before_n = _count_as(tables[name], table_name=name).withColumnRenamed("row_count", "n_before")
        after_n = _count_as(spark.read.parquet(path), table_name=name).withColumnRenamed("row_count", "rows_kept")
        parts.append(before_n.join(after_n, "table_name").select(
            "table_name", (F.col("n_before") - F.col("rows_kept")).alias("rows_removed"), "rows_kept"))
    return _union_all(parts)


def derived_tables(tables: BaseTables, threshold: int = facts.DEFAULT_WEAK_THRESHOLD,
                   counts: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The ten derived tables as DataFrames (record_aggregates carries the weak flag).

    With ``counts`` (the stored per-kind count tables), record_aggregates is
    built from them instead of from the child tables.
    """
    out = {}
    for kind, (name, col) in _AGG_NAMES.items():
        out[name] = facts.child_counts(tables.child(kind), col)
    out["domain_names_clean"] = clean.domain_names_clean(tables.domain_names)
    out["email_addresses_clean"] = clean.email_addresses_clean(tables.email_addresses)
    out["passwords_clean"] = clean.passwords_clean(tables.passwords)
    out["record_aggregates"] = facts.device_facts(
        tables, weak=facts.weak_tokens(tables.passwords, threshold), counts=counts)
    out["weak_passwords"] = facts.weak_passwords(tables.passwords, threshold)
    return out


def _write_derived(tables: BaseTables, path_of, threshold: int, skip=frozenset()) -> list[str]:
    """Write the derived tables to ``path_of(name)``, except those in ``skip``.

    The fact table is built from the stored count tables (one row per device
    and kind, not every child row) as soon as those are written, while the
    cleaned tables and weak tokens are written alongside.
    """
    spark = tables.records.sparkSession
    first = derived_tables(tables, threshold)
    first.pop("record_aggregates")
    agg_names = [name for name, _ in _AGG_NAMES.values()]

    def write(name: str, df: DataFrame) -> None:
        if name not in skip:
            df.write.mode("errorifexists").parquet(path_of(name))

    def counts_then_facts() -> None:
        run_all([lambda n=n: write(n, first[n]) for n in agg_names])
        stored = {kind: spark.read.parquet(path_of(name)) for kind, (name, _) in _AGG_NAMES.items()}
        write("record_aggregates", derived_tables(tables, threshold, counts=stored)["record_aggregates"])

    others = [n for n in first if n not in agg_names]
    run_all([counts_then_facts] + [lambda n=n: write(n, first[n]) for n in others], max_parallel=len(others) + 1)
    return [n for n in DERIVED_TABLES if n not in skip]


def views(tables: BaseTables) -> dict[str, DataFrame]:
    """The seven frequency views over the current base tables."""
    return {
        "vw_top_domains": frequency.top_domains(tables.domain_names),
        "vw_password_frequency": frequency.password_frequency(tables.passwords),
        "vw_country_stats": frequency.country_stats(tables.records),
        "vw_service_usage": frequency.service_usage(tables.services),
        "vw_service_host_usage": frequency.service_host_usage(tables.services),
        "vw_service_domain_usage": frequency.service_domain_usage(tables.services),
        "vw_domain_base_usage": frequency.domain_base_usage(tables.domain_names),
    }


def build_derived_tables(tables: BaseTables, out_dir: str,
                         threshold: int = facts.DEFAULT_WEAK_THRESHOLD) -> DataFrame:
    """Write the ten derived tables under ``out_dir``; (table_name, row_count) read back."""
    spark = tables.records.sparkSession
    _write_derived(tables, lambda name: table_path(out_dir, name), threshold)
    return _union_all([_count_as(spark.read.parquet(table_path(out_dir, name)), table_name=name)
                       for name in DERIVED_TABLES])


def _next_version(spark: SparkSession, location: str, name: str) -> int:
    """A number above every version folder present, also those of writes that were cut short."""
    from credscope.plans.store import _list_names
    started = [int(v.split("=", 1)[1]) for v in _list_names(spark, f"{location.rstrip('/')}/{name}")
               if v.startswith("version=")]
    return max(started, default=-1) + 1


def _versions(spark: SparkSession, location: str, name: str) -> list[int]:
    from credscope.plans.store import _list_names
    folder = f"{location.rstrip('/')}/{name}"
    return sorted(int(v.split("=", 1)[1]) for v in _list_names(spark, folder)
                  if v.startswith("version=") and _path_exists(spark, f"{folder}/{v}/_SUCCESS"))


def published_path(spark: SparkSession, location: str, name: str) -> str | None:
    """Folder of the latest complete version of a published table, if any."""
    versions = _versions(spark, location, name)
    return f"{location.rstrip('/')}/{name}/version={versions[-1]}" if versions else None


_HOST = r"lower(substring_index(regexp_replace(service_url, '^https?://', ''), '/', 1))"
_WITHOUT_PREFIX = r"regexp_replace({name}, '^(www|m|login|accounts)[.]', '')"
_FREQUENCY_VIEW = """SELECT {key} AS {name}, count(*) AS {count}, count(DISTINCT record_id) AS distinct_records
FROM {table} WHERE {column} <> '' GROUP BY 1"""
_BASE_VIEW = """SELECT base_domain, count(*) AS leak_count, count(DISTINCT record_id) AS distinct_records FROM (
  SELECT record_id, CASE WHEN size(filter(slice(labels, -2, 2), label -> label <> '')) = 2
                         THEN concat_ws('.', slice(labels, -2, 2)) ELSE name END AS base_domain
  FROM (SELECT *, if(contains(name, '.'), split(name, '[.]'), array()) AS labels
        FROM (SELECT record_id, {name} AS name FROM {table} WHERE {column} <> '') n WHERE name <> '') l) b
GROUP BY 1"""


def view_definitions(data_dir: str) -> dict[str, str]:
    """Spark SQL of the seven frequency views over the base tables in ``data_dir``, for a catalog that keeps them."""
    def table(name: str) -> str:
        return f"parquet.`{table_path(data_dir, name)}`"

    def view(source: str, column: str, key: str, name: str, count: str = "leak_count") -> str:
        return _FREQUENCY_VIEW.format(key=key, name=name, count=count, table=table(source), column=column)

    return {
        "vw_top_domains": view("domain_names", "domain", "lower(trim(domain))", "domain_clean"),
        "vw_password_frequency": view("passwords", "password", "password", "password", "occurrences"),
        "vw_country_stats": "SELECT coalesce(nullif(trim(country), ''), 'UNKNOWN') AS country_clean, count(*) AS record_count "
                            f"FROM {table('records')} GROUP BY 1",
        "vw_service_usage": view("services", "service_url", "lower(trim(service_url))", "service_clean"),
        "vw_service_host_usage": view("services", "service_url", _HOST, "host"),
        "vw_service_domain_usage": _BASE_VIEW.format(name=_WITHOUT_PREFIX.format(name=_HOST), table=table("services"),
                                                     column="service_url"),
        "vw_domain_base_usage": _BASE_VIEW.format(name=_WITHOUT_PREFIX.format(name="lower(trim(domain))"),
                                                  table=table("domain_names"), column="domain"),
    }


def publish_tables(spark: SparkSession, data_dir: str, location: str, database: str, refresh: bool = False,
                   threshold: int = facts.DEFAULT_WEAK_THRESHOLD) -> DataFrame:
    """Save the derived tables under ``location`` and register them and the seven views in a catalog database.

    Other sessions and BI tools find them by name.  Each saved table is a series of complete versions,
    ``<location>/<name>/version=<n>``, of which the catalog names the latest.
    An existing table is kept as it is unless ``refresh``; then a fresh
    computation is written as a new version (nothing is deleted).  Views always
    read the current base tables in ``data_dir``.  Returns (object_name, kind, row_count).
    """
    latest = {name: _versions(spark, location, name) for name in DERIVED_TABLES}
    target = {name: (v[-1] if v and not refresh else _next_version(spark, location, name)) for name, v in latest.items()}
    keep = frozenset(name for name, v in latest.items() if v and not refresh)
    _write_derived(load_base_tables(spark, data_dir), lambda name: f"{location.rstrip('/')}/{name}/version={target[name]}",
                   threshold, skip=keep)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    parts = []
    for name in DERIVED_TABLES:
        path = published_path(spark, location, name)
        if spark.catalog.tableExists(f"{database}.{name}"):
            spark.sql(f"ALTER TABLE {database}.{name} SET LOCATION '{path}'")
        else:
            spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
        parts.append(_count_as(spark.table(f"{database}.{name}"), object_name=name, kind="table"))
    for name, definition in view_definitions(data_dir).items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {definition}")
        parts.append(_count_as(spark.table(f"{database}.{name}"), object_name=name, kind="view"))
    return _union_all(parts)


# The same results stated as DuckDB SQL over the given tables; tests compare the two.

TABLE_HEALTH_SQL = """
SELECT * FROM (VALUES
  ('records', true, (SELECT count(*) FROM records)),
  ('passwords', true, (SELECT count(*) FROM passwords)),
  ('domain_names', true, (SELECT count(*) FROM domain_names)),
  ('services', true, (SELECT count(*) FROM services)),
  ('usernames', true, (SELECT count(*) FROM usernames)),
  ('email_addresses', true, (SELECT count(*) FROM email_addresses)),
  ('processed_files', true, (SELECT count(*) FROM processed_files))) t(table_name, present, row_count)
"""

_PK = "(SELECT coalesce(sum(n), 0)::BIGINT FROM (SELECT {k}, count(*) AS n FROM {t} GROUP BY {k}) x " \
      "WHERE {k} IS NULL OR n > 1)"
_FK = "(SELECT count(*) FROM {t} c WHERE c.record_id IS NOT NULL AND c.record_id NOT IN (SELECT id FROM records " \
      "WHERE id IS NOT NULL))"

CHECK_CONSTRAINTS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    [f"('{t}', 'primary_key', {_PK.format(t=t, k='id')})" for t in ("records",) + CHILD_KINDS]
    + [f"('processed_files', 'primary_key', {_PK.format(t='processed_files', k='filename')})"]
    + [f"('{t}', 'foreign_key', {_FK.format(t=t)})" for t in CHILD_KINDS]
    + ["('processed_files', 'not_null', (SELECT count(*) FROM processed_files WHERE success IS NULL))"]
) + ") t(table_name, rule, violations)"
