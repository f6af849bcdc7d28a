"""The whole study in one run, with its device facts computed and saved once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credscope.operators import facts, reports
from credscope.sources.tables import BaseTables, table_path

REPORT_KEYS = {
    "top_countries": "country_name",
    "top_service_domains": "base_domain",
    "top_base_domains": "base_domain",
    "top_weak_passwords": "password",
    "weak_flag_counts": "has_weak_password",
    "weak_share_by_country": "country",
    "ecosystem_exposure": "ecosystem",
    "password_count_stats": None,
    "password_count_histogram": "bin",
    "focus_weak_share": "label",
    "focus_top_domains": "base_domain",
}
"""The study's reports and the column that names their rows."""


def study_reports(saved: DataFrame, tables: BaseTables, country_codes: DataFrame,
                  ecosystem_domains: DataFrame) -> dict[str, DataFrame]:
    """The reports by name.  Those on cohorts read the ``saved`` facts and no child table."""
    devices = saved.withColumnRenamed("record_id", "id")
    return {
        "top_countries": reports.top_countries(saved, country_codes),
        "top_service_domains": reports.top_service_domains(tables.services),
        "top_base_domains": reports.top_base_domains(tables.domain_names),
        "top_weak_passwords": reports.top_weak_passwords(tables.passwords),
        "weak_flag_counts": reports.weak_flag_counts(saved),
        "weak_share_by_country": reports.weak_share_by_country(saved, country_codes),
        "ecosystem_exposure": reports.ecosystem_exposure(tables.services, ecosystem_domains),
        "password_count_stats": reports.password_count_stats(saved),
        "password_count_histogram": reports.password_count_histogram(saved),
        "focus_weak_share": reports.focus_weak_share(saved),
        "focus_top_domains": reports.focus_top_domains(devices, tables.domain_names),
    }


def measures(name: str, report: DataFrame, key: str | None) -> DataFrame:
    """(report, item, measure, value): one row per row of a report and numeric column other than its key."""
    numbers = [f.name for f in report.schema if isinstance(f.dataType, T.NumericType) and f.name != key]
    values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers])
    item = F.lit("") if key is None else F.col(key).cast("string")
    return report.select(F.lit(name).alias("report"), item.alias("item"), F.inline(values))


def study_report(tables: BaseTables, country_codes: DataFrame, ecosystem_domains: DataFrame, out_dir: str) -> DataFrame:
    """Save the device facts under ``out_dir`` and return all reports as one table of measures."""
    path = table_path(out_dir, "record_aggregates")
    facts.flag_weak_records(tables).write.mode("errorifexists").parquet(path)
    saved = tables.records.sparkSession.read.parquet(path)
    found = None
    for name, report in study_reports(saved, tables, country_codes, ecosystem_domains).items():
        rows = measures(name, report, REPORT_KEYS[name])
        found = rows if found is None else found.unionByName(rows)
    return found
