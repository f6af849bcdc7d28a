"""One entry point per query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a store folder holding the base tables as
``<table>.parquet`` (plus the ``record_files`` drop listing and the two
lookups).  Each job reads what it needs lazily and returns the operator's
DataFrame with its default parameters; nothing is collected.  Jobs that
write take a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credscope.operators import (
    clean, comparisons, cooccurrence, facts, field_profile, files, frequency, graph, lookalikes, profiles, publishable,
    reports, sketches,
)
from credscope.operators.files import DEFAULT_START, contiguous_run, numbered_listing
from credscope.plans import exports, exposure_change, ingest, maintenance, setup, study, withdraw
from credscope.plans.store import Store
from credscope.schemas import BASE_TABLES, CHILD_KINDS, CHILD_VALUE_COLUMN, PROCESSED_FILES
from credscope.session import checkpoint_root, fresh_work_dir
from credscope.sources.tables import (
    load_base_tables, load_country_codes, load_ecosystem_domains, load_ledger, load_record_files, read_table,
    table_path,
)


def _tables(spark: SparkSession, data_dir: str):
    return load_base_tables(spark, data_dir)


# Cleaning

def domain_names_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.domain_names_clean(read_table(spark, data_dir, "domain_names"))


def email_addresses_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.email_addresses_clean(read_table(spark, data_dir, "email_addresses"))


def passwords_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.passwords_clean(read_table(spark, data_dir, "passwords"))


# Per-device facts

def agg_passwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.child_counts(read_table(spark, data_dir, "passwords"), "password_count")


def agg_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.child_counts(read_table(spark, data_dir, "domain_names"), "domain_count")


def agg_services(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.child_counts(read_table(spark, data_dir, "services"), "service_count")


def agg_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.child_counts(read_table(spark, data_dir, "usernames"), "username_count")


def agg_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.child_counts(read_table(spark, data_dir, "email_addresses"), "email_count")


def record_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.record_aggregates(_tables(spark, data_dir))


def weak_passwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.weak_passwords(read_table(spark, data_dir, "passwords"))


def flag_weak_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.flag_weak_records(_tables(spark, data_dir))


def devices_without_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.devices_without_credentials(_tables(spark, data_dir))


def within_device_password_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.within_device_password_reuse(read_table(spark, data_dir, "passwords"))


# Frequency views

def vw_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.top_domains(read_table(spark, data_dir, "domain_names"))


def vw_password_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.password_frequency(read_table(spark, data_dir, "passwords"))


def vw_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.country_stats(read_table(spark, data_dir, "records"))


def vw_service_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.service_usage(read_table(spark, data_dir, "services"))


def vw_service_host_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.service_host_usage(read_table(spark, data_dir, "services"))


def vw_service_domain_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.service_domain_usage(read_table(spark, data_dir, "services"))


def vw_domain_base_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.domain_base_usage(read_table(spark, data_dir, "domain_names"))


def service_scheme_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.service_scheme_exposure(read_table(spark, data_dir, "services"))


def service_cooccurrence_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 pairs of service base domains that are together on the most devices."""
    return cooccurrence.top_cooccurring_domains(read_table(spark, data_dir, "services"))


def lookalike_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed domains one character away from a far more common one: phishing, typing errors, damaged values."""
    return lookalikes.lookalike_domains(read_table(spark, data_dir, "domain_names"))


def weak_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak passwords and devices at every possible threshold, to judge how far the study depends on its own."""
    return comparisons.weak_threshold_curve(_tables(spark, data_dir))


def country_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The United States and India by devices, passwords, weak share and most exposed domains."""
    return comparisons.country_comparison(_tables(spark, data_dir))


def publishable_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device counts by country, year and keyboard, merged where fewer than ten devices would show."""
    return publishable.publishable_group_counts(_tables(spark, data_dir))


def username_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.username_frequency(read_table(spark, data_dir, "usernames"))


def email_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.email_frequency(read_table(spark, data_dir, "email_addresses"))


def email_provider_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.email_provider_frequency(read_table(spark, data_dir, "email_addresses"))


# Reports

def analysis_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.analysis_cohort(_tables(spark, data_dir))


def with_country_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.record_country_names(read_table(spark, data_dir, "records"), load_country_codes(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_countries(read_table(spark, data_dir, "records"), load_country_codes(spark, data_dir))


def top_country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_country_share(read_table(spark, data_dir, "records"), load_country_codes(spark, data_dir))


def top_service_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_service_domains(read_table(spark, data_dir, "services"))


def top_base_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_base_domains(read_table(spark, data_dir, "domain_names"))


def top_weak_passwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_weak_passwords(read_table(spark, data_dir, "passwords"))


def weak_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weak_flag_counts(_tables(spark, data_dir))


def weak_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weak_share_by_country(_tables(spark, data_dir), load_country_codes(spark, data_dir))


def weak_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weak_share_by_year(_tables(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_trend(_tables(spark, data_dir))


def ecosystem_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ecosystem_exposure(read_table(spark, data_dir, "services"), load_ecosystem_domains(spark, data_dir))


def country_ecosystem_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_ecosystem_exposure(read_table(spark, data_dir, "services"),
                                              read_table(spark, data_dir, "records"),
                                              load_ecosystem_domains(spark, data_dir))


def focus_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.focus_cohort(_tables(spark, data_dir))


def password_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.password_count_stats(_tables(spark, data_dir))


def password_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.password_count_histogram(_tables(spark, data_dir))


def focus_weak_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.focus_weak_share(_tables(spark, data_dir))


def focus_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.focus_top_domains(read_table(spark, data_dir, "records"), read_table(spark, data_dir, "domain_names"))


def top_domains_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_domains_per_country(read_table(spark, data_dir, "services"), read_table(spark, data_dir, "records"))


def weak_share_by_service_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weak_share_by_service_domain(_tables(spark, data_dir))


def shared_ip_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shared_ip_devices(read_table(spark, data_dir, "records"))


def ip_block_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ip_block_exposure(_tables(spark, data_dir))


def weak_password_country_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weak_password_country_spread(read_table(spark, data_dir, "passwords"),
                                                read_table(spark, data_dir, "records"))


def weak_password_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weak_password_first_seen(read_table(spark, data_dir, "passwords"),
                                            read_table(spark, data_dir, "records"))


def country_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_value_audit(read_table(spark, data_dir, "records"), load_country_codes(spark, data_dir))


# Drop folder and files

def _drop(spark: SparkSession, data_dir: str):
    return load_record_files(spark, data_dir), load_ledger(spark, data_dir)


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    record_files, ledger = _drop(spark, data_dir)
    return files.pending_files(record_files, ledger)


def validate_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    record_files, _ = _drop(spark, data_dir)
    return files.validate_files(record_files)


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    record_files, _ = _drop(spark, data_dir)
    return files.late_files(record_files)


def file_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in the drop's file numbers, each of which ends a load, with the files waiting behind it."""
    return files.file_number_gaps(*_drop(spark, data_dir))


def drop_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields that the drop's files carry, to notice ignored fields and format changes before loading."""
    return field_profile.drop_field_profile(load_record_files(spark, data_dir))


def file_arrival_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    record_files, _ = _drop(spark, data_dir)
    return files.file_arrival_daily(record_files)


def failed_files_in_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    record_files, ledger = _drop(spark, data_dir)
    return files.failed_files_in_drop(record_files, ledger)


def duplicate_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    record_files, _ = _drop(spark, data_dir)
    return files.duplicate_device_ids(record_files, read_table(spark, data_dir, "records"))


# Writing jobs: each writes into a fresh folder under the shared checkpoint folder
# and returns what it reads back.

def _fresh_store(spark: SparkSession, data_dir: str, label: str):
    return Store(spark, fresh_work_dir(spark, label), base_dir=data_dir)


def _run_ingest(spark: SparkSession, data_dir: str, label: str):
    store = _fresh_store(spark, data_dir, label)
    summary = ingest.ingest_drop(store, load_record_files(spark, data_dir))
    return store, summary


def ingest_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drop into a fresh store over the given tables; one summary row."""
    _, summary = _run_ingest(spark, data_dir, "ingest")
    return summary


def insert_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records rows an ingest run appended, with their source file."""
    store, _ = _run_ingest(spark, data_dir, "insert-new-records")
    added = store.increments("records")
    if added is None:
        added = store.table("records").limit(0).withColumn("filename", F.lit(None).cast("string"))
    return added.select("id", *ingest.RECORD_FIELDS, "filename")


def explode_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """The child rows an ingest run appended: (child_table, filename, position, id, record_id, value)."""
    store, _ = _run_ingest(spark, data_dir, "explode-children")
    parts = [spark.createDataFrame([], "child_table string, filename string, position int, id bigint, "
                                       "record_id bigint, value string")]
    for kind in CHILD_KINDS:
        inc = store.increments(kind)
        if inc is not None:
            parts.append(inc.select(F.lit(kind).alias("child_table"), "filename", "position", "id", "record_id",
                                    F.col(CHILD_VALUE_COLUMN[kind]).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upsert_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file ledger after an ingest run: earlier rows, with this run's outcomes replacing theirs."""
    store, _ = _run_ingest(spark, data_dir, "upsert-ledger")
    outcomes = store.increments("processed_files")
    ledger = read_table(spark, data_dir, "processed_files")
    if outcomes is None:
        return ledger
    return ingest.upsert_ledger(ledger, outcomes.select(*PROCESSED_FILES.fieldNames()))


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest in three batches, stop the run inside the second, restart; final table sizes.

    The first run commits one batch and is stopped after writing two tables
    of the next one (no ledger rows, no commit); the second run completes.
    """
    record_files = load_record_files(spark, data_dir)
    run_size = contiguous_run(numbered_listing(record_files), DEFAULT_START).count()
    per_batch = max(1, -(-run_size // 3))
    store = _fresh_store(spark, data_dir, "ingest-restart")
    ingest.ingest_drop(store, record_files, max_files_per_batch=per_batch, max_batches=1)
    try:
        ingest.ingest_drop(store, record_files, max_files_per_batch=per_batch, stop_after_tables=2)
    except ingest.IngestStopped:
        pass
    ingest.ingest_drop(store, record_files, max_files_per_batch=per_batch)
    return store.row_counts().select("table_name", F.col("row_count").cast("long"))


def retry_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drop's files that failed in an earlier run, which normal runs skip for ever."""
    return ingest.retry_failed_files(_fresh_store(spark, data_dir, "retry"), load_record_files(spark, data_dir))


def withdraw_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drop, then take back the files delivered from 10 to 14 July 2025; what became of each id."""
    store, _ = _run_ingest(spark, data_dir, "withdraw")
    utc = dt.timezone.utc
    return withdraw.withdraw_delivery(store, load_record_files(spark, data_dir),
                                      dt.datetime(2025, 7, 10, tzinfo=utc), dt.datetime(2025, 7, 15, tzinfo=utc))


def set_up_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set a whole study up from the drop alone, in a new folder and a database named like it."""
    folder = fresh_work_dir(spark, "new-study")
    return setup.set_up_study(load_record_files(spark, data_dir), folder, folder.rsplit("/", 1)[1].replace("-", "_"))


def drop_exposure_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaked rows and devices per service base domain before and after loading the drop."""
    record_files, ledger = _drop(spark, data_dir)
    return exposure_change.drop_exposure_change(record_files, read_table(spark, data_dir, "services"), ledger)


def study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tables of the study in one run, the cohort reports from the saved fact table."""
    return study.study_report(_tables(spark, data_dir), load_country_codes(spark, data_dir),
                              load_ecosystem_domains(spark, data_dir), fresh_work_dir(spark, "study"))


def export_for_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the derived tables and views as text files, and measure them as read back."""
    return exports.export_for_dashboards(_tables(spark, data_dir), fresh_work_dir(spark, "exports"))


def refresh_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drop, rewrite record_aggregates and weak_passwords over the updated tables, read them back."""
    store, _ = _run_ingest(spark, data_dir, "refresh")
    derived = maintenance.derived_tables(store.base_tables())
    out = f"{store.work_dir}/derived"
    for name in ("weak_passwords", "record_aggregates"):
        derived[name].write.mode("errorifexists").parquet(table_path(out, name))
    return spark.read.parquet(table_path(out, "record_aggregates"))


def table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.table_health(spark, data_dir)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.check_constraints({n: read_table(spark, data_dir, n) for n in BASE_TABLES})


def purge_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge records captured before 2019-01-01 into a fresh folder; per-table counts."""
    return maintenance.purge_records({n: read_table(spark, data_dir, n) for n in BASE_TABLES}, "2019-01-01",
                 fresh_work_dir(spark, "purge"))


def build_derived_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.build_derived_tables(_tables(spark, data_dir), fresh_work_dir(spark, "derived"))


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and register the derived tables and views in a new database named like its folder."""
    location = fresh_work_dir(spark, "published")
    return maintenance.publish_tables(spark, data_dir, location, location.rsplit("/", 1)[1].replace("-", "_"))


# Sketches, graph components and profiles

def approx_distinct_devices_per_service_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_devices_per_service_domain(read_table(spark, data_dir, "services"))


def approx_distinct_passwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_passwords(read_table(spark, data_dir, "passwords"))


def approx_top_passwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_passwords(read_table(spark, data_dir, "passwords"))


def approx_password_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_password_count_quantiles(_tables(spark, data_dir))


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return graph.identity_components(read_table(spark, data_dir, "records"), read_table(spark, data_dir, "usernames"),
                                     read_table(spark, data_dir, "email_addresses"))


def password_reuse_components(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return graph.password_reuse_components(read_table(spark, data_dir, "records"),
                                           read_table(spark, data_dir, "passwords"))


def device_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return profiles.device_profile_clusters(_tables(spark, data_dir))
