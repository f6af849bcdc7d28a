"""Plan properties: no Python UDFs or cross products, lookups broadcast, scans pruned and filtered."""

from __future__ import annotations

import re

import pytest

from credscope import jobs
from credscope.operators.files import validate_files
from credscope.plans.ingest import _pending_contents
from credscope.sources.tables import load_ledger, load_record_files
from tests.conftest import data_dir

READ_ONLY = [
    "agg_passwords", "record_aggregates", "flag_weak_records", "weak_passwords", "vw_top_domains",
    "vw_password_frequency", "vw_country_stats", "vw_service_usage", "vw_service_host_usage",
    "vw_service_domain_usage", "vw_domain_base_usage", "analysis_cohort", "with_country_name", "top_countries",
    "top_country_share", "top_service_domains", "weak_share_by_country", "ecosystem_exposure",
    "country_ecosystem_exposure", "focus_cohort", "password_count_stats", "password_count_histogram",
    "focus_weak_share", "focus_top_domains", "top_domains_per_country", "ip_block_exposure",
    "weak_password_country_spread", "country_value_audit", "pending_files", "late_files",
    "approx_top_passwords", "weak_share_by_service_domain", "weak_password_first_seen",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_udf_or_cross_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert not [f for f in FORBIDDEN if f in plan]


def test_lookups_are_broadcast(spark):
    for name in ("with_country_name", "ecosystem_exposure", "top_countries"):
        assert "BroadcastExchange" in _plan(getattr(jobs, name)(spark, data_dir("sf0.01"))), name


def test_scans_read_only_needed_columns_and_push_filters(spark):
    plan = _plan(jobs.focus_top_domains(spark, data_dir("sf0.01")))
    assert re.search(r"FileScan parquet \[id#\d+L,timestamp#\d+,country#\d+\]", plan)
    assert re.search(r"FileScan parquet \[record_id#\d+L,domain#\d+\]", plan)
    assert "EqualTo(country,US)" in plan and "(timestamp#" in plan


@pytest.fixture()
def small_broadcasts(spark):
    """Broadcasts of at most 20 kB, so that these tables behave like large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _final_plan(df) -> str:
    df.collect()
    return _plan(df)


def test_weak_tokens_leave_passwords_in_place(spark, small_broadcasts):
    plan = _final_plan(jobs.flag_weak_records(spark, data_dir("sf0.1")))
    assert "BroadcastHashJoin [password#" in plan
    assert "hashpartitioning(password#" not in plan


def test_file_contents_are_not_shuffled_to_find_files(spark, small_broadcasts):
    files, ledger = load_record_files(spark, data_dir("sf0.1")), load_ledger(spark, data_dir("sf0.1"))
    plan = _final_plan(validate_files(files).select("filename", "is_valid"))
    assert not re.search(r"hashpartitioning\(filename#\d+, \d+\)", plan)
    pending = _pending_contents(files, ledger, 414700, 414900)
    assert "hashpartitioning" not in _final_plan(pending)
