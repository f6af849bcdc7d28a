"""Each query against its independently written DuckDB SQL, at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from credscope import jobs
from credscope.operators import (
     files,
)
from credscope.plans import maintenance
from tests.conftest import data_dir
from tests.duckdb_compare import assert_same_rows


FILE_CASES = [
    (jobs.pending_files, files.PENDING_FILES_SQL),
    (jobs.file_number_gaps, files.FILE_NUMBER_GAPS_SQL),
    (jobs.late_files, files.LATE_FILES_SQL),
    (jobs.table_health, maintenance.TABLE_HEALTH_SQL),
    (jobs.check_constraints, maintenance.CHECK_CONSTRAINTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", FILE_CASES, ids=[job.__name__ for job, _ in FILE_CASES])
def test_file_jobs_match_duckdb_sql(spark, job, sql, folder):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), sql, d)
