"""Test that corpus jobs expressible in SQL match their DuckDB reference queries."""

import os

import duckdb
import pyarrow as pa
import pytest

from tests.support import assert_same_rows
from tonemill.llm import jobs, jobs_sql

SQL_BY_JOB = {
    jobs.near_duplicate_groups: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.benchmark_contamination: jobs_sql.BENCHMARK_CONTAMINATION,
    jobs.repeated_line_runs: jobs_sql.REPEATED_LINE_RUNS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
@pytest.mark.parametrize(
    "tables", ["sf0.01", pytest.param("odd", marks=pytest.mark.exhaustive)]
)
def test_job_matches_reference_sql(spark, data_root, tables, job):
    data_dir = f"{data_root}/{tables}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"there is no {data_dir}")
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(SQL_BY_JOB[job]))
    assert_same_rows(job(spark, data_dir), expected)
