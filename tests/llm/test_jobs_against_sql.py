"""Check that jobs expressible in SQL match DuckDB's results on the same sample documents."""

import duckdb
import pytest

from cardmart.llm import jobs
from cardmart.plans.sql import load_job_sql
from tests.support import assert_same_as_sql, get_sample_folder

JOBS = [
    jobs.find_exact_duplicates,
    jobs.find_near_duplicates,
    jobs.audit_repeated_passages,
    jobs.audit_repeated_bytes,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, job):
    folder = get_sample_folder("sf0.001")
    conn = duckdb.connect()
    conn.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    result_df = job(spark, folder)
    assert {dtype for _, dtype in result_df.dtypes} <= {"bigint", "boolean", "string"}
    assert_same_as_sql(result_df, conn, load_job_sql(job))
