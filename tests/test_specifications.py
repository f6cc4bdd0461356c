"""Check that each job with a SQL specification returns the same result as that SQL."""

from pathlib import Path

import pytest

import tallyhouse
from tallyhouse.jobs import discover_jobs
from tallyhouse.specs import render_spec_sql
from tests.comparing import assert_matches_sql, plan

JOBS = discover_jobs()
JOBS_WITH_SQL_SPEC = sorted(
    JOBS.keys() & {p.stem for p in Path(tallyhouse.__file__).parent.rglob("*.sql")}
)

# Jobs whose output includes run IDs or timestamps, mapped to (spec name, columns to exclude).
JOBS_WITH_PARTIAL_SPEC = {
    "ingest_directory": (
        "run_outcomes",
        ["run_id", "start_time", "end_time", "error_message"],
    ),
    "audit_table_load": ("committed_loads", ["run_id", "start_time", "end_time"]),
    "snapshot_replace": ("last_line_snapshot", ["run_id", "ingestion_timestamp"]),
}
ALL = [*JOBS_WITH_SQL_SPEC, *JOBS_WITH_PARTIAL_SPEC]


def assert_meets_specification(spark, job_name: str, tables_path: str) -> None:
    spec_name, excluded_columns = JOBS_WITH_PARTIAL_SPEC.get(job_name, (job_name, []))
    assert_matches_sql(
        JOBS[job_name](spark, tables_path).drop(*excluded_columns),
        render_spec_sql(spec_name),
        tables_path,
    )


def test_sales_fact_matches_spec_when_largest_transaction_is_salted(
    spark, awkward_tables
):
    assert "_salt" in plan(JOBS["mart"](spark, awkward_tables, "sales_fact"))
    assert_meets_specification(spark, "sales_fact", awkward_tables)
