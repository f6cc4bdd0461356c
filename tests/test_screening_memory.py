"""Tests that lines are validated and written without buffering in task memory (synthetic data)."""

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from tallyhouse.plans.quality.cascade import quarantine_cascade
from tallyhouse.warehouse import VersionedTable
from tests.test_balance import event_log, read_final_plans

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_lines_are_validated_and_written_without_a_sort(
    spark, awkward_tables, as_if_large, tmp_path
):
    with event_log(spark, tmp_path / "log"):
        quarantine_cascade(spark, awkward_tables)
    write_plans = [
        plan for plan in read_final_plans(tmp_path / "log") if "WriteFiles" in plan
    ]
    assert write_plans
    assert not re.search(
        r"\) Sort\b.*\nInput .*transaction_line_nsid", "\n".join(write_plans)
    )


def test_write_restores_session_config(spark, settings, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id long", col("id") % 2)
    with pytest.raises(PySparkException):
        table.overwrite(
            spark.range(1).select(raise_error("full").cast("long").alias("id"))
        )
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None
    with settings({MAX_CONCURRENT_WRITERS_KEY: "1"}):
        table.overwrite(spark.range(9), ["0", "1"], expected_rows=9)
        assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "1"
