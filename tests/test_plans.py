"""Tests for physical plan properties that matter at scale but have no effect on small data."""

import re

import pytest
from pyspark.sql import DataFrame

from tallyhouse.jobs import discover_jobs
from tallyhouse.model import SALES
from tallyhouse.operators.records import parse_typed_records
from tallyhouse.operators.similarity import edit_distance_join
from tallyhouse.plans.incremental.current import join_current_lines
from tallyhouse.plans.io import open_tables
from tallyhouse.sources.archive import Archive
from tests.comparing import plan, collect_sorted

JOBS = discover_jobs()

# HotSpot does not JIT-compile methods above this bytecode size, so they run several times slower.
MAX_JIT_METHOD_BYTES = 8000


def get_scanned_columns(df: DataFrame) -> list[list[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan(df))
    return [re.findall(r"(\w+):", schema) for schema in schemas]


def test_staging_pushes_down_filters_and_does_not_shuffle(spark, sample_tables):
    plan_text = plan(
        JOBS["stg_transactionline"](spark, sample_tables).filter("item_nsid = 1")
    )
    assert "Exchange" not in plan_text
    assert "EqualTo(item_nsid,1)" in plan_text


def test_quality_report_reads_only_key_columns_and_has_no_joins(spark, sample_tables):
    report_df = JOBS["quality_report"](spark, sample_tables)
    assert max(map(len, get_scanned_columns(report_df))) == 2
    assert "Join" not in plan(report_df)
    assert plan(report_df, "simple").count("Exchange") == 2


def test_key_profile_scans_each_table_once(spark, sample_tables):
    scans = get_scanned_columns(JOBS["key_profile_all"](spark, sample_tables))
    assert sorted(scans) == sorted(map(list, SALES.view_keys.values()))


def test_report_does_not_scan_unused_dimensions(spark, sample_tables):
    plan_text = plan(JOBS["open_order_backlog"](spark, sample_tables))
    assert "raw_subsidiary" in plan_text
    assert not re.search("raw_item|raw_customer", plan_text)


def test_header_join_shuffles_and_sorts_lines_once(spark, awkward_tables, as_if_large):
    tables = open_tables(spark, awkward_tables)
    headers_df = tables.raw("transaction").select("transaction_nsid").distinct()
    unsalted_df, salted_df = (
        join_current_lines(tables, headers_df, "inner", hot_keys)
        for hot_keys in ({}, {1: 3})
    )
    plan_text = plan(unsalted_df, "simple")
    # The second shuffle and sort are on the header side of the join.
    assert (plan_text.count("Exchange "), plan_text.count("Sort [")) == (2, 2)
    assert collect_sorted(unsalted_df.select(salted_df.columns)) == collect_sorted(
        salted_df
    )


@pytest.mark.parametrize("job", ["top_customers", "audit_sample"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_tables, job):
    assert re.search(
        "WindowGroupLimit.*Partial", plan(JOBS[job](spark, sample_tables), "simple")
    )


def test_edit_distance_join_does_not_broadcast_signatures(spark):
    strings_df = spark.range(3).selectExpr("string(id)")
    joins = re.findall(
        r"(\w+) \[signature.*Inner",
        plan(edit_distance_join(strings_df, strings_df), "simple"),
    )
    assert joins == ["SortMergeJoin"]


@pytest.mark.parametrize("entity", ["transaction", "transactionline", "fx_avg_rate"])
def test_record_parsing_codegen_stays_below_jit_limit(
    spark, sample_tables, settings, entity
):
    archive = Archive.open(spark, sample_tables, SALES.only(entity))
    with settings({"spark.sql.adaptive.enabled": "false"}):
        generated_code = plan(
            parse_typed_records(archive.records(archive.files), SALES.entity(entity)),
            "codegen",
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < MAX_JIT_METHOD_BYTES
    )
