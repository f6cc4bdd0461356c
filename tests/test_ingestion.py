"""Tests for ingestion from folders. All files, including the malformed ones, are synthetic."""

import logging
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from tallyhouse.model import SALES
from tallyhouse.plans.ingestion.checked import get_findings_table, ingest_and_check
from tallyhouse.plans.ingestion.inspection import route_landing
from tallyhouse.plans.ingestion.rebuild import load_and_check
from tallyhouse.specs import render_spec_sql
from tallyhouse.warehouse import Warehouse
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_sorted,
)
from tests.made_up import generate_edge_case_deliveries, write_landing, write_tables


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def business(warehouse: Warehouse, entity: str) -> list[tuple]:
    return collect_sorted(
        warehouse.raw(entity).select(*warehouse.model.entity(entity).columns)
    )


class SimulatedCrash(BaseException):
    """Simulates process termination, which no exception handler gets to record."""


def test_landing_folder_routing_matches_archive_routing(
    spark, tmp_path, awkward_tables
):
    routes_df = route_landing(
        spark, write_landing(tmp_path, generate_edge_case_deliveries())
    )
    assert_matches_sql(routes_df, render_spec_sql("source_routing"), awkward_tables)


def expected_findings(
    warehouse: Warehouse, delivery_date: date, folder: Path
) -> list[tuple]:
    """Return the spec SQL's findings for the snapshots current after the given delivery."""
    with connect(write_tables(folder)) as conn:
        for load in sorted(
            warehouse.audit.loads()
            .filter(col("delivery_date") <= delivery_date)
            .collect()
        ):
            snapshot_glob = (
                f"{warehouse.folder.removeprefix('file:')}/{load.snapshot}/*.parquet"
            )
            conn.sql(
                f"CREATE OR REPLACE VIEW {load.table_name} AS FROM '{snapshot_glob}'"
            )
        profiles = conn.sql(render_spec_sql("key_profile_all")).fetchall()
        checks = conn.sql(render_spec_sql("quality_report")).fetchall()

    measures = ("row_count", "null_key_count", "duplicate_groups")
    findings = [
        (delivery_date, name, "violation_count", n, missing)
        for _, name, n, _, missing in checks
    ]
    for view, _, *counts in profiles:
        findings += [
            (delivery_date, view, *pair, None)
            for pair in zip(measures, counts, strict=True)
        ]
    return findings


def test_each_successful_run_is_checked_against_point_in_time_snapshots(
    spark, sample_tables, tmp_path, namespace
):
    location = str(tmp_path / "warehouse")
    findings = load_and_check(spark, sample_tables, location, namespace).collect()

    with connect(sample_tables) as conn:
        runs = conn.sql(render_spec_sql("run_outcomes")).fetchall()
    success_dates = [day for day, status, *_ in runs if status == "SUCCESS"]
    warehouse = Warehouse(spark, location)
    expected = [
        row
        for day in success_dates
        for row in expected_findings(warehouse, day, tmp_path)
    ]
    assert len(expected) == 39 * len(success_dates) > 0
    assert_same_rows(findings, expected)


def test_model_without_checks_only_profiles_keys(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), model=SALES.only("item"))
    ingest_and_check(warehouse, write_landing(tmp_path / "in", {"2025-01-01": {}}))
    assert (
        collect_sorted(get_findings_table(warehouse).read().select("subject"))
        == [("stg_item",)] * 3
    )
