"""Tests for how often a load with schema inference scans its input files. All files are synthetic."""

import json
from pathlib import Path

import pytest

from tallyhouse.errors import RowCountMismatchError
from tallyhouse.plans.ingestion import undeclared
from tallyhouse.plans.ingestion.undeclared import load_undeclared_folder
from tallyhouse.warehouse import VersionedTable
from tests.comparing import collect_sorted
from tests.made_up import write_folder
from tests.test_balance import event_log, read_final_plans


def count_input_records(log_dir: Path) -> int:
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


def test_folder_is_profiled_in_one_job_and_each_output_table_is_scanned_once(
    spark, tmp_path
):
    files = {f"{name}.csv": ["n", *map(str, range(100))] for name in "abc"}
    with event_log(spark, tmp_path / "log"):
        load_undeclared_folder(
            spark, write_folder(tmp_path / "in", files), f"{tmp_path}/out"
        )
    assert count_input_records(tmp_path / "log") == len(files) * (101 + 101 + 100)
    plans = read_final_plans(tmp_path / "log")
    assert sum("posexplode" in query_plan for query_plan in plans) == 1
    assert sum("Scan parquet" in query_plan for query_plan in plans) == len(files)


def test_batched_profiling_keeps_edge_case_files_separate(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(undeclared, "_FILES_PER_SURVEY", 3, raising=False)
    files = {
        "a.csv": ["x"],
        "b.csv": ["x;y", "1;", "1;", "", ";", "2"],
        "c.csv/part-0": ["x", "1"],
        "c.csv/part-1": ["2.5"],
        "c.csv/_SUCCESS": [],
        "d.csv": ["x", "1;2", "1;2"],
    }
    profile_df = load_undeclared_folder(
        spark, write_folder(tmp_path / "in", files), str(tmp_path)
    )
    assert collect_sorted(profile_df.drop("min_time", "max_time")) == [
        ("a.csv", 1, "x", "string", 0, 0, 0, None, None),
        ("b.csv", 1, "x", "bigint", 3, 1, 1, 1, 1),
        ("b.csv", 2, "y", "string", 3, 1, 3, None, None),
        ("c.csv", 1, "x", "double", 2, 0, 0, 1, 2.5),
        ("d.csv", 1, "x", "string", 0, 2, 0, None, None),
    ]
    rejected_table = VersionedTable(spark, f"{tmp_path}/d.csv/rejected")
    assert collect_sorted(rejected_table.read()) == [("d.csv", "1;2")] * 2
    assert VersionedTable(spark, f"{tmp_path}/c.csv/rejected").read().isEmpty()


def test_write_with_row_count_mismatch_is_not_published(spark, tmp_path, monkeypatch):
    input_dir = write_folder(tmp_path / "in", {"a.csv": ["x", "1", "2"]})
    load_undeclared_folder(spark, input_dir, str(tmp_path))
    original_draft = VersionedTable.draft
    monkeypatch.setattr(
        VersionedTable, "draft", lambda table, df, _: original_draft(table, df.limit(1))
    )
    with pytest.raises(RowCountMismatchError):
        load_undeclared_folder(spark, input_dir, str(tmp_path))
    assert collect_sorted(
        VersionedTable(spark, f"{tmp_path}/a.csv/records").read()
    ) == [(1,), (2,)]
