"""Tests for streaming crash recovery and late-arriving files. All landing files are synthetic."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.jobs import discover_jobs
from tallyhouse.model import SALES
from tallyhouse.sources.tables import ParquetTables
from tallyhouse.specs import render_spec_sql
from tallyhouse.streaming.extracts import SnapshotWatcher
from tallyhouse.streaming.job import StreamingJob, backfill
from tallyhouse.streaming.lines import (
    DailyTotals,
    LineDeduplication,
    QualityMonitor,
    stream_line_dedup,
)
from tallyhouse.streaming.transactions import (
    TransactionState,
    UnmatchedLines,
    stream_transaction_state,
    stream_unmatched_lines,
)
from tallyhouse.warehouse import Warehouse, keyed
from tests.comparing import assert_matches_sql, collect_sorted
from tests.made_up import create_entity_df, write_landing


@pytest.mark.parametrize(
    ("job", "specification"),
    [
        (LineDeduplication, "stream_line_dedup"),
        (DailyTotals, "stream_daily_totals"),
        (QualityMonitor, "stream_quality_monitor"),
        (TransactionState, "stream_transaction_state"),
        (UnmatchedLines, "stream_unmatched_lines"),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, awkward_tables, mixed_batches, job, specification
):
    tables = ParquetTables(spark, awkward_tables)
    options = {"tables": tables} if job is QualityMonitor else {}
    crashed_batch_ids = []

    class CrashingJob(job):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            crashed_batch_ids.append(batch_id)
            raise RuntimeError("power cut")

        def catch_up(self):
            with pytest.raises(StreamingQueryException, match="power cut"):
                super().catch_up()
            self.restarted = job(spark, self.landing, self.folder, **options)
            self.restarted.catch_up()

        def result(self):
            return self.restarted.result()

    result_df = backfill(CrashingJob, tables, batches=2, **options)
    assert crashed_batch_ids == [0, 1]
    assert_matches_sql(result_df, render_spec_sql(specification), awkward_tables)


@pytest.mark.parametrize("job", [stream_transaction_state, stream_unmatched_lines])
def test_result_matches_spec_with_uncompacted_state(
    spark, awkward_tables, mixed_batches, monkeypatch, job
):
    monkeypatch.setattr(keyed, "_REWRITE_AT_SHARE", 100)
    assert_matches_sql(
        job(spark, awkward_tables), render_spec_sql(job.__name__), awkward_tables
    )


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name.startswith("stream_")]
)
def test_interrupted_job_resumes_and_reruns_are_idempotent(
    spark, awkward_tables, tmp_path, monkeypatch, name
):
    def list_stored_files() -> set:
        return set(tmp_path.rglob("*.parquet")) | set(tmp_path.rglob("*.json"))

    job = discover_jobs()[name]
    original_catch_up = StreamingJob.catch_up
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(
            StreamingJob, "catch_up", lambda self: (original_catch_up(self), 1 / 0)
        )
        job(spark, awkward_tables, str(tmp_path))
    job(spark, awkward_tables, str(tmp_path))
    files_after_completion = list_stored_files()
    assert_matches_sql(
        job(spark, awkward_tables, str(tmp_path)), render_spec_sql(name), awkward_tables
    )
    assert list_stored_files() == files_after_completion


def test_stream_processes_new_files_after_backfill(spark, awkward_tables, tmp_path):
    backfilled_df = stream_line_dedup(spark, awkward_tables, str(tmp_path))
    new_line_df = create_entity_df(
        spark, "transactionline", [{"transaction_nsid": 12345}]
    )
    backfilled_df.unionByName(new_line_df).write.parquet(
        f"{tmp_path}/landing/transactionline/today"
    )

    job = LineDeduplication(spark, f"{tmp_path}/landing", str(tmp_path))
    query = job.start(every="1 second")
    query.processAllAvailable()
    query.stop()
    assert collect_sorted(job.result()) == collect_sorted(
        backfilled_df.unionByName(new_line_df)
    )


def make_watcher(
    spark,
    tmp_path,
    content_by_month: dict[int, str],
    warehouse_cls: type[Warehouse] = Warehouse,
) -> SnapshotWatcher:
    deliveries = {
        f"2025-{m:02}-01": {"Item.csv": ["item_nsid", text]}
        for m, text in content_by_month.items()
    }
    warehouse = warehouse_cls(
        spark, str(tmp_path / "warehouse"), model=SALES.only("item")
    )
    watcher = SnapshotWatcher(
        warehouse, write_landing(tmp_path / "landing zone", deliveries)
    )
    watcher.catch_up()
    return watcher


def test_table_keeps_latest_valid_snapshot_regardless_of_arrival_order(spark, tmp_path):
    for files, expected_id in [
        ({3: "3"}, 3),
        ({1: "1", 2: "two"}, 3),
        ({4: "4", 5: "five"}, 4),
        ({}, 4),
    ]:
        watcher = make_watcher(spark, tmp_path, files)
        assert collect_sorted(watcher.warehouse.raw("item").select("item_nsid")) == [
            (expected_id,)
        ]
    outcomes = collect_sorted(watcher.outcomes().select("delivery_date", "outcome"))
    assert [outcome for _, outcome in outcomes] == [
        "SUPERSEDED",
        "REFUSED",
        "LOADED",
        "LOADED",
        "REFUSED",
    ]


def test_replayed_batch_does_not_reprocess_files(spark, tmp_path, monkeypatch):
    original_apply = SnapshotWatcher.apply
    with monkeypatch.context() as patched:
        patched.setattr(
            SnapshotWatcher, "apply", lambda *args: (original_apply(*args), 1 / 0)
        )
        with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
            make_watcher(
                spark, tmp_path, {1: "1", 2: "two", 13: "in a folder that is no date"}
            )
    watcher = make_watcher(spark, tmp_path, {})

    assert collect_sorted(watcher.outcomes().select("outcome")) == [
        ("LOADED",),
        ("REFUSED",),
    ]
    assert watcher.warehouse.audit.runs().count() == 2


def test_file_published_before_crash_is_not_reloaded(spark, tmp_path):
    class CrashingWarehouse(Warehouse):
        def publish(self, snapshot):
            super().publish(snapshot)
            self.audit.finish_run = lambda *_: None
            raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException):
        make_watcher(spark, tmp_path, {1: "1"}, CrashingWarehouse)
    watcher = make_watcher(spark, tmp_path, {})

    assert collect_sorted(watcher.outcomes()) == [
        (date(2025, 1, 1), "Item.csv", "LOADED", None)
    ]
    assert watcher.warehouse.audit.loads().count() == 1
    assert collect_sorted(watcher.warehouse.audit.runs().select("status")) == [
        ("SUCCESS",)
    ]
