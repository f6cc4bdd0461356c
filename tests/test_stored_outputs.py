"""Tests for persisted job outputs, including replays and crash recovery. All data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import RowCountMismatchError
from tallyhouse.jobs import discover_jobs
from tallyhouse.model import SALES
from tallyhouse.model.sales import CUSTOMER, FX_AVG_RATE, TRANSACTION
from tallyhouse.plans.incremental.merges import LineStore, transactionline_upsert
from tallyhouse.plans.incremental.tombstones import apply_tombstones
from tallyhouse.plans.incremental.totals import MonthlyTotals, monthly_totals_refresh
from tallyhouse.plans.ingestion.history import HistoryTable, read_snapshots
from tallyhouse.plans.ingestion.quarantine import load_with_quarantine
from tallyhouse.plans.marts import facts
from tallyhouse.plans.marts.star import mart, star_schema
from tallyhouse.plans.quality.cascade import quarantine_cascade
from tallyhouse.sources.archive import Archive
from tallyhouse.specs import render_spec_sql
from tallyhouse.warehouse import VersionedTable, keyed
from tests.comparing import assert_matches_sql, plan, collect_sorted
from tests.made_up import create_entity_df, write_archive, write_tables


def header(nsid, month: int, changed: int = 1) -> dict:
    return {
        "transaction_nsid": nsid,
        "transaction_date": date(2025, month, 9),
        "transaction_last_modified_date": datetime(2025, 12, changed),
    }


def line(nsid, amount: int) -> dict:
    return {
        "transaction_nsid": nsid,
        "transaction_line_nsid": 1,
        "foreign_amount": Decimal(amount),
    }


def merge(
    spark, output_dir, batch_name: str, headers=(), deleted=(), lines=()
) -> MonthlyTotals:
    totals = MonthlyTotals(spark, str(output_dir))
    totals.merge(
        batch_name,
        create_entity_df(spark, "transaction", headers),
        create_entity_df(
            spark, "deleted_records", [{"transaction_nsid": nsid} for nsid in deleted]
        ),
        create_entity_df(spark, "transactionline", lines),
    )
    return totals


def by_month(totals: MonthlyTotals) -> dict[int, Decimal]:
    return dict(
        totals.table.read().select(F.month("month_start"), "foreign_total").collect()
    )


def test_date_changes_and_deletes_update_only_affected_months(spark, tmp_path):
    headers = [header(n, month=n) for n in (1, 2, 3)]
    lines = [line(n, 10 * n) for n in (1, 2, 3)]
    first = merge(spark, tmp_path, "a", headers, lines=lines)
    assert by_month(first) == {1: 10, 2: 20, 3: 30}

    second = merge(spark, tmp_path, "b", [header(1, month=4, changed=2)], deleted=[2])
    assert by_month(second) == {3: 30, 4: 10}
    changed_partitions = second.table.current.partitions_changed_since(
        first.table.current
    )
    assert changed_partitions == ["2025-01", "2025-02", "2025-04"]

    replayed = merge(spark, tmp_path, "a", headers, lines=lines)
    assert replayed.table.current.folders == second.table.current.folders
    assert collect_sorted(replayed.transactions.read()) == collect_sorted(
        second.transactions.read()
    )


def test_totals_recover_after_crash_between_table_commits(spark, tmp_path):
    totals = merge(spark, tmp_path, "a", [header(1, month=1)], lines=[line(1, 10)])
    totals.lines.merge("b", create_entity_df(spark, "transactionline", [line(1, 11)]))
    assert by_month(totals) == {1: 10}
    assert by_month(merge(spark, tmp_path, "b", lines=[line(1, 11)])) == {1: 11}


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    first = merge(
        spark, tmp_path, "a", lines=[line(1, 1), line(10**8, 1)]
    ).lines.table.layers
    second = merge(spark, tmp_path, "b", lines=[line(10**8 + 1, 1)]).lines.table.layers
    assert len(second.current.folders) == 2
    assert len(second.current.partitions_changed_since(first.current)) == 1


@pytest.mark.parametrize("step", [50, 2**64 // 3000])
def test_backfill_has_low_write_amplification_and_id_lookup_prunes_files(
    spark, tmp_path, step
):
    lines = [line(n * step, 1) for n in range(-1500, 1500)]
    transactionline_upsert(
        spark, write_tables(tmp_path, transactionline=lines), f"{tmp_path}/out"
    )
    recursive_reader = spark.read.option("recursiveFileLookup", True)
    assert recursive_reader.parquet(f"{tmp_path}/out/lines/data").count() < 1.25 * len(
        lines
    )

    table = LineStore(spark, f"{tmp_path}/out").table
    ids_df = create_entity_df(spark, "transactionline", lines[700:703]).select(
        "transaction_nsid"
    )
    matched_df = table.read_ids(ids_df, table.layers.footprint(ids_df))
    assert matched_df.count() == 3
    assert len(matched_df.inputFiles()) <= len(table.read().inputFiles()) / 4
    assert f"LessThanOrEqual(transaction_nsid,{-798 * step})" in plan(matched_df)


def test_small_late_updates_are_appended_until_compaction_threshold(spark, tmp_path):
    ids = range(1, 51)
    merge(
        spark,
        tmp_path,
        "a",
        [header(n, month=1) for n in ids],
        lines=[line(n, 1) for n in ids],
    )

    for _ in range(2):
        appended = merge(
            spark, tmp_path, "b", [header(1, month=2, changed=2)], [2], [line(3, 5)]
        )
        assert by_month(appended) == {1: 52, 2: 1}
        assert (
            appended.transactions.read().count(),
            appended.lines.read().count(),
        ) == (49, 50)
    assert appended.lines.table.layers.read().count() == 52

    compacted = merge(
        spark,
        tmp_path,
        "c",
        [header(2, 3, 9)],
        lines=[line(n, 2) for n in (1, 2, 3, 4)],
    )
    assert by_month(compacted) == {1: 53, 2: 2}
    assert compacted.lines.table.layers.read().count() == 50


def test_incremental_batches_match_full_refresh(
    spark, awkward_tables, mixed_batches, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "_REWRITE_AT_SHARE", 100)
    monkeypatch.setattr(keyed, "_REWRITE_AT_LAYERS", 3)
    totals_df = monthly_totals_refresh(spark, awkward_tables, str(tmp_path), batches=5)
    assert_matches_sql(
        totals_df, render_spec_sql("monthly_totals_refresh"), awkward_tables
    )

    stored = MonthlyTotals(spark, str(tmp_path))
    assert stored.lines.table.layers.read().count() > stored.lines.read().count()
    assert_matches_sql(
        stored.lines.read(), render_spec_sql("transactionline_upsert"), awkward_tables
    )
    assert_matches_sql(
        stored.transactions.read(), render_spec_sql("transaction_merge"), awkward_tables
    )


def test_null_key_rows_are_quarantined_once_per_batch(spark, tmp_path):
    for batch_name in ("a", "b", "a"):
        merge(
            spark,
            tmp_path,
            batch_name,
            [header(None, month=1)],
            [None],
            [line(None, 1)],
        )
    for entity in ("transaction", "deleted_records", "transactionline"):
        quarantined_df = VersionedTable(spark, f"{tmp_path}/{entity}_null_keys").read()
        assert collect_sorted(quarantined_df.select("batch_name")) == [("a",), ("b",)]


def test_applying_snapshot_to_history_is_idempotent(spark, tmp_path):
    for month, tier in [(1, "A"), (1, "A"), (2, "B"), (2, "B"), (1, "A")]:
        history = HistoryTable(spark, str(tmp_path), CUSTOMER)
        snapshot_df = create_entity_df(
            spark, "customer", [{"customer_nsid": 1, "customer_tier": tier}]
        )
        history.apply(snapshot_df, date(2025, month, 1))
    assert collect_sorted(history.read()) == [
        (1, None, "A", date(2025, 1, 1), date(2025, 2, 1), False),
        (1, None, "B", date(2025, 2, 1), None, True),
    ]


def test_corrected_delivery_replaces_only_its_own_rows(spark, tmp_path):
    def load_archive(name: str, records: dict[str, list[str]]):
        files = {
            day: {"transaction.csv": ["bu_nsid", *lines]}
            for day, lines in records.items()
        }
        archive = Archive.open(spark, write_archive(tmp_path / name, files))
        valid_table, quarantine_table = load_with_quarantine(
            archive, TRANSACTION, str(tmp_path / "out")
        )
        reasons_df = quarantine_table.read().select("line_text", "file_name", "reason")
        return collect_sorted(valid_table.read().select("bu_nsid")), collect_sorted(
            reasons_df
        )

    extra_field_row = ("4;4", "transaction.csv", "field_count")
    bad_value_row = ("two", "transaction.csv", "bad_value in bu_nsid")
    malformed_deliveries = {"2025-01-01": ["1", "two"], "2025-02-01": ["3", "4;4"]}
    assert load_archive("damaged", malformed_deliveries) == (
        [(1,), (3,)],
        [extra_field_row, bad_value_row],
    )
    assert load_archive("repaired", {"2025-01-01": ["1", "2"]}) == (
        [(1,), (2,), (3,)],
        [extra_field_row],
    )


def test_rejected_snapshot_files_are_reported_with_reasons(
    spark, awkward_tables, caplog
):
    archive = Archive.open(spark, awkward_tables, SALES.only(FX_AVG_RATE.name))
    rejected_files = read_snapshots(archive, FX_AVG_RATE).refused
    reasons_by_month = {
        file.delivery_date.month: reason for file, reason in rejected_files.items()
    }
    assert reasons_by_month.keys() == {3, 5, 7}
    assert reasons_by_month[5] == "line 8 has bad_value in avg_rate"
    assert "of 2025-07-01 was refused: header has no_date_columns" in caplog.text


def test_sales_fact_supports_partition_pruning_by_month(
    spark, awkward_tables, tmp_path
):
    fact_df = facts.sales_fact(spark, awkward_tables, str(tmp_path))
    fact_table = VersionedTable(spark, f"{tmp_path}/sales_fact")

    march_df = fact_table.read(["2024-03"])
    assert all("2024-03" in file for file in march_df.inputFiles())
    assert collect_sorted(march_df) == collect_sorted(
        fact_df.filter("trunc(transaction_date, 'month') = '2024-03-01'")
    )


def test_reports_run_on_persisted_star_schema(spark, awkward_tables, tmp_path):
    star_schema(spark, awkward_tables, str(tmp_path))
    for name in (
        "sales_rollup",
        "budget_vs_actual",
        "bu_rate_check",
        "access_user_totals",
    ):
        assert_matches_sql(
            discover_jobs()[name](spark, str(tmp_path)),
            render_spec_sql(name),
            awkward_tables,
        )


def test_failed_build_preserves_previous_star_schema(spark, tmp_path, monkeypatch):
    def build_star_schema(customer_id: int) -> None:
        tables_path = write_tables(
            tmp_path / str(customer_id), customer=[{"customer_nsid": customer_id}]
        )
        star_schema(spark, tables_path, str(tmp_path))

    build_star_schema(1)
    monkeypatch.setattr(facts, "store_sales", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        build_star_schema(2)
    assert mart(spark, str(tmp_path), "dim_customer").first().customer_nsid == 1


def test_dimension_join_fan_out_prevents_publishing_fact(
    spark, awkward_tables, tmp_path, monkeypatch
):
    original_items = facts.items
    monkeypatch.setattr(
        facts,
        "items",
        lambda tables: original_items(tables).unionAll(original_items(tables)),
    )
    with pytest.raises(RowCountMismatchError):
        facts.sales_fact(spark, awkward_tables, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, f"{tmp_path}/sales_fact")


def test_clean_and_quarantined_lines_reconcile_with_input(
    spark, awkward_tables, tmp_path
):
    quarantine_cascade(spark, awkward_tables, str(tmp_path))
    screened_table = VersionedTable(spark, f"{tmp_path}/screened_lines")
    assert collect_sorted(
        screened_table.read(["clean"]).select("reason").distinct()
    ) == [(None,)]
    all_lines_df = screened_table.read().drop("reason")
    assert_matches_sql(
        all_lines_df, render_spec_sql("stg_transactionline"), awkward_tables
    )


def test_tombstones_also_remove_headers(spark, awkward_tables, tmp_path):
    apply_tombstones(spark, awkward_tables, str(tmp_path))
    headers_df = VersionedTable(spark, f"{tmp_path}/undeleted_transactions").read()
    expected_sql = f"""
        SELECT {", ".join(TRANSACTION.columns)}
        FROM ({render_spec_sql("stg_transaction")}) ANTI JOIN raw_deleted_records USING (transaction_nsid)
    """
    assert_matches_sql(headers_df, expected_sql, awkward_tables)
