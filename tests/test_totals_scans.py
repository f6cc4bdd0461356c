"""Tests for how often monthly totals scan the input batch and stored tables. All data is synthetic."""

import re

import pytest

from tallyhouse.plans.incremental.merges import LineStore
from tallyhouse.plans.incremental.totals import MonthlyTotals
from tallyhouse.plans.io import open_tables
from tallyhouse.warehouse import VersionedTable
from tests.made_up import create_entity_df, write_tables
from tests.test_balance import event_log, read_final_plans
from tests.test_stored_outputs import by_month, header, line, merge

ENTITIES = ("transaction", "deleted_records", "transactionline")


def test_merging_new_transactions_scans_batch_twice_and_stored_tables_once(
    spark, settings, tmp_path
):
    totals = merge(spark, tmp_path, "a", [header(1, month=1)], lines=[line(1, 10)])
    # These IDs fall in a new stripe (ID-range partition), so the merge has no existing rows to rewrite.
    active_id, deleted_id = 10**8, 10**8 + 1
    batch_path = write_tables(
        tmp_path / "batch",
        transaction=[header(active_id, month=2), header(deleted_id, month=2)],
        deleted_records=[{"transaction_nsid": deleted_id}],
        transactionline=[line(active_id, 20), line(deleted_id, 30)],
    )
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        with event_log(spark, tmp_path / "log"):
            totals.merge("b", *map(open_tables(spark, batch_path).raw, ENTITIES))
    assert by_month(totals) == {1: 10, 2: 20}

    plans = read_final_plans(tmp_path / "log")

    def count_scans(path: str) -> int:
        return sum(
            bool(re.search(f"Location: .*/{path}", query_plan)) for query_plan in plans
        )

    assert [count_scans(f"raw_{entity}.parquet") for entity in ENTITIES] == [2, 2, 2]
    assert (count_scans("transactions/data"), count_scans("lines/data")) == (1, 1)


def test_merge_handles_null_keys_duplicates_and_empty_batches(spark, tmp_path):
    def count_quarantined() -> list[int]:
        return [
            VersionedTable(spark, f"{tmp_path}/{e}_null_keys").read().count()
            for e in ENTITIES
        ]

    null_key_lines = [
        line(nsid, 7) | {"transaction_line_nsid": None} for nsid in (1, 10**8)
    ]
    headers = [header(1, month=1)] * 2
    lines = [line(1, 10), *null_key_lines] * 2
    totals = merge(spark, tmp_path, "a", headers, [None], lines)
    assert (by_month(totals), count_quarantined()) == ({1: 10}, [0, 1, 4])
    for store in (totals.transactions, totals.lines):
        assert store.table.layers.current.notes["tallies"] == {"0": (2, 0)}

    assert (by_month(merge(spark, tmp_path, "b")), count_quarantined()) == (
        {1: 10},
        [0, 1, 4],
    )
    assert (by_month(merge(spark, tmp_path, "a")), count_quarantined()) == (
        {1: 10},
        [0, 0, 0],
    )


def test_merge_supports_stores_with_different_stripe_widths(spark, tmp_path):
    lines_df = create_entity_df(spark, "transactionline", [line(100, 10)])
    LineStore(spark, str(tmp_path), stripe_bits=2).merge("a", lines_df)
    headers = [header(100, month=1), header(200, month=2)]
    assert by_month(merge(spark, tmp_path, "b", headers, lines=[line(200, 20)])) == {
        1: 10,
        2: 20,
    }


@pytest.mark.usefixtures("as_if_large")
def test_skewed_transaction_is_salted_on_header_only_update(spark, tmp_path):
    lines = [line(1, 1) | {"transaction_line_nsid": n} for n in range(50)]
    merge(spark, tmp_path, "a", [header(1, month=1)], lines=lines)
    with event_log(spark, tmp_path / "log"):
        updated_totals = merge(spark, tmp_path, "b", [header(1, month=2, changed=2)])
    assert by_month(updated_totals) == {2: 50}
    assert any(
        "_salt#" in query_plan for query_plan in read_final_plans(tmp_path / "log")
    )
