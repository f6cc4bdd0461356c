"""Tests for versioned, constrained and JDBC tables."""

import uuid
from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error, xxhash64

from tallyhouse.errors import ConstraintViolationError, RowCountMismatchError
from tallyhouse.session import create_metadata_df
from tallyhouse.warehouse import (
    AppendResult,
    ConstrainedTable,
    StripedTable,
    VersionedTable,
)
from tallyhouse.warehouse.journal import Journal
from tallyhouse.warehouse.striped import partition_by_id_stripe
from tests.comparing import collect_sorted

SCHEMA = "k string, v int"


@pytest.fixture
def frame(spark):
    return lambda *rows: create_metadata_df(spark, rows, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, frame):
    table = VersionedTable(spark, str(tmp_path / "table [1]"), SCHEMA, col("k"))
    table.overwrite(frame(("a", 1), ("b", 2), ("c/d: e", 3)))
    return table


def test_journal_returns_latest_entry_number(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for number in range(1, 20):
        assert journal.last_number() == number - 1
        journal.add(number, {})


def test_consecutive_ids_share_a_stripe_and_sparse_ids_are_distributed(spark):
    def count_stripes(id_expr) -> int:
        return (
            spark.range(2000)
            .select(id_expr.alias("n"))
            .select(partition_by_id_stripe("n"))
            .distinct()
            .count()
        )

    assert count_stripes(col("id") + 5_000_000_000) == 1
    assert count_stripes(col("id") * 2**22) == 1024
    assert 800 < count_stripes(xxhash64("id")) <= 1024


def test_reopened_table_preserves_stripe_width(spark, tmp_path):
    StripedTable(spark, str(tmp_path), "id long", "id", stripe_bits=4).append(
        spark.range(64)
    )
    reopened = StripedTable(spark, str(tmp_path), "id long", "id")
    reopened.append(spark.range(-1, 0))
    assert (reopened.stripe_bits, len(reopened.partitions)) == (4, 5)


def test_overwrite_replaces_only_specified_partitions(spark, table, frame):
    initial_version = table.current
    table.overwrite(frame(("a", 9)), ["a", "b"], note="kept")
    table.append(frame(("a", 10)))

    reader = VersionedTable(spark, table.location)
    assert collect_sorted(reader.read()) == [("a", 9), ("a", 10), ("c/d: e", 3)]
    assert reader.current.partitions_changed_since(initial_version) == ["a", "b"]
    assert reader.current.notes == {"note": "kept"}
    assert collect_sorted(reader.read(["b"], reader.version(1))) == [("b", 2)]
    assert len(reader.read(["c/d: e"]).inputFiles()) == 1


def test_rejected_or_failed_write_leaves_table_unchanged(spark, table, frame):
    with pytest.raises(ValueError, match="outside the named partitions"):
        table.overwrite(frame(("z", 9)), ["a"])
    with pytest.raises(RowCountMismatchError, match="expected 2 rows, stored 1"):
        table.overwrite(frame(("z", 9)), expected_rows=2)
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(
            table.read().withColumn("v", raise_error("disk full").cast("int"))
        )
    assert VersionedTable(spark, table.location).current == table.version(1)
    assert table.read().count() == 3


def test_commit_from_stale_writer_is_rejected(spark, table, frame):
    stale_writer = VersionedTable(spark, table.location, SCHEMA, col("k"))
    table.append(frame(("a", 2)))
    with pytest.raises(ConstraintViolationError):
        stale_writer.append(frame(("a", 3)))


def test_compaction_preserves_rows(table, frame):
    table.append(frame(("a", 2)))
    table.append(frame(("a", 3), ("b", 3)))
    rows_before = collect_sorted(table.read())
    table.compact(most_appends=2)
    assert collect_sorted(table.read()) == rows_before
    assert [len(table.current.folders[partition]) for partition in "ab"] == [1, 2]


def test_unused_folders_excludes_retained_versions(table, frame):
    (replaced_folder,) = table.current.folders["a"]
    table.overwrite(frame(("a", 9)), ["a"])
    assert table.unused_folders(keep_versions=2) == []
    assert table.unused_folders() == [f"{table.location}/{replaced_folder}"]


def test_opening_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path))


def test_constraint_violation_rejects_entire_batch(spark, tmp_path, frame):
    target = ConstrainedTable(
        VersionedTable(spark, str(tmp_path), SCHEMA), ["k"], required=["v"]
    )
    assert target.append(frame(("a", 1), ("b", 1))).accepted
    assert target.append(frame()).accepted

    duplicate_key_result = target.append(frame(("a", 2), ("c", 1), ("d", 1), ("d", 1)))
    assert duplicate_key_result == AppendResult(4, 0, 3, ("PRIMARY KEY (k)",))
    null_value_result = target.append(
        frame((None, 1), (None, None), ("b", None), ("e", 1))
    )
    assert null_value_result == AppendResult(
        4, 3, 1, ("NOT NULL (k)", "NOT NULL (v)", "PRIMARY KEY (k)")
    )
    assert collect_sorted(target.table.read()) == [("a", 1), ("b", 1)]


def test_append_publishes_the_same_files_it_validated(spark, tmp_path, frame):
    class SpyTable(ConstrainedTable):
        def check(self, batch):
            self.checked = batch.inputFiles()
            return super().check(batch)

    target = SpyTable(VersionedTable(spark, str(tmp_path), SCHEMA), ["k"])
    target.append(frame(("a", 1)))
    assert target.checked and target.checked == target.table.read().inputFiles()
