"""Tests for typed loads, schema-inferred loads and publishing. All data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.cli import main
from tallyhouse.errors import InvalidValueError
from tallyhouse.model import SALES
from tallyhouse.plans.ingestion.typed import (
    custom_model_run,
    load_parquet_folder,
    typed_load,
)
from tallyhouse.plans.ingestion.undeclared import (
    load_undeclared_folder,
    undeclared_folder_load,
)
from tallyhouse.plans.marts import publishing
from tallyhouse.plans.marts.star import mart
from tallyhouse.session import create_metadata_df
from tallyhouse.specs import render_spec_sql
from tallyhouse.warehouse import Editions, VersionedTable, Warehouse
from tests.comparing import assert_same_rows, connect, collect_sorted
from tests.made_up import write_archive, write_folder, write_landing, write_tables

pytestmark = pytest.mark.usefixtures("scalable_plans_only")


def test_load_is_rejected_when_a_value_is_too_long_or_would_be_truncated(
    spark, tmp_path
):
    def load(*rows: tuple) -> None:
        source_df = create_metadata_df(
            spark, rows, "foreign_currency string, transaction_nsid double"
        )
        with warehouse.run("typed") as run:
            warehouse.load(run, "transactionline", source_df, "frame")

    warehouse = Warehouse(spark, str(tmp_path))
    load(("😀😀😀", 2.0))
    with pytest.raises(
        InvalidValueError, match="do not fit transaction_nsid, foreign_currency"
    ) as exc_info:
        load(("TOOLONG", 1.9), ("USD ", None), (None, 3.0))
    assert (exc_info.value.too_long_rows, exc_info.value.bad_value_rows) == (2, 1)
    assert collect_sorted(
        warehouse.raw("transactionline").select("transaction_nsid")
    ) == [(2,)]


def test_narrower_schema_rejects_only_loads_that_exceed_its_limits(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        customer=[{"customer_name": "x" * 41}] * 2 + [{"customer_name": "x" * 40}],
        fx_avg_rate=[{"avg_rate": Decimal("9999.99994")}],
        transactionline=[
            {"quantity": Decimal("1.5"), "foreign_amount": Decimal("999999.95")},
            {},
        ],
    )
    outcomes_df = typed_load(spark, tables)
    assert outcomes_df.count() == 22
    assert collect_sorted(outcomes_df.filter("offered_rows > 0")) == [
        ("narrow", "raw_customer", 3, 2, 0, "customer_name", False, 0),
        ("narrow", "raw_fx_avg_rate", 1, 0, 0, None, True, 1),
        (
            "narrow",
            "raw_transactionline",
            2,
            0,
            1,
            "quantity, foreign_amount",
            False,
            0,
        ),
        ("standard", "raw_customer", 3, 0, 0, None, True, 3),
        ("standard", "raw_fx_avg_rate", 1, 0, 0, None, True, 1),
        ("standard", "raw_transactionline", 2, 0, 0, None, True, 2),
    ]


def test_typed_sheet_is_unpivoted(spark, tmp_path):
    schema = "original_currency string, target_currency string, `31/01/2024` double"
    create_metadata_df(spark, [("A", "B", 1.5)], schema).write.parquet(
        f"{tmp_path}/fx_avg_rate.parquet"
    )
    warehouse = Warehouse(spark, f"{tmp_path}/out", model=SALES.only("fx_avg_rate"))
    load_parquet_folder(warehouse, str(tmp_path))
    assert collect_sorted(warehouse.business("fx_avg_rate")) == [
        ("A", "B", date(2024, 1, 31), 1.5)
    ]


def test_example_model_is_loaded_and_checked(spark, sample_tables, namespace):
    report_df = custom_model_run(spark, sample_tables, namespace=namespace)
    assert report_df.filter("measure <> 'duplicate_count'").count() == 4 * 3 + 4
    with connect(sample_tables) as conn:
        expected = conn.sql("""
            SELECT 'stg_part', 'duplicate_count', trim(p_name), upper(trim(p_brand)), count(*)
            FROM part GROUP BY ALL HAVING count(*) > 1
            UNION ALL
            SELECT 'order_lines', 'violation_count', NULL, NULL, count(*)
            FROM orders ANTI JOIN lineitem ON l_orderkey = o_orderkey
        """).fetchall()
    predicate = "subject = 'order_lines' OR subject = 'stg_part' AND measure = 'duplicate_count'"
    assert_same_rows(report_df.filter(predicate).collect(), expected)


def test_undeclared_file_schema_is_inferred_from_all_values(spark, tmp_path):
    lines = [
        "n;n; day;;late",
        "1;1;31/01/2024;;1",
        '-2;2.5;2024-03-10;;" x;"',
        "",
        "ragged",
    ]
    files = {
        "New.CSV": lines,
        "_no records.csv": ["a"],
        "notes.txt": ["x"],
        "empty.csv": [],
    }
    profile_df = load_undeclared_folder(
        spark, write_folder(tmp_path / "in", files), str(tmp_path)
    )
    date_bounds = datetime(2024, 1, 31), datetime(2024, 3, 10)
    assert collect_sorted(profile_df) == [
        ("New.CSV", 1, "n", "bigint", 2, 1, 0, -2, 1, None, None),
        ("New.CSV", 2, "n", "double", 2, 1, 0, 1, 2.5, None, None),
        ("New.CSV", 3, " day", "date", 2, 1, 0, None, None, *date_bounds),
        ("New.CSV", 4, None, "string", 2, 1, 2, None, None, None, None),
        ("New.CSV", 5, "late", "string", 2, 1, 0, None, None, None, None),
        ("_no records.csv", 1, "a", "string", 0, 0, 0, None, None, None, None),
    ]
    rejected_table = VersionedTable(spark, f"{tmp_path}/New.CSV/rejected")
    assert collect_sorted(rejected_table.read()) == [("New.CSV", "ragged")]


def test_archived_file_types_match_types_inferred_by_inspection(
    spark, awkward_tables, empty_tables
):
    profile_rows = undeclared_folder_load(spark, awkward_tables).collect()
    with connect(awkward_tables) as conn:
        inferred_types = conn.sql(render_spec_sql("csv_infer_types")).fetchall()
    assert {(*row[:5], row.stored_rows - row.null_count) for row in profile_rows} > set(
        inferred_types
    )
    assert undeclared_folder_load(spark, empty_tables).isEmpty()


TRANSACTION_CSV_HEADER = "transaction_nsid;bu_nsid;transaction_type;transaction_date"
TRANSACTION_LINE_CSV_HEADER = (
    "transaction_nsid;transaction_line_nsid;foreign_amount;bu_rate"
)
BUDGET_CSV_HEADER = (
    "bu_code;bu_currency;budget_version;budget_date;sales_amount_bu_currency"
)
DELIVERIES = {
    "2025-03-01": {
        "fx_avg_rate.csv": [
            "original_currency;target_currency;31/01/2025;28/02/2025",
            "E;USD;2;2",
        ],
        "subsidiary.csv": ["bu_nsid;bu_currency", "1;E"],
        "transaction.csv": [TRANSACTION_CSV_HEADER, "1;1;Invoice;2025-01-09"],
        "transactionline.csv": [TRANSACTION_LINE_CSV_HEADER, "1;1;5;1"],
    },
    "2025-03-02": {
        "sales_budget.csv": [BUDGET_CSV_HEADER, ";E;Plan;2025-02-28;7"],
        "transaction.csv": ["?"],
    },
    "2025-03-03": {
        "transaction.csv": [TRANSACTION_CSV_HEADER, "1;1;Invoice;2025-02-09"]
    },
    "2025-03-04": {"transactionline.csv": [TRANSACTION_LINE_CSV_HEADER, "1;1;6;1"]},
}
EXPECTED_METRICS = [
    (date(2025, 3, 1), None, date(2025, 1, 1), 10, 0, 10, 0),
    (date(2025, 3, 3), None, date(2025, 1, 1), 0, 0, -10, 0),
    (date(2025, 3, 3), None, date(2025, 2, 1), 10, 14, 10, 14),
    (date(2025, 3, 4), None, date(2025, 2, 1), 12, 14, 2, 0),
]


def test_publishing_resumes_after_crash_and_is_idempotent(spark, tmp_path, monkeypatch):
    source = write_archive(tmp_path / "archive", DELIVERIES)
    output = f"{tmp_path}/out"
    original_publish = Editions.publish

    def fail_after_first_publish(editions, *args, **kwargs):
        return 1 / 0 if editions.label else original_publish(editions, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Editions, "publish", fail_after_first_publish)
        publishing.load_and_publish(spark, source, output)
    assert (
        collect_sorted(publishing.read_published_figures(spark, output))
        == EXPECTED_METRICS[:1]
    )
    assert mart(spark, output, "budget_fact").isEmpty()

    assert (
        collect_sorted(publishing.load_and_publish(spark, source, output))
        == EXPECTED_METRICS
    )
    paths_before_rerun = set((tmp_path / "out").rglob("*"))
    assert (
        main(
            ["publish", write_landing(tmp_path / "in", DELIVERIES), output, output],
            spark,
        )
        == 0
    )
    assert set((tmp_path / "out").rglob("*")) == paths_before_rerun


def test_nothing_is_published_without_a_delivery(spark, empty_tables):
    assert publishing.load_and_publish(spark, empty_tables).isEmpty()


def test_drop_all_drops_partitioned_table_but_keeps_its_files(
    spark, tmp_path, namespace
):
    warehouse = Warehouse(spark, str(tmp_path), namespace).set_up()
    df = create_metadata_df(spark, [(1, "a/b=c"), (2, None)], "id int, part string")
    df.write.partitionBy("part").saveAsTable(f"{namespace}.theirs")
    files = set(tmp_path.rglob("*.parquet"))
    warehouse.drop_all()
    assert warehouse.namespace.tables() == []
    assert files and files == set(tmp_path.rglob("*.parquet"))
