"""Test each job on a small synthetic dataset, with expected results calculated by hand from its spec."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.jobs import discover_jobs
from tallyhouse.plans.marts.facts import filter_revenue_lines
from tallyhouse.plans.quality import transactions
from tests.comparing import collect_sorted
from tests.made_up import write_archive, write_tables

JOBS = discover_jobs()
JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))
ONE = Decimal(1)
TWO = Decimal(2)
TEN = Decimal(10)
LINE_KEY = "transaction_nsid transaction_line_nsid"
HEADER_TIME = "transaction_last_modified_date"
LINE_TIME = "transaction_line_last_modified_date"
FX_RATE_COLUMNS = "original_currency target_currency rate_date avg_rate"


def table(columns: str, *rows) -> list[dict]:
    column_names = columns.split()
    return [
        dict(zip(column_names, row if len(column_names) > 1 else [row], strict=True))
        for row in rows
    ]


def make_invoice_tables(*dates: date | None) -> dict:
    """Build tables with one invoice per date (IDs from 1) for a single customer in a USD subsidiary."""
    columns = "transaction_nsid transaction_date transaction_type bu_nsid customer_nsid"
    return {
        "transaction": table(
            columns, *((*entry, "Invoice", 1, 1) for entry in enumerate(dates, 1))
        ),
        "subsidiary": table("bu_nsid bu_currency", (1, "USD")),
        "fx_avg_rate": table(
            FX_RATE_COLUMNS, ("E", "USD", date(2024, 1, 1), TWO), ("E", "USD", MAR, TWO)
        ),
    }


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    )


@pytest.fixture
def run_on_files(spark, tmp_path):
    def run_job(job_name: str, filename: str, *snapshots: list[str]) -> DataFrame:
        files_by_date = {
            str(day): {filename: lines}
            for day, lines in zip((JAN, FEB, MAR), snapshots)
        }
        return JOBS[job_name](spark, write_archive(tmp_path, files_by_date))

    return run_job


def test_csv_infer_types(run_on_files):
    lines = [
        "a;b;c;d;e",
        f"1;{2**63};29/02/2024;2024-01-01;",
        "-2;1;2024-03-01;2023-02-29;",
        "x",
    ]
    result_df = run_on_files("csv_infer_types", "item.csv", lines)
    assert [row[4:] for row in collect_sorted(result_df)] == [
        ("bigint", 2),
        ("double", 2),
        ("date", 2),
        ("string", 2),
        ("string", 0),
    ]


def test_delivery_drift(run_on_files):
    result_df = run_on_files(
        "delivery_drift", "Item.csv", ["a;b;c", "1", " "], ["c;a;B;A", "1", "1"]
    )
    assert collect_sorted(result_df) == [
        (JAN, "item", 1, None, None, None, None, None),
        (FEB, "item", 2, JAN, 1, "A;B", "b", True),
    ]


def test_snapshot_diff(run_on_files):
    jan_csv = ["transaction_nsid;transaction_date", "1;09/01/2025", "2;", "3;"]
    mar_csv = [
        "transaction_date;transaction_nsid",
        *["2025-01-09;1"] * 2,
        ";2",
        "2025-01-09;2",
        ";",
    ]
    assert collect_sorted(
        run_on_files("snapshot_diff", "transaction.csv", jan_csv, ["faulty"], mar_csv)
    ) == [
        *((JAN, nsid, "INSERT", 0, 1) for nsid in (1, 2, 3)),
        (MAR, 2, "UPDATE", 1, 2),
        (MAR, 3, "DELETE", 1, 0),
    ]


def test_column_profile(run):
    names = table("customer_name", "a", "a", "A ", "\t", "", "  ", "😀😀😀", None)
    result_df = run("column_profile", customer=names).filter(
        "table_name = 'raw_customer'"
    )
    assert collect_sorted(result_df.drop("table_name")) == [
        ("customer_name", 8, 1, 6, 2, 1, 3),
        ("customer_nsid", 8, 8, 0, None, None, None),
        ("customer_tier", 8, 8, 0, 0, 0, None),
    ]


def test_duplicate_keys(run):
    rates = table(
        FX_RATE_COLUMNS,
        ("e ", " ", JAN, ONE),
        ("E", None, JAN, TWO),
        ("E", None, FEB, TWO),
    )
    result_df = run("duplicate_keys", fx_avg_rate=rates)
    assert collect_sorted(result_df) == [
        ("stg_fx_avg_rate", "E", None, "2025-01-01", 2)
    ]


def test_customer_key_check(run):
    customers = table("customer_nsid", 1, 1, 1, 2, None, None)
    assert collect_sorted(run("customer_key_check", customer=customers)) == [
        ("Duplicate primary keys", None, 2),
        ("Duplicate primary keys", 1, 3),
        ("NULL primary keys", None, 2),
        ("Total rows", None, 6),
    ]


def test_budget_duplicates(run):
    rows = (1, "Acme", "n", ONE), (2, "ACME", "N", ONE), (3, " Acme", "N", None)
    budget = table(
        "sales_budget_id customer_name bu_code sales_amount_bu_currency", *rows
    )
    result_df = run("budget_duplicates", sales_budget=budget)
    assert collect_sorted(result_df) == [("Acme", "N", None, None, 2, 1, 1, 3)]


def test_join_fanout_check(run):
    lines = table("item_nsid", 1, 1, 2, 9, None)
    items = table("item_nsid", 1, 1, 1, 2, 3, 3, None)
    result_df = run("join_fanout_check", transactionline=lines, item=items)
    assert collect_sorted(result_df)[:2] == [(1, 0, 0, 0, 0, 0), (2, 4, 3, 2, 7, 1)]


def test_fx_month_coverage(run):
    result_df = run(
        "fx_month_coverage",
        transaction=table(
            "transaction_nsid transaction_date", *((1, d) for d in (JAN, FEB, MAR))
        ),
        transactionline=table(
            "transaction_nsid foreign_currency", (1, "e"), (1, "E"), (1, "USD")
        ),
        fx_avg_rate=table(
            FX_RATE_COLUMNS, ("E", "USD", JAN, ONE), ("E", "USD", FEB, Decimal(0))
        ),
    )
    assert collect_sorted(result_df) == [
        ("E", FEB, 2, "rate_unusable"),
        ("E", MAR, 2, "month_missing"),
    ]


def test_late_changes(run):
    timestamps = [
        datetime(2025, *month_day)
        for month_day in ((1, 31), (3, 1), (3, 1), (3, 2), (3, 31))
    ]
    rows = ((1, FEB, modified_at) for modified_at in timestamps)
    headers = table(f"transaction_nsid transaction_date {HEADER_TIME}", *rows)
    result_df = run("late_changes", transaction=headers)
    assert collect_sorted(result_df) == [(FEB, -1, 1, 1, 0.25), (FEB, 1, 3, 1, 1.0)]


def test_transaction_number_gaps(run):
    numbers = table(
        "transaction_number", "INV-003", " inv-4", "INV-8", "INV-8", "INV 6", "CN-6"
    )
    assert collect_sorted(run("transaction_number_gaps", transaction=numbers)) == [
        ("INV", 5, 7, 3)
    ]


@pytest.mark.parametrize("first_hash_collides", [False, True])
def test_duplicate_invoices(run, monkeypatch, first_hash_collides):
    if first_hash_collides:
        original_hash_sum = transactions._hash_sum
        monkeypatch.setattr(
            transactions, "_hash_sum", lambda seed: original_hash_sum(seed) * seed
        )
    items_by_invoice = {
        1: [7, 7, None],
        2: [None, 7, 7],
        3: [7, None, None],
        4: [7, 7, None],
    }
    rows = [
        (nsid, *line)
        for nsid in items_by_invoice
        for line in enumerate(items_by_invoice[nsid])
    ]
    lines = table(f"{LINE_KEY} item_nsid", *rows)
    result_df = run(
        "duplicate_invoices",
        transactionline=lines,
        **make_invoice_tables(JAN, JAN, JAN, FEB),
    )
    assert collect_sorted(result_df) == [(1, 1, 2, 3), (2, 1, 2, 3)]


def test_budget_fact(run):
    columns = "sales_budget_id bu_code bu_currency budget_date sales_amount_bu_currency"
    rows = (1, "n", "e", date(2025, 1, 31), Decimal("-0.05")), (2, "S", "E", None, ONE)
    result_df = run(
        "budget_fact",
        sales_budget=table(columns, *rows),
        subsidiary=table(
            "bu_nsid bu_code bu_commercial_group", (1, "N", "Top"), (2, "N", "Top")
        ),
        fx_avg_rate=table(FX_RATE_COLUMNS, ("E", "USD", JAN, Decimal("0.5"))),
    )
    assert collect_sorted(
        result_df.select("bu_code", "bu_commercial_group", "month_start", "amount_usd")
    ) == [
        ("N", "Top", JAN, Decimal("-0.03")),
        ("S", None, None, None),
    ]


def test_pattern_seasonality(run):
    rows = (1, 1, 5, ONE), (2, 1, 5, TWO), (3, 1, 5, -ONE)
    result_df = run(
        "pattern_seasonality",
        transactionline=table(f"{LINE_KEY} item_nsid quantity", *rows),
        item=table("item_nsid item_pattern_nsid", (5, 6)),
        item_pattern=table("item_pattern_nsid item_pattern", (6, "Winter")),
        **make_invoice_tables(date(2024, 1, 9), JAN, FEB),
    )
    empty_months = [("Winter", month, 0, 0) for month in range(3, 13)]
    assert collect_sorted(result_df) == [
        ("Winter", 1, 3, 18),
        ("Winter", 2, -1, -6),
        *empty_months,
    ]


def test_hot_keys(run):
    lines = table("item_nsid", *[-1] * 4, *range(396), *[None] * 50)
    result_df = run("hot_keys", transactionline=lines)
    assert collect_sorted(result_df) == [
        ("raw_transactionline", "item_nsid", -1, 400, 4)
    ]


def test_version_conflicts(run):
    modified_at = datetime(2025, 1, 9)
    conflicting = (1, 1, modified_at, ONE, "e"), (1, 1, modified_at, None, "E")
    resolved = (
        (1, 2, None, ONE, "E"),
        (1, 2, None, TWO, "E"),
        (1, 2, modified_at, TEN, "E"),
    )
    lines = table(
        f"{LINE_KEY} {LINE_TIME} quantity foreign_currency", *conflicting, *resolved
    )
    result_df = run("version_conflicts", transactionline=lines)
    assert collect_sorted(result_df) == [
        ("stg_transactionline", 1, 1, modified_at, 2, "quantity")
    ]


def test_deletion_notice_check(run):
    same_day = datetime(2025, 1, 1, 23)
    next_day = datetime(2025, 1, 2)
    deletions = (1, JAN), (2, JAN), (3, None), (3, None)
    result_df = run(
        "deletion_notice_check",
        deleted_records=table("transaction_nsid deleted_date", *deletions),
        transaction=table(
            f"transaction_nsid {HEADER_TIME}", (1, same_day), (2, same_day)
        ),
        transactionline=table(f"transaction_nsid {LINE_TIME}", (2, next_day)),
    )
    assert collect_sorted(result_df) == [
        (1, 1, JAN, 1, 0, same_day, "still_listed"),
        (2, 1, JAN, 1, 1, next_day, "changed_afterwards"),
        (3, 2, None, 0, 0, None, "gone"),
    ]


def test_spelling_variants(run):
    result_df = run(
        "spelling_variants", item=table("item_type", "Kit", "Kit ", "KIT\t", "Kits")
    )
    assert collect_sorted(result_df) == [
        ("stg_item", "item_type", "KIT\t", 1, "Kit", 2)
    ]


def test_rule_report(run):
    result_df = run(
        "rule_report", transactionline=table("bu_rate", ONE, Decimal(0), -ONE, None)
    )
    assert [row[2:] for row in collect_sorted(result_df.filter("judged_rows > 0"))] == [
        (3, 2, "FAIL")
    ]
    assert result_df.filter("status = 'PASS'").count() == 4


def test_price_volume_bridge(run):
    prior_rows = (1, 1, 5, TWO, 2 * TEN), (1, 2, 6, ONE, ONE), (1, 3, None, ONE, TWO)
    current_rows = (
        (2, 1, 5, 3 * ONE, 36 * ONE),
        (2, 2, 7, ONE, 4 * ONE),
        (2, 3, 5, None, 7 * ONE),
    )
    rows = ((*row, ONE) for row in prior_rows + current_rows)
    lines = table(f"{LINE_KEY} item_nsid quantity foreign_amount bu_rate", *rows)
    result_df = run(
        "price_volume_bridge",
        transactionline=lines,
        **make_invoice_tables(date(2024, 5, 1), JAN),
    )
    assert collect_sorted(result_df) == [(None, 2025, 23, 4, -1, 10, 6, 5, 47)]


def test_price_volume_bridge_reconciles_to_annual_revenue(spark, sample_tables):
    revenue_df = filter_revenue_lines(JOBS["mart"](spark, sample_tables, "sales_fact"))
    revenue_by_year = dict(
        revenue_df.groupBy(F.year("transaction_date")).sum("amount_usd").collect()
    )
    bridge_df = JOBS["price_volume_bridge"](spark, sample_tables)
    annual_totals = (
        bridge_df.groupBy("sales_year").sum(*bridge_df.columns[2:]).collect()
    )
    assert annual_totals
    for year, prior, *effects, current in annual_totals:
        assert (prior, prior + sum(effects), current) == (
            revenue_by_year[year - 1],
            current,
            revenue_by_year[year],
        )


def test_revenue_reconciliation(run):
    keys = (1, 1), (1, 1), (1, None), (2, 1), (3, 1), (9, 1)
    lines = table(
        f"{LINE_KEY} foreign_amount bu_rate", *((*key, TEN, TWO) for key in keys)
    )
    lines += table(LINE_KEY, (1, 2))
    tables = {
        "deleted_records": table("transaction_nsid", 2),
        **make_invoice_tables(JAN, JAN, None),
    }
    result_df = run("revenue_reconciliation", transactionline=lines, **tables)
    assert collect_sorted(result_df.drop("foreign_currency")) == [
        ("deleted", 1, 10, 0),
        ("no_bu_amount", 1, 0, 0),
        ("no_date", 1, 10, 0),
        ("no_header", 1, 10, 0),
        ("null_key", 1, 10, 0),
        ("reported", 1, 10, 20),
        ("superseded", 1, 10, 0),
    ]


def test_month_close_restatement(run):
    before_close = datetime(2025, 2, 5, 23, 59, 59)
    after_close = datetime(2025, 2, 6)
    rows = (
        (1, 1, before_close, 10),
        (1, 1, after_close, 13),
        (1, 2, after_close, 100),
        (2, 1, None, 1000),
    )
    rows_with_rate = ((*row, Decimal(amount), ONE) for *row, amount in rows)
    result_df = run(
        "month_close_restatement",
        transactionline=table(
            f"{LINE_KEY} {LINE_TIME} foreign_amount bu_rate", *rows_with_rate
        ),
        deleted_records=table("transaction_nsid deleted_date", (2, date(2025, 2, 6))),
        **make_invoice_tables(JAN, JAN),
    )
    assert collect_sorted(result_df) == [(JAN, 1, 1010, 100, 1000, 3, 113)]


def test_reference_discovery(run):
    types = table("item_type", *"abcde", "e")
    tiers = table("customer_tier", *"AABCxy", " d", " ")
    assert collect_sorted(run("reference_discovery", item=types, customer=tiers)) == [
        ("raw_item", "item_type", "raw_customer", "customer_tier", 5, 4, 2, 6 / 7)
    ]
