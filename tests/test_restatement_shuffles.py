"""Tests for the line-to-header join in the restatement job. All rows are synthetic."""

import random
import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.plans.incremental.current import find_skewed_transactions
from tallyhouse.plans.io import open_tables
from tallyhouse.plans.marts.reconciliation import month_close_restatement
from tallyhouse.specs import render_spec_sql
from tests.comparing import assert_matches_sql, plan
from tests.made_up import write_tables

IDS = [None, *range(150)]
DATES = [None, date(2025, 1, 9), date(2025, 2, 5), date(2025, 2, 6), date(2025, 3, 6)]
TIMESTAMPS = [
    None,
    datetime(2025, 2, 5, 23, 59),
    datetime(2025, 2, 6),
    datetime(2025, 4, 9),
]


def generate_restatement_tables(folder, line_transaction_ids: list) -> str:
    """Write tables with month and subsidiary changes, ties, duplicates and nulls in any field."""
    choice = random.Random(1).choice
    headers = [
        {
            "transaction_nsid": nsid,
            "bu_nsid": choice([None, 1, 1, 1, 2, 3]),
            "transaction_type": choice(
                [None, "Invoice", "INVOICE", "Credit Note", "Opportunity"]
            ),
            "transaction_date": choice(DATES),
            "transaction_last_modified_date": choice(TIMESTAMPS),
        }
        for nsid in IDS * 2
    ]
    lines = [
        {
            "transaction_nsid": nsid,
            "transaction_line_nsid": choice([None, 1, 2, 3]),
            "item_nsid": choice([None, 1, 2]),
            "foreign_amount": choice(
                [None, *map(Decimal, ("0", "10.01", "-3.33", "250", "9e15"))]
            ),
            "bu_rate": choice([None, *map(Decimal, ("1", "0.5", "1.25"))]),
            "transaction_line_last_modified_date": choice(TIMESTAMPS),
        }
        for nsid in line_transaction_ids
    ]
    currency_pair = {"original_currency": "EKO", "target_currency": "USD"}
    return write_tables(
        folder,
        transaction=headers + headers[::5],
        transactionline=lines + lines[::5],
        deleted_records=[
            {"transaction_nsid": n, "deleted_date": choice(DATES)} for n in IDS[::6] * 2
        ],
        subsidiary=[
            {"bu_nsid": 1, "bu_currency": "EKO"},
            {"bu_nsid": 2, "bu_currency": "USD"},
        ],
        fx_avg_rate=[
            {**currency_pair, "rate_date": d, "avg_rate": Decimal(d.day) / 4}
            for d in DATES[1:]
        ],
    )


def test_lines_are_shuffled_and_sorted_once(spark, as_if_large, tmp_path):
    plan_text = plan(
        month_close_restatement(spark, generate_restatement_tables(tmp_path, IDS * 8))
    )
    operators = re.findall(
        r"\) (Exchange|Sort)\nInput .*transaction_line_nsid", plan_text
    )
    assert operators == ["Exchange", "Sort"]


@pytest.mark.parametrize("huge", [[], list(range(8))])
def test_edge_case_restatement_matches_full_recompute_of_each_close(
    spark, as_if_large, tmp_path, huge
):
    tables = generate_restatement_tables(tmp_path, IDS * 8 + huge * 200)
    assert sorted(find_skewed_transactions(open_tables(spark, tables))) == huge
    restated_df = month_close_restatement(spark, tables)
    assert_matches_sql(restated_df, render_spec_sql("month_close_restatement"), tables)
