"""Tests for joining lines to peer-group baselines that are too large to broadcast."""

import math
import re
from decimal import Decimal

from tallyhouse.plans.learning.anomalies import line_anomaly_scores
from tests.comparing import assert_same_rows
from tests.made_up import write_tables
from tests.test_balance import event_log, read_final_plans


def test_line_shuffles_exclude_item_and_customer_baseline_columns(
    spark, settings, tmp_path
):
    # Synthetic lines with enough items and customers that their baselines cannot be broadcast.
    headers = [{"transaction_nsid": n, "customer_nsid": n} for n in range(2000)]
    lines = [
        {
            "transaction_nsid": n // 10,
            "transaction_line_nsid": n,
            "item_nsid": n % 2000,
            "foreign_currency": "EKO",
            "foreign_amount": Decimal(n * n + 1),
            "quantity": Decimal(n + 1),
        }
        for n in range(20_000)
    ]
    tables = write_tables(tmp_path, transaction=headers, transactionline=lines)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        with event_log(spark, tmp_path / "log"):
            line_anomaly_scores(spark, tables)
    shuffles = re.findall(
        r"\) Exchange\nInput (.*)", "\n".join(read_final_plans(tmp_path / "log"))
    )
    line_shuffles = [
        columns for columns in shuffles if "transaction_line_nsid" in columns
    ]
    assert line_shuffles
    assert not any(
        re.search("_by_(item|customer)_nsid", columns) for columns in line_shuffles
    )


def test_unknown_item_without_fx_rates_is_scored_per_currency(
    spark, as_if_large, tmp_path
):
    # Synthetic prices: each item has one baseline price per currency.
    baseline_prices = [
        (1, "EKO", 10),
        (1, "ZAK", 700),
        (2, "EKO", 50),
        (2, "ZAK", 3),
    ] * 9
    lines = [
        {
            "transaction_nsid": n,
            "transaction_line_nsid": 1,
            "item_nsid": item,
            "foreign_currency": currency,
            "foreign_amount": Decimal(amount),
            "quantity": Decimal(1),
        }
        for n, (item, currency, amount) in enumerate(
            [(1, "EKO", 20), (2, "ZAK", 1), *baseline_prices]
        )
    ]
    scored_df = line_anomaly_scores(
        spark, write_tables(tmp_path, transactionline=lines)
    )
    anomalies_df = scored_df.filter("anomaly_score > 0").select(
        "transaction_nsid", "anomaly_rank", "price_z"
    )
    assert_same_rows(
        anomalies_df.collect(), [(0, 2, math.log(2) / 0.1), (1, 1, -math.log(3) / 0.1)]
    )
