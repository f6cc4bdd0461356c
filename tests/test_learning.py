"""Tests for the ML models, evaluated on holdout data."""

import math
import random
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.plans.learning.anomalies import line_anomaly_scores
from tallyhouse.plans.learning.categories import (
    compute_holdout_accuracy,
    item_category_suggestion,
)
from tallyhouse.plans.learning.forecast import forecast_revenue, sales_forecast
from tallyhouse.plans.learning.opportunities import (
    compute_holdout_auc,
    opportunity_win_model,
)
from tallyhouse.plans.learning.segments import customer_segments
from tallyhouse.plans.marts.facts import sales_lines
from tallyhouse.session import create_metadata_df
from tallyhouse.sources.tables import ParquetTables
from tallyhouse.specs import render_spec_sql
from tallyhouse.warehouse import VersionedTable
from tests.comparing import assert_matches_sql, collect_sorted
from tests.made_up import write_tables

pytestmark = pytest.mark.usefixtures("scalable_plans_only")


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_every_subsidiary_with_history_gets_a_forecast(spark, tables):
    forecast_df = sales_forecast(spark, tables)
    assert_matches_sql(
        forecast_df.drop("forecast_usd"), render_spec_sql("forecast_months"), tables
    )
    assert all(math.isfinite(row.forecast_usd) for row in forecast_df.collect())


@pytest.mark.parametrize(
    ("sample", "limit"), [("sample_tables", 1.25), ("large_sample_tables", 0.95)]
)
def test_forecast_error_is_bounded_relative_to_baseline(spark, request, sample, limit):
    months = sales_forecast(spark, request.getfixturevalue(sample)).collect()
    error = sum(abs(month.forecast_usd - float(month.actual_usd)) for month in months)
    baseline_error = sum(
        abs(month.baseline_usd - float(month.actual_usd)) for month in months
    )
    assert error <= limit * baseline_error


def test_future_data_does_not_leak_into_forecast(spark, sample_tables):
    fact_df = sales_lines(ParquetTables(spark, sample_tables))
    start = date(2025, 7, 1)
    history_df = fact_df.filter(col("transaction_date") < start)
    with_future_df, without_future_df = (
        forecast_revenue(df, start).drop("actual_usd") for df in (fact_df, history_df)
    )
    assert collect_sorted(with_future_df) == collect_sorted(without_future_df)


def test_subsidiary_with_consistently_large_deals_is_not_underforecast(spark):
    # Synthetic steady sales: 100 small deals a month in one business unit, one large in another.
    deals = [(1, n, Decimal(10)) for n in range(100)] + [(2, 100, Decimal(500_000))]
    lines = [
        (*deal, "Invoice", date(2025, month, 9))
        for deal in deals
        for month in range(1, 7)
    ]
    schema = """bu_nsid long, transaction_nsid long, amount_usd decimal(18,2),
        transaction_type string, transaction_date date"""
    forecast_df = forecast_revenue(
        create_metadata_df(spark, lines, schema), date(2025, 7, 1), months=1
    )
    forecast_by_unit = dict(forecast_df.select("bu_nsid", "forecast_usd").collect())
    assert forecast_by_unit == pytest.approx({1: 1000, 2: 500_000}, rel=0.02)


def test_every_opportunity_gets_a_probability(spark, tables):
    scored_df = opportunity_win_model(spark, tables)
    assert_matches_sql(
        scored_df.drop("win_probability"),
        render_spec_sql("opportunity_outcomes"),
        tables,
    )
    assert all(0 < row.win_probability < 1 for row in scored_df.collect())


def test_win_model_holdout_auc_meets_threshold(spark, sample_tables):
    scored_df = opportunity_win_model(spark, sample_tables)
    holdout_rows = scored_df.filter("split = 'test'").collect()
    won_scores = [row.win_probability for row in holdout_rows if row.won]
    lost_scores = [row.win_probability for row in holdout_rows if not row.won]
    auc = (np.sign(np.subtract.outer(won_scores, lost_scores)).mean() + 1) / 2
    assert auc >= 0.70
    assert compute_holdout_auc(scored_df) == pytest.approx(auc, abs=0.01)


def test_every_item_gets_a_category_seen_in_training(spark, tables):
    suggestions_df = item_category_suggestion(spark, tables)
    labels_df = suggestions_df.select("item_nsid", "split", "known_category_nsid")
    assert_matches_sql(labels_df, render_spec_sql("known_categories"), tables)

    items = suggestions_df.collect()
    train_categories = {
        item.known_category_nsid for item in items if item.split == "train"
    }
    assert all(item.suggested_category_nsid in train_categories for item in items)
    assert all(0 < item.confidence < 1 for item in items)


def test_category_holdout_accuracy_meets_threshold_and_is_stored(
    spark, sample_tables, tmp_path
):
    accuracy = compute_holdout_accuracy(
        item_category_suggestion(spark, sample_tables, str(tmp_path))
    )
    assert accuracy > 0.6
    metrics_df = VersionedTable(spark, f"{tmp_path}/category_model_quality").read()
    assert collect_sorted(metrics_df) == [("accuracy", accuracy)]


def test_holdout_items_are_excluded_from_training(spark, tmp_path):
    item = {"item_nsid": 5, "item_name": "hinge", "item_category_nsid": 1}
    tables = write_tables(
        tmp_path, item=[item], item_category=[{"item_category_nsid": 1}]
    )
    assert collect_sorted(item_category_suggestion(spark, tables)) == [
        (5, "test", 1, None, None)
    ]


def test_every_invoiced_customer_gets_a_segment(spark, tables):
    segments_df = customer_segments(spark, tables)
    assert_matches_sql(
        segments_df.drop("segment"), render_spec_sql("buying_habits"), tables
    )
    assert all(1 <= row.segment <= 5 for row in segments_df.collect())


@pytest.mark.parametrize("sample", ["sample_tables", "large_sample_tables"])
def test_segments_have_low_within_cluster_variance(spark, request, sample):
    segments_df = customer_segments(spark, request.getfixturevalue(sample))
    rows = np.array(segments_df.collect(), dtype=float)
    features, labels = np.log1p(rows[:, 1:4]), rows[:, 4].astype(int) - 1
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array([features[labels == label].mean(0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)

    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), labels].sum()
        <= 0.35 * (features**2).sum()
    )
    assert centroids[:, 2].argmax() == 0


def test_every_current_line_gets_a_unique_anomaly_rank(spark, tables):
    scored_df = line_anomaly_scores(spark, tables)
    current_lines_sql = render_spec_sql("transactionline_upsert")
    keys_sql = (
        f"SELECT transaction_nsid, transaction_line_nsid FROM ({current_lines_sql})"
    )
    assert_matches_sql(
        scored_df.select("transaction_nsid", "transaction_line_nsid"), keys_sql, tables
    )

    ranked = collect_sorted(scored_df.select("anomaly_rank", "anomaly_score"))
    scores = [score for _, score in ranked]
    assert ranked == list(enumerate(sorted(scores, reverse=True), 1))
    assert all(map(math.isfinite, scores))


def test_injected_anomalies_rank_first_with_expected_reason(spark, tmp_path):
    # Generate normal lines for a single item, then inject anomalies into the first nine.
    rng, day = random.Random(0), date(2025, 1, 15)
    headers = [
        {
            "transaction_nsid": n,
            "bu_nsid": 1,
            "customer_nsid": n,
            "transaction_type": "Invoice",
            "transaction_date": day,
        }
        for n in range(900)
    ]
    lines = [
        {
            "transaction_nsid": n,
            "transaction_line_nsid": 1,
            "item_nsid": 1,
            "quantity": Decimal(quantity),
            "foreign_amount": Decimal(quantity * rng.randint(90, 110)),
            "foreign_currency": "EKO",
            "bu_rate": Decimal(1),
            "transaction_line_last_modified_date": datetime(2025, 1, 15),
        }
        for n, quantity in enumerate(rng.choices(range(1, 6), k=900))
    ]
    lines[0] |= {"quantity": Decimal(900), "foreign_amount": Decimal(90_000)}
    lines[1]["foreign_amount"] *= 10
    lines[2]["bu_rate"] = Decimal(2)
    # These two have no peer group within their subsidiary or transaction type.
    headers[2]["bu_nsid"], headers[3]["transaction_type"] = 2, "Credit Note"
    lines[3]["transaction_line_last_modified_date"] = datetime(2026, 6, 1)
    lines[4]["foreign_amount"] = Decimal(0)
    lines[5]["quantity"] = Decimal(0)
    lines[6]["bu_rate"] = Decimal(-1)
    lines[7]["quantity"] *= -1
    for line_without_fx_rate in lines[8:30]:
        line_without_fx_rate |= {
            "foreign_currency": "ZAK",
            "foreign_amount": line_without_fx_rate["foreign_amount"] * 70,
        }
    lines[8]["foreign_amount"] /= 10
    rate_key = {"original_currency": "EKO", "target_currency": "USD", "rate_date": day}
    rates = [{**rate_key, "avg_rate": Decimal(2)}]
    tables = write_tables(
        tmp_path, transaction=headers, transactionline=lines, fx_avg_rate=rates
    )

    top_anomalies_df = line_anomaly_scores(spark, tables).filter("anomaly_rank <= 9")
    assert collect_sorted(
        top_anomalies_df.select("transaction_nsid", "main_reason")
    ) == [
        (0, "quantity"),
        (1, "price"),
        (2, "rate"),
        (3, "timing"),
        (4, "zero_amount"),
        (5, "zero_quantity"),
        (6, "rate_not_positive"),
        (7, "opposite_signs"),
        (8, "price"),
    ]
