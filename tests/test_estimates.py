"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.plans.estimates.join_keys import (
    approx_key_profile,
    estimate_distinct_counts,
)
from tallyhouse.plans.estimates.sampling import audit_sample
from tallyhouse.plans.estimates.sketches import (
    PERCENTILES,
    approx_active_customers,
    approx_amount_quantiles,
)
from tallyhouse.specs import render_spec_sql
from tests.comparing import connect, collect_sorted


@pytest.fixture(params=["large_sample_tables", "awkward_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(tables: str, sql: str) -> list[tuple]:
    with connect(tables) as connection:
        return connection.sql(sql).fetchall()


def test_distinct_keys_are_estimated_within_five_percent(spark, tables):
    profile = approx_key_profile(spark, tables).collect()
    assert len(profile) == 5
    for table, column, row_count, null_count, estimate in profile:
        sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        assert [
            (row_count, null_count, pytest.approx(estimate, rel=0.05))
        ] == run_exact_query(tables, sql)


def test_distinct_count_estimate_is_independent_of_partitioning(spark):
    dfs = (spark.range(200_000, numPartitions=n) for n in (1, 7))
    first, second = (
        collect_sorted(estimate_distinct_counts(df, ("id",))) for df in dfs
    )
    assert first == second


def test_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    sql = f"""
        SELECT foreign_currency, list(foreign_amount ORDER BY foreign_amount)
        FROM ({render_spec_sql("stg_transactionline")}) WHERE foreign_amount IS NOT NULL GROUP BY ALL
    """
    amounts = dict(run_exact_query(tables, sql))
    quantiles = approx_amount_quantiles(spark, tables).collect()
    assert len(quantiles) == len(PERCENTILES) * len(amounts)
    for currency, percentile, count, amount in quantiles:
        min_rank = bisect_left(amounts[currency], amount) + 1
        max_rank = bisect_right(amounts[currency], amount)
        tolerance = 0.002 * count + 1
        assert count == len(amounts[currency])
        assert min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_active_customers_are_estimated_within_five_percent(spark, tables):
    sql = """
        WITH headers AS (
            SELECT bu_nsid, customer_nsid, date_trunc('month', transaction_date)::DATE AS month
            FROM raw_transaction
            WHERE COLUMNS(['bu_nsid', 'customer_nsid', 'transaction_date']) IS NOT NULL
        )
        SELECT m.bu_nsid, m.month, count(*) FILTER (h.month = m.month),
            count(DISTINCT customer_nsid) FILTER (h.month = m.month), count(DISTINCT customer_nsid)
        FROM (SELECT DISTINCT bu_nsid, month FROM headers) m
        JOIN headers h
            ON h.bu_nsid = m.bu_nsid AND h.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
        GROUP BY ALL ORDER BY ALL
    """
    expected = [
        (
            bu_nsid,
            month,
            row_count,
            *(pytest.approx(n, rel=0.05, abs=1) for n in customer_counts),
        )
        for bu_nsid, month, row_count, *customer_counts in run_exact_query(tables, sql)
    ]
    assert collect_sorted(approx_active_customers(spark, tables)) == expected


def test_smaller_sample_is_subset_of_larger_only_with_same_seed(spark, sample_tables):
    def collect_sample(**options) -> set[tuple]:
        return {
            row[:3] for row in audit_sample(spark, sample_tables, **options).collect()
        }

    assert collect_sample(size=3) < collect_sample(size=5)
    assert not collect_sample(size=3, seed="audit-2:") < collect_sample(size=5)
