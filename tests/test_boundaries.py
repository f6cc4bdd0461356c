"""Boundary tests for business rules, using synthetic rows and hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

from tallyhouse.plans.marts.assortment import assign_abc_classes, build_revenue_bridge
from tallyhouse.plans.marts.orders import compute_backlog_aging
from tallyhouse.plans.marts.rates import compute_chained_rates, monthly_rates
from tallyhouse.plans.marts.revenue import compute_year_to_date
from tallyhouse.plans.matching.customers import fuzzy_match_names
from tallyhouse.plans.quality.cascade import quarantine_cascade
from tallyhouse.plans.quality.rates import find_off_market_lines
from tallyhouse.plans.quality.relationships import orphans, quality_report
from tallyhouse.session import create_metadata_df
from tests.comparing import assert_same_rows, collect_sorted
from tests.made_up import create_entity_df, write_tables

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))

_FACT_COLUMNS = {
    "transaction_nsid": ("bigint", 1),
    "transaction_line_nsid": ("bigint", 1),
    "transaction_type": ("string", "Invoice"),
    "transaction_status": ("string", "Open"),
    "transaction_date": ("date", JANUARY),
    "expected_delivery_date": ("date", None),
    "customer_nsid": ("bigint", 1),
    "item_nsid": ("bigint", 1),
    "item_category": ("string", None),
    "quantity": ("decimal(18,4)", None),
    "bu_code": ("string", None),
    "bu_currency": ("string", "USD"),
    "foreign_currency": ("string", "EKO"),
    "bu_rate": ("decimal(18,8)", None),
    "amount_usd": ("decimal(18,2)", None),
}


def make_fact_df(spark, *lines: dict):
    schema = ", ".join(
        f"{name} {data_type}" for name, (data_type, _) in _FACT_COLUMNS.items()
    )
    rows = [
        [line.get(name, default) for name, (_, default) in _FACT_COLUMNS.items()]
        for line in lines
    ]
    return create_metadata_df(spark, rows, schema)


def quote(pair: str, rate: str | None, rate_date: date = JANUARY) -> dict:
    original, target = pair.split(">")
    return {
        "original_currency": original,
        "target_currency": target,
        "rate_date": rate_date,
        "avg_rate": rate and Decimal(rate),
    }


def column(name: str, *values) -> list[dict]:
    return [{name: value} for value in values]


def test_foreign_key_checks_count_rows_and_fx_coverage_counts_currencies(
    spark, tmp_path
):
    tables = write_tables(
        tmp_path,
        transactionline=column("transaction_nsid", 1, 9, 9, None)
        + column("foreign_currency", "eko", "BRK", "BRK", "USD", " "),
        transaction=column("transaction_nsid", 1, 1, None),
        sales_budget=column("bu_code", " aa "),
        subsidiary=column("bu_code", "AA", "AA"),
        fx_avg_rate=[quote("EKO>USD", None), quote("BRK>EKO", "2")],
    )
    failed_df = (
        quality_report(spark, tables)
        .filter("status = 'FAIL'")
        .drop("check_name", "status")
    )
    assert collect_sorted(failed_df) == [(1, 2, None), (8, 2, "BRK, USD")]


def test_orphan_row_count_matches_violation_count(spark, awkward_tables):
    for check in (
        quality_report(spark, awkward_tables).filter("check_no <= 7").collect()
    ):
        assert (
            orphans(spark, awkward_tables, check.check_no).count()
            == check.violation_count
        )


def test_item_with_one_valid_version_is_not_quarantined(spark, tmp_path):
    items = [{"item_nsid": n, "item_pattern_nsid": 404} for n in (1, 2)] + column(
        "item_nsid", 2
    )
    lines = [
        {"transaction_nsid": 1, "transaction_line_nsid": 1, "item_nsid": n}
        for n in (1, 2, 3)
    ]
    headers = column("transaction_nsid", 1)
    tables = write_tables(
        tmp_path, item=items, transactionline=lines, transaction=headers
    )
    quarantined_df = quarantine_cascade(spark, tables).select("item_nsid", "reason")
    assert collect_sorted(quarantined_df) == [(1, "bad_item"), (3, "missing_item")]


def test_monthly_rates_forward_fill_last_valid_rate(spark):
    quotes = [
        quote("EKO>USD", "2"),
        quote("EKO>USD", "0", FEBRUARY),
        quote("BRK>USD", "3", MARCH),
    ]
    rates_df = monthly_rates(create_entity_df(spark, "fx_avg_rate", quotes))
    assert collect_sorted(rates_df) == [
        ("BRK", MARCH, 3, MARCH),
        *(("EKO", month, 2, JANUARY) for month in (JANUARY, FEBRUARY, MARCH)),
        *(("USD", month, 1, month) for month in (JANUARY, FEBRUARY, MARCH)),
    ]


def test_chained_rates_use_fewest_hops_and_break_ties_by_currency_code(spark):
    pairs = [
        "A>USD",
        "A1>USD",
        "C>A1",
        "C>A",
        "D>C",
        "C>D",
        "E>D",
        "USD>F",
        "G>H",
        "H>G",
    ]
    quotes = [*(quote(pair, "2") for pair in pairs), quote("X>A", "2", FEBRUARY)]
    chained_rates_df = compute_chained_rates(
        create_entity_df(spark, "fx_avg_rate", quotes)
    )
    assert collect_sorted(chained_rates_df.select("hops", "route", "usd_rate")) == [
        (1, "A1>USD", 2),
        (1, "A>USD", 2),
        (2, "C>A>USD", 4),
        (3, "D>C>A>USD", 8),
        (4, "E>D>C>A>USD", 16),
    ]


def test_rate_deviation_of_exactly_ten_percent_is_not_flagged(spark):
    booked_rates = ["0.26999999", "0.27", "0.33", "0.33000001"]
    lines_df = make_fact_df(
        spark, *column("bu_rate", *map(Decimal, booked_rates), None)
    )
    rates_df = monthly_rates(
        create_entity_df(spark, "fx_avg_rate", [quote("EKO>USD", "0.3")])
    )
    flagged_df = find_off_market_lines(lines_df, rates_df).select("bu_rate")
    assert collect_sorted(flagged_df) == [
        (Decimal(booked_rates[0]),),
        (Decimal(booked_rates[-1]),),
    ]


def test_age_band_bounds_are_inclusive(spark):
    due_dates = [
        None,
        *(MARCH - timedelta(days) for days in (-1, 0, 1, 30, 31, 90, 91)),
    ]
    orders = (
        {"transaction_type": "SALES ORDER", "expected_delivery_date": day}
        for day in due_dates
    )
    backlog_df = compute_backlog_aging(make_fact_df(spark, *orders), MARCH).select(
        "age_band", "line_count"
    )
    expected = {"no_date": 1, "not_due": 2, "1_30": 2, "31_90": 2, "over_90": 1}
    assert dict(backlog_df.collect()) == expected


def test_item_starting_at_abc_threshold_is_assigned_to_next_class(spark):
    revenues = enumerate(["80", "15", "2.50", "2.50", "0", "-5"])
    sales = ({"item_nsid": item, "amount_usd": Decimal(usd)} for item, usd in revenues)
    classes_df = assign_abc_classes(make_fact_df(spark, *sales)).select(
        "place", "item_nsid", "abc_class"
    )
    assert collect_sorted(classes_df) == [
        (1, 0, "A"),
        (2, 1, "B"),
        (3, 2, "C"),
        (4, 3, "C"),
    ]


def test_revenue_bridge_reconciles_year_over_year_change(spark):
    item_sales = [
        (1, 2024, 10, 100),
        (1, 2025, 12, 132),
        (2, 2024, 1, 7),
        (3, 2025, 1, 5),
    ]
    sales = (
        {"item_nsid": item, "transaction_date": date(year, 6, 1)}
        | {"quantity": Decimal(units), "amount_usd": Decimal(usd)}
        for item, year, units, usd in item_sales
    )
    bridge_rows = build_revenue_bridge(make_fact_df(spark, *sales)).collect()
    assert_same_rows(bridge_rows, [(None, 2025, 107, 5, -7, 20, 12, 0, 137)])


def test_prior_year_ytd_is_computed_when_matching_month_has_no_sales(spark):
    days = [date(2023, 12, 5), date(2024, 1, 5), date(2024, 4, 5), FEBRUARY, MARCH]
    sales = (
        {"transaction_date": day, "amount_usd": Decimal(2**n)}
        for n, day in enumerate(days)
    )
    assert collect_sorted(compute_year_to_date(make_fact_df(spark, *sales)))[-1] == (
        1,
        MARCH,
        16,
        24,
        0,
        2,
        11.0,
    )


def test_fuzzy_match_counts_ties_by_distinct_customer_id(spark):
    customer_rows = [
        (7, "Bolt"),
        (7, "Belt"),
        (3, "B.O.L.T."),
        (1, "Boat"),
        (None, "Bilt"),
    ]
    customers_df = create_metadata_df(
        spark, customer_rows, "customer_nsid bigint, customer_name string"
    )
    budget_df = create_entity_df(
        spark, "sales_budget", column("customer_name", "bilt", "oats", "x", ".,")
    )
    assert collect_sorted(
        fuzzy_match_names(budget_df, customers_df).drop("budget_rows")
    ) == [
        (".,", None, None, 0),
        ("bilt", 3, 1, 2),
        ("oats", 1, 2, 1),
        ("x", None, None, 0),
    ]
