"""Exchange rate checks for monthly coverage and off-market booked rates."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_set, count, isnull, when

from tallyhouse.functions.calendar import month_start
from tallyhouse.functions.money import safe_divide
from tallyhouse.model import REPORTING_CURRENCY
from tallyhouse.operators.relational import filter_not_null
from tallyhouse.plans.io import open_tables
from tallyhouse.plans.marts.rates import with_usd_rate
from tallyhouse.plans.marts.star import mart


def fx_month_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return the months in which lines use a currency with no usable USD rate, and the reason."""
    tables = open_tables(spark, source)
    # Pre-aggregate both sides to limit join fan-out: each transaction yields currencies x months
    # rows instead of lines x versions.
    line_counts = (
        tables.staged("transactionline")
        .filter(col("foreign_currency") != REPORTING_CURRENCY)
        .groupBy("transaction_nsid", col("foreign_currency").alias("currency"))
        .agg(count("*").alias("line_rows"))
    )
    transaction_months = (
        filter_not_null(tables.staged("transaction"), "transaction_date")
        .select(
            "transaction_nsid", month_start("transaction_date").alias("month_start")
        )
        .distinct()
    )
    usage = (
        line_counts.join(transaction_months, "transaction_nsid")
        .groupBy("currency", "month_start")
        .agg(F.sum("line_rows").alias("line_rows"))
    )
    rate_month = month_start("rate_date")
    quotes = (
        tables.staged("fx_avg_rate")
        .filter(col("target_currency") == REPORTING_CURRENCY)
        .groupBy(col("original_currency").alias("currency"))
        .agg(
            collect_set(rate_month).alias("quoted"),
            collect_set(when(col("avg_rate") > 0, rate_month)).alias("usable"),
        )
    )
    reason = (
        when(isnull("quoted"), "never_quoted")
        .when(~array_contains("quoted", col("month_start")), "month_missing")
        .when(~array_contains("usable", col("month_start")), "rate_unusable")
    )
    coverage = usage.join(quotes, "currency", "left").select(
        *usage.columns, reason.alias("reason")
    )
    return filter_not_null(coverage, "reason")


def find_off_market_lines(
    fact: DataFrame, rates: DataFrame, tolerance_percent: int = 10
) -> DataFrame:
    """Return fact rows whose booked rate is outside the tolerance of the monthly cross rate."""
    month = month_start("transaction_date")
    df = with_usd_rate(fact, rates, "foreign_currency", month, "foreign_usd")
    df = with_usd_rate(df, rates, "bu_currency", month, "bu_usd")
    # Cross-multiply instead of dividing, because decimal multiplication is exact.
    booked = col("bu_rate") * col("bu_usd")
    market = col("foreign_usd")
    tolerance = Decimal(tolerance_percent) / 100
    return df.filter(
        ~booked.between(market * (1 - tolerance), market * (1 + tolerance))
    ).select(
        "transaction_nsid",
        "transaction_line_nsid",
        "foreign_currency",
        "bu_currency",
        "bu_rate",
        safe_divide(market, col("bu_usd")).alias("expected_rate"),
    )


def bu_rate_check(
    spark: SparkSession, source: str, tolerance_percent: int = 10
) -> DataFrame:
    """Return lines booked at a rate that is inconsistent with the monthly average rates."""
    fact = mart(spark, source, "sales_fact")
    rates = mart(spark, source, "monthly_rates")
    return find_off_market_lines(fact, rates, tolerance_percent)
