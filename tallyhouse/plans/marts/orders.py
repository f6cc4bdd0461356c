"""Backlog aging report for open sales orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.money import total
from tallyhouse.functions.text import is_any_of
from tallyhouse.plans.marts.star import mart


def compute_backlog_aging(sales_df: DataFrame, reporting_day: date) -> DataFrame:
    """Aggregate open sales orders by subsidiary code and band of days past expected delivery."""
    days_late = datediff(lit(reporting_day), "expected_delivery_date")
    age_band = (
        when(days_late.isNull(), "no_date")
        .when(days_late <= 0, "not_due")
        .when(days_late <= 30, "1_30")
        .when(days_late <= 90, "31_90")
        .otherwise("over_90")
    )
    return (
        sales_df.filter(is_any_of("transaction_type", "Sales Order"))
        .filter(is_any_of("transaction_status", "Open"))
        .groupBy("bu_code", age_band.alias("age_band"))
        .agg(
            count_distinct("transaction_nsid").alias("order_count"),
            count("*").alias("line_count"),
            count_if(isnull("amount_usd")).alias("unconverted_lines"),
            total("amount_usd").alias("backlog_usd"),
        )
    )


def open_order_backlog(
    spark: SparkSession, source: str, reporting_day: date = date(2025, 12, 31)
) -> DataFrame:
    """Report the value of open orders and how overdue they are as of ``reporting_day``."""
    return compute_backlog_aging(mart(spark, source, "sales_fact"), reporting_day)
