"""Monthly exchange rates into USD."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    explode,
    lead,
    lit,
    size,
    struct,
)

from tallyhouse.functions.calendar import month_start, month_range
from tallyhouse.model.sales import RATE_TYPE, REPORTING_CURRENCY
from tallyhouse.operators.relational import (
    top_row_per_key,
    lookup_join,
    union_all,
    filter_not_null,
)
from tallyhouse.plans.io import open_tables
from tallyhouse.session import materialize


def get_monthly_quotes(fx_df: DataFrame) -> DataFrame:
    """Return the latest positive ``rate`` per ``currency``, ``target`` and month."""
    valid_df = (
        filter_not_null(fx_df, "rate_date")
        .filter(
            (col("avg_rate") > 0) & (col("original_currency") != col("target_currency"))
        )
        .select(
            col("original_currency").alias("currency"),
            col("target_currency").alias("target"),
            month_start("rate_date").alias("month_start"),
            "rate_date",
            col("avg_rate").alias("rate"),
        )
    )
    key_columns = ["currency", "target", "month_start"]
    return top_row_per_key(valid_df, key_columns, ["rate_date", "rate"]).drop(
        "rate_date"
    )


def monthly_rates(fx_df: DataFrame) -> DataFrame:
    """Return one ``usd_rate`` per currency and month, forward-filling months without a quote.

    Rates extend through the last month quoted for any currency. The USD rate is always 1.
    """
    quotes_df = get_monthly_quotes(
        fx_df.filter(col("target_currency") == REPORTING_CURRENCY)
    ).select(
        "currency",
        col("rate").alias("usd_rate"),
        col("month_start").alias("quoted_month"),
    )
    next_quoted_month = lead("quoted_month").over(
        Window.partitionBy("currency").orderBy("quoted_month")
    )
    last_month = quotes_df.agg(F.max("quoted_month")).scalar()
    valid_to = coalesce(add_months(next_quoted_month, -1), last_month)
    foreign_rates_df = quotes_df.withColumn("until", valid_to).select(
        "currency",
        explode(month_range(col("quoted_month"), col("until"))).alias("month_start"),
        "usd_rate",
        "quoted_month",
    )
    identity_rates_df = (
        quotes_df.agg(
            month_range(F.min("quoted_month"), F.max("quoted_month")).alias("months")
        )
        .select(
            lit(REPORTING_CURRENCY).alias("currency"),
            explode("months").alias("month_start"),
            lit(1).cast(RATE_TYPE).alias("usd_rate"),
        )
        .withColumn("quoted_month", col("month_start"))
    )
    return foreign_rates_df.unionByName(identity_rates_df)


def with_usd_rate(
    df: DataFrame,
    rates_df: DataFrame,
    currency_col: str,
    month: Column,
    output_col: str = "usd_rate",
) -> DataFrame:
    """Add the ``monthly_rates`` rate for each row's currency and month, or null if missing."""
    lookup_df = rates_df.select("currency", "month_start", "usd_rate").toDF(
        currency_col, "_month", output_col
    )
    return lookup_join(
        df.withColumn("_month", month), lookup_df, [currency_col, "_month"]
    ).drop("_month")


def compute_chained_rates(fx_df: DataFrame) -> DataFrame:
    """Find the shortest conversion path to USD, and its cross rate, per currency and month.

    Runs a breadth-first search from USD for all months at once, one hop per iteration, until no
    new currency is reached. A path only uses quotes from one month. Ties are broken alphabetically.
    """
    key_columns = ["currency", "month_start"]
    quotes_df = materialize(
        get_monthly_quotes(fx_df).filter(col("currency") != REPORTING_CURRENCY)
    )
    frontier_df = quotes_df.filter(col("target") == REPORTING_CURRENCY).select(
        *key_columns,
        array("currency", "target").alias("route"),
        col("rate").cast("double").alias("usd_rate"),
    )
    visited_dfs = [frontier_df]
    while not frontier_df.isEmpty():
        extended_route = struct(
            array_prepend("route", col("currency")).alias("route"),
            (col("rate") * col("usd_rate")).alias("usd_rate"),
        )
        frontier_df = materialize(
            quotes_df.join(union_all(visited_dfs), key_columns, "left_anti")
            .join(
                frontier_df.withColumnRenamed("currency", "target"),
                ["target", "month_start"],
            )
            .groupBy(*key_columns)
            .agg(F.min(extended_route).alias("best"))
            .select(*key_columns, "best.*")
        )
        visited_dfs.append(frontier_df)
    return union_all(visited_dfs).select(
        *key_columns,
        (size("route") - 1).alias("hops"),
        array_join("route", ">").alias("route"),
        "usd_rate",
    )


def fx_monthly_rates(spark: SparkSession, source: str) -> DataFrame:
    """Report the rates used by the fact tables and the month in which each was quoted."""
    return monthly_rates(open_tables(spark, source).staged("fx_avg_rate"))


def fx_rate_chains(spark: SparkSession, source: str) -> DataFrame:
    """Report USD cross rates via other currencies, to fill gaps found by the coverage checks."""
    return compute_chained_rates(open_tables(spark, source).staged("fx_avg_rate"))
