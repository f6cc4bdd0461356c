"""Revenue forecast per subsidiary: its smoothed level times a company-wide seasonal index."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    greatest,
    hypot,
    lit,
    sequence,
    try_element_at,
    when,
)

from tallyhouse.functions.calendar import month_index, month_range
from tallyhouse.functions.money import coalesce_zero, safe_divide, total
from tallyhouse.operators.relational import lookup_join
from tallyhouse.plans.marts.facts import filter_revenue_lines
from tallyhouse.plans.marts.star import mart
from tallyhouse.session import materialize

# Deals are soft-capped at this multiple of the subsidiary's average, as larger ones rarely recur.
_OUTLIER_DEAL_FACTOR = 20
# Exponential decay per month of age, used to weight the history in a subsidiary's level.
_MONTHLY_DECAY = 0.95
# A calendar month's seasonal effect is shrunk by half when it is based on this many transactions.
_SHRINKAGE_PRIOR_TRANSACTIONS = 30


def forecast_revenue(
    fact_df: DataFrame, first_month: date, months: int = 6
) -> DataFrame:
    """Forecast ``months`` months of revenue from ``first_month``, fitted only on earlier lines.

    Each row also has the actual revenue and a baseline, the trailing twelve-month average.
    Seasonality is pooled across subsidiaries, because a single one's monthly data is too noisy.
    """
    monthly_df = materialize(_aggregate_monthly_revenue(fact_df, first_month))
    history_df = monthly_df.filter(col("age") > 0)
    seasonal_index_map = _build_seasonal_index_map(history_df)

    def seasonal_index(month: Column) -> Column:
        return coalesce(try_element_at(seasonal_index_map, F.month(month)), lit(1.0))

    def decay_weight(age: Column) -> Column:
        return F.pow(_MONTHLY_DECAY, age)

    # Sum over every month since the subsidiary's first, so months without sales lower the level.
    total_weight = aggregate(
        sequence(lit(1), col("oldest")),
        lit(0.0),
        lambda acc, age: acc
        + decay_weight(age) * seasonal_index(add_months(lit(first_month), -age)),
    )
    horizon = month_range(lit(first_month), add_months(lit(first_month), months - 1))
    forecasts_df = (
        history_df.groupBy("bu_nsid")
        .agg(
            F.sum(decay_weight(col("age")) * col("recurring_usd")).alias(
                "weighted_usd"
            ),
            F.max("age").alias("oldest"),
            total(when(col("age") <= 12, col("usd"))).alias("last_year_usd"),
        )
        .withColumn("level", col("weighted_usd") / total_weight)
        .withColumn("month_start", explode(horizon))
    )
    actuals_df = monthly_df.select("bu_nsid", "month_start", "usd").toDF(
        "unit", "month", "usd"
    )
    join_condition = col("bu_nsid").eqNullSafe(col("unit")) & (
        col("month_start") == col("month")
    )
    return forecasts_df.join(actuals_df, join_condition, "left").select(
        "bu_nsid",
        "month_start",
        coalesce_zero("usd").alias("actual_usd"),
        (col("last_year_usd").cast("double") / 12).alias("baseline_usd"),
        F.round(col("level") * seasonal_index(col("month_start")), 2).alias(
            "forecast_usd"
        ),
    )


def sales_forecast(
    spark: SparkSession,
    source: str,
    first_month: date = date(2025, 7, 1),
    months: int = 6,
) -> DataFrame:
    """Forecast each subsidiary's monthly USD revenue, as a starting point for its budget."""
    return forecast_revenue(mart(spark, source, "sales_fact"), first_month, months)


def _aggregate_monthly_revenue(fact_df: DataFrame, first_month: date) -> DataFrame:
    """Sum revenue by subsidiary and month. ``age`` is 1 for the month before ``first_month``."""
    deals_df = materialize(
        filter_revenue_lines(fact_df, "amount_usd")
        .groupBy("bu_nsid", "month_start", "transaction_nsid")
        .agg(F.sum("amount_usd").alias("usd"))
        .withColumn("age", month_index(lit(first_month)) - month_index("month_start"))
    )
    history_df = deals_df.filter(col("age") > 0)
    avg_deal_df = history_df.groupBy("bu_nsid").agg(
        avg(F.abs("usd")).alias("usual_usd")
    )
    damping_factor = 1 / hypot(
        lit(1.0), safe_divide(col("usd"), col("usual_usd")) / _OUTLIER_DEAL_FACTOR
    )
    return (
        lookup_join(deals_df, avg_deal_df, ["bu_nsid"])
        .withColumn("recurring_usd", coalesce_zero(col("usd") * damping_factor))
        .groupBy("bu_nsid", "month_start", "age")
        .agg(
            F.sum("usd").alias("usd"),
            F.sum("recurring_usd").alias("recurring_usd"),
            count("*").alias("deals"),
        )
    )


def _build_seasonal_index_map(history_df: DataFrame) -> Column:
    """Map each calendar month to its revenue relative to an average month; always positive."""
    avg_revenue = greatest(
        F.sum("recurring_usd") / count_distinct("month_start"), lit(0)
    )
    month_stats = (
        history_df.groupBy(F.month("month_start"))
        .agg(avg_revenue, F.sum("deals"))
        .collect()
    )
    annual_usd = sum(usd for _, usd, _ in month_stats)
    entries = []
    for month, usd, deal_count in month_stats:
        seasonal_effect = (
            float(usd * len(month_stats) / annual_usd) - 1 if annual_usd else 0.0
        )
        entries += [
            month,
            1
            + seasonal_effect
            * deal_count
            / (deal_count + _SHRINKAGE_PRIOR_TRANSACTIONS),
        ]
    return create_map(*map(lit, entries)).cast("map<int,double>")
