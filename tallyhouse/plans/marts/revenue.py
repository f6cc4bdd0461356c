"""Revenue reports.

Each report is a transformation of the sales fact, whether persisted or not. The corresponding job
runs it on a fact derived from the raw tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    isnull,
    lit,
    row_number,
    struct,
    when,
    year,
)

from tallyhouse.functions.calendar import month_index
from tallyhouse.functions.money import (
    TOTAL_TYPE,
    convert_currency_total,
    coalesce_zero,
    safe_divide,
    total,
)
from tallyhouse.functions.text import clean_lower, is_any_of
from tallyhouse.operators.relational import lookup_join, union_all, filter_not_null
from tallyhouse.plans.marts.facts import filter_revenue_lines
from tallyhouse.plans.marts.rates import with_usd_rate
from tallyhouse.plans.marts.star import mart

_HEADER_LEVELS = ("month_start", "bu_commercial_group", "bu_code")
_LEVELS = (*_HEADER_LEVELS, "item_category")


def rollup_revenue(sales_df: DataFrame) -> DataFrame:
    """Roll up revenue by the first ``depth`` levels of month, commercial group, code and category.

    A transaction belongs to one month, group and code, so its count is additive across those
    levels. The lines therefore need two grouping sets, with and without category, instead of five.
    """
    header_columns = ["transaction_nsid", *_HEADER_LEVELS]
    per_transaction_df = (
        filter_revenue_lines(sales_df)
        .groupingSets(
            [header_columns, [*header_columns, "item_category"]],
            *header_columns,
            "item_category"
        )
        .agg(
            (grouping("item_category") == 0).alias("by_category"),
            count("*").alias("line_count"),
            lit(1).alias("transaction_count"),
            count_if(isnull("amount_usd")).alias("unconverted_lines"),
            F.sum("amount_usd").alias("revenue_usd"),
        )
    )
    count_columns = ("line_count", "transaction_count", "unconverted_lines")
    aggregates = [F.sum(name).alias(name) for name in count_columns]
    aggregates.append(total("revenue_usd").alias("revenue_usd"))
    depths = when(col("by_category"), lit([4])).otherwise(lit([0, 1, 2, 3]))
    rollup_keys = (
        when(col("depth") > i, col(c)).alias(c) for i, c in enumerate(_LEVELS)
    )
    return (
        per_transaction_df.groupBy("by_category", *_LEVELS)
        .agg(*aggregates)
        .withColumn("depth", explode(depths))
        .groupBy("depth", *rollup_keys)
        .agg(*aggregates)
    )


def sales_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Report USD revenue with subtotals, and the number of lines excluded for a missing rate."""
    return rollup_revenue(mart(spark, source, "sales_fact"))


def compute_year_to_date(sales_df: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date revenue per customer, with prior-year comparisons."""
    monthly_df = (
        filter_revenue_lines(sales_df, "customer_nsid", "amount_usd")
        .groupBy("customer_nsid", "month_start")
        .agg(F.sum("amount_usd").alias("revenue_usd"))
    )
    # All windows share one partitioning, over one row per month, so they need a single shuffle.
    month_window = Window.partitionBy("customer_nsid").orderBy(
        month_index("month_start")
    )
    year_window = Window.partitionBy("customer_nsid").orderBy(year("month_start"))

    def sum_revenue(
        window: WindowSpec, end: int, start: int = Window.unboundedPreceding
    ) -> Column:
        return coalesce_zero(F.sum("revenue_usd").over(window.rangeBetween(start, end)))

    ytd_df = monthly_df.select(
        "*",
        (sum_revenue(month_window, 0) - sum_revenue(year_window, -1))
        .cast(TOTAL_TYPE)
        .alias("ytd_usd"),
        sum_revenue(month_window, -12, start=-12).alias("prior_year_usd"),
        (sum_revenue(month_window, -12) - sum_revenue(year_window, -2))
        .cast(TOTAL_TYPE)
        .alias("prior_ytd_usd"),
    )
    prior_ytd = col("prior_ytd_usd")
    return ytd_df.withColumn(
        "ytd_growth",
        when(prior_ytd > 0, safe_divide(col("ytd_usd") - prior_ytd, prior_ytd)),
    )


def sales_year_to_date(spark: SparkSession, source: str) -> DataFrame:
    """Report each customer's year-to-date revenue and its growth over the prior year."""
    return compute_year_to_date(mart(spark, source, "sales_fact"))


def convert_at_prior_year_rates(sales_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Compute monthly revenue per subsidiary currency at both actual and prior-year rates."""
    monthly_df = (
        filter_revenue_lines(sales_df, "amount_usd")
        .groupBy("bu_currency", "month_start")
        .agg(
            F.sum("amount_bu").alias("revenue_bu"),
            F.sum("amount_usd").alias("revenue_usd"),
        )
    )
    return (
        with_usd_rate(
            monthly_df, rates_df, "bu_currency", add_months("month_start", -12)
        )
        .withColumn(
            "constant_usd", convert_currency_total(col("revenue_bu"), col("usd_rate"))
        )
        .withColumn(
            "fx_effect_usd", (col("revenue_usd") - col("constant_usd")).cast(TOTAL_TYPE)
        )
        .drop("usd_rate")
    )


def constant_currency_sales(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of the change in USD revenue is due to exchange rates alone."""
    sales_df = mart(spark, source, "sales_fact")
    rates_df = mart(spark, source, "monthly_rates")
    return convert_at_prior_year_rates(sales_df, rates_df)


def compare_to_budget(
    sales_df: DataFrame, budget_df: DataFrame, version: str = "Plan"
) -> DataFrame:
    """Compare revenue with one budget version by customer name, subsidiary code and month.

    The inputs are unioned and aggregated rather than joined, so null names and codes match each
    other and no amount is dropped or duplicated.
    """
    planned_df = filter_not_null(
        budget_df.filter(is_any_of("budget_version", version)), "amount_usd"
    )
    dfs_by_measure = {
        "actual_usd": filter_revenue_lines(sales_df, "amount_usd"),
        "budget_usd": planned_df,
    }
    unioned_df = union_all(
        df.select(
            clean_lower("customer_name").alias("customer_key"),
            "bu_code",
            "month_start",
            col("amount_usd").alias(measure),
        )
        for measure, df in dfs_by_measure.items()
    )
    actual = col("actual_usd")
    budgeted = col("budget_usd")
    return (
        unioned_df.groupBy("customer_key", "bu_code", "month_start")
        .agg(*(total(measure).alias(measure) for measure in dfs_by_measure))
        .withColumn("variance_usd", (actual - budgeted).cast(TOTAL_TYPE))
        .withColumn("attainment", safe_divide(actual, budgeted))
    )


def budget_vs_actual(
    spark: SparkSession, source: str, version: str = "Plan"
) -> DataFrame:
    """Report the variance between invoiced sales and the budget."""
    sales_df = mart(spark, source, "sales_fact")
    budget_df = mart(spark, source, "budget_fact")
    return compare_to_budget(sales_df, budget_df, version)


def rank_top_customers(sales_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers by revenue per commercial group and year, with their share."""
    revenue_df = (
        filter_revenue_lines(sales_df, "customer_nsid", "amount_usd")
        .groupBy(
            "bu_commercial_group",
            year("transaction_date").alias("sales_year"),
            "customer_nsid",
            "customer_name",
        )
        .agg(F.sum("amount_usd").alias("revenue_usd"))
        .filter(col("revenue_usd") > 0)
        .withColumn("league", struct("bu_commercial_group", "sales_year"))
    )
    # Filtering on the rank lets Spark keep only each task's top rows per group before the shuffle.
    rank_window = Window.partitionBy("league").orderBy(
        desc("revenue_usd"), "customer_nsid"
    )
    top_df = revenue_df.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    totals_df = revenue_df.groupBy("league").agg(
        F.sum("revenue_usd").alias("league_usd")
    )
    return lookup_join(top_df, totals_df, ["league"]).select(
        "bu_commercial_group",
        "sales_year",
        "place",
        "customer_nsid",
        "customer_name",
        "revenue_usd",
        safe_divide(col("revenue_usd"), col("league_usd")).alias("revenue_share"),
    )


def top_customers(spark: SparkSession, source: str, top_n: int = 10) -> DataFrame:
    """Report the top customers by revenue for each commercial group and year."""
    return rank_top_customers(mart(spark, source, "sales_fact"), top_n)
