"""Sales and budget fact tables, with amounts in USD."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tallyhouse.functions.calendar import month_label, month_start
from tallyhouse.functions.money import convert_currency
from tallyhouse.functions.text import is_any_of
from tallyhouse.model.sales import TRANSACTION_LINE
from tallyhouse.operators.relational import (
    lookup_join,
    sum_or_zero,
    union_all,
    filter_not_null,
)
from tallyhouse.operators.salting import find_hot_keys_from_counts
from tallyhouse.plans.incremental.current import (
    join_current_lines,
    get_live_transactions,
)
from tallyhouse.plans.io import open_tables, overwrite_table
from tallyhouse.plans.marts.dimensions import (
    get_primary_subsidiaries,
    items,
    deduplicate_by_key,
)
from tallyhouse.plans.marts.rates import monthly_rates, with_usd_rate
from tallyhouse.sources.tables import RawTables
from tallyhouse.warehouse import VersionedTable

SALES_COLUMNS = (
    "transaction_nsid",
    "transaction_line_nsid",
    "transaction_type",
    "transaction_status",
    "transaction_date",
    "expected_delivery_date",
    "customer_nsid",
    "customer_name",
    "bu_nsid",
    "bu_code",
    "bu_currency",
    "bu_commercial_group",
    "item_nsid",
    "item_type",
    "item_category",
    "item_pattern",
    "quantity",
    "foreign_currency",
    "foreign_amount",
    "bu_rate",
    "amount_bu",
    "amount_usd",
)

REVENUE_TYPES = ("Invoice", "Credit Note")


def sales_lines(tables: RawTables, huge: dict | None = None) -> DataFrame:
    """Build the sales fact from the current lines of live transactions, without writing it.

    Header-level dimensions are joined before the lines, while there are far fewer rows. Spark knows
    that each dimension is unique on its id, so it prunes the joins that a report does not use.
    """
    customers_df = deduplicate_by_key(tables, "customer")
    headers_df = lookup_join(
        get_live_transactions(tables), customers_df, ["customer_nsid"]
    )
    lines = join_current_lines(
        tables, with_subsidiary_rate(headers_df, tables), "inner", huge
    )
    return with_converted_amounts(
        lookup_join(lines, items(tables), ["item_nsid"])
    ).select(*SALES_COLUMNS)


def with_subsidiary_rate(headers_df: DataFrame, tables: RawTables) -> DataFrame:
    """Add each header's subsidiary and its currency's ``usd_rate`` for the transaction month."""
    rates_df = monthly_rates(tables.staged("fx_avg_rate"))
    headers_df = lookup_join(
        headers_df, deduplicate_by_key(tables, "subsidiary"), ["bu_nsid"]
    )
    return with_usd_rate(
        headers_df, rates_df, "bu_currency", month_start("transaction_date")
    )


def with_converted_amounts(lines: DataFrame) -> DataFrame:
    """Convert each line's amount to its subsidiary's currency, and from that to USD."""
    converted_df = lines.withColumn(
        "amount_bu", convert_currency(col("foreign_amount"), col("bu_rate"))
    )
    return converted_df.withColumn(
        "amount_usd", convert_currency(col("amount_bu"), col("usd_rate"))
    )


def filter_revenue_lines(sales_df: DataFrame, *required: str) -> DataFrame:
    """Keep invoice and credit lines with non-null ``required`` columns, adding ``month_start``."""
    revenue_df = sales_df.filter(is_any_of("transaction_type", *REVENUE_TYPES))
    with_month_df = revenue_df.withColumn(
        "month_start", month_start("transaction_date")
    )
    return filter_not_null(with_month_df, *required)


def budget_lines(tables: RawTables) -> DataFrame:
    """Build the budget fact, with each row's commercial group and USD amount, without writing it."""
    primary_df = get_primary_subsidiaries(deduplicate_by_key(tables, "subsidiary"))
    rates_df = monthly_rates(tables.staged("fx_avg_rate"))
    budget_df = tables.staged("sales_budget").withColumn(
        "month_start", month_start("budget_date")
    )
    budget_df = lookup_join(
        budget_df, primary_df.select("bu_code", "bu_commercial_group"), ["bu_code"]
    )
    return with_usd_rate(budget_df, rates_df, "bu_currency", col("month_start")).select(
        "sales_budget_id",
        "customer_name",
        "bu_code",
        "bu_commercial_group",
        "bu_currency",
        "budget_version",
        "month_start",
        "sales_amount_bu_currency",
        convert_currency(col("sales_amount_bu_currency"), col("usd_rate")).alias(
            "amount_usd"
        ),
    )


def store_sales(tables: RawTables, output: str | None) -> VersionedTable:
    """Write the sales fact, provided its row count matches the number of live line keys."""
    month_partition, (expected_rows, hot_keys) = month_label(
        "transaction_date"
    ), profile_line_counts(tables)
    return overwrite_table(
        sales_lines(tables, hot_keys),
        output,
        "sales_fact",
        month_partition,
        expected_rows,
    )


def sales_fact(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the sales fact partitioned by month, so ``read(["2025-03"])`` scans only that month."""
    return store_sales(open_tables(spark, source), output).read()


def budget_fact(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the budget fact, including all budget versions."""
    return overwrite_table(
        budget_lines(open_tables(spark, source)), output, "budget_fact"
    ).read()


def profile_line_counts(tables: RawTables) -> tuple[int, dict]:
    """Return the expected sales fact row count and the hot transaction keys, reading only ids."""
    key = TRANSACTION_LINE.key
    lines = tables.raw(TRANSACTION_LINE.name)
    count_sources = {
        "line": (filter_not_null(lines, *key).groupBy(*key).count(), col("count")),
        "header": (tables.raw("transaction"), lit(1)),
        "notice": (tables.raw("deleted_records"), lit(1)),
    }
    unioned_df = union_all(
        df.select("transaction_nsid", n.alias(kind))
        for kind, (df, n) in count_sources.items()
    )
    counts_df = unioned_df.groupBy("transaction_nsid").agg(
        *(count(kind).alias(kind) for kind in count_sources),
        sum_or_zero("line").alias("versions")
    )
    live_line_count = when((col("header") > 0) & (col("notice") == 0), col("line"))
    hot_keys, expected_rows = find_hot_keys_from_counts(
        counts_df, "transaction_nsid", "versions", live_line_count
    )
    return expected_rows, hot_keys
