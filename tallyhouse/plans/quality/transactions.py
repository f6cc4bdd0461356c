"""Transaction audit checks: sequence gaps, duplicate invoices, late updates and price outliers."""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    substring_index,
    try_divide,
    upper,
    xxhash64,
)

from tallyhouse.functions.calendar import month_index, month_start
from tallyhouse.functions.text import is_any_of
from tallyhouse.operators.medians import exact_medians
from tallyhouse.operators.ordered import Lead, SlicedWindow
from tallyhouse.operators.relational import lookup_join, filter_not_null
from tallyhouse.plans.incremental.current import (
    get_current_lines,
    get_live_transactions,
)
from tallyhouse.plans.io import open_tables
from tallyhouse.session import materialize

_DOCUMENT_NUMBER_PATTERN = r"\A[A-Za-z]+-\d{1,18}\z"
_LINE_CONTENT_COLUMNS = ("item_nsid", "quantity", "foreign_amount", "foreign_currency")


def find_sequence_gaps(headers: DataFrame) -> DataFrame:
    """Return the missing ranges in each series of document numbers, such as ``INV-0000704``."""
    document_number = col("transaction_number")
    sequence_df = (
        headers.filter(document_number.rlike(_DOCUMENT_NUMBER_PATTERN))
        .select(
            upper(substring_index(document_number, "-", 1)).alias("series"),
            substring_index(document_number, "-", -1)
            .try_cast("bigint")
            .alias("number"),
        )
        .distinct()
    )
    window = SlicedWindow(["series"], ["number"])
    with_next_df = window.measure(window.slice(sequence_df), after=Lead("number"))
    return with_next_df.select(
        "series",
        (col("number") + 1).alias("gap_start"),
        (col("after.number") - 1).alias("gap_end"),
        (col("after.number") - col("number") - 1).alias("missing_count"),
    ).filter(col("missing_count") > 0)


def transaction_number_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Return gaps in the document numbers, which suggest an incomplete extract."""
    return find_sequence_gaps(open_tables(spark, source).staged("transaction"))


def find_duplicate_invoices(transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """Return invoices that have the same customer, date and lines as another invoice.

    Invoices are grouped by the sum of their line hashes. The sum is order-independent and supports
    partial aggregation, so an invoice's lines are never collected in one task. The few candidate
    groups are then verified line by line, and a hash collision triggers a retry with a new seed.
    """
    invoices = filter_not_null(
        transactions, "customer_nsid", "transaction_date"
    ).filter(is_any_of("transaction_type", "Invoice"))
    attempts = (
        materialize(_group_by_hash(invoices, lines, seed)) for seed in itertools.count()
    )
    return next(
        candidates for candidates in attempts if _have_equal_lines(candidates, lines)
    )


def _have_equal_lines(candidates: DataFrame, lines: DataFrame) -> bool:
    """Return whether all invoices in each group have the same multiset of lines."""
    group_cols = ["first_transaction_nsid", "group_size", *_LINE_CONTENT_COLUMNS]
    candidate_lines = lookup_join(lines, candidates, ["transaction_nsid"], "inner")
    counts = candidate_lines.groupBy("transaction_nsid", *group_cols).agg(
        count("*").alias("times")
    )
    return (
        counts.groupBy(*group_cols, "times")
        .count()
        .filter("count <> group_size")
        .isEmpty()
    )


def _group_by_hash(invoices: DataFrame, lines: DataFrame, seed: int) -> DataFrame:
    line_hashes = lines.groupBy("transaction_nsid").agg(
        count("*").alias("line_count"), _hash_sum(seed).alias("hash_sum")
    )
    match_cols = ["customer_nsid", "transaction_date", "line_count", "hash_sum"]
    fingerprints = invoices.join(line_hashes, "transaction_nsid").select(
        "transaction_nsid", *match_cols
    )
    duplicate_groups = (
        fingerprints.groupBy(*match_cols)
        .agg(
            F.min("transaction_nsid").alias("first_transaction_nsid"),
            count("*").alias("group_size"),
        )
        .filter(col("group_size") > 1)
    )
    return lookup_join(fingerprints, duplicate_groups, match_cols, "inner").select(
        "transaction_nsid", "first_transaction_nsid", "group_size", "line_count"
    )


def duplicate_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Return likely duplicate invoices, each with the lowest transaction ID in its group."""
    tables = open_tables(spark, source)
    return find_duplicate_invoices(
        get_live_transactions(tables), get_current_lines(tables)
    )


def late_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return the distribution of transaction update lag, in months, for each business month.

    The lag at which ``cumulative_share`` nears 1 is the lookback window an incremental load needs.
    """
    change_cols = (
        "transaction_nsid",
        "transaction_date",
        "transaction_last_modified_date",
    )
    headers = open_tables(spark, source).staged("transaction")
    lag = month_index("transaction_last_modified_date") - month_index(
        "transaction_date"
    )
    lag_counts = (
        filter_not_null(headers, *change_cols)
        .select(*change_cols)
        .distinct()
        .groupBy(
            month_start("transaction_date").alias("month_start"),
            lag.alias("lag_months"),
        )
        .agg(
            count("*").alias("change_count"),
            count_distinct("transaction_nsid").alias("transaction_count"),
        )
    )
    month_window = Window.partitionBy("month_start")
    change_sum = F.sum("change_count")
    share = change_sum.over(month_window.orderBy("lag_months")) / change_sum.over(
        month_window
    )
    return lag_counts.withColumn("cumulative_share", share)


def find_price_outliers(
    lines: DataFrame, factor: float = 5.0, least_rows: int = 5
) -> DataFrame:
    """Return lines priced over ``factor`` times above or below their item and currency's median.

    Groups with fewer than ``least_rows`` prices, or without a positive median, are skipped.
    """
    group_cols = ["item_nsid", "foreign_currency"]
    price = try_divide(
        col("foreign_amount").cast("double"), col("quantity").cast("double")
    )
    unit_prices = (
        filter_not_null(lines, *group_cols, "foreign_amount")
        .filter(col("quantity") != 0)
        .select(
            "transaction_nsid",
            "transaction_line_nsid",
            *group_cols,
            price.alias("unit_price")
        )
    )
    median_prices = (
        exact_medians(unit_prices, group_cols, "unit_price")
        .filter((col("value_count") >= least_rows) & (col("median") > 0))
        .select(*group_cols, col("median").alias("median_price"))
    )
    median = col("median_price")
    joined_df = lookup_join(unit_prices, median_prices, group_cols, "inner")
    return joined_df.filter(
        ~col("unit_price").between(median / factor, median * factor)
    )


def unit_price_outliers(
    spark: SparkSession, source: str, factor: float = 5.0, least_rows: int = 5
) -> DataFrame:
    """Return line versions with an outlier unit price, e.g. from a misplaced decimal point."""
    return find_price_outliers(
        open_tables(spark, source).staged("transactionline"), factor, least_rows
    )


def _hash_sum(seed: int) -> Column:
    # xxhash64 skips nulls, so include null flags to distinguish which columns are null.
    null_flags = map(isnull, _LINE_CONTENT_COLUMNS)
    return F.sum(
        xxhash64(lit(seed), *null_flags, *_LINE_CONTENT_COLUMNS).cast("decimal(20,0)")
    )
