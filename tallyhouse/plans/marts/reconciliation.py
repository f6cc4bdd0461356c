"""Reconciliation of raw lines to reported revenue, and restatements after month-end close."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    date_sub,
    explode,
    isnull,
    last,
    lead,
    least,
    lit,
    struct,
    when,
)

from tallyhouse.functions.calendar import month_index, month_start
from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.functions.text import is_any_of
from tallyhouse.model.sales import DELETED_RECORDS, TRANSACTION, TRANSACTION_LINE
from tallyhouse.operators.relational import any_null, union_all, filter_not_null
from tallyhouse.plans.incremental import current
from tallyhouse.plans.io import open_tables
from tallyhouse.plans.marts.facts import (
    REVENUE_TYPES,
    with_converted_amounts,
    with_subsidiary_rate,
)

# Sentinel month indexes that sort before and after every real month.
_ALWAYS, _TODAY = 0, 2**31 - 1
# Line-level inputs to the USD amount.
_PRICE_COLUMNS = ("foreign_amount", "bu_rate")


def revenue_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile raw lines to reported revenue, with counts and amounts per outcome and currency.

    Each row gets the first matching outcome, so the totals match the raw table. Superseded rows are
    not identified individually: they are computed as all rows with a key minus the current ones.
    """
    tables = open_tables(spark, source)
    headers_df = with_subsidiary_rate(current.get_transaction_states(tables), tables)
    lines_df = current.join_current_lines(tables, headers_df, "left")
    outcome = (
        when(col("is_deleted"), "deleted")
        .when(isnull("is_deleted"), "no_header")
        .when(
            ~is_any_of("transaction_type", *REVENUE_TYPES).eqNullSafe(True),
            "not_revenue",
        )
        .when(isnull("amount_bu"), "no_bu_amount")
        .when(isnull("bu_currency"), "no_bu_currency")
        .when(isnull("transaction_date"), "no_date")
        .when(isnull("amount_usd"), "unconverted")
        .otherwise("reported")
    )
    outcome_signs = create_map(outcome, lit(1), lit("superseded"), lit(-1))
    signed_df = with_converted_amounts(lines_df).select(
        "*", explode(outcome_signs).alias("outcome", "sign")
    )
    default_outcome = when(any_null(TRANSACTION_LINE.key), "null_key").otherwise(
        "superseded"
    )
    raw_df = tables.business(TRANSACTION_LINE.name).withColumns(
        {"outcome": default_outcome, "sign": lit(1)}
    )
    return (
        union_all([signed_df, raw_df])
        .groupBy("outcome", "foreign_currency")
        .agg(
            F.sum("sign").alias("line_rows"),
            total(col("foreign_amount") * col("sign")).alias("foreign_total"),
            total(when(col("outcome") == "reported", col("amount_usd"))).alias(
                "revenue_usd"
            ),
        )
        .filter(col("line_rows") > 0)
    )


def month_close_restatement(
    spark: SparkSession, source: str, days_to_close: int = 5
) -> DataFrame:
    """Report monthly USD revenue per subsidiary as of month-end close, and the changes since.

    A month closes ``days_to_close`` days after it ends. Instead of rebuilding the fact for every
    close, each header or line version gets a validity range of the closes at which it was current.
    It also carries its latest state, so matching closed and current lines needs no shuffle.
    """
    tables = open_tables(spark, source)

    def first_close_month(timestamp_col: str) -> Column:
        month = month_index(date_sub(col(timestamp_col).cast("date"), days_to_close))
        return coalesce(month, lit(_ALWAYS))

    lines_df = tables.business(TRANSACTION_LINE.name)
    lines_df = lines_df.withColumn(
        "since", first_close_month("transaction_line_last_modified_date")
    )
    headers_df = tables.business(TRANSACTION.name)
    headers_df = headers_df.withColumn(
        "since", first_close_month("transaction_last_modified_date")
    )
    headers_df = with_subsidiary_rate(
        current.get_latest_header_versions(headers_df, within=["since"]), tables
    )
    grouped_deletes = tables.raw(DELETED_RECORDS.name).groupBy("transaction_nsid")
    tombstones_df = grouped_deletes.agg(
        (F.min(first_close_month("deleted_date")) - 1).alias("last_seen")
    )

    hot_keys = current.find_skewed_transactions(tables)
    joined_df = _join_monthly_line_versions(
        lines_df, _select_revenue_headers(headers_df, tombstones_df), hot_keys
    )
    valid_at_close = col("at_close") & col("month").between(
        col("since"), col("through")
    )
    is_current = col("today") & (col("through") == _TODAY)
    reported_df = filter_not_null(
        with_converted_amounts(joined_df.filter(valid_at_close | is_current)),
        "amount_usd",
    )
    latest_price = {name: col(f"last_{name}") for name in _PRICE_COLUMNS}
    repriced_df = with_converted_amounts(
        reported_df.withColumns({"seen_usd": col("amount_usd"), **latest_price})
    )

    # A line's amount at close, and its latest amount if its month and subsidiary are unchanged.
    closed_usd = when(valid_at_close, col("seen_usd"))
    latest_usd = when(col("stays"), col("amount_usd"))
    current_total = total(when(is_current, col("seen_usd")))
    return repriced_df.groupBy(
        month_start("transaction_date").alias("month_start"), "bu_nsid"
    ).agg(
        total(closed_usd).alias("closed_usd"),
        coalesce_zero(
            current_total - total(when(closed_usd.isNotNull(), latest_usd))
        ).alias("added_usd"),
        total(when(latest_usd.isNull(), closed_usd)).alias("removed_usd"),
        total(latest_usd - closed_usd).alias("changed_usd"),
        current_total.alias("current_usd"),
    )


def _select_revenue_headers(
    headers_df: DataFrame, tombstones_df: DataFrame
) -> DataFrame:
    """Return revenue header versions valid at their month's close (``at_close``) or ``today``.

    ``stays`` is true if the transaction still counts as revenue for the same month and subsidiary.
    """
    txn_window = Window.partitionBy(*TRANSACTION.key)
    headers_df = headers_df.withColumn(
        "is_revenue", is_any_of("transaction_type", *REVENUE_TYPES)
    )
    # Tombstones have a null ``since`` and sort first, so the version sort also replaces a join.
    history_df = union_all([headers_df, tombstones_df])
    with_deletes_df = history_df.withColumn(
        "last_seen", F.min("last_seen").over(txn_window.orderBy("since"))
    )
    versions_df = _with_validity_end(
        filter_not_null(with_deletes_df, "since"), TRANSACTION.key
    )

    month = month_index("transaction_date")
    valid_to = least("through", "last_seen")
    validity_flags = {
        "at_close": month.between(col("since"), valid_to),
        "today": valid_to == _TODAY,
    }
    reporting_key = struct("month", "bu_nsid")
    return (
        versions_df.withColumns({"month": month, **validity_flags})
        .filter(col("is_revenue") & (col("at_close") | col("today")))
        .withColumn(
            "stays",
            reporting_key == F.max(when(col("today"), reporting_key)).over(txn_window),
        )
        .drop("since", "through")
    )


def _join_monthly_line_versions(
    lines_df: DataFrame, headers_df: DataFrame, hot_keys: dict
) -> DataFrame:
    """Join each line's last version per month to ``headers_df``, adding the line's latest price.

    This takes one shuffle and one sort by transaction. Only the transactions in ``hot_keys`` need
    more: their lines are deduplicated before the shuffle, and their join is salted.
    """
    line_window = Window.partitionBy(*TRANSACTION_LINE.key).orderBy("since")
    unbounded_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_price = {
        f"last_{name}": last(name).over(unbounded_window) for name in _PRICE_COLUMNS
    }

    def get_monthly_versions(df: DataFrame) -> DataFrame:
        monthly_df = current.latest_lines(df, within=["since"]).withColumns(
            latest_price
        )
        return _with_validity_end(monthly_df, TRANSACTION_LINE.key)

    is_hot_key = col("transaction_nsid").isin(list(hot_keys))
    unskewed_df = get_monthly_versions(
        lines_df.filter(~is_hot_key).repartition(*TRANSACTION.key)
    )
    salted_df = current.join_headers(
        get_monthly_versions(lines_df.filter(is_hot_key)), headers_df, "inner", hot_keys
    )
    return unskewed_df.join(headers_df, [*TRANSACTION.key]).unionByName(salted_df)


def _with_validity_end(versions_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add ``through``, each version's last valid close. Assumes one version per key and month."""
    next_valid_from = lead("since").over(
        Window.partitionBy(*key_columns).orderBy("since")
    )
    return versions_df.withColumn("through", coalesce(next_valid_from - 1, lit(_TODAY)))
