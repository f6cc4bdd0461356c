"""Anomaly detection for transaction lines, using robust z-scores within peer groups."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    expr,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from tallyhouse.functions.calendar import month_start
from tallyhouse.model.sales import TRANSACTION_LINE
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.operators.relational import any_of, lookup_join, filter_not_null
from tallyhouse.plans.incremental.current import (
    join_current_lines,
    get_latest_header_versions,
)
from tallyhouse.plans.io import open_tables
from tallyhouse.plans.marts.dimensions import deduplicate_by_key
from tallyhouse.plans.marts.rates import monthly_rates, with_usd_rate
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.tables import RawTables


class Signal(NamedTuple):
    """A SQL expression, ``measure``, scored against the first large enough of ``peer_groups``.

    If no peer group is large enough, it is scored against all lines. ``least_spread`` is a floor
    on the standard deviation, so small differences score low even when all peers are equal.
    """

    name: str
    measure: str
    peer_groups: tuple[tuple[str, ...], ...]
    least_spread: float


_ITEM = ("item_nsid",)
_CATEGORY = ("item_category_nsid",)
_CURRENCY = ("foreign_currency",)
_LOG_QUANTITY = "ln(abs(quantity))"
_LOG_AMOUNT = "ln(abs(foreign_amount))"
_LOG_USD = f"{_LOG_AMOUNT} + ln(usd_rate)"

# All measures are on a log scale, so a spread of 0.1 is about 10%.
_QUANTITY_SIGNAL = Signal("quantity", _LOG_QUANTITY, (_ITEM, _CATEGORY), 0.5)
_PRICE_SIGNAL = Signal(
    "price", f"{_LOG_USD} - {_LOG_QUANTITY}", (_ITEM, _CATEGORY), 0.1
)
_RATE_SIGNAL = Signal("rate", "ln(bu_rate)", (("bu_nsid", *_CURRENCY), _CURRENCY), 0.05)
_CUSTOMER_SIGNAL = Signal("customer", _LOG_USD, (("customer_nsid",),), 0.5)
_TIMING_SIGNAL = Signal(
    "timing", "signum(delay) * log1p(abs(delay))", (("transaction_type",),), 1.0
)
SIGNALS = (
    _QUANTITY_SIGNAL,
    _PRICE_SIGNAL,
    _RATE_SIGNAL,
    _CUSTOMER_SIGNAL,
    _TIMING_SIGNAL,
)
# Fallback for the USD price signal when a line's currency has no exchange rate.
_LOCAL_PRICE_SIGNAL = Signal(
    "local_price",
    f"{_LOG_AMOUNT} - {_LOG_QUANTITY}",
    (_ITEM + _CURRENCY, _CATEGORY + _CURRENCY, _CURRENCY),
    0.1,
)
_ALL_SIGNALS = (*SIGNALS, _LOCAL_PRICE_SIGNAL)
_Z_SCORE_COLUMNS = [f"{signal.name}_z" for signal in SIGNALS]

# Values that are inconsistent or have an undefined logarithm. Matching lines rank above all others.
HARD_RULES = {
    "zero_amount": "foreign_amount = 0 AND quantity <> 0",
    "zero_quantity": "quantity = 0 AND foreign_amount <> 0",
    "opposite_signs": "sign(quantity) * sign(foreign_amount) < 0",
    "rate_not_positive": "bu_rate <= 0",
}
_HARD_RULE_PENALTY = 1000.0
_MIN_PEER_GROUP_SIZE = 8
# The interquartile range (IQR) of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def extract_line_features(tables: RawTables) -> DataFrame:
    """Return the signal inputs and peer group keys of each current line; null where unknown.

    Log transforms are deferred until they are needed, because the raw values compress far better.
    """
    headers_df = get_latest_header_versions(tables.business("transaction"))
    lines_df = join_current_lines(tables, headers_df, "left")
    rates_df = materialize(monthly_rates(tables.staged("fx_avg_rate")))
    lines_df = with_usd_rate(
        lines_df, rates_df, "foreign_currency", month_start("transaction_date")
    )
    return lines_df.select(
        *("customer_nsid", "bu_nsid", "transaction_type", "foreign_currency"),
        *(
            "bu_rate",
            "usd_rate",
            *TRANSACTION_LINE.key,
            "item_nsid",
            "quantity",
            "foreign_amount",
        ),
        datediff("transaction_line_last_modified_date", "transaction_date").alias(
            "delay"
        ),
        coalesce(*(when(expr(sql), name) for name, sql in HARD_RULES.items())).alias(
            "flaw"
        ),
    )


def score_lines(features_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Compute each line's robust z-score per signal, and an anomaly score from their L2 norm.

    Z-scores use the peer group's median and a standard deviation estimated from the IQR, both of
    which are robust to outliers. A z-score defaults to zero only when its signal is null.
    ``items_df`` has one row per item, with its category.
    """
    categories_df = items_df.select(*_ITEM, *_CATEGORY)
    peer_stats = _compute_peer_stats(features_df, categories_df)
    global_stats = dict(
        zip(
            _ALL_SIGNALS,
            features_df.agg(*map(_quartiles, _ALL_SIGNALS)).first(),
            strict=True,
        )
    )

    def add_z_scores(df: DataFrame, *signals: Signal) -> DataFrame:
        for group in _distinct_peer_groups(signals):
            stats_columns = [
                _stats_column_name(signal, group)
                for signal in signals
                if group in signal.peer_groups
            ]
            if not set(stats_columns) <= set(df.columns):
                df = lookup_join(
                    df, peer_stats[group].select(*group, *stats_columns), group
                )
        return df.withColumns(
            {f"{s.name}_z": _robust_z_score(s, global_stats[s]) for s in signals}
        )

    # The customer and item tables can be too large to broadcast. Reduce quartiles to z-scores
    # before shuffling by either key, so that no shuffle carries the quartiles on every line.
    scored_df = add_z_scores(
        add_z_scores(features_df, _RATE_SIGNAL, _TIMING_SIGNAL), _CUSTOMER_SIGNAL
    )
    scored_df = _with_item_stats(scored_df, categories_df, peer_stats)
    scored_df = add_z_scores(
        scored_df, _QUANTITY_SIGNAL, _PRICE_SIGNAL, _LOCAL_PRICE_SIGNAL
    )

    top_signal = greatest(*(struct(F.abs(f"{s.name}_z"), lit(s.name)) for s in SIGNALS))
    reason = coalesce("flaw", when(top_signal["col1"] > 0, top_signal["col2"]))
    id_columns = [*TRANSACTION_LINE.key, "item_nsid", "customer_nsid"]
    return (
        scored_df.withColumn("price_z", coalesce("price_z", "local_price_z"))
        .fillna(0.0, _Z_SCORE_COLUMNS)
        .withColumn("main_reason", reason)
        .select(
            *id_columns,
            *_Z_SCORE_COLUMNS,
            _anomaly_score().alias("anomaly_score"),
            "main_reason",
        )
    )


def line_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return all current lines with an ``anomaly_rank`` (1 is most anomalous) and the main reason."""
    tables = open_tables(spark, source)
    scored_df = score_lines(
        materialize(extract_line_features(tables)), deduplicate_by_key(tables, "item")
    )
    # The score is derived from the other columns, so recompute it rather than shuffle and store it.
    sorted_df = scored_df.drop("anomaly_score").orderBy(
        _anomaly_score().desc(), *TRANSACTION_LINE.key
    )
    ranked_df = add_row_numbers(sorted_df, "anomaly_rank").withColumn(
        "anomaly_score", _anomaly_score()
    )
    return ranked_df.select(*scored_df.columns, "anomaly_rank")


def _compute_peer_stats(
    features_df: DataFrame, categories_df: DataFrame
) -> dict[tuple[str, ...], DataFrame]:
    """Compute quartiles per peer grouping, materialized so Spark knows which ones to broadcast."""
    item_features_df = features_df.select(
        *_ITEM, *_CURRENCY, "usd_rate", "quantity", "foreign_amount"
    )
    item_features_df = materialize(lookup_join(item_features_df, categories_df, _ITEM))

    def compute_group_stats(group: tuple[str, ...]) -> DataFrame:
        lines_df = item_features_df if group[0] in _ITEM + _CATEGORY else features_df
        quartile_aggs = {
            _stats_column_name(s, group): when(
                count(expr(s.measure)) >= _MIN_PEER_GROUP_SIZE, _quartiles(s)
            )
            for s in _ALL_SIGNALS
            if group in s.peer_groups
        }
        grouped = filter_not_null(lines_df, *group).groupBy(*group)
        stats_df = grouped.agg(
            *(agg.alias(name) for name, agg in quartile_aggs.items())
        )
        return materialize(stats_df.filter(any_of(map(isnotnull, quartile_aggs))))

    groups = _distinct_peer_groups(_ALL_SIGNALS)
    stats_dfs = run_concurrently(
        features_df.sparkSession,
        *(partial(compute_group_stats, group) for group in groups),
    )
    return dict(zip(groups, stats_dfs, strict=True))


def _with_item_stats(
    lines_df: DataFrame,
    categories_df: DataFrame,
    peer_stats: dict[tuple[str, ...], DataFrame],
) -> DataFrame:
    """Add the item's category, quartiles and local-currency price quartiles in a single join."""
    local_column = _stats_column_name(_LOCAL_PRICE_SIGNAL, _ITEM + _CURRENCY)
    stats_by_currency = map_from_entries(
        collect_list(struct(*_CURRENCY, local_column))
    ).alias(local_column)
    local_stats_df = (
        peer_stats[_ITEM + _CURRENCY].groupBy(*_ITEM).agg(stats_by_currency)
    )
    items_df = categories_df.join(peer_stats[_ITEM], [*_ITEM], "full").join(
        local_stats_df, [*_ITEM], "full"
    )
    return lookup_join(lines_df, items_df, _ITEM).withColumn(
        local_column, col(local_column)[col(*_CURRENCY)]
    )


def _anomaly_score() -> Column:
    l2_norm = sqrt(sum(col(name) ** 2 for name in _Z_SCORE_COLUMNS))
    return l2_norm + when(
        col("main_reason").isin(*HARD_RULES), _HARD_RULE_PENALTY
    ).otherwise(0.0)


def _distinct_peer_groups(signals: tuple[Signal, ...]) -> list[tuple[str, ...]]:
    return list(
        dict.fromkeys(group for signal in signals for group in signal.peer_groups)
    )


def _stats_column_name(signal: Signal, group: tuple[str, ...]) -> str:
    return f"{signal.name}_by_{'_'.join(group)}"


def _quartiles(signal: Signal) -> Column:
    return percentile_approx(expr(signal.measure), [0.25, 0.5, 0.75], accuracy=200)


def _robust_z_score(signal: Signal, global_quartiles: list[float] | None) -> Column:
    stats_columns = (_stats_column_name(signal, group) for group in signal.peer_groups)
    quartiles = coalesce(*stats_columns, lit(global_quartiles))
    robust_stddev = greatest(
        (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, lit(signal.least_spread)
    )
    return (expr(signal.measure) - quartiles[1]) / robust_stddev
