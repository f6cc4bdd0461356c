"""Deduplicate transactions and lines to their latest version.

The latest version is the maximum row under a total ordering that starts with the modification
time. Taking a maximum is commutative, associative and idempotent, so the same rule works for a
full table and for incremental batch merges with late-arriving or replayed rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.model import Entity
from tallyhouse.model.sales import DELETED_RECORDS, TRANSACTION, TRANSACTION_LINE
from tallyhouse.operators.relational import top_row_per_key, union_all, filter_not_null
from tallyhouse.operators.salting import find_hot_keys, salted_lookup
from tallyhouse.sources.tables import RawTables


def build_header_change_feed(headers: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Union header versions and tombstones into one change feed with an ``is_deleted`` flag."""
    versions = headers.select(*TRANSACTION.columns, lit(False).alias("is_deleted"))
    deletions = tombstones.select("transaction_nsid", lit(True).alias("is_deleted"))
    return filter_not_null(union_all([versions, deletions]), "transaction_nsid")


def latest_headers(changes: DataFrame) -> DataFrame:
    """Deduplicate a header change feed by transaction. Tombstones take precedence over versions."""
    return _get_latest_records(
        changes, TRANSACTION, "is_deleted", "transaction_last_modified_date"
    )


def get_latest_header_versions(
    headers: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version of each header, including those of deleted transactions."""
    valid_headers = filter_not_null(headers, *TRANSACTION.key)
    return _get_latest_records(
        valid_headers, TRANSACTION, "transaction_last_modified_date", within=within
    )


def filter_live_headers(headers: DataFrame) -> DataFrame:
    """Remove tombstones from the output of ``latest_headers``."""
    return headers.filter(~col("is_deleted")).drop("is_deleted")


def latest_lines(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest version of each line with a non-null key, per ``within`` group if given."""
    valid_lines = filter_not_null(lines, *TRANSACTION_LINE.key)
    return _get_latest_records(
        valid_lines,
        TRANSACTION_LINE,
        "transaction_line_last_modified_date",
        within=within,
    )


def get_transaction_states(tables: RawTables) -> DataFrame:
    """Return ``latest_headers`` for every transaction that has a header or a tombstone."""
    changes = build_header_change_feed(
        tables.staged(TRANSACTION.name), tables.staged(DELETED_RECORDS.name)
    )
    return latest_headers(changes)


def get_live_transactions(tables: RawTables) -> DataFrame:
    """Return the latest header of every transaction that has not been deleted."""
    return filter_live_headers(get_transaction_states(tables))


def get_current_lines(tables: RawTables) -> DataFrame:
    """Return the latest version of every line, whether or not its transaction is live."""
    return latest_lines(tables.business(TRANSACTION_LINE.name))


def find_skewed_transactions(tables: RawTables) -> dict:
    """Map each transaction with too many line rows for one task to its number of salts."""
    return find_hot_keys(tables.raw(TRANSACTION_LINE.name), "transaction_nsid")


def join_headers(
    lines: DataFrame, headers: DataFrame, how: str, hot_keys: dict
) -> DataFrame:
    """Join lines to their headers, salting the skewed transactions in ``hot_keys``."""
    join_key, line_key = TRANSACTION_LINE.key
    return salted_lookup(lines, headers, join_key, how, hot_keys, spread_by=line_key)


def join_current_lines(
    tables: RawTables, headers: DataFrame, how: str, hot_keys: dict | None = None
) -> DataFrame:
    """Join the latest lines to ``headers``. ``hot_keys`` defaults to ``find_skewed_transactions``.

    Without skew, deduplication and the join share a single shuffle and sort by transaction.
    Otherwise, versions are partially aggregated before the shuffle and the join is salted.
    Both paths return the same rows.
    """
    if hot_keys is None:
        hot_keys = find_skewed_transactions(tables)
    if hot_keys:
        return join_headers(get_current_lines(tables), headers, how, hot_keys)
    valid_lines = filter_not_null(
        tables.business(TRANSACTION_LINE.name), *TRANSACTION_LINE.key
    )
    return latest_lines(valid_lines.repartition(*TRANSACTION.key)).join(
        headers, [*TRANSACTION.key], how
    )


def _get_latest_records(
    df: DataFrame, entity: Entity, *order_by: str, within: Sequence[str] = ()
) -> DataFrame:
    tie_breakers = [
        name for name in entity.columns if name not in (*entity.key, *order_by)
    ]
    latest = top_row_per_key(df, [*entity.key, *within], [*order_by, *tie_breakers])
    return latest.select(*df.columns)
