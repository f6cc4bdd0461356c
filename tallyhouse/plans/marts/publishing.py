"""Ingest deliveries and publish sales and budget figures, one edition per successful load."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, when

from tallyhouse.errors import LoadError
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.operators.relational import union_all
from tallyhouse.plans.ingestion.loading import ingest_deliveries, last_good_delivery
from tallyhouse.plans.io import resolve_output_folder
from tallyhouse.plans.marts.revenue import compare_to_budget
from tallyhouse.plans.marts.star import build_tables, get_star_editions
from tallyhouse.sources.archive import Archive
from tallyhouse.warehouse import Editions, VersionedTable, Warehouse

FIGURES_TABLE = "figures"
_SCHEMA = """
    delivery_date date, bu_code string, month_start date, actual_usd decimal(28,2),
    budget_usd decimal(28,2), actual_change_usd decimal(28,2), budget_change_usd decimal(28,2),
    is_reported boolean
"""
_FACT_KINDS = ("actual", "budget")


def ingest_and_publish(
    warehouse: Warehouse, landing_dir: str, output: str
) -> dict[date, LoadError]:
    """Ingest new deliveries, publishing both facts and their figures after each successful load.

    Reports that use ``output`` as their source read the latest edition. Returns the errors for
    rejected deliveries, which publish nothing.
    """
    editions = get_star_editions(warehouse.spark, output)

    def publish(delivery_date: date) -> None:
        tables = build_tables(warehouse, editions, ["sales_fact", "budget_fact"])
        current_df = compare_to_budget(
            tables["sales_fact"].read(), tables["budget_fact"].read()
        )
        figures_table = _get_figures_table(warehouse.spark, editions)
        figures_table.overwrite(
            _with_edition_deltas(current_df, editions, delivery_date),
            [str(delivery_date)],
        )
        editions.publish(
            tables | {FIGURES_TABLE: figures_table}, label=str(delivery_date)
        )

    # Recover from a crash between load and publish, or that delivery would never be published.
    last_loaded = last_good_delivery(warehouse)
    if last_loaded and str(last_loaded) != editions.label:
        publish(last_loaded)
    return ingest_deliveries(warehouse, landing_dir, after_success=publish)


def read_published_figures(spark: SparkSession, output: str) -> DataFrame:
    """Read revenue, budget and their deltas per edition, subsidiary code and month."""
    editions = get_star_editions(spark, output)
    figures_table = _get_figures_table(spark, editions)
    published_version = figures_table.version(editions.versions.get(FIGURES_TABLE, 0))
    return figures_table.read(version=published_version).drop("is_reported")


def load_and_publish(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from the archive and report how each delivery changed the figures."""
    folder = resolve_output_folder(spark, output)
    ingest_and_publish(
        Warehouse(spark, folder), Archive.open(spark, source).restore(), folder
    )
    return read_published_figures(spark, folder)


def _get_figures_table(spark: SparkSession, editions: Editions) -> VersionedTable:
    return VersionedTable(
        spark, f"{editions.folder}/{FIGURES_TABLE}", _SCHEMA, col("delivery_date")
    )


def _with_edition_deltas(
    current_df: DataFrame, editions: Editions, delivery_date: date
) -> DataFrame:
    """Aggregate by subsidiary code and month, adding deltas against the previous edition.

    A code and month reported only by the previous edition appears once more, with zero totals.
    """
    edition_dfs = [current_df.withColumn("is_reported", lit(True))]
    if FIGURES_TABLE in editions.versions:
        previous_df = editions.read(FIGURES_TABLE, [editions.label]).filter(
            "is_reported"
        )
        edition_dfs.append(previous_df.withColumn("is_reported", lit(False)))
    is_current = col("is_reported")
    current = {
        kind: total(when(is_current, col(f"{kind}_usd"))) for kind in _FACT_KINDS
    }
    previous = {
        kind: total(when(~is_current, col(f"{kind}_usd"))) for kind in _FACT_KINDS
    }
    return (
        union_all(edition_dfs)
        .groupBy("bu_code", "month_start")
        .agg(
            *(current[kind].alias(f"{kind}_usd") for kind in _FACT_KINDS),
            *(
                (current[kind] - previous[kind])
                .cast(TOTAL_TYPE)
                .alias(f"{kind}_change_usd")
                for kind in _FACT_KINDS
            ),
            bool_or(is_current).alias("is_reported"),
        )
        .withColumn("delivery_date", lit(delivery_date))
    )
