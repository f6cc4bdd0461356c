"""Build and read the star schema, which is written once per load and shared by all reports."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.operators.relational import union_all
from tallyhouse.plans.access.grants import expand_grants
from tallyhouse.plans.io import open_tables, resolve_output_folder, overwrite_table
from tallyhouse.plans.marts import dimensions, facts
from tallyhouse.plans.marts.rates import monthly_rates
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import RawTables
from tallyhouse.warehouse import Editions, VersionedTable

_TABLE_BUILDERS: dict[str, Callable[[RawTables], DataFrame]] = {
    "dim_customer": dimensions.customers,
    "dim_item": dimensions.items,
    "dim_subsidiary": dimensions.subsidiaries,
    "monthly_rates": lambda tables: monthly_rates(tables.staged("fx_avg_rate")),
    "grants": lambda tables: expand_grants(tables.raw("user_rls")),
    "budget_fact": facts.budget_lines,
    "sales_fact": facts.sales_lines,
}


def get_star_editions(spark: SparkSession, output: str) -> Editions:
    return Editions(spark, f"{output}/star")


def mart(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a star schema table from ``source``, or derive it from the raw tables if not stored."""
    editions = get_star_editions(spark, source)
    if table_name in editions.versions:
        return editions.read(table_name)
    if VersionedTable.exists_at(spark, f"{source}/{table_name}"):
        return VersionedTable(spark, f"{source}/{table_name}").read()
    return _TABLE_BUILDERS[table_name](open_tables(spark, source))


def build_tables(
    tables: RawTables,
    editions: Editions,
    table_names: Iterable[str] = tuple(_TABLE_BUILDERS),
) -> dict[str, VersionedTable]:
    """Write new versions of the given tables. They are not visible to reports until published."""

    def build_table(name: str) -> tuple[str, VersionedTable]:
        if name == "sales_fact":
            return name, facts.store_sales(tables, editions.folder)
        return name, overwrite_table(
            _TABLE_BUILDERS[name](tables), editions.folder, name
        )

    return dict(
        run_concurrently(
            tables.spark, *(partial(build_table, name) for name in table_names)
        )
    )


def star_schema(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish all dimensions and facts atomically and return each table's row count.

    Reports that use ``output`` as their source skip all deduplication and joins.
    """
    editions = get_star_editions(spark, resolve_output_folder(spark, output))
    editions.publish(build_tables(open_tables(spark, source), editions))
    return union_all(
        editions.read(name).agg(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in editions.versions
    )
