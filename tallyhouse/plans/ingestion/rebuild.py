"""Jobs that rebuild a warehouse by restoring and re-ingesting archived deliveries.

``source`` is the archive folder, and ``output`` is the location of the warehouse to build.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tallyhouse.model import SALES, Model
from tallyhouse.model.sales import SALES_BUDGET, TRANSACTION_LINE
from tallyhouse.plans.ingestion.checked import get_findings_table, ingest_and_check
from tallyhouse.plans.ingestion.loading import ingest_deliveries
from tallyhouse.plans.io import resolve_output_folder
from tallyhouse.sources.archive import Archive
from tallyhouse.warehouse import Warehouse


def rebuild_warehouse(
    spark: SparkSession, source: str, output: str | None = None, model: Model = SALES
) -> Warehouse:
    """Ingest every archived delivery of the model's entities, oldest first."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output), model=model)
    ingest_deliveries(warehouse, Archive.open(spark, source, model).restore())
    return warehouse


def summarize_runs(warehouse: Warehouse) -> DataFrame:
    """Return each run in the audit trail with the number of tables and rows it loaded."""
    load_totals_df = (
        warehouse.audit.loads()
        .groupBy("run_id")
        .agg(count("*").alias("tables"), F.sum("loaded_row_count").alias("rows"))
    )
    return (
        warehouse.audit.runs()
        .join(load_totals_df, "run_id", "left")
        .select(
            "delivery_date",
            "run_id",
            "status",
            "failed_file",
            coalesce("tables", lit(0)).cast("int").alias("tables_loaded"),
            coalesce("rows", lit(0)).alias("rows_loaded"),
            "start_time",
            "end_time",
            "error_message",
        )
    )


def ingest_directory(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild all raw tables, and return the run status of each delivery."""
    return summarize_runs(rebuild_warehouse(spark, source, output))


def audit_table_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild all raw tables, and return the audit record of every committed table load."""
    loads_df = rebuild_warehouse(spark, source, output).audit.loads()
    return loads_df.select(
        "table_load_id",
        "delivery_date",
        "run_id",
        "table_name",
        "source_file_name",
        "source_row_count",
        "loaded_row_count",
        "start_time",
        "end_time",
        "status",
    )


def snapshot_replace(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild only the transaction lines, and return the latest committed snapshot."""
    entity_name = TRANSACTION_LINE.name
    return rebuild_warehouse(spark, source, output, SALES.only(entity_name)).raw(
        entity_name
    )


def budget_load_surrogate_keys(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild only the budget, whose surrogate keys follow file order and continue across reloads."""
    entity_name = SALES_BUDGET.name
    budget_df = rebuild_warehouse(spark, source, output, SALES.only(entity_name)).raw(
        entity_name
    )
    return budget_df.select(*SALES_BUDGET.columns, "source_file_name")


def load_and_check(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild all raw tables, and return the data quality findings for each successful run.

    The tables and staging views stay registered in ``namespace``, which defaults to a name derived
    from the output folder.
    """
    location = resolve_output_folder(spark, output)
    namespace = namespace or f"warehouse_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex}"
    warehouse = Warehouse(spark, location, namespace)
    ingest_and_check(warehouse, Archive.open(spark, source).restore())
    return get_findings_table(warehouse).read()
