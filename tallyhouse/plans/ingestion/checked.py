"""End-to-end job: ingest new deliveries and run data quality checks after each successful load."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.errors import LoadError
from tallyhouse.operators.relational import union_all
from tallyhouse.plans.ingestion.loading import ingest_deliveries, last_good_delivery
from tallyhouse.plans.quality.keys import list_duplicate_keys, profile_keys
from tallyhouse.plans.quality.relationships import check_relationships
from tallyhouse.sources.tables import RawTables
from tallyhouse.warehouse import VersionedTable, Warehouse

logger = logging.getLogger(__name__)

_FINDINGS_SCHEMA = """
    delivery_date date, subject string, measure string, result bigint, missing_values string
"""
_KEY_MEASURES = ["row_count", "null_key_count", "duplicate_groups"]


def get_findings_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table of data quality findings, partitioned by delivery date."""
    location = f"{warehouse.folder}/findings"
    return VersionedTable(
        warehouse.spark, location, _FINDINGS_SCHEMA, col("delivery_date")
    )


def compute_findings(tables: RawTables) -> DataFrame:
    """Profile keys and check relationships in the staging views, returning one row per metric."""
    profiles = profile_keys(tables).withColumnRenamed("table_name", "subject")
    key_metrics = profiles.unpivot("subject", _KEY_MEASURES, "measure", "result")
    relationship_metrics = check_relationships(tables).select(
        col("check_name").alias("subject"),
        lit("violation_count").alias("measure"),
        col("violation_count").alias("result"),
        "missing_values",
    )
    return union_all([key_metrics, relationship_metrics])


def build_full_report(tables: RawTables) -> DataFrame:
    """Return ``compute_findings`` plus a ``duplicate_count`` row for each duplicate key.

    The key values are in columns ``key_1``, ``key_2`` and so on.
    """
    duplicates = list_duplicate_keys(tables).withColumn(
        "measure", lit("duplicate_count")
    )
    column_mapping = {"table_name": "subject", "duplicate_count": "result"}
    report = union_all(
        [compute_findings(tables), duplicates.withColumnsRenamed(column_mapping)]
    )
    key_columns = [name for name in report.columns if name.startswith("key_")]
    return report.select("subject", "measure", *key_columns, "result", "missing_values")


def ingest_and_check(warehouse: Warehouse, landing: str) -> dict[date, LoadError]:
    """Set up the warehouse, ingest new deliveries, and record findings after each successful load.

    Findings are logged and written to the findings table; they never block or roll back a load.
    Returns the errors of the rejected deliveries.
    """
    findings_table = get_findings_table(warehouse.set_up())

    def run_checks(day: date) -> None:
        findings = compute_findings(warehouse).withColumn("delivery_date", lit(day))
        findings_table.overwrite(findings, [str(day)])
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "Findings for %s:\n%s",
                day,
                format_findings(findings_table.read([str(day)])),
            )

    # Recover from a crash between a load and its checks, which would otherwise never run.
    last_loaded = last_good_delivery(warehouse)
    if last_loaded and str(last_loaded) not in findings_table.partitions:
        run_checks(last_loaded)
    return ingest_deliveries(warehouse, landing, after_success=run_checks)


def format_findings(findings: DataFrame) -> str:
    """Format one delivery's findings as text for a log or a terminal."""
    rows = sorted(findings.collect(), key=lambda row: (row.subject, row.measure))
    width = max((len(row.subject) for row in rows), default=0)
    return "\n".join(
        f"{row.subject:<{width}}  {row.measure:<16}  {row.result:>13,}  {row.missing_values or ''}"
        for row in rows
    )
