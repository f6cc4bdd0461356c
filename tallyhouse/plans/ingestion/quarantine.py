"""Lenient ingestion that quarantines invalid records, for when timeliness outweighs completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from tallyhouse.model import SALES, Entity
from tallyhouse.model.sales import TRANSACTION
from tallyhouse.operators.records import FAULT, LAYOUT_SCHEMA, parse_typed_records
from tallyhouse.operators.relational import union_all
from tallyhouse.plans.io import resolve_output_folder
from tallyhouse.session import materialize
from tallyhouse.sources.archive import Archive
from tallyhouse.warehouse import VersionedTable


def load_with_quarantine(
    archive: Archive, entity: Entity, output: str
) -> tuple[VersionedTable, VersionedTable]:
    """Write the entity's valid and invalid records to separate tables, and return both.

    A quarantined record retains its file name, line number, raw text and ``reason``. An invalid
    header quarantines the whole file. Both tables are partitioned by delivery date, and only the
    partitions in ``archive`` are overwritten, so a corrected file can be reloaded on its own.
    """
    file_metadata = {
        file: (*header.layout(), header.complaint())
        for file, header in archive.headers.items()
        if file.entity == entity
    }
    records_df = archive.records_with(
        file_metadata, f"{LAYOUT_SCHEMA}, header_fault string"
    )
    reason = coalesce("header_fault", FAULT)
    parsed_df = materialize(
        parse_typed_records(records_df, entity).select(
            "delivery_date",
            "file_name",
            "line_no",
            *entity.loaded_columns,
            reason.alias("reason"),
            when(reason.isNotNull(), col("line_text")).alias("line_text"),
        )
    )

    def overwrite_partitions(table_name: str, df: DataFrame) -> VersionedTable:
        partition_col = col("delivery_date")
        table = VersionedTable(
            archive.spark, f"{output}/{table_name}", df.schema, partition_col
        )
        table.overwrite(df, [str(file.delivery_date) for file in file_metadata])
        return table

    valid_df = parsed_df.filter(isnull("reason")).drop("reason", "line_text")
    invalid_df = parsed_df.filter(isnotnull("reason")).drop(*entity.loaded_columns)
    # Write the quarantine table first, so a delivery is never visible without its rejected records.
    quarantine_table = overwrite_partitions(f"{entity.name}_quarantine", invalid_df)
    return overwrite_partitions(entity.name, valid_df), quarantine_table


def quarantine_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load all transaction files, and return each record labelled as loaded or quarantined."""
    archive = Archive.open(spark, source, SALES.only(TRANSACTION.name))
    loaded_table, quarantine_table = load_with_quarantine(
        archive, TRANSACTION, resolve_output_folder(spark, output)
    )
    disposition_dfs = [
        loaded_table.read().withColumn("disposition", lit("loaded")),
        quarantine_table.read().withColumn("disposition", lit("quarantined")),
    ]
    return union_all(disposition_dfs).select(
        "delivery_date", "line_no", "disposition", *TRANSACTION.columns, "line_text"
    )
