"""Ingestion of already typed tables, validated against the same schemas as delivered files."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, LongType

from tallyhouse.errors import InvalidValueError
from tallyhouse.model import SALES, Entity, Field, Model
from tallyhouse.model.file import ORDERS_MODEL_PATH, read_model
from tallyhouse.model.sales import MONEY_TYPE, QUANTITY_TYPE, RATE_TYPE
from tallyhouse.operators.sheets import unpivot_sheet
from tallyhouse.plans.ingestion.checked import build_full_report
from tallyhouse.plans.io import open_tables, resolve_output_folder, overwrite_table
from tallyhouse.session import background_jobs, run_concurrently, create_metadata_df
from tallyhouse.sources.files import literal_path
from tallyhouse.sources.tables import RawTables
from tallyhouse.warehouse import Run, Snapshot, TableLoad, Warehouse

# Narrower types and length limits, such as a downstream system might require.
_NARROW_TYPES = {
    QUANTITY_TYPE: LongType(),
    MONEY_TYPE: DecimalType(7, 1),
    RATE_TYPE: DecimalType(8, 4),
}
_NARROW_LENGTHS = {255: 40}

_OUTCOME_SCHEMA = """
    declaration string, table_name string, offered_rows bigint, too_long_rows bigint,
    bad_value_rows bigint, faulty_columns string, accepted boolean, stored_rows bigint
"""


def load_parquet_folder(warehouse: Warehouse, folder: str) -> list[TableLoad]:
    """Overwrite every entity's table with ``<folder>/<entity>.parquet``, in one audited run.

    Nothing is published unless all tables pass validation. A sheet in wide format, with one column
    per date, is unpivoted first.
    """

    def write_entity(run: Run, entity: Entity) -> Snapshot:
        file_name = f"{entity.name}.parquet"
        df = warehouse.spark.read.parquet(literal_path(f"{folder}/{file_name}"))
        if entity.sheet and entity.sheet.date_column not in df.columns:
            df = unpivot_sheet(df, entity)
        return warehouse.write_snapshot(run, entity.name, df, file_name)

    with warehouse.run("typed_load") as run:
        write_tasks = (
            partial(write_entity, run, entity) for entity in warehouse.model.entities
        )
        return [
            warehouse.publish(snapshot)
            for snapshot in run_concurrently(warehouse.spark, *write_tasks)
        ]


def custom_model_run(
    spark: SparkSession,
    source: str,
    model_file: str = ORDERS_MODEL_PATH,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Load, stage and validate the Parquet tables declared in a model file.

    The warehouse is built at ``output``. The data quality report, which lists every duplicate key,
    is saved there as ``report``.
    """
    warehouse = Warehouse(
        spark, resolve_output_folder(spark, output), namespace, read_model(model_file)
    )
    load_parquet_folder(warehouse, source)
    return (
        overwrite_table(build_full_report(warehouse), warehouse.folder, "report")
        .read()
        .drop("missing_values")
    )


def load_with_each_model(
    tables: RawTables, models: Mapping[str, Model], output: str | None = None
) -> DataFrame:
    """Try to load every table into the warehouse ``<output>/<name>`` for each named model.

    Each load is a separate run, so a rejected table does not block the others. The result lists
    the columns that failed validation and the number of invalid rows.
    """
    spark = tables.spark
    folder = resolve_output_folder(tables.spark, output)
    source_counts = {
        entity.name: tables.raw(entity.name).count() for entity in tables.model.entities
    }
    outcomes = []
    for model_name, model in models.items():
        warehouse = Warehouse(spark, f"{folder}/{model_name}", model=model).set_up()
        for entity, error in _load_tables_separately(warehouse, tables).items():
            error_details = (0, 0, None)
            if error:
                error_details = (
                    error.too_long_rows,
                    error.bad_value_rows,
                    ", ".join(error.columns),
                )
            source_count = source_counts[entity.name]
            loaded_count = warehouse.raw(entity.name).count()
            outcomes.append(
                (
                    model_name,
                    entity.raw_table,
                    source_count,
                    *error_details,
                    not error,
                    loaded_count,
                )
            )
    return create_metadata_df(spark, outcomes, _OUTCOME_SCHEMA)


def typed_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report which raw tables load under the standard schemas, and which under narrower ones."""

    def narrow_field(field: Field) -> Field:
        data_type = _NARROW_TYPES.get(field.data_type, field.data_type)
        max_length = _NARROW_LENGTHS.get(field.max_length, field.max_length)
        return replace(field, data_type=data_type, max_length=max_length)

    narrow_model = Model(
        tuple(
            replace(e, fields=tuple(map(narrow_field, e.fields)))
            for e in SALES.entities
        )
    )
    models = {"standard": SALES, "narrow": narrow_model}
    return load_with_each_model(open_tables(spark, source), models, output)


def _load_tables_separately(
    warehouse: Warehouse, tables: RawTables
) -> dict[Entity, InvalidValueError | None]:
    errors = dict.fromkeys(warehouse.model.entities)
    write_snapshot = partial(warehouse.write_snapshot, keep_lineage=True)
    with background_jobs(warehouse.spark) as submit:
        runs = {entity: warehouse.audit.start_run("typed_load") for entity in errors}
        futures = {
            e: submit(write_snapshot, runs[e], e.name, tables.raw(e.name), e.raw_table)
            for e in runs
        }
        for entity, run in runs.items():
            try:
                with warehouse.audit.finishing(run):
                    warehouse.publish(futures[entity].result())
            except InvalidValueError as error:
                errors[entity] = error
    return errors
