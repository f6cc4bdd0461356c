"""Ingestion with schema inference, for extracts that are not yet declared in a model."""

import re
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    get,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType, StructField

from tallyhouse.functions.delimited import field_text, split_fields
from tallyhouse.functions.inference import INFERABLE_TYPES, inferred_type
from tallyhouse.functions.parsing import parse_as_type
from tallyhouse.operators.relational import union_all
from tallyhouse.plans.io import resolve_output_folder, overwrite_table
from tallyhouse.session import run_concurrently, create_metadata_df
from tallyhouse.sources import deliveries
from tallyhouse.sources.archive import Archive
from tallyhouse.sources.deliveries import DeliveredFile

_DESCRIPTION_SCHEMA = """
    file_name string, ordinal int, column_name string, stored_type string, stored_rows bigint,
    rejected_rows bigint, null_count bigint, min_number double, max_number double,
    min_time timestamp_ntz, max_time timestamp_ntz
"""
_TYPE_NAMES = {data_type: name for name, data_type in INFERABLE_TYPES.items()}
# Files are profiled in batches of this size, so the query plan does not grow with the file count.
_FILES_PER_SURVEY = 32


class _FileProfile(NamedTuple):
    """A file's records and the results of profiling them. ``types`` is keyed by column index."""

    name: str
    header: tuple[str | None, ...]
    records: DataFrame
    types: dict[int | None, DataType]
    whole_rows: int
    has_ragged: bool


def load_undeclared_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write each CSV file in ``folder`` to the table ``<output>/<file name>/records``.

    A column's type is inferred from all of its values. Records with more or fewer fields than the
    header go to ``<output>/<file name>/rejected``. Returns statistics for every stored column.
    """
    all_files = deliveries.list_files(spark, folder).values()
    files = [
        file for file in all_files if file.name.lower().endswith(".csv") and file.size
    ]
    stats_by_file = []
    for offset in range(0, len(files), _FILES_PER_SURVEY):
        profiles = _profile_files(spark, files[offset : offset + _FILES_PER_SURVEY])
        stats_by_file += run_concurrently(
            spark, *(partial(_load_file, file, output) for file in profiles)
        )
    return create_metadata_df(
        spark, [row for rows in stats_by_file for row in rows], _DESCRIPTION_SCHEMA
    )


def undeclared_folder_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load every archived CSV file, declared or not, with inferred types; return column statistics."""
    folder = resolve_output_folder(spark, output)
    landing_folder = Archive.open(spark, source).restore_every_csv()
    stats_dfs = (
        load_undeclared_folder(spark, path, f"{folder}/{delivery_date}").select(
            lit(delivery_date).alias("delivery_date"), "*"
        )
        for delivery_date, path in deliveries.list_deliveries(
            spark, landing_folder
        ).items()
    )
    empty_df = create_metadata_df(
        spark, [], f"delivery_date date, {_DESCRIPTION_SCHEMA}"
    )
    return union_all([empty_df, *stats_dfs])


def _profile_files(
    spark: SparkSession, files: list[DeliveredFile]
) -> list[_FileProfile]:
    """Infer the column types and count the records of all ``files`` in one job."""
    headers = [deliveries.read_column_names(spark, file) for file in files]
    record_dfs = [
        deliveries.read_records(spark, file).select("line_text") for file in files
    ]
    lines_df = union_all(
        df.withColumns({"file_no": lit(i), "width": lit(len(headers[i]))})
        for i, df in enumerate(record_dfs)
    ).withColumn("fields", split_fields(F.col("line_text")))
    # A record with the wrong field count explodes to a single row with a null ``slot``.
    valid_fields = when(size("fields") == F.col("width"), F.col("fields"))
    cells_df = lines_df.select(
        "file_no", posexplode_outer(valid_fields).alias("slot", "cell")
    )
    cells_by_column = cells_df.groupBy("file_no", "slot")
    profile_rows = cells_by_column.agg(
        inferred_type(field_text(F.col("cell"))), F.count("*")
    ).collect()

    types = [{} for _ in files]
    counts = [{} for _ in files]
    for i, col_index, type_name, count in profile_rows:
        types[i][col_index], counts[i][col_index] = INFERABLE_TYPES[type_name], count
    return [
        _FileProfile(
            file.name,
            headers[i],
            record_dfs[i],
            types[i],
            counts[i].get(0, 0),
            None in counts[i],
        )
        for i, file in enumerate(files)
    ]


def _load_file(file: _FileProfile, output: str) -> list[tuple]:
    records_df = file.records.withColumn("fields", split_fields(F.col("line_text")))
    is_well_formed = size("fields") == len(file.header)
    typed_columns = (
        parse_as_type(
            field_text(get("fields", i)), file.types.get(i, StringType())
        ).alias(name)
        for i, name in enumerate(_sanitize_column_names(file.header))
    )
    table_stats = []

    def count_and_collect_stats(written_df: DataFrame) -> int:
        table_stats.extend(
            written_df.agg(F.count("*"), *map(_column_stats, written_df.schema)).first()
        )
        return table_stats[0]

    folder = f"{output}/{file.name}"
    typed_df = records_df.filter(is_well_formed).select(*typed_columns)
    records_table = overwrite_table(
        typed_df,
        folder,
        "records",
        expected_rows=file.whole_rows,
        count_rows=count_and_collect_stats,
    )
    malformed_df = records_df.filter(~is_well_formed & lit(file.has_ragged))
    malformed_df = malformed_df.select(lit(file.name).alias("file_name"), "line_text")
    rejected_table = overwrite_table(malformed_df, folder, "rejected")
    rejected_count = rejected_table.read().count() if file.has_ragged else 0

    row_count, *column_stats = table_stats
    stored_types = [_TYPE_NAMES[field.dataType] for field in records_table.schema]
    return [
        (
            file.name,
            i + 1,
            name,
            stored_types[i],
            row_count,
            rejected_count,
            *column_stats[i],
        )
        for i, name in enumerate(file.header)
    ]


def _sanitize_column_names(header: tuple[str | None, ...]) -> list[str]:
    """Return unique, lowercase column names that need no quoting."""
    names = []
    for ordinal, raw_name in enumerate(header, 1):
        name = re.sub(r"\W+", "_", raw_name or "").strip("_").lower() or "column"
        while name in names:
            name = f"{name}_{ordinal}"
        names.append(name)
    return names


def _column_stats(field: StructField) -> Column:
    column = F.col(field.name)
    is_numeric = isinstance(field.dataType, NumericType)
    is_temporal = not is_numeric and field.dataType != StringType()
    numeric_col = (column if is_numeric else lit(None)).cast("double")
    timestamp_col = (column if is_temporal else lit(None)).cast("timestamp_ntz")
    min_max_aggs = (
        agg_fn(col) for col in (numeric_col, timestamp_col) for agg_fn in (F.min, F.max)
    )
    return struct(count_if(column.isNull()), *min_max_aggs)
