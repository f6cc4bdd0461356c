"""Align, cast and validate incoming rows against a target table's schema."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    length,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

from tallyhouse.errors import InvalidValueError
from tallyhouse.functions.calendar import timestamp_literal
from tallyhouse.model import Field
from tallyhouse.operators.relational import any_of


def align_to_schema(
    df: DataFrame,
    target_schema: StructType,
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Reorder and cast the columns of ``df`` to match ``target_schema``, as an insert would.

    A missing column takes its default, or null if it has none; an explicit null stays null. A
    column that is not in the target raises immediately, while a value that ``safe_cast`` rejects
    raises when the DataFrame is evaluated.
    """
    unknown_columns = [name for name in df.columns if name not in target_schema.names]
    if unknown_columns:
        raise ValueError(
            f"The target has no column named {', '.join(unknown_columns)}."
        )

    def align_column(field: StructField) -> Column:
        if field.name not in df.columns:
            return (defaults or {}).get(field.name, lit(None)).cast(field.dataType)
        if df.schema[field.name].dataType == field.dataType:
            return col(field.name)
        return _cast_or_fail(df.schema[field.name], field.dataType)

    return df.select(
        *(align_column(field).alias(field.name) for field in target_schema)
    )


def raw_column_defaults(now: datetime) -> dict[str, Column]:
    """Return the column defaults shared by all raw tables."""
    return {"ingestion_timestamp": timestamp_literal(now)}


def with_lineage(
    df: DataFrame, run_id: str, ingested_at: datetime, file_name: str
) -> DataFrame:
    """Add the lineage columns: run id, ingestion timestamp and source file name."""
    return df.withColumns(
        {
            "run_id": lit(run_id),
            "ingestion_timestamp": timestamp_literal(ingested_at),
            "source_file_name": lit(file_name),
        }
    )


def safe_cast(source_field: StructField, target_type: DataType) -> Column:
    """Cast a column to ``target_type``, returning null if a value is out of range or truncated.

    Decimals round half away from zero, but a cast that would drop a fractional part (to integer)
    or a time of day (to date) returns null.
    """
    column = col(source_field.name)
    source_type = source_field.dataType
    cast = column.try_cast(target_type)
    truncates_fraction = isinstance(target_type, IntegralType) and isinstance(
        source_type, FractionalType
    )
    truncates_time = isinstance(
        target_type, DateType
    ) and source_type.typeName().startswith("timestamp")
    return (
        when(cast.try_cast(source_type) == column, cast)
        if truncates_fraction or truncates_time
        else cast
    )


class FieldValidator:
    """Counts length and type violations of the declared ``fields`` while ``rows`` is written.

    ``rows`` is the input without the rows that fail a cast.
    """

    def __init__(self, df: DataFrame, fields: Sequence[Field]):
        too_long = {}
        cast_failures = {}
        self._columns = []
        for field in (field for field in fields if field.name in df.columns):
            name, source_field = field.name, df.schema[field.name]
            if field.max_length is not None:
                too_long[name] = length(col(name).cast("string")) > field.max_length
            elif source_field.dataType != field.data_type:
                cast_failures[name] = (
                    isnotnull(name) & safe_cast(source_field, field.data_type).isNull()
                )
            else:
                continue
            self._columns.append(name)

        violations = too_long | cast_failures
        self._seen, self.rows = Observation(), df
        if violations:
            self.rows = df.observe(
                self._seen,
                count_if(any_of(too_long.values())).alias("_too_long"),
                count_if(any_of(cast_failures.values())).alias("_bad"),
                *(
                    count_if(condition).alias(name)
                    for name, condition in violations.items()
                ),
            ).filter(~any_of(cast_failures.values()))

    def refuse_if_unfit(self, subject: str) -> None:
        """Raise ``InvalidValueError`` if any value was invalid. Call after an action on ``rows``."""
        if invalid_columns := [name for name in self._columns if self._seen.get[name]]:
            raise InvalidValueError(
                subject,
                invalid_columns,
                self._seen.get["_too_long"],
                self._seen.get["_bad"],
            )


def _cast_or_fail(source_field: StructField, target_type: DataType) -> Column:
    cast_error = raise_error(
        f"{source_field.name} holds a value that is no {target_type.simpleString()}"
    )
    return when(
        isnotnull(source_field.name),
        coalesce(safe_cast(source_field, target_type), cast_error),
    )
