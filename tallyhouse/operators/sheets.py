"""Unpivot wide sheets (one column per date) supplied as DataFrames instead of source files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.parsing import parse_as_type
from tallyhouse.functions.text import quote_identifier
from tallyhouse.model import Entity
from tallyhouse.model.header import Header


def unpivot_sheet(wide_df: DataFrame, entity: Entity) -> DataFrame:
    """Unpivot ``wide_df`` to one row per input row and date column, ready for ``Warehouse.load``.

    Column names are validated like a file header, and extra columns are dropped. A cell that is not
    a valid number of the entity's value type becomes null, and its row is kept.
    """
    header = Header(entity, tuple(wide_df.columns))
    if header_error := header.complaint():
        raise ValueError(f"The sheet has {header_error}.")

    sheet = entity.sheet
    id_columns = [field.name for field in entity.delivered_fields]
    value_type = entity.field(sheet.value_column).data_type
    value_columns = []
    for position, day in header.date_columns().items():
        name, dtype = wide_df.dtypes[position]
        cell = col(quote_identifier(name))
        value = (
            parse_as_type(cell, value_type)
            if dtype == "string"
            else cell.try_cast(value_type)
        )
        value_columns.append(value.alias(day.isoformat()))
    return (
        wide_df.select(*id_columns, *value_columns)
        .unpivot(id_columns, None, sheet.date_column, sheet.value_column)
        .withColumn(sheet.date_column, col(sheet.date_column).cast("date"))
    )
