"""Staging projection that cleans a raw table while preserving all rows and columns."""

from pyspark.sql import DataFrame

from tallyhouse.functions.text import clean_code_sql, clean_text_sql, quote_identifier
from tallyhouse.model import Entity


def build_staging_exprs(entity: Entity, columns: list[str]) -> list[str]:
    """Build a SQL select list that cleans the entity's text fields and passes the rest through."""
    cleaning_exprs = {
        field.name: (
            clean_code_sql(field.name) if field.is_code else clean_text_sql(field.name)
        )
        for field in entity.fields
        if field.is_text
    }
    return [
        (
            f"{cleaning_exprs[name]} AS {quote_identifier(name)}"
            if name in cleaning_exprs
            else quote_identifier(name)
        )
        for name in columns
    ]


def stage(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Trim the entity's text fields, convert blanks to nulls and uppercase its codes."""
    return raw_df.selectExpr(*build_staging_exprs(entity, raw_df.columns))
