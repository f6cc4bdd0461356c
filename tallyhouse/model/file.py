"""Load user-defined models from TOML. See ``orders.toml`` in this package for an example."""

import tomllib
from pathlib import Path

from pyspark.sql.types import DataType

from tallyhouse.model.sales import SALES
from tallyhouse.model.spec import (
    Check,
    Coverage,
    DateSheet,
    Entity,
    Field,
    ForeignKey,
    Model,
    Rule,
)

ORDERS_MODEL_PATH = str(Path(__file__).with_name("orders.toml"))


def read_model(path: str) -> Model:
    """Read a model from a local file. Parsing its Spark SQL types requires an active session."""
    with open(path, "rb") as file:
        config = tomllib.load(file)
    try:
        return _build_model(**config)
    except TypeError as error:
        raise ValueError(f"{path} has a missing or unknown setting: {error}") from None


def _build_model(
    entities=(), checks=(), rules=(), extends_sales: bool = False
) -> Model:
    return (SALES if extends_sales else Model(())).extend(
        tuple(_entity(**entity) for entity in entities),
        tuple(_build_check(**check) for check in checks),
        tuple(Rule(**rule) for rule in rules),
    )


def _entity(
    name: str, fields: dict, key=(), sheet: dict | None = None, **settings
) -> Entity:
    field_specs = {
        n: {"type": f} if isinstance(f, str) else f for n, f in fields.items()
    }
    columns = tuple(
        _build_field(column, **spec) for column, spec in field_specs.items()
    )
    return Entity(
        name, columns, tuple(key), sheet=sheet and DateSheet(**sheet), **settings
    )


def _build_field(name: str, type: str, **settings) -> Field:
    return Field(name, DataType.fromDDL(type), **settings)


def _build_check(
    lists_values: bool = False, parent_scope: dict | None = None, **settings
) -> Check:
    check_class = Coverage if lists_values else ForeignKey
    return check_class(parent_scope=tuple((parent_scope or {}).items()), **settings)
