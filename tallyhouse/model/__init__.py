"""Table definitions and the referential integrity checks between them."""

from tallyhouse.model.sales import REPORTING_CURRENCY, SALES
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

__all__ = [
    "REPORTING_CURRENCY",
    "SALES",
    "Check",
    "Coverage",
    "DateSheet",
    "Entity",
    "Field",
    "ForeignKey",
    "Model",
    "Rule",
]
