from datetime import date

import pytest
from pyspark.sql.types import LongType

from tallyhouse.model import SALES, Entity, Field, ForeignKey
from tallyhouse.model.header import Header, Layout
from tallyhouse.model.sales import CUSTOMER, FX_AVG_RATE, SALES_BUDGET

CURRENCY_COLUMNS = ("original_currency", "target_currency")


def test_model_rejects_unknown_references_and_duplicate_names():
    with pytest.raises(ValueError, match="no field 'id'"):
        Entity("vendor", (Field("vendor_id", LongType()),), key=("id",))
    with pytest.raises(ValueError, match="no entity 'vendor'"):
        SALES.extend(checks=(ForeignKey("x", "item", "item_nsid", "vendor"),))
    with pytest.raises(ValueError, match="must differ"):
        SALES.extend(entities=(Entity("Customer", ()),))


def test_model_subset_keeps_checks_between_selected_entities():
    (check,) = SALES.only("item", "item_pattern").checks
    assert (check.child, check.parent) == ("item", "item_pattern")


def test_header_maps_columns_by_name():
    header = Header(CUSTOMER, ("customer_tier", "customer_nsid"))
    assert header.layout() == Layout(2, [1, -1, 0], [], [])
    assert header.complaint() is None


def test_sheet_header_recognizes_only_one_date_format():
    ignored_names = ("2024-01-31", "1/1/2024", "\t31/01/2024", None)
    names = (*CURRENCY_COLUMNS, " 29/02/2024 ", *ignored_names, "31/03/2024")
    assert Header(FX_AVG_RATE, names).date_columns() == {
        2: date(2024, 2, 29),
        7: date(2024, 3, 31),
    }
    assert Header(FX_AVG_RATE, names).faults() == []


@pytest.mark.parametrize(
    ("entity", "names", "complaint"),
    [
        (CUSTOMER, ("Customer_Name",), "unknown_column in Customer_Name"),
        (CUSTOMER, ("customer_nsid",) * 3, "repeated_column in customer_nsid"),
        (SALES_BUDGET, ("sales_budget_id",), "unknown_column in sales_budget_id"),
        (FX_AVG_RATE, CURRENCY_COLUMNS, "no_date_columns"),
        (
            FX_AVG_RATE,
            (*CURRENCY_COLUMNS, "31/02/2024"),
            "bad_date_column in 31/02/2024",
        ),
        (
            FX_AVG_RATE,
            ("original_currency", "31/01/2024"),
            "missing_column in target_currency",
        ),
    ],
)
def test_header_validation_errors(entity, names, complaint):
    assert Header(entity, names).complaint() == complaint
