"""The sales model: ERP extract entities, referential integrity checks and row-level rules."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tallyhouse.model.spec import (
    Coverage,
    DateSheet,
    Entity,
    Field,
    ForeignKey,
    Model,
    Rule,
)

REPORTING_CURRENCY = "USD"

MONEY_TYPE = DecimalType(18, 2)
QUANTITY_TYPE = DecimalType(18, 4)
RATE_TYPE = DecimalType(18, 8)


def _id(name: str) -> Field:
    return Field(name, LongType())


def _text_field(name: str, max_length: int) -> Field:
    return Field(name, StringType(), max_length)


def _code_field(name: str, max_length: int) -> Field:
    return Field(name, StringType(), max_length, is_code=True)


CUSTOMER = Entity(
    "customer",
    (
        _id("customer_nsid"),
        _text_field("customer_name", 255),
        _text_field("customer_tier", 100),
    ),
    key=("customer_nsid",),
)

DELETED_RECORDS = Entity(
    "deleted_records",
    (_id("transaction_nsid"), Field("deleted_date", DateType())),
    key=("transaction_nsid",),
)

FX_AVG_RATE = Entity(
    "fx_avg_rate",
    (
        _code_field("original_currency", 3),
        _code_field("target_currency", 3),
        Field("rate_date", DateType()),
        Field("avg_rate", RATE_TYPE),
    ),
    key=("original_currency", "target_currency", "rate_date"),
    sheet=DateSheet(date_column="rate_date", value_column="avg_rate"),
)

ITEM = Entity(
    "item",
    (
        _id("item_nsid"),
        _id("item_category_nsid"),
        _id("item_pattern_nsid"),
        _text_field("item_name", 255),
        _text_field("item_code", 100),
        _text_field("item_type", 100),
        _text_field("project_code", 100),
    ),
    key=("item_nsid",),
)

ITEM_CATEGORY = Entity(
    "item_category",
    (
        _id("item_category_nsid"),
        _text_field("item_category", 255),
        _text_field("item_sub_category", 255),
    ),
    key=("item_category_nsid",),
)

ITEM_PATTERN = Entity(
    "item_pattern",
    (_id("item_pattern_nsid"), _text_field("item_pattern", 255)),
    key=("item_pattern_nsid",),
)

SALES_BUDGET = Entity(
    "sales_budget",
    (
        _id("sales_budget_id"),
        _text_field("customer_name", 255),
        _code_field("bu_code", 50),
        _code_field("bu_currency", 3),
        Field("budget_year", IntegerType()),
        _text_field("budget_version", 100),
        Field("budget_date", DateType()),
        Field("sales_amount_bu_currency", MONEY_TYPE),
    ),
    key=("sales_budget_id",),
    identity="sales_budget_id",
)

SUBSIDIARY = Entity(
    "subsidiary",
    (
        _id("bu_nsid"),
        _code_field("bu_code", 50),
        _code_field("bu_currency", 3),
        _code_field("bu_country_code", 10),
        _text_field("bu_legal_name", 255),
        _text_field("bu_commercial_group", 255),
    ),
    key=("bu_nsid",),
)

TRANSACTION = Entity(
    "transaction",
    (
        _id("transaction_nsid"),
        _id("bu_nsid"),
        _id("customer_nsid"),
        _text_field("transaction_type", 100),
        _text_field("transaction_status", 100),
        _text_field("transaction_number", 100),
        Field("transaction_date", DateType()),
        Field("transaction_last_modified_date", TimestampNTZType()),
        Field("expected_delivery_date", DateType()),
    ),
    key=("transaction_nsid",),
)

TRANSACTION_LINE = Entity(
    "transactionline",
    (
        _id("transaction_nsid"),
        _id("item_nsid"),
        _id("transaction_line_nsid"),
        Field("quantity", QUANTITY_TYPE),
        Field("foreign_amount", MONEY_TYPE),
        _code_field("foreign_currency", 3),
        Field("bu_rate", RATE_TYPE),
        Field("transaction_line_last_modified_date", TimestampNTZType()),
    ),
    key=("transaction_nsid", "transaction_line_nsid"),
)

USER_RLS = Entity(
    "user_rls",
    (
        _text_field("user_email", 255),
        _text_field("authorized_bu_code", 500),
        _text_field("authorized_customer_name", 255),
        _text_field("authorized_item_type", 255),
    ),
    is_staged=False,
)


def _fx_rate_coverage_check(name: str, child: str, column: str) -> Coverage:
    scope = (("target_currency", REPORTING_CURRENCY),)
    return Coverage(name, child, column, "fx_avg_rate", "original_currency", scope)


# The quality report shows the checks in this order, using their names as labels.
CHECKS = (
    ForeignKey(
        "Transaction lines missing transactions",
        child="transactionline",
        column="transaction_nsid",
        parent="transaction",
    ),
    ForeignKey(
        "Transaction lines missing items", "transactionline", "item_nsid", "item"
    ),
    ForeignKey(
        "Transactions missing customers", "transaction", "customer_nsid", "customer"
    ),
    ForeignKey(
        "Items missing item categories", "item", "item_category_nsid", "item_category"
    ),
    ForeignKey(
        "Items missing item patterns", "item", "item_pattern_nsid", "item_pattern"
    ),
    ForeignKey(
        "Transactions missing subsidiaries", "transaction", "bu_nsid", "subsidiary"
    ),
    ForeignKey(
        "Sales budgets missing subsidiaries", "sales_budget", "bu_code", "subsidiary"
    ),
    _fx_rate_coverage_check(
        "Transaction currencies missing USD FX rates",
        "transactionline",
        "foreign_currency",
    ),
    _fx_rate_coverage_check(
        "Budget currencies missing USD FX rates", "sales_budget", "bu_currency"
    ),
)

RULES = (
    Rule(
        "Delivery expected before the transaction date",
        "transaction",
        "expected_delivery_date < transaction_date",
    ),
    Rule(
        "Quantity and amount of opposite sign",
        "transactionline",
        "sign(quantity) * sign(foreign_amount) < 0",
    ),
    Rule("Booked at a rate that is not positive", "transactionline", "bu_rate <= 0"),
    Rule(
        "Budget date outside the budget year",
        "sales_budget",
        "year(budget_date) <> budget_year",
    ),
    Rule("Average rate that is not positive", "fx_avg_rate", "avg_rate <= 0"),
)

SALES = Model(
    entities=(
        CUSTOMER,
        DELETED_RECORDS,
        FX_AVG_RATE,
        ITEM,
        ITEM_CATEGORY,
        ITEM_PATTERN,
        SALES_BUDGET,
        SUBSIDIARY,
        TRANSACTION,
        TRANSACTION_LINE,
        USER_RLS,
    ),
    checks=CHECKS,
    rules=RULES,
)
