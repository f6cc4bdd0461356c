"""Synthetic test tables and deliveries with deliberately dirty and malformed data.

Values are sampled from small pools to produce many ties, duplicates, nulls and hot keys.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.model import SALES
from tallyhouse.session import create_metadata_df

Deliveries = dict[str, dict[str, list[str]]]


def create_entity_df(spark: SparkSession, entity: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the entity's business columns. Omitted values are null."""
    schema = SALES.entity(entity).schema
    return create_metadata_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def write_tables(folder: Path, **rows_by_entity: list[dict]) -> str:
    """Write all raw tables into ``folder``. Omitted tables are empty, and omitted values null."""
    folder.mkdir(parents=True, exist_ok=True)
    for entity in SALES.entities:
        rows = rows_by_entity.get(entity.name, [])
        table = pa.Table.from_pylist(rows, to_arrow_schema(entity.raw_schema))
        pq.write_table(
            table, folder / f"{entity.raw_table}.parquet", row_group_size=200
        )
    return str(folder)


def write_archive(folder: Path, deliveries: Deliveries) -> str:
    """Archive ``{day: {file name: lines}}`` with shuffled rows and non-contiguous line numbers."""
    rows = [
        (date.fromisoformat(day), name, 5 + 3 * index, line)
        for day, files in deliveries.items()
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]
    random.Random(0).shuffle(rows)
    types = ["date32", "string", "int64", "string"]
    names = ["delivery_date", "file_name", "line_no", "line_text"]
    schema = pa.schema(zip(names, types, strict=True))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), folder / "extract_lines.parquet"
    )
    return str(folder)


def write_folder(folder: Path, files: dict[str, list[str]]) -> str:
    """Write ``{file name: lines}`` as a delivery folder."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def write_landing(folder: Path, deliveries: Deliveries) -> str:
    for day, files in deliveries.items():
        write_folder(folder / day, files)
    return str(folder)


_SIMILAR_CUSTOMER_NAMES = [
    "Acme Ltd",
    " acme, ltd. ",
    "ACME LTD",
    "Acme Ltée",
    "Akme Ltd",
    "Acme",
]
_EDGE_CASE_NAMES = [
    "Straße & Söhne",
    'Bolt; "Nut"',
    "Bolt\t",
    "\u00a0Bolt",
    "A",
    "b",
    "😀 Tools",
]
_NAMES = [*_SIMILAR_CUSTOMER_NAMES, *_EDGE_CASE_NAMES, "Tools", " ., ", "all", "  ", ""]
_CURRENCIES = [
    "USD",
    "usd",
    "EKO",
    "eko",
    "BRK",
    "CIL",
    "DUN",
    "NIL",
    "É ",
    "\tX",
    " ",
    "",
]
_BU_CODES = ["N-1", " n-1", "S-2", "süd", "Maß", "GONE", "all", " "]
_ITEM_TYPES = ["Stock", "stock ", "Kit", "Service", ""]
_DATES = [
    date(2023, 1, 31),
    date(2023, 3, 1),
    date(2024, 1, 15),
    date(2024, 2, 29),
    date(2024, 3, 10),
    date(2024, 3, 31),
    date(2025, 1, 1),
    date(2025, 3, 5),
    date(2025, 10, 2),
    date(2025, 12, 1),
]
# The first timestamp falls in New York's DST gap; the next two test the 30-day boundary around it.
_DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
_TIMESTAMPS = [
    _DST_GAP_TIMESTAMP,
    _DST_GAP_TIMESTAMP + timedelta(days=30),
    _DST_GAP_TIMESTAMP - timedelta(days=30, microseconds=1),
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2025, 11, 2, 1, 30),
    datetime(1969, 12, 31, 23),
]
_EDGE_CASE_TRANSACTION_NUMBERS = [
    "inv-3",
    " CN-1 ",
    f"CN-{10**18 - 1}",
    f"CN-{10**18}",
    "CN-٣",
    "X-1\r",
    "7",
]
_TRANSACTION_IDS = [1] * 40 + [*range(2, 80), -7, 0, 2**22, 2**40, 2**63 - 1, -(2**63)]
_AMOUNTS = [
    "0",
    "0.01",
    "0.05",
    "-0.05",
    "19.99",
    "20",
    "21",
    "-20",
    "2100",
    "1234567.89",
]
_RATES = ["0", "-1", "1", "1.1", "0.9", "0.5", "1.10000001", "0.33333333", "2"]

_VALUES_BY_COLUMN = {
    "transaction_nsid": _TRANSACTION_IDS,
    "transaction_line_nsid": range(1, 12),
    "customer_nsid": [1] * 8 + [*range(2, 20)],
    "item_nsid": [1] * 6 + [*range(2, 16)],
    "item_category_nsid": range(1, 8),
    "item_pattern_nsid": range(1, 6),
    "bu_nsid": range(1, 9),
    "customer_name": _NAMES,
    "customer_tier": ["Key", " Key", "key", ""],
    "item_name": ["Brass hinge", "STEEL HINGE", "garden hose ", "Ø40 pipe", " "],
    "item_code": ["sku-1", "SKU-1 "],
    "item_type": _ITEM_TYPES,
    "project_code": ["p", ""],
    "item_category": ["Tools", "tools", " Garden"],
    "item_sub_category": ["Small", ""],
    "item_pattern": ["Summer", "Winter ", " "],
    "bu_code": _BU_CODES,
    "bu_currency": _CURRENCIES[:8],
    "bu_country_code": ["de", "FR "],
    "bu_legal_name": ["North, Ltd", ""],
    "bu_commercial_group": ["Coast", "Inland", " "],
    "budget_year": [2024, 2025],
    "budget_version": ["Plan", " plan", "Stretch", ""],
    "budget_date": _DATES[:4],
    "sales_amount_bu_currency": [
        *map(Decimal, _AMOUNTS),
        Decimal("9999999999999999.99"),
    ],
    "transaction_type": [
        "Invoice",
        "INVOICE ",
        "credit note",
        "Sales Order",
        "Opportunity",
        "",
    ],
    "transaction_status": ["Open", "open ", "Won", "LOST", " "],
    "transaction_number": [f"INV-{n:04}" for n in range(0, 90, 2)]
    + _EDGE_CASE_TRANSACTION_NUMBERS,
    "transaction_date": _DATES,
    "expected_delivery_date": [
        *_DATES,
        date(2025, 12, 31),
        date(2025, 11, 30),
        date(2025, 10, 1),
    ],
    "transaction_last_modified_date": _TIMESTAMPS,
    "transaction_line_last_modified_date": _TIMESTAMPS,
    "quantity": [*map(Decimal, ["0", "1", "1", "-1", "3", "0.0007"])],
    "foreign_amount": [*map(Decimal, _AMOUNTS * 5), Decimal("9999999999999999.99")],
    "foreign_currency": _CURRENCIES,
    "bu_rate": [*map(Decimal, _RATES)],
    "original_currency": [*_CURRENCIES[:7], " "],
    "target_currency": ["USD", "usd", "EKO", "BRK", "CIL"],
    "rate_date": _DATES[:-1],
    "avg_rate": [*map(Decimal, _RATES)],
    "deleted_date": _DATES,
    "user_email": [
        *(f"u{n}@example.invalid" for n in range(12)),
        " U1@EXAMPLE.INVALID",
        "",
    ],
    "authorized_bu_code": [
        "All",
        " ALL ,n-1",
        "N-1,,n-1 , S-2",
        "SÜD,MASS",
        "nowhere",
        " , ",
    ],
    "authorized_customer_name": ["All", "aLL ", *_NAMES[:4], "tools", "nobody", " "],
    "authorized_item_type": ["All", *_ITEM_TYPES],
    "run_id": ["run-a", "run-b", "RUN-B"],
    "ingestion_timestamp": _TIMESTAMPS[:2],
    "source_file_name": [" some.csv"],
}
_ROW_COUNTS = {
    "customer": 26,
    "deleted_records": 12,
    "fx_avg_rate": 170,
    "item": 22,
    "item_category": 12,
    "item_pattern": 9,
    "sales_budget": 400,
    "subsidiary": 14,
    "transaction": 420,
    "transactionline": 1500,
    "user_rls": 70,
}


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for every raw table, keyed by entity name."""
    rng = random.Random(seed)

    def generate_row(columns: list[str]) -> dict:
        non_null_columns = (
            name
            for name in columns
            if name in _VALUES_BY_COLUMN and rng.random() > 0.06
        )
        return {name: rng.choice(_VALUES_BY_COLUMN[name]) for name in non_null_columns}

    rows = {
        entity.name: [
            generate_row(entity.raw_schema.names)
            for _ in range(_ROW_COUNTS[entity.name])
        ]
        for entity in SALES.entities
    }
    rows["deleted_records"] = [
        r for r in rows["deleted_records"] if r.get("transaction_nsid") != 1
    ]

    # Invoices 100 to 102 are duplicates; the others differ by a repeated line or by which column is null.
    line_a = {"item_nsid": 100}
    line_b = {"item_nsid": 2, "quantity": Decimal(1)}
    invoices = [
        [line_a, line_b],
        [line_b, line_a],
        [line_a, line_b],
        [line_a, line_a, line_b],
        [line_a, line_b, line_b],
    ]
    for transaction_id, lines in enumerate(
        [*invoices, [{"foreign_amount": Decimal(1)}, line_b]], 100
    ):
        header = {
            "customer_nsid": 2,
            "transaction_type": "Invoice",
            "transaction_date": _DATES[0],
        }
        rows["transaction"].append({"transaction_nsid": transaction_id, **header})
        rows["transactionline"] += [
            {
                "transaction_nsid": transaction_id,
                "transaction_line_nsid": line_id,
                **line,
            }
            for line_id, line in enumerate(lines)
        ]
    rows = {entity: table + table[::9] for entity, table in rows.items()}
    rows["sales_budget"] = [
        {**r, "sales_budget_id": n} for n, r in enumerate(rows["sales_budget"])
    ]
    return rows


def to_csv_lines(
    rows: list[dict], columns: list[str], day_first: bool = False
) -> list[str]:
    """Serialize rows as well-formed, semicolon-delimited CSV lines with a header."""

    def format_field(value) -> str:
        if isinstance(value, date):
            date_format = "%d/%m/%Y" if day_first else "%Y-%m-%d"
            return value.strftime(
                f"{date_format} %H:%M:%S"
                if isinstance(value, datetime)
                else date_format
            )
        text = "" if value is None else str(value)
        needs_quotes = ";" in text or '"' in text or value == ""
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return [
        ";".join(columns),
        *(";".join(format_field(row.get(c)) for c in columns) for row in rows),
    ]


def generate_edge_case_deliveries(seed: int = 0) -> Deliveries:
    """Generate deliveries covering every error type, plus valid edge cases that resemble errors."""
    rows = generate_edge_case_rows(seed)

    def build_csv(
        entity: str, start: int = 0, reverse: bool = False, omit: str = ""
    ) -> list[str]:
        columns = [
            f.name for f in SALES.entity(entity).delivered_fields if f.name != omit
        ]
        header = columns[::-1] if reverse else columns
        return to_csv_lines(
            rows[entity][start : start + 150], header, day_first=reverse
        )

    fx_key_header = "original_currency;target_currency"
    return {
        "2025-01-01": {
            **{e.file_name: build_csv(e.name) for e in SALES.entities if not e.sheet},
            "fx_avg_rate.csv": [
                f'note;{fx_key_header};"31/01/2024"; 29/02/2024 ;2024-03-31;1/4/2024',
                "x;EKO;USD;0.123456785;n/a;1;1",
                ';eko;"";-0.000000005;0,75;;',
                ";;;;7;;",
            ],
            "notes.csv": ["topic", "stock take"],
            "old/customer.csv": ["whatever"],
        },
        "2025-02-01": {
            "Customer.csv": ["passed over for the next, whose name is greater"],
            "customer.CSV": [*build_csv("customer", 5, reverse=True), "", "   "],
            "sales_budget.csv": [
                *build_csv("sales_budget", 20, omit="budget_year"),
                " ",
                ";;;;;1.005",
            ],
            "TRANSACTION.csv": build_csv("transaction", 10, reverse=True),
            "transactionline.csv": [
                "quantity;foreign_amount;transaction_nsid;foreign_currency",
                "99999999999999.99995;1;1;",
                "1;1,5;1;",
                "1;1;9223372036854775808;EURO",
                "\t",
            ],
            "user_rls.csv": build_csv("user_rls", 30),
        },
        "2025-03-01": {
            "customer.csv": [
                "customer_name;customer_name;colour;colour",
                "a;b;c;d",
                "a;b",
            ],
            "fx_avg_rate.csv": ["original_currency;31/02/2024;31/02/2024", "EKO;1;1"],
            "sales_budget.csv": [
                "budget_year;budget_date",
                "2147483648;29/02/2023",
                "2024.0;2024-13-01",
            ],
            "transaction.csv": [
                *build_csv("transaction", 300),
                "x;;;;;;;;",
                "1;2",
                ";;;;;;2024-01-01 00:00:00;2024-01-01;",
                ";" * 9,
                ";;;;;;;01/01/2024 25:00:00;",
                f";;;{'é' * 100};{'😀' * 100} ;;;;",
            ],
        },
        "2025-04-01": {
            "readme.txt": ["nothing this month"],
            " item.csv": ["item_nsid"],
        },
        "2025-05-01": {
            "customer.csv": ["customer_nsid"],
            "deleted_records.csv": ["transaction_nsid", "1", '""', "-0", "007"],
            "fx_avg_rate.csv": [
                f"{fx_key_header};31/01/2024",
                "EKO;USD;10000000000",
                "EKOS;USD;1",
                "EKO",
            ],
            "transaction.csv": ["transaction_nsid; bu_nsid", "1;2"],
        },
        "2025-06-01": {
            "customer.csv": [*build_csv("customer"), "99;" + '"' + '""' * 255 + '";'],
            "fx_avg_rate.csv": [f"{fx_key_header};30/06/2024"],
            "sales_budget.csv": [
                "bu_code;sales_amount_bu_currency",
                "",
                *["a;-1.005"] * 2,
                ";",
            ],
            "transaction.csv": build_csv(
                "transaction", 10, omit="expected_delivery_date"
            ),
            "transactionline.csv": build_csv("transactionline", 200, reverse=True),
        },
        "2025-07-01": {
            "customer.csv": [
                "customer_nsid;customer_name",
                '1;"' + 'a""' * 20_000 + '"',
            ],
            "fx_avg_rate.csv": [f"{fx_key_header};2024-01-31", "EKO;USD;1"],
        },
    }
