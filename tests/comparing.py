"""Test helpers for inspecting query plans and comparing job output with reference SQL."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the ``explain`` output. Capturing stdout would not work in multithreaded jobs."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first and floats used only as tiebreakers."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return exact_key, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected, strict=False):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` has the same schema and rows as the SQL result, ignoring row order."""
    with connect(folder) as connection:
        expected = connection.sql(sql)
        types = [str(data_type).lower() for data_type in expected.types]
        schema = [
            (n, _SPARK_TYPES.get(t, t))
            for n, t in zip(expected.columns, types, strict=True)
        ]
        assert df.dtypes == schema, f"{df.dtypes} != {schema}"
        assert_same_rows(df.collect(), expected.fetchall())


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
