"""Referential integrity and currency coverage checks.

``check_no`` is the 1-based position of a check in the model's registry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    create_map,
    lit,
    size,
    sort_array,
    when,
)

from tallyhouse.model import SALES, Check, Coverage, ForeignKey, Model
from tallyhouse.operators.relational import sum_or_zero, union_all
from tallyhouse.operators.relationships import (
    VALUE_COUNTS_SCHEMA,
    find_orphan_rows,
    count_key_values,
)
from tallyhouse.plans.io import open_tables
from tallyhouse.session import create_metadata_df
from tallyhouse.sources.tables import RawTables


def check_relationships(tables: RawTables) -> DataFrame:
    """Return one row per model check, with its violation count and ``PASS`` or ``FAIL`` status."""
    checks = _get_checks_by_number(tables.model, Check)
    is_coverage = col("check_no").isin(
        list(_get_checks_by_number(tables.model, Coverage))
    )
    violations = _find_missing_parent_keys(tables, checks).select(
        "check_no",
        when(is_coverage, 1).otherwise(col("child_rows")).alias("violations"),
        when(is_coverage, col("value")).alias("code"),
    )
    check_names = [(check_no, check.name) for check_no, check in checks.items()]
    registry = create_metadata_df(
        tables.spark, check_names, "check_no int, check_name string"
    )
    return (
        union_all([registry, violations])
        .groupBy("check_no")
        .agg(
            F.max("check_name").alias("check_name"),
            sum_or_zero("violations").alias("violation_count"),
            sort_array(collect_list("code")).alias("codes"),
        )
        .select(
            "check_no",
            "check_name",
            "violation_count",
            when(col("violation_count") == 0, "PASS").otherwise("FAIL").alias("status"),
            when(size("codes") > 0, array_join("codes", ", ")).alias("missing_values"),
        )
        .coalesce(1)
        .sortWithinPartitions("check_no")
    )


def format_report(report: DataFrame) -> str:
    """Format the result of ``check_relationships`` as text for a log or terminal."""
    results = sorted(report.collect(), key=lambda result: result.check_no)
    width = max((len(result.check_name) for result in results), default=0)
    return "\n".join(
        f"{result.status}  {result.check_name:<{width}}  {result.violation_count:>13,}"
        + (f"  missing: {result.missing_values}" if result.missing_values else "")
        for result in results
    )


def quality_report(spark: SparkSession, source: str, model: Model = SALES) -> DataFrame:
    """Run all relationship and currency checks on the staged tables and report PASS or FAIL."""
    return check_relationships(open_tables(spark, source, model))


def orphans(
    spark: SparkSession, source: str, check_no: int, model: Model = SALES
) -> DataFrame:
    """Return the full rows that violate one check, so they can be fixed in the source system."""
    check = _get_checks_by_number(model, Check)[check_no]
    return find_orphan_rows(open_tables(spark, source, model).business, check)


def orphan_rows(spark: SparkSession, source: str, model: Model = SALES) -> DataFrame:
    """Return the rows that violate any check, once per check. Other tables' columns are null."""
    tables = open_tables(spark, source, model)
    orphan_dfs = (
        find_orphan_rows(tables.business, check).withColumns(
            {
                "check_no": lit(check_no),
                "table_name": lit(model.entity(check.child).staging_view),
                "missing_key": col(check.column).cast("string"),
            }
        )
        for check_no, check in _get_checks_by_number(model, Check).items()
    )
    empty_df = create_metadata_df(
        spark, [], "check_no int, table_name string, missing_key string"
    )
    return union_all([empty_df, *orphan_dfs])


def orphan_line_transaction(spark: SparkSession, source: str) -> DataFrame:
    """Return transaction lines that have no matching header."""
    return orphans(spark, source, check_no=1)


def orphan_keys(spark: SparkSession, source: str, model: Model = SALES) -> DataFrame:
    """Return each missing parent key with the number of child rows that reference it."""
    missing = _find_missing_parent_keys(
        open_tables(spark, source, model), _get_checks_by_number(model, ForeignKey)
    )
    return missing.select("check_no", col("value").alias("missing_key"), "child_rows")


def fx_gap_list(spark: SparkSession, source: str) -> DataFrame:
    """Return the currencies in use that have no USD rate, with their affected row counts."""
    checks = _get_checks_by_number(SALES, Coverage)
    child_by_check = create_map(
        *(lit(x) for check_no, check in checks.items() for x in (check_no, check.child))
    )
    return _find_missing_parent_keys(open_tables(spark, source), checks).select(
        child_by_check[col("check_no")].alias("source"),
        col("value").alias("currency"),
        col("child_rows").alias("row_count"),
    )


def join_fanout_check(
    spark: SparkSession, source: str, model: Model = SALES
) -> DataFrame:
    """Report matched rows, join fan-out and unused parent keys for each foreign key.

    The join cardinality is computed from per-key counts, without running the join.
    """
    checks = _get_checks_by_number(model, ForeignKey)
    key_counts = _count_staged_key_values(open_tables(spark, source, model), checks)
    registry = create_metadata_df(
        spark, [(check_no,) for check_no in checks], "check_no int"
    )
    child_count = col("child_rows")
    parent_count = col("parent_rows")
    return (
        union_all([registry, key_counts])
        .groupBy("check_no")
        .agg(
            sum_or_zero(child_count).alias("child_rows"),
            sum_or_zero(child_count, where=parent_count > 0).alias("matched_rows"),
            sum_or_zero(child_count, where=parent_count > 1).alias("ambiguous_rows"),
            sum_or_zero(child_count * parent_count).alias("joined_rows"),
            count_if(child_count == 0).alias("unused_parent_keys"),
        )
    )


def _get_checks_by_number(model: Model, check_type: type[Check]) -> dict[int, Check]:
    return {
        i: check
        for i, check in enumerate(model.checks, 1)
        if isinstance(check, check_type)
    }


def _count_staged_key_values(tables: RawTables, checks: dict[int, Check]) -> DataFrame:
    if not checks:
        return create_metadata_df(tables.spark, [], VALUE_COUNTS_SCHEMA)
    return count_key_values(tables.staged, checks)


def _find_missing_parent_keys(tables: RawTables, checks: dict[int, Check]) -> DataFrame:
    return _count_staged_key_values(tables, checks).filter(col("parent_rows") == 0)
