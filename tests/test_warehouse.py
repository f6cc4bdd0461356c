from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from tallyhouse.errors import ConstraintViolationError, RowCountMismatchError
from tallyhouse.model import SALES, Field, Model
from tallyhouse.model.sales import CUSTOMER
from tallyhouse.session import create_metadata_df
from tallyhouse.warehouse import Warehouse
from tests.comparing import collect_sorted

MODEL = SALES.only("customer", "sales_budget")


@pytest.fixture
def warehouse(spark, tmp_path, namespace):
    return Warehouse(spark, str(tmp_path / "our warehouse"), namespace, MODEL).set_up()


def reopen_warehouse(
    warehouse: Warehouse, warehouse_cls: type[Warehouse] = Warehouse
) -> Warehouse:
    return warehouse_cls(
        warehouse.spark, warehouse.location, warehouse.namespace.name, warehouse.model
    )


def make_names_df(spark, *names: str):
    return create_metadata_df(
        spark, [(name,) for name in names], "customer_name string"
    )


def load_names(warehouse: Warehouse, *names: str, entity: str = "customer"):
    with warehouse.run("test") as run:
        return warehouse.load(
            run, entity, make_names_df(warehouse.spark, *names), "Some.csv"
        )


def query(warehouse: Warehouse, columns: str, relation: str) -> list[tuple]:
    qualified_name = warehouse.namespace.qualified(relation)
    return collect_sorted(
        warehouse.spark.sql(f"SELECT {columns} FROM {qualified_name}")
    )


def test_views_reflect_each_reload(warehouse):
    assert query(warehouse, "customer_name", "stg_customer") == []
    for names in ([" a ", "b", "b"], ["c"], []):
        load_names(warehouse, *names)
        assert query(warehouse, "customer_name", "stg_customer") == [
            (n.strip(),) for n in names
        ]
    assert query(warehouse, "table_load_id, loaded_row_count", "audit_table_load") == [
        (1, 3),
        (2, 1),
        (3, 0),
    ]


def test_load_adds_lineage_columns(spark, tmp_path):
    ingestion_time = datetime(2024, 3, 10, 2, 30)
    warehouse = Warehouse(spark, str(tmp_path), clock=lambda: ingestion_time)
    load = load_names(warehouse, "a")
    assert collect_sorted(warehouse.raw("customer")) == [
        (None, "a", None, load.run_id, ingestion_time, "Some.csv")
    ]


def test_audit_records_running_then_final_status(warehouse):
    with warehouse.run("good"):
        assert query(warehouse, "status, end_time", "audit_run") == [("RUNNING", None)]
    with pytest.raises(ZeroDivisionError), warehouse.run("bad"):
        raise ZeroDivisionError("oh\nno")
    columns = "run_name, status, error_message, start_time <= end_time"
    assert query(warehouse, columns, "audit_run") == [
        ("bad", "FAILED", "ZeroDivisionError: oh\nno", True),
        ("good", "SUCCESS", None, True),
    ]


def test_row_count_mismatch_fails_run_and_preserves_previous_snapshot(warehouse):
    class RowDroppingWarehouse(Warehouse):
        def write_rows(self, entity, df, path):
            super().write_rows(entity, df.filter(col("customer_name") != "lost"), path)

    load_names(warehouse, "old")
    with pytest.raises(
        RowCountMismatchError, match="expected 2 rows in raw_customer, stored 1"
    ):
        load_names(reopen_warehouse(warehouse, RowDroppingWarehouse), "new", "lost")

    assert query(warehouse, "customer_name", "raw_customer") == [("old",)]
    assert reopen_warehouse(warehouse).audit.loads().count() == 1
    assert reopen_warehouse(warehouse).audit.runs_named("test")[-1].status == "FAILED"


@pytest.mark.parametrize("entity", ["customer", "sales_budget"])
def test_task_retries_do_not_double_count_rows(spark, warehouse, entity):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    names_df = spark.range(1000, numPartitions=4).selectExpr(
        "string(id) AS customer_name"
    )
    flaky_df = names_df.mapInArrow(fail_on_first_attempt, names_df.schema)
    with warehouse.run("test") as run:
        load = warehouse.load(run, entity, flaky_df, "x.csv")
    assert (load.source_row_count, load.loaded_row_count) == (1000, 1000)
    if entity == "sales_budget":
        ids = query(warehouse, "sales_budget_id", "raw_sales_budget")
        assert ids == [(n,) for n in range(1, 1001)]


def test_written_rows_are_invisible_until_published(spark, warehouse):
    load_names(warehouse, "old")
    with warehouse.run("test") as run:
        snapshot = warehouse.write_snapshot(
            run, "customer", make_names_df(spark, "new"), "x.csv"
        )
        assert query(
            reopen_warehouse(warehouse).set_up(), "customer_name", "raw_customer"
        ) == [("old",)]
        pre_publish_df = warehouse.raw("customer").select("customer_name")
        warehouse.publish(snapshot)
    assert query(warehouse, "customer_name", "raw_customer") == [("new",)]
    assert collect_sorted(pre_publish_df) == [("old",)]


def test_set_up_refreshes_stale_catalog(spark, warehouse):
    load_names(Warehouse(spark, warehouse.location), "a")
    assert query(
        reopen_warehouse(warehouse).set_up(), "customer_name", "stg_customer"
    ) == [("a",)]


def test_new_model_field_is_null_until_next_load(spark, warehouse, namespace):
    load_names(warehouse, "a")
    evolved_entity = replace(
        CUSTOMER, fields=(Field("region", StringType()), *CUSTOMER.fields)
    )
    Warehouse(spark, warehouse.location, namespace, Model((evolved_entity,))).set_up()
    assert query(warehouse, "region, customer_name", "stg_customer") == [(None, "a")]


def test_audit_rejects_duplicate_ids_and_null_required_values(warehouse):
    stale_writer = reopen_warehouse(warehouse)
    load = load_names(warehouse, "first")
    with pytest.raises(ConstraintViolationError, match="already holds the key 1"):
        load_names(stale_writer, "second")
    with pytest.raises(
        ConstraintViolationError, match="requires a value for table_name"
    ):
        warehouse.audit.record_load(replace(load, table_load_id=2, table_name=None))
    with pytest.raises(ConstraintViolationError, match="already holds"):
        warehouse.audit.finish_run(warehouse.audit.runs_named("test")[-1])
    assert collect_sorted(
        reopen_warehouse(warehouse).raw("customer").select("customer_name")
    ) == [("first",)]


def test_surrogate_keys_increment_across_reloads_and_reset_on_truncate(warehouse):
    def load_and_get_ids(*names: str) -> list[int]:
        load_names(reopen_warehouse(warehouse), *names, entity="sales_budget")
        return [
            row[0] for row in query(warehouse, "sales_budget_id", "raw_sales_budget")
        ]

    assert load_and_get_ids("a", "a", "b") == [1, 2, 3]
    assert load_and_get_ids() == []
    assert load_and_get_ids("c", "d") == [4, 5]
    warehouse.truncate_all()
    assert load_and_get_ids("e") == [1]


def test_truncate_and_drop_are_scoped_to_namespace(
    spark, warehouse, namespace, tmp_path
):
    load_names(warehouse, "a")
    spark.range(3).write.saveAsTable(f"{namespace}.added_by_hand")
    spark.range(3).write.saveAsTable(f"outside_{namespace}")
    files_before = set(tmp_path.rglob("*.parquet"))

    warehouse.truncate_all()
    tables = warehouse.namespace.tables()
    assert len(tables) == 5
    assert all(query(warehouse, "*", table) == [] for table in tables)
    assert reopen_warehouse(warehouse).raw("customer").isEmpty()

    load_names(warehouse, "b")
    warehouse.drop_all()
    assert warehouse.namespace.tables() == warehouse.namespace.views() == []
    assert query(reopen_warehouse(warehouse).set_up(), "*", "stg_customer") == []
    assert spark.table(f"outside_{namespace}").count() == 3
    assert files_before <= set(tmp_path.rglob("*.parquet"))


def test_truncate_all_fails_fast_on_partitioned_table(spark, warehouse, namespace):
    load_names(warehouse, "a")
    spark.sql("SELECT 1 AS v, 1 AS p").write.partitionBy("p").saveAsTable(
        f"{namespace}.other"
    )
    with pytest.raises(ValueError, match="other is partitioned"):
        warehouse.truncate_all()
    assert query(warehouse, "customer_name", "raw_customer") == [("a",)]


def test_unused_folders_lists_superseded_snapshots(warehouse):
    superseded_load = load_names(warehouse, "a")
    load_names(warehouse, "b")
    assert warehouse.unused_folders() == [
        f"{warehouse.folder}/{superseded_load.snapshot}"
    ]
    warehouse.truncate_all()
    assert [Path(folder).name for folder in warehouse.unused_folders()] == [
        "generation-1"
    ]
