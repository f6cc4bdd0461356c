"""Data skew tests: use Spark's event log to check that synthetic hot keys are split across tasks."""

import json
from collections import defaultdict
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from tallyhouse.jobs import discover_jobs
from tallyhouse.plans.incremental.current import find_skewed_transactions
from tallyhouse.plans.io import open_tables
from tallyhouse.plans.marts.facts import profile_line_counts
from tests.made_up import write_tables

LINE_COUNT = 60_000
# Scale thresholds to the small dataset, and disable broadcast joins, which would hide shuffle skew.
SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.files.minPartitionNum": "24",
}


@contextmanager
def event_log(spark, folder: Path):
    """Temporarily log Spark events to ``folder`` for a session started without event logging."""
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    conf = spark_context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    folder.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()


def read_shuffle_rows_by_stage(folder: Path) -> dict[int, list[int]]:
    rows_by_stage = defaultdict(list)
    for line in (folder / "events").read_text().splitlines():
        if line.startswith('{"Event":"SparkListenerTaskEnd"'):
            event = json.loads(line)
            read_metrics = event.get("Task Metrics", {}).get("Shuffle Read Metrics", {})
            rows_by_stage[event["Stage ID"]].append(
                read_metrics.get("Total Records Read", 0)
            )
    return rows_by_stage


def read_final_plans(folder: Path) -> list[str]:
    """Return the final physical plan of each query in the event log."""
    plans = {}
    for line in (folder / "events").read_text().splitlines():
        if '"physicalPlanDescription"' in line:
            event = json.loads(line)
            plans[event["executionId"]] = event["physicalPlanDescription"]
    return list(plans.values())


@pytest.fixture(scope="module")
def skewed_tables(spark, tmp_path_factory) -> str:
    """Write tables in which one transaction has a third of the lines and one item another third."""
    folder = tmp_path_factory.mktemp("skewed")
    modified_at = datetime(2025, 1, 9)
    date_fields = {
        "transaction_date": date(2025, 1, 9),
        "transaction_last_modified_date": modified_at,
    }
    small_tables = write_tables(
        folder / "small",
        transaction=[{"transaction_nsid": n, **date_fields} for n in range(2000)],
        item=[{"item_nsid": n} for n in range(2000)],
    )
    for table in Path(small_tables).iterdir():
        if table.stem != "raw_transactionline":
            (folder / table.name).symlink_to(table)
    row_id = col("id")
    spark.range(LINE_COUNT, numPartitions=24).select(
        when(row_id % 3 == 0, 7).otherwise(row_id % 2000).alias("transaction_nsid"),
        when(row_id % 3 == 1, 7).otherwise(row_id % 1999).alias("item_nsid"),
        xxhash64(row_id).alias("transaction_line_nsid"),
        lit(str(modified_at))
        .cast("timestamp_ntz")
        .alias("transaction_line_last_modified_date"),
    ).write.parquet(f"{folder}/raw_transactionline.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [
        "sales_fact",
        "monthly_totals_refresh",
        "quarantine_cascade",
        "stream_unmatched_lines",
        "orphan_line_transaction",
        "revenue_reconciliation",
    ],
)
def test_each_task_reads_less_than_half_of_hot_key_rows(
    spark, settings, skewed_tables, tmp_path, job
):
    with settings(SCALED_DOWN_CONF), event_log(spark, tmp_path / "log"):
        discover_jobs()[job](spark, skewed_tables).write.format("noop").mode(
            "append"
        ).save()
    stage_row_counts = read_shuffle_rows_by_stage(tmp_path / "log").values()
    assert max(map(sum, stage_row_counts)) >= LINE_COUNT / 3
    assert max(map(max, stage_row_counts)) < LINE_COUNT / 6


def test_transaction_with_many_versions_of_one_line_is_skewed(spark, tmp_path):
    transaction_ids = [*range(200), *[7] * 100]
    lines = [
        {"transaction_nsid": n, "transaction_line_nsid": 1} for n in transaction_ids
    ]
    headers = [{"transaction_nsid": n} for n in range(150)]
    tables = open_tables(
        spark, write_tables(tmp_path, transaction=headers, transactionline=lines)
    )
    assert find_skewed_transactions(tables) == {7: 6}
    assert profile_line_counts(tables) == (150, {7: 6})
