import os
import re
import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, pmod, xxhash64

from tallyhouse.session import build_session
from tallyhouse.sources.batches import BatchedHistory
from tests import made_up
from tests.comparing import plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST, to expose time zone dependencies.

    Failed tasks are retried, as they are on a cluster.
    """
    tmp_dir = tmp_path_factory.mktemp("spark")
    # The JVM's optimising compiler only adds overhead when running thousands of tiny queries.
    java_options = [
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        "-XX:+UseParallelGC",
        f"-Dderby.stream.error.file={tmp_dir}/derby.log",
    ]
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(java_options),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def as_if_large(settings):
    """Force large-scale query plans on small data: many partitions and no auto-broadcast joins."""
    with settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "1024",
        }
    ):
        yield


@pytest.fixture
def scalable_plans_only(spark, monkeypatch):
    """Fail if a write or collect uses a Cartesian product, nested loop join or Python UDF."""

    def assert_scalable_plan(df: DataFrame) -> DataFrame:
        unscalable_operators = (
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
        )
        assert not re.search(unscalable_operators, plan(df, "simple"))
        return df

    df_class = type(spark.range(0))
    write = df_class.write.fget
    collect = df_class.collect
    monkeypatch.setattr(
        df_class, "write", property(lambda df: write(assert_scalable_plan(df)))
    )
    monkeypatch.setattr(
        df_class, "collect", lambda df: collect(assert_scalable_plan(df))
    )


@pytest.fixture
def mixed_batches(monkeypatch):
    """Assign backfill rows to batches by hash, so that row versions arrive out of order."""

    def is_in_batch(history: BatchedHistory, batch_number: int):
        return (
            pmod(xxhash64("*", monotonically_increasing_id()), history._count)
            == batch_number
        )

    monkeypatch.setattr(BatchedHistory, "_is_in", is_in_batch)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    made_up.write_archive(data_dir, made_up.generate_edge_case_deliveries())
    return made_up.write_tables(data_dir, **made_up.generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    made_up.write_archive(data_dir, {})
    return made_up.write_tables(data_dir)


@pytest.fixture
def namespace() -> str:
    return f"test_{uuid.uuid4().hex}"
