"""Spark session setup and shared scratch storage for intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.files import FileSystem, literal_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Static settings that must be set before Spark starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Above 2,000 partitions Spark averages shuffle block sizes, which hides data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A single load or report generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Defaults that apply only if the cluster configuration does not set them.
_SQL_DEFAULTS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Parquet decompresses to several times its file size, which broadcast estimates must reflect.
    "spark.sql.sources.fileCompressionFactor": "4",
    # The JVM does not JIT-compile methods above this size, which parsing a wide entity would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives their loss.

    If none is configured, only local mode falls back to a temporary directory, since it runs on a
    single machine.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder shared by the cluster."
            )
        folder = tempfile.mkdtemp(prefix="tallyhouse-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, which defaults to the shared folder."""
    return f"{parent or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def list_scratch_folders(spark: SparkSession) -> list[str]:
    """List the scratch folders in the shared folder. Only results still in use depend on them."""
    folder = get_shared_folder(spark)
    entries = FileSystem(spark, folder).entries(folder)
    return [
        entry.path for entry in entries if re.fullmatch(r".+-[0-9a-f]{32}", entry.name)
    ]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so the result survives executor loss.

    ``DataFrame.checkpoint`` would keep the plan's size estimate, which ignores explodes and can
    cause a huge result to be broadcast. A written table is planned using its actual size.
    """
    folder = new_scratch_folder(df.sparkSession, "intermediate")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(folder))


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with exact size statistics from local metadata, such as a file list."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def background_jobs(
    spark: SparkSession, at_once: int = 8
) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(func, *args)``, which runs Spark actions in a background thread pool.

    On exit, cancel pending calls and wait for running ones to finish.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        yield lambda func, *args: pool.submit(
            inheritable_thread_target(spark)(func), *args
        )
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently and return their results in order."""
    with background_jobs(spark) as submit:
        return [future.result() for future in [submit(step) for step in steps]]
