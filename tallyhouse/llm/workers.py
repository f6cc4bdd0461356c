"""Setup required before Spark's Python workers can run an operator."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import tallyhouse
from tallyhouse.session import new_scratch_folder
from tallyhouse.sources.files import FileSystem

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the workers and set a small Arrow batch size if none is configured.

    The intermediate arrays for a batch of text take roughly ten times the batch's size.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "6m")
    if spark.sparkContext not in _prepared_contexts:
        _distribute_library(spark)
        _prepared_contexts.add(spark.sparkContext)


def _distribute_library(spark: SparkSession) -> None:
    """Zip and ship the package, unless it was imported from an archive (e.g. ``--py-files``)."""
    package_dir = Path(tallyhouse.__file__).parent
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_folder(spark, 'library')}/tallyhouse-modules.zip"
    FileSystem(spark, path).create(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
