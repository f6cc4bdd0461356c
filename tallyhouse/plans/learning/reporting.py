"""Logging and persistence of model evaluation metrics."""

import logging

from pyspark.sql import SparkSession

from tallyhouse.plans.io import overwrite_table
from tallyhouse.session import create_metadata_df

logger = logging.getLogger(__name__)


def report_model_metrics(
    spark: SparkSession, output: str | None, model_name: str, **metrics: float | None
) -> None:
    """Log test set metrics, and write them to the table ``<output>/<model_name>_quality``."""
    logger.info("Quality of the %s on the test rows: %s", model_name, metrics)
    metrics_df = create_metadata_df(
        spark, metrics.items(), "measure string, value double"
    )
    overwrite_table(metrics_df, output, f"{model_name}_quality")
