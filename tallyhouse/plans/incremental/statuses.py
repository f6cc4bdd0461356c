"""Transaction status history as validity periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallyhouse.operators.ordered import Lead, Lag, RunningSum, SlicedWindow
from tallyhouse.operators.relational import filter_not_null
from tallyhouse.plans.io import open_tables


def build_status_periods(headers: DataFrame) -> DataFrame:
    """Collapse consecutive header versions with the same status into one row per period.

    Ties on the modification time are resolved by taking the maximum status.
    """
    statuses = (
        filter_not_null(headers, "transaction_nsid", "transaction_last_modified_date")
        .groupBy(
            "transaction_nsid",
            col("transaction_last_modified_date").alias("valid_from"),
        )
        .agg(F.max("transaction_status").alias("transaction_status"))
    )
    window = SlicedWindow(["transaction_nsid"], ["valid_from"])
    period_starts = (
        window.measure(window.slice(statuses), before=Lag("transaction_status"))
        .filter(~col("before").eqNullSafe(struct("transaction_status")))
        .withColumn("one", lit(1))
    )
    return window.measure(
        period_starts, period_no=RunningSum("one"), after=Lead("valid_from")
    ).select(
        "transaction_nsid",
        col("period_no").cast("int"),
        "transaction_status",
        "valid_from",
        col("after.valid_from").alias("valid_to"),
    )


def transaction_status_history(spark: SparkSession, source: str) -> DataFrame:
    """Return when each transaction entered and left each status, for lead times and ageing."""
    return build_status_periods(open_tables(spark, source).staged("transaction"))
