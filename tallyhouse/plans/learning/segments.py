"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_distinct,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tallyhouse.functions.text import is_any_of
from tallyhouse.operators.relational import filter_not_null
from tallyhouse.plans.marts.star import mart
from tallyhouse.session import materialize, run_concurrently

_RFM_COLUMNS = ("recency_days", "invoice_count", "invoiced_usd")
# K-means can converge to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 4


def buying_habits(fact_df: DataFrame) -> DataFrame:
    """Compute RFM features per customer, with recency relative to the latest invoice overall."""
    invoice_lines_df = filter_not_null(fact_df, "customer_nsid").filter(
        is_any_of("transaction_type", "Invoice") & (col("amount_usd") > 0)
    )
    customer_stats_df = materialize(
        invoice_lines_df.groupBy("customer_nsid").agg(
            F.max("transaction_date").alias("last_invoice"),
            count_distinct("transaction_nsid").alias("invoice_count"),
            F.sum("amount_usd").alias("invoiced_usd"),
        )
    )
    (latest_invoice_date,) = customer_stats_df.agg(F.max("last_invoice")).first()
    recency = datediff(lit(latest_invoice_date), "last_invoice")
    return customer_stats_df.withColumn("recency_days", recency).select(
        "customer_nsid", *_RFM_COLUMNS
    )


def assign_segments(rfm_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a 1-based ``segment``, using k-means on the log-transformed, standardised RFM features.

    Segment 1 has the highest invoiced value.
    """
    log_features = [log1p(name) for name in _RFM_COLUMNS]
    moments = rfm_df.agg(*(struct(avg(x), stddev_pop(x)) for x in log_features)).first()
    if not any(stddev for _, stddev in moments):
        return rfm_df.withColumn("segment", lit(1))

    scaled_features = [
        (x - mean) / (stddev or 1)
        for x, (mean, stddev) in zip(log_features, moments, strict=True)
    ]
    features_df = rfm_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    estimators = (
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01)
        for seed in range(_NUM_RESTARTS)
    )
    models = run_concurrently(
        rfm_df.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    monetary_values = [centroid[-1] for centroid in best_model.clusterCenters()]
    ranked_clusters = sorted(
        range(len(monetary_values)), key=lambda cluster: -monetary_values[cluster]
    )
    segment = array_position(lit(ranked_clusters), col("prediction")).cast("int")
    return best_model.transform(features_df).select(
        *rfm_df.columns, segment.alias("segment")
    )


def customer_segments(spark: SparkSession, source: str, segments: int = 5) -> DataFrame:
    """Cluster customers by purchasing behaviour, for comparison with manually assigned tiers."""
    return assign_segments(buying_habits(mart(spark, source, "sales_fact")), segments)
