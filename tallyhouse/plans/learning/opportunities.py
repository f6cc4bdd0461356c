"""Win probability for opportunities, from a logistic regression trained on closed ones."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    log1p,
    when,
)

from tallyhouse.functions.text import clean_lower, is_any_of
from tallyhouse.operators.relational import lookup_join
from tallyhouse.plans.incremental.current import get_live_transactions
from tallyhouse.plans.io import open_tables
from tallyhouse.plans.learning.reporting import report_model_metrics
from tallyhouse.plans.marts.dimensions import deduplicate_by_key
from tallyhouse.session import materialize, new_scratch_folder

# Subsidiaries and tiers are feature-hashed, so unseen values need no special handling.
_NUM_HASH_FEATURES = 1 << 13


def score_opportunities(
    transactions_df: DataFrame, customers_df: DataFrame, test_from: date
) -> DataFrame:
    """Predict each opportunity's ``win_probability`` from subsidiary, customer tier and lead time.

    Closed opportunities dated before ``test_from`` form the training set, and later ones form the
    test set. The rest are only scored.
    """
    is_closed = is_any_of("transaction_status", "Won", "Lost")
    is_won = when(is_closed, is_any_of("transaction_status", "Won"))
    split = (
        when(is_won.isNull() | isnull("transaction_date"), "score")
        .when(col("transaction_date") < test_from, "train")
        .otherwise("test")
    )
    lead_days = datediff("expected_delivery_date", "transaction_date")
    log_lead_time = when(lead_days >= 0, log1p(lead_days / 30))
    opportunities_df = transactions_df.filter(
        is_any_of("transaction_type", "Opportunity")
    )
    features_df = materialize(
        lookup_join(opportunities_df, customers_df, ["customer_nsid"]).select(
            "transaction_nsid",
            split.alias("split"),
            is_won.alias("won"),
            col("bu_nsid").cast("string").alias("subsidiary"),
            clean_lower("customer_tier").alias("tier"),
            coalesce(log_lead_time, lit(0.0)).alias("log_lead"),
            log_lead_time.isNull().cast("double").alias("lead_unknown"),
        )
    )
    return _predict_win_probability(features_df).select(
        "transaction_nsid", "split", "won", "win_probability"
    )


def compute_holdout_auc(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC on the test set, or None unless it contains both classes."""
    test_df = scored_df.filter(col("split") == "test").withColumn(
        "label", col("won").cast("double")
    )
    if test_df.agg(F.min("won") == F.max("won")).first()[0] is not False:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="win_probability").evaluate(
        test_df
    )


def opportunity_win_model(
    spark: SparkSession,
    source: str,
    test_from: date = date(2025, 1, 1),
    output: str | None = None,
) -> DataFrame:
    """Score all live opportunities, and report the model's holdout ROC AUC."""
    tables = open_tables(spark, source)
    customers_df = deduplicate_by_key(tables, "customer")
    scored_df = score_opportunities(
        get_live_transactions(tables), customers_df, test_from
    )
    report_model_metrics(
        spark, output, "win_model", area_under_roc=compute_holdout_auc(scored_df)
    )
    return scored_df


def _predict_win_probability(features_df: DataFrame) -> DataFrame:
    is_train = col("split") == "train"
    train_count, win_count = (
        features_df.filter(is_train).agg(count("*"), count_if("won")).first()
    )
    if win_count in (0, train_count):
        return features_df.withColumn(
            "win_probability", lit((win_count + 1) / (train_count + 2))
        )

    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=["subsidiary", "tier", "log_lead", "lead_unknown"],
        outputCol="features",
    )
    encoded_df = hasher.transform(features_df).withColumn(
        "label", col("won").cast("double")
    )
    # This L2 penalty is a standard normal prior on each weight, to avoid overfitting rare subsidiaries.
    estimator = LogisticRegression(
        regParam=1 / train_count, standardization=False, tol=1e-4
    )
    # A newly fitted model references its session, which is not serializable once it has observed a
    # metric, as every load does. Saving and reloading the model drops that reference.
    model_path = new_scratch_folder(features_df.sparkSession, "win-model")
    estimator.fit(encoded_df.filter(is_train)).save(model_path)
    predictions_df = LogisticRegressionModel.load(model_path).transform(encoded_df)
    return predictions_df.withColumn(
        "win_probability", vector_to_array("probability")[1]
    )
