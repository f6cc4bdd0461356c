"""Item category prediction from item names, using a decision list (Yarowsky, 1994).

Each token predicts the category it occurs in most often, with a confidence based on that
category's share of its occurrences. An item takes the prediction of its most confident token.
Brands, sizes and adjectives occur in every category or only once, so they have little influence
here, whereas they would skew a model that sums over all tokens.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    regexp_extract_all,
    when,
)

from tallyhouse.functions.text import clean_lower
from tallyhouse.operators.relational import top_row_per_key, lookup_join
from tallyhouse.plans.io import open_tables
from tallyhouse.plans.learning.reporting import report_model_metrics
from tallyhouse.plans.marts.dimensions import deduplicate_by_key
from tallyhouse.session import materialize

# Added to each token's total count, so that rare tokens get low confidence.
_SMOOTHING_PSEUDOCOUNT = 2
# Added to every item's tokens, so an uninformative name falls back to the most common category.
_FALLBACK_TOKEN = ""


def suggest_categories(
    items_df: DataFrame, categories_df: DataFrame, test_one_in: int = 5
) -> DataFrame:
    """Return a suggested category and its confidence for every item.

    Among items with a known category, those whose id is a multiple of ``test_one_in`` form the
    test set and the rest form the training set.
    """
    labels_df = categories_df.select(
        "item_category_nsid", col("item_category_nsid").alias("known")
    )
    split = (
        when(isnull("known"), "score")
        .when(col("item_nsid") % test_one_in == 0, "test")
        .otherwise("train")
    )
    normalized_name = coalesce(clean_lower("item_name"), lit(""))
    name_tokens = regexp_extract_all(normalized_name, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    tokens_df = lookup_join(
        items_df, labels_df.distinct(), ["item_category_nsid"]
    ).select(
        "item_nsid",
        split.alias("split"),
        col("known").alias("known_category_nsid"),
        explode(array_union(name_tokens, lit([_FALLBACK_TOKEN]))).alias("word"),
    )
    candidates_df = lookup_join(
        tokens_df,
        _learn_word_rules(tokens_df.filter(col("split") == "train")),
        ["word"],
    )
    item_columns = ["item_nsid", "split", "known_category_nsid"]
    suggestions_df = top_row_per_key(
        candidates_df, item_columns, ["confidence", "suggested_category_nsid"]
    )
    return suggestions_df.select(*item_columns, "suggested_category_nsid", "confidence")


def compute_holdout_accuracy(suggestions_df: DataFrame) -> float | None:
    """Return the accuracy on the test set, or None if the test set is empty."""
    is_correct = col("suggested_category_nsid") == col("known_category_nsid")
    return (
        suggestions_df.filter(col("split") == "test")
        .agg(avg(is_correct.cast("int")))
        .first()[0]
    )


def item_category_suggestion(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Suggest item categories to fill in missing ones, and report the holdout accuracy."""
    tables = open_tables(spark, source)
    items_df = deduplicate_by_key(tables, "item")
    suggestions_df = materialize(
        suggest_categories(items_df, tables.raw("item_category"))
    )
    report_model_metrics(
        spark,
        output,
        "category_model",
        accuracy=compute_holdout_accuracy(suggestions_df),
    )
    return suggestions_df


def _learn_word_rules(train_tokens_df: DataFrame) -> DataFrame:
    category_column = "suggested_category_nsid"
    counts_df = train_tokens_df.groupBy(
        "word", col("known_category_nsid").alias(category_column)
    ).count()
    top_category_df = top_row_per_key(
        counts_df, ["word"], ["count", category_column], F.sum("count").alias("all")
    )
    confidence = col("count") / (col("all") + _SMOOTHING_PSEUDOCOUNT)
    return top_category_df.select(
        "word", category_column, confidence.alias("confidence")
    )
