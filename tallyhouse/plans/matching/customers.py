"""Customer entity resolution: fuzzy name matching and clustering of duplicate ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    sort_array,
)

from tallyhouse.functions.text import normalize_match_key
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.relational import lookup_join, filter_not_null
from tallyhouse.operators.similarity import edit_distance_join
from tallyhouse.plans.io import open_tables
from tallyhouse.session import materialize


def fuzzy_match_names(budget_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Match each budget customer name to the nearest customer within edit distance 2, if any."""
    names_df = materialize(
        filter_not_null(budget_df, "customer_name")
        .groupBy(col("customer_name").alias("budget_name"))
        .agg(count("*").alias("budget_rows"))
        .withColumn("key", normalize_match_key("budget_name"))
    )
    customer_keys_df = _build_customer_match_keys(customers_df)
    probe_keys_df = filter_not_null(names_df, "key").select("key").distinct()
    nearest_df = materialize(
        _find_nearest_keys(
            probe_keys_df, materialize(customer_keys_df.select("key").distinct())
        )
    )

    # Many spellings resolve to the same keys, so count the ids once per distinct set of keys.
    matches_df = (
        nearest_df.select("nearest")
        .distinct()
        .withColumn("key", explode("nearest"))
        .join(customer_keys_df, "key")
        .groupBy("nearest")
        .agg(
            F.min("customer_nsid").alias("customer_nsid"),
            count_distinct("customer_nsid").alias("tied_customers"),
        )
    )
    return (
        lookup_join(names_df, lookup_join(nearest_df, matches_df, ["nearest"]), ["key"])
        .select(
            "budget_name", "budget_rows", "customer_nsid", "distance", "tied_customers"
        )
        .fillna({"tied_customers": 0})
    )


def budget_customer_match(spark: SparkSession, source: str) -> DataFrame:
    """Resolve free-text budget names to customer ids. ``tied_customers`` > 1 marks ambiguity."""
    tables = open_tables(spark, source)
    return fuzzy_match_names(tables.staged("sales_budget"), tables.raw("customer"))


def cluster_customer_identities(customers_df: DataFrame) -> DataFrame:
    """Cluster customer ids linked by shared names, adding each cluster's lowest id and size."""
    customer_keys_df = _build_customer_match_keys(customers_df)
    # Linking each id to the lowest id with the same name connects them without a pairwise join.
    min_ids_df = customer_keys_df.groupBy("key").agg(
        F.min("customer_nsid").alias("least_holder")
    )
    edges_df = lookup_join(customer_keys_df, min_ids_df, ["key"], "inner").select(
        "customer_nsid", "least_holder"
    )
    non_roots_df = connected_components(edges_df).toDF("customer_nsid", "cluster_id")
    sizes_df = non_roots_df.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )

    ids_df = (
        filter_not_null(customers_df, "customer_nsid")
        .select("customer_nsid")
        .distinct()
    )
    clustered_df = lookup_join(ids_df, non_roots_df, ["customer_nsid"])
    clustered_df = clustered_df.withColumn(
        "cluster_id", coalesce("cluster_id", "customer_nsid")
    )
    return lookup_join(clustered_df, sizes_df, ["cluster_id"]).fillna(
        {"cluster_size": 1}
    )


def customer_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Group the customer ids that belong to one company, for company-level reporting."""
    return cluster_customer_identities(open_tables(spark, source).raw("customer"))


def _build_customer_match_keys(customers_df: DataFrame) -> DataFrame:
    keyed_df = customers_df.select(
        "customer_nsid", normalize_match_key("customer_name").alias("key")
    )
    return filter_not_null(keyed_df, "customer_nsid", "key").distinct()


def _find_nearest_keys(probe_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the nearest reference keys and their ``distance`` for each matched probe ``key``."""
    exact_df = probe_df.join(reference_df, "key", "left_semi").select(
        "key", lit(0).alias("distance"), array("key").alias("nearest")
    )
    pairs_df = materialize(
        edit_distance_join(
            probe_df.join(reference_df, "key", "left_anti"), reference_df
        )
    )
    min_distance_df = pairs_df.groupBy("probe").agg(F.min("distance").alias("distance"))
    fuzzy_df = (
        pairs_df.join(min_distance_df, ["probe", "distance"])
        .groupBy(col("probe").alias("key"), "distance")
        .agg(sort_array(collect_list("entry")).alias("nearest"))
    )
    return exact_df.unionByName(fuzzy_df)
