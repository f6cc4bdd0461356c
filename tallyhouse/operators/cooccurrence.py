"""Exact co-occurrence counts for frequent item pairs.

Pair generation is quadratic in basket size, so a single huge basket makes the naive approach
infeasible. However, a pair that occurs in ``n`` baskets still occurs in at least one after each
item's ``n - 1`` largest baskets are deferred (prefix filtering; Chaudhuri, Ganti and Kaushik,
2006). Deferred baskets never generate pairs; they are only probed for candidates from other
baskets. Identical large baskets, such as standing orders, are deduplicated and weighted.

Most pairs occur only once or twice. Each item therefore carries a ``slack``, an upper bound on what
deferred baskets can add to its pairs, so pairs that cannot reach ``n`` are pruned once counted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.operators.relational import lookup_join, sum_or_zero, filter_not_null
from tallyhouse.session import materialize

_MEMBERS_PER_TASK = 500_000


def find_frequent_items(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return each ``item`` in at least ``min_support`` baskets, with its basket ``count``."""
    return basket_items.groupBy("item").count().filter(col("count") >= min_support)


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, chunk_size: int = 64
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` whose ``pair_baskets`` is at least ``min_support``.

    ``basket_items`` must hold distinct (``basket``, ``item``) rows and is scanned several times.
    ``chunk_size`` only affects performance: baskets up to that size always generate pairs, and
    larger ones are processed in chunks of that size.
    """
    frequent_items = materialize(
        find_frequent_items(basket_items, min_support).select("item")
    )
    large_baskets = materialize(
        basket_items.groupBy("basket").count().filter(col("count") > chunk_size)
    )
    large_rows = lookup_join(basket_items, large_baskets, ["basket"], "left_semi")
    large_rows = materialize(
        lookup_join(large_rows, frequent_items, ["item"], "left_semi")
    )
    large_rows = materialize(
        lookup_join(
            large_rows, _compute_basket_weights(large_rows), ["basket"], "inner"
        )
    )
    small_rows = lookup_join(
        filter_not_null(basket_items, "basket"), large_baskets, ["basket"], "left_anti"
    )
    small_rows = small_rows.withColumns({"size": lit(chunk_size), "weight": lit(1)})

    max_deferred = min_support - 1
    largest_first = Window.partitionBy("item").orderBy(desc("size"), desc("basket"))
    top_baskets = materialize(
        large_rows.withColumn("rank", row_number().over(largest_first))
        .filter(col("rank") <= min_support)
        .withColumn("is_aside", F.sum("weight").over(largest_first) <= max_deferred)
    )
    item_slack = top_baskets.groupBy("item").agg(
        least(F.sum("weight"), lit(max_deferred)).alias("slack")
    )
    items = frequent_items.join(item_slack, "item", "left").fillna(0, ["slack"])
    prefix_rows = large_rows.join(
        top_baskets.filter("is_aside"), ["basket", "item"], "left_anti"
    )
    pair_input = lookup_join(
        small_rows.unionByName(prefix_rows),
        items.hint("shuffle_hash"),
        ["item"],
        "inner",
    )

    num_cores = basket_items.sparkSession.sparkContext.defaultParallelism
    pairs = _count_pairs(
        pair_input,
        chunk_size,
        max(num_cores, basket_items.count() // _MEMBERS_PER_TASK),
    )
    candidates = pairs.filter(col("counted") + col("slack") >= min_support).drop(
        "slack"
    )
    return _add_deferred_counts(candidates, top_baskets, large_rows, min_support)


def _compute_basket_weights(basket_items: DataFrame) -> DataFrame:
    """Return each basket's ``size`` and ``weight``, merging duplicates into the lowest ID."""
    sizes = materialize(
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"), bit_xor(xxhash64("item")).alias("contents"))
        .filter(col("size") > 1)
    )
    canonical = sizes.groupBy("size", "contents").agg(F.min("basket").alias("first"))
    hash_matches = lookup_join(sizes, canonical, ["size", "contents"]).filter(
        col("basket") != col("first")
    )
    canonical_items = basket_items.select(col("basket").alias("first"), "item")
    candidate_items = lookup_join(basket_items, hash_matches, ["basket"], "inner")
    duplicates = materialize(
        lookup_join(candidate_items, canonical_items, ["first", "item"], "left_semi")
        .groupBy("basket", "first", "size")
        .count()
        .filter(col("count") == col("size"))
    )
    weights = duplicates.groupBy(col("first").alias("basket")).agg(
        (count("*") + 1).alias("weight")
    )
    deduplicated = sizes.join(duplicates, "basket", "left_anti").join(
        weights, "basket", "left"
    )
    return deduplicated.select(
        "basket", "size", coalesce("weight", lit(1)).alias("weight")
    )


def _count_pairs(
    basket_items: DataFrame, chunk_size: int, num_partitions: int
) -> DataFrame:
    """Count pairs in tiles of two chunks each, so no task processes an entire large basket."""
    num_chunks = ceil(col("size") / chunk_size).cast("int")
    own_chunk = col("own")
    other_chunk = col("other")
    item = col("item")
    replicated = basket_items.select(
        "*",
        pmod(F.hash(item), num_chunks).alias("own"),
        explode(sequence(lit(0), num_chunks - 1)).alias("other"),
    )
    low = least(own_chunk, other_chunk).alias("low")
    high = greatest(own_chunk, other_chunk).alias("high")
    # Repartition explicitly: AQE would size these tasks by input rows, not by generated pairs.
    tiles = (
        replicated.select("basket", "weight", low, high, "item", "slack", "own")
        .repartition(num_partitions, "basket", "low", "high")
        .groupBy("basket", "weight", "low", "high")
        .agg(collect_list(struct("item", "slack", "own")).alias("members"))
    )
    x, y = col("x"), col("y")
    return (
        tiles.withColumn("x", explode("members"))
        .withColumn("y", explode("members"))
        .filter((x.item < y.item) & ((col("low") == col("high")) | (x.own != y.own)))
        .groupBy(x.item.alias("item_a"), y.item.alias("item_b"))
        .agg(
            F.sum("weight").alias("counted"),
            F.min(least(x.slack, y.slack)).alias("slack"),
        )
    )


def _add_deferred_counts(
    candidates: DataFrame,
    top_baskets: DataFrame,
    large_rows: DataFrame,
    min_support: int,
) -> DataFrame:
    """Add the baskets deferred by either item to each pair's count, then apply ``min_support``."""
    # An item's list holds all its large baskets above the ceiling, or all of them if that is null.
    basket = struct("size", "basket", "weight")
    is_deferred = col("is_aside")
    deferred_lists = top_baskets.groupBy("item").agg(
        collect_list(when(is_deferred, basket)), F.max(when(~is_deferred, basket))
    )
    for side in "ab":
        renamed = deferred_lists.toDF(f"item_{side}", f"list_{side}", f"ceiling_{side}")
        candidates = lookup_join(candidates, renamed, [f"item_{side}"])

    def build_probes(list_side: str, probe_side: str) -> Column:
        """Build lookup keys for one item's deferred baskets at or below the other's ceiling."""
        unresolved = F.filter(
            f"list_{list_side}", lambda entry: entry <= col(f"ceiling_{probe_side}")
        )
        item = col(f"item_{probe_side}").alias("item")
        probes = transform(
            unresolved, lambda entry: struct(entry.basket.alias("basket"), item)
        )
        return coalesce(probes, array())

    shared_weights = array_intersect("list_a", "list_b")["weight"]
    zero = lit(0).cast("bigint")
    shared_count = coalesce(
        aggregate(shared_weights, zero, lambda acc, x: acc + x), zero
    )
    viable_pairs = candidates.select(
        "item_a",
        "item_b",
        (col("counted") + shared_count).alias("certain"),
        concat(build_probes("a", "b"), build_probes("b", "a")).alias("questions"),
    )
    max_weight = large_rows.agg(coalesce(F.max("weight"), zero)).scalar()
    viable_pairs = viable_pairs.filter(
        col("certain") + max_weight * size("questions") >= min_support
    )
    return (
        viable_pairs.select("item_a", "item_b", "certain", inline_outer("questions"))
        .join(large_rows, ["basket", "item"], "left")
        .groupBy("item_a", "item_b")
        .agg((F.max("certain") + sum_or_zero("weight")).alias("pair_baskets"))
        .filter(col("pair_baskets") >= min_support)
    )
