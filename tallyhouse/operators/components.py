"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the longest path, and the edge count never grows. A
node's neighbours are only aggregated to their minimum, so high-degree nodes do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tallyhouse.operators.relational import lookup_join
from tallyhouse.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, given undirected edges in two columns.

    A component is identified by its smallest node, which has no row of its own in the result.
    """
    high = greatest(*edges.columns)
    low = least(*edges.columns)
    oriented_edges = materialize(
        edges.filter(high != low).select(high, low).toDF("high", "low").distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return oriented_edges.toDF("node", "component")


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    joined_df = lookup_join(edges, _min_neighbors(edges).toDF("low", "least"), ["low"])
    return joined_df.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to the smallest of those neighbours."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined_df = lookup_join(edges, _min_neighbors(edges), ["high"])
    return joined_df.select(new_high, "least").toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has no other edges."""
    endpoints_df = edges.unpivot([], ["high", "low"], "end", "node")
    has_extra_edges = (count("*") > 1) & bool_or(col("end") == "high")
    return (
        endpoints_df.groupBy("node")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
