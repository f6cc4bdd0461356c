"""Near-duplicate detection using an inverted index join on MinHash signatures.

Each document is indexed under every (coordinate, value) of its signature. Two documents are
candidates if they share at least T posting lists (Li, Lu and Lu, 2008), and candidates are verified
against their full shingle sets. No step materializes one row per pair:

1. Drop documents with too many singleton posting lists to reach T. This prunes most of a corpus.
2. Deduplicate documents with identical shingle sets into one *node*.
3. Apply prefix filtering: each node skips its T - 1 longest lists. Every candidate still shares one
   of the remaining lists, the *prefix*, so boilerplate only produces candidates when it makes up
   most of a document.
4. Merge prefix lists into one *cell* if they have the same *pivot*, the member with the greatest
   total posting list length. The lists of a duplicate cluster mostly share a pivot, so each text is
   shuffled to only a few cells.
5. Count collisions within bounded tiles of each cell, skipping pairs that are already connected,
   and emit one edge per node. Connected components then merges the edges into clusters.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import lengths_to_offsets, concat_ranges, make_struct_array
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.rows import document_key, materialize_for_join
from tallyhouse.llm.workers import prepare_workers
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.relational import lookup_join, sum_or_zero
from tallyhouse.session import materialize

_POSTING_KEY = ["coordinate", "value"]
# Per-member overhead in shingles, so the block size also bounds the number of members per block.
_MEMBER_WEIGHT = 1000


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = 400_000,
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component. All rows with that id are kept,
    including duplicates. Null, empty and blank texts have no shingles and match nothing. Rows with
    a null id are matched normally, but ``component_id`` is null only if all ids in the component
    are. Texts are not truncated. ``block_shingles`` bounds task memory without affecting the result.
    """
    assignments = _assign_representatives(
        documents, minhash, id_column, text_column, block_shingles
    )
    return assignments.select(
        col("key.id").alias(id_column),
        "n_shingles",
        col("keeper.id").alias("component_id"),
        col("key.id").eqNullSafe(col("keeper.id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = 400_000,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each ``find_near_duplicates`` component.

    Texts without words match nothing and are kept, but duplicate rows are still deduplicated.
    """
    assignments = _assign_representatives(
        documents, minhash, id_column, text_column, block_shingles
    )
    key_counts = assignments.groupBy(
        "key", (col("key") == col("keeper")).alias("stays")
    ).count()
    duplicate_keys = materialize_for_join(
        key_counts.filter(~col("stays") | (col("count") > 1))
    )
    join_condition = (
        document_key(documents, id_column, text_column) == duplicate_keys["key"]
    )
    unique_df = documents.join(duplicate_keys, join_condition, "left_anti")
    repeated_keys = duplicate_keys.filter("stays")
    if repeated_keys.isEmpty():
        return unique_df
    deduped_df = documents.join(
        repeated_keys, join_condition, "left_semi"
    ).dropDuplicates([id_column, text_column])
    return unique_df.union(deduped_df)


def _assign_representatives(
    documents: DataFrame,
    minhash: MinHash,
    id_column: str,
    text_column: str,
    block_shingles: int,
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and component representative key (``keeper``)."""
    prepare_workers(documents.sparkSession)
    texts = documents.select(
        document_key(documents, id_column, text_column).alias("key"),
        documents[text_column].cast("binary").alias("text"),
    )
    sketches = materialize(
        texts.select(
            "key", _compute_sketch(col("text"), minhash).alias("sketch")
        ).select(monotonically_increasing_id().alias("node"), "key", "sketch.*")
    )
    sort_key = struct(isnull("key.id").alias("nameless"), "key")
    nodes = materialize(
        _filter_candidates(sketches, minhash)
        .groupBy("digest")
        .agg(F.min("node").alias("node"), F.min(sort_key).alias("first"))
    )
    node_sketches = sketches.join(
        materialize_for_join(nodes.select("node")), "node", "left_semi"
    )
    members = materialize(
        _assign_cell_members(_prefix_postings(node_sketches, minhash))
    )

    member_keys = materialize_for_join(
        nodes.join(members, "node", "left_semi").select("node", "first.key")
    )
    node_texts = materialize(
        texts.join(member_keys, "key").drop("key").dropDuplicates(["node"])
    )
    components = connected_components(
        _find_similarity_edges(members, node_texts, minhash, block_shingles)
    )

    node_components = nodes.join(components, "node", "left").select(
        "digest", "first", coalesce("component", "node").alias("component")
    )
    representatives = node_components.groupBy("component").agg(
        F.min("first")["key"].alias("keeper")
    )
    digest_lookup = lookup_join(node_components, representatives, ["component"]).select(
        "digest", "keeper"
    )
    return lookup_join(sketches, digest_lookup, ["digest"]).select(
        "key", "n_shingles", coalesce("keeper", "key").alias("keeper")
    )


def _compute_sketch(text: Column, minhash: MinHash) -> Column:
    @arrow_udf("n_shingles long, digest binary, signature array<long>")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        shingle_sets = [minhash.shingles(text or b"") for text in texts.to_pylist()]
        signatures = [
            minhash.signature(shingles).view(np.int64) for shingles in shingle_sets
        ]
        return make_struct_array(
            n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            signature=pa.array(signatures, pa.list_(pa.int64())),
        )

    return sketch_udf(text)


def _explode_postings(sketches: DataFrame) -> DataFrame:
    return sketches.select(
        "node", "n_shingles", posexplode("signature").alias(*_POSTING_KEY)
    )


def _count_singleton_keys(postings: DataFrame, key: Column) -> DataFrame:
    """Count the keys unique to each ``node`` as ``alone``, omitting nodes that have none."""
    key_counts = postings.groupBy(key).agg(
        F.count("*").alias("length"), F.min("node").alias("node")
    )
    return (
        key_counts.filter(col("length") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("alone"))
    )


def _filter_candidates(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep rows in enough shared posting lists, using aggregates to avoid collecting the lists."""
    max_singletons = minhash.coordinates - minhash.min_collisions
    non_candidates = _count_singleton_keys(
        _explode_postings(sketches), xxhash64(*_POSTING_KEY)
    ).filter(col("alone") > max_singletons)
    return sketches.filter(col("n_shingles") > 0).join(
        non_candidates, "node", "left_anti"
    )


def _prefix_postings(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each node's postings in shared lists, excluding its T - 1 longest lists."""
    postings = _explode_postings(sketches)
    shared_lists = (
        postings.groupBy(*_POSTING_KEY)
        .agg(F.count("*").alias("length"))
        .filter(col("length") > 1)
    )
    prefix_length = size("lists") - (minhash.min_collisions - 1)
    return materialize(
        lookup_join(postings, shared_lists, _POSTING_KEY, "inner")
        .groupBy("node", "n_shingles")
        .agg(
            sort_array(collect_list(struct("length", *_POSTING_KEY))).alias("lists"),
            F.sum("length").alias("typicality"),
        )
        .filter(prefix_length > 0)
        .select(
            "node",
            "n_shingles",
            "typicality",
            inline(F.slice("lists", 1, prefix_length)),
        )
    )


def _assign_cell_members(prefixes: DataFrame) -> DataFrame:
    """Return one row per (``pivot``, ``node``), with its posting coordinates in ``posted``."""
    pivots = (
        prefixes.groupBy(*_POSTING_KEY)
        .agg(
            F.max(struct("typicality", "node"))["node"].alias("pivot"),
            F.count("*").alias("members"),
        )
        .filter(col("members") > 1)
    )
    return (
        lookup_join(prefixes, pivots, _POSTING_KEY, "inner")
        .groupBy("pivot", "node", "n_shingles")
        .agg(collect_list("coordinate").alias("posted"))
    )


def _find_similarity_edges(
    members: DataFrame, texts: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return edges that connect the similar nodes within each cell.

    Large cells are split into blocks, with the pivot replicated to each. Members connected to the
    pivot within their block are marked ``settled``: they already share a component and need not be
    compared with each other. Only the unsettled members are then tiled against the whole cell,
    after pruning those with too many unique shingles to match.
    """

    def find_edges(tiled_members: DataFrame) -> DataFrame:
        tiles = tiled_members.join(texts, "node").groupBy("pivot", "tile")
        schema = "pivot long, node long, root long"
        return tiles.applyInArrow(lambda tile: _find_tile_edges(tile, minhash), schema)

    def count_blocks(condition: Column | None = None) -> Column:
        return ceil(
            sum_or_zero(col("n_shingles") + _MEMBER_WEIGHT, condition) / block_shingles
        )

    is_pivot = col("node") == col("pivot")
    cell_sizes = materialize(
        members.groupBy("pivot").agg(count_blocks().alias("blocks"))
    )
    block_ids = when(is_pivot, _index_range(col("blocks"))).otherwise(
        array(_assign_block("blocks"))
    )
    block_members = lookup_join(members, cell_sizes, ["pivot"]).select(
        "pivot",
        "node",
        "posted",
        is_pivot.alias("settled"),
        explode(block_ids).alias("tile"),
    )
    block_edges = materialize(find_edges(block_members))
    large_cells = cell_sizes.filter(col("blocks") > 1)
    if large_cells.isEmpty():
        return block_edges.select("node", "root")

    flagged_members = materialize(
        _prune_unmatchable_members(
            members.join(large_cells, "pivot", "left_semi"), texts, minhash
        )
        .join(block_edges, ["pivot", "node"], "left")
        .withColumn("settled", coalesce("root", "node") == col("pivot"))
    )
    is_settled = col("settled")
    block_counts = flagged_members.groupBy("pivot").agg(
        count_blocks(~is_settled).alias("loose_blocks"),
        count_blocks(is_settled).alias("settled_blocks"),
    )
    tile_members = lookup_join(
        flagged_members,
        block_counts.filter(col("loose_blocks") > 0),
        ["pivot"],
        "inner",
    ).select(
        "pivot", "node", "posted", "settled", explode(_assign_tiles()).alias("tile")
    )
    return block_edges.union(find_edges(tile_members)).select("node", "root")


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop members whose Jaccard similarity upper bound is below the threshold.

    The bound uses the member's unique shingle count and the minimum such count in its cell. This
    avoids comparing pages that share a template but little else.
    """

    @arrow_udf("array<long>")
    def shingles_udf(batch: pa.Array) -> pa.Array:
        shingle_sets = [
            minhash.shingles(text).view(np.int64) for text in batch.to_pylist()
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    unique_counts = (
        texts.join(members, "node", "left_semi")
        .select("node", explode(shingles_udf("text")).alias("shingle"))
        .transform(_count_singleton_keys, col("shingle"))
    )
    member_counts = materialize(
        members.join(unique_counts, "node", "left").fillna({"alone": 0})
    )
    cell_minimums = member_counts.groupBy("pivot").agg(F.min("alone").alias("fewest"))
    max_overlap = col("n_shingles") - col("alone")
    can_match = minhash.alike(
        max_overlap, col("n_shingles"), max_overlap + col("fewest")
    )
    return lookup_join(member_counts, cell_minimums, ["pivot"]).filter(can_match)


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _assign_block(count_column: str) -> Column:
    return pmod(xxhash64("node"), col(count_column))


def _assign_tiles() -> Column:
    """Return a member's tile ids.

    Each tile pairs an unsettled block with any block. Unsettled blocks are numbered first.
    """
    unsettled_blocks = col("loose_blocks")
    is_settled = col("settled")
    total_blocks = unsettled_blocks + col("settled_blocks")
    block_id = when(
        is_settled, unsettled_blocks + _assign_block("settled_blocks")
    ).otherwise(_assign_block("loose_blocks"))
    paired_blocks = _index_range(
        when(is_settled, unsettled_blocks).otherwise(total_blocks)
    )
    return transform(
        paired_blocks,
        lambda other: least(block_id, other) * total_blocks + greatest(block_id, other),
    )


def _find_tile_edges(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return an edge from each member to the first in its component, settled members sorting first."""
    tile = tile.sort_by([("settled", "descending"), ("node", "ascending")])
    shingle_sets = [minhash.shingles(text) for text in tile["text"].to_pylist()]
    signatures = np.stack([minhash.signature(shingles) for shingles in shingle_sets])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = lengths_to_offsets(sizes)
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )

    roots = np.where(tile["settled"].to_numpy(), 0, np.arange(len(shingle_sets)))
    for member, prefix_coords in enumerate(tile["posted"].to_pylist()):
        candidates = member + np.flatnonzero(roots[member:] != roots[member])
        collisions = signatures[candidates] == signatures[member]
        in_prefix = collisions[:, prefix_coords].any(axis=1)
        candidates = candidates[in_prefix][
            collisions[in_prefix].sum(axis=1) >= minhash.min_collisions
        ]
        if not len(candidates):
            continue
        member_mask = np.zeros(len(vocabulary), bool)
        member_mask[shingle_ids[offsets[member] : offsets[member + 1]]] = True
        candidate_shingles = shingle_ids[
            concat_ranges(offsets[candidates], sizes[candidates])
        ]
        overlaps = np.add.reduceat(
            member_mask[candidate_shingles],
            lengths_to_offsets(sizes[candidates])[:-1],
            dtype=np.int64,
        )
        matches = candidates[minhash.alike(overlaps, sizes[member], sizes[candidates])]
        roots_to_merge = roots[np.append(matches, member)]
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()

    edges = tile.select(["pivot", "node"]).append_column(
        "root", tile["node"].take(roots)
    )
    return edges.filter(roots != np.arange(len(roots)))
