"""Exact string similarity join for an edit distance of at most two, without a cross join.

Each string is split into six segments. Two edits affect at most two of them, so a matching string
contains the other four unchanged, shifted by at most two positions. Those four form a signature,
and only strings sharing a signature are compared (based on Pass-Join; Li, Deng, Wang and Feng,
2011).

Very similar strings, such as "Branch 0001" to "Branch 9999", produce hot signatures. For those, the
search recurses on the two omitted segments (the gaps), the only parts that can still differ.
"""

from collections.abc import Iterator
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    expr,
    inline,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tallyhouse.operators.relational import (
    lookup_join,
    repartition_across_cores,
    union_all,
)
from tallyhouse.session import materialize

MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = 6


def edit_distance_join(
    probes: DataFrame, entries: DataFrame, skew_threshold: int = 200
) -> DataFrame:
    """Return each ``probe`` and ``entry`` pair within two edits, with its ``distance``.

    Both inputs must have a single column of distinct strings. ``skew_threshold`` only affects
    performance: it is the number of entries per signature above which recursing is cheaper than
    comparing them with a tenth as many probes. Candidate generation tracks strings by numeric ID.
    """
    probes = _assign_ids(probes, "probe")
    entries = _assign_ids(entries, "entry")
    candidates = union_all(
        _generate_candidate_pairs(
            _init_signatures(probes), _init_signatures(entries), skew_threshold
        )
    ).distinct()
    string_pairs = lookup_join(
        lookup_join(candidates, probes, ["probe_id"]), entries, ["entry_id"]
    )
    distance = levenshtein("probe", "entry", MAX_EDIT_DISTANCE).alias("distance")
    return string_pairs.select("probe", "entry", distance).filter(col("distance") >= 0)


def _generate_candidate_pairs(
    probes: DataFrame, entries: DataFrame, skew_threshold: int
) -> Iterator[DataFrame]:
    """Yield the ID pairs sharing a signature at each level, recursing on hot signatures instead."""
    while True:
        entries = materialize(_extend_signatures(entries, (0,)))
        entry_counts = materialize(
            entries.groupBy("signature").agg(
                count_if(length("rest") > MAX_EDIT_DISTANCE).alias("divisible")
            )
        )
        probes = _extend_signatures(probes, (-1, 0, 1))
        probes = materialize(
            lookup_join(probes, entry_counts, ["signature"], "left_semi").distinct()
        )
        hot_probe_signatures = (
            probes.groupBy("signature")
            .count()
            .filter(col("count") > skew_threshold // 10)
        )
        hot_signatures = materialize(
            entry_counts.filter(col("divisible") > skew_threshold).join(
                hot_probe_signatures, "signature"
            )
        )
        unskewed_probes = lookup_join(
            probes, hot_signatures, ["signature"], "left_anti"
        )
        yield unskewed_probes.join(entries.hint("merge"), "signature").select(
            "probe_id", "entry_id"
        )
        if hot_signatures.isEmpty():
            return
        probes = lookup_join(probes, hot_signatures, ["signature"], "left_semi")
        entries = lookup_join(entries, hot_signatures, ["signature"], "left_semi")


def _assign_ids(df: DataFrame, column: str) -> DataFrame:
    row_id = monotonically_increasing_id().alias(f"{column}_id")
    return materialize(df.toDF(column).select(row_id, column))


def _init_signatures(df: DataFrame) -> DataFrame:
    id_column, string_column = df.columns
    return df.select(
        id_column, lit(0).alias("signature"), col(string_column).alias("rest")
    )


def _extend_signatures(df: DataFrame, length_deltas: tuple[int, ...]) -> DataFrame:
    """Extend each ``signature`` once for every choice of two segments to omit from ``rest``.

    Segment boundaries are based on the entry's length. ``length_deltas`` lists how much edits may
    have changed the length of each gap in this string. The new ``rest`` is both gaps concatenated.
    """
    variants_sql = ", ".join(
        f"struct({first}, {second}, {delta_1}, {delta_2})"
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for delta_1, delta_2 in product(length_deltas, repeat=2)
    )
    variant_columns = ("first", "second", "growth_1", "growth_2")
    first, second, delta_1, delta_2 = map(col, variant_columns)
    entry_length = length("rest") - delta_1 - delta_2

    def segment_start(segment: Column) -> Column:
        return (segment * entry_length / _NUM_SEGMENTS).cast("int")

    variants = repartition_across_cores(df).select(
        "*", inline(expr(f"array({variants_sql})")).alias(*variant_columns)
    )
    gaps = variants.withColumns(
        {
            "start_1": segment_start(first),
            "end_1": segment_start(first + 1) + delta_1,
            "start_2": segment_start(second) + delta_1,
            "end_2": segment_start(second + 1) + delta_1 + delta_2,
        }
    )
    start_1, end_1, start_2, end_2 = map(col, ("start_1", "end_1", "start_2", "end_2"))

    def substring(start: Column, end: Column) -> Column:
        return col("rest").substr(start + 1, end - start)

    signature_parts = (
        substring(lit(0), start_1),
        substring(end_1, start_2),
        substring(end_2, length("rest")),
    )
    return gaps.filter(
        (entry_length >= 0) & (start_1 <= end_1) & (start_2 <= end_2)
    ).select(
        df.columns[0],
        xxhash64("signature", entry_length, first, second, *signature_parts).alias(
            "signature"
        ),
        concat(substring(start_1, end_1), substring(start_2, end_2)).alias("rest"),
    )
