"""Tests for the generic operators against brute-force results on synthetic, skewed data."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import combinations, product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.model.sales import FX_AVG_RATE
from tallyhouse.operators.columns import align_to_schema
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cooccurrence import find_frequent_pairs
from tallyhouse.operators.keys import key_profile
from tallyhouse.operators.medians import exact_medians
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.operators.ordered import (
    SLICE_COLUMN,
    Lead,
    Lag,
    RunningSum,
    SlicedWindow,
    Total,
)
from tallyhouse.operators.relational import top_row_per_key, lookup_join
from tallyhouse.operators.salting import find_hot_keys, salted_lookup
from tallyhouse.operators.sheets import unpivot_sheet
from tallyhouse.operators.similarity import edit_distance_join
from tallyhouse.session import create_metadata_df
from tests.comparing import assert_same_rows, plan, collect_sorted

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize(
    ("keys", "expected"),
    [
        ([(1, 0), (1, 0), (1, 0), (2, 0), (None, 0), (None, 0)], (6, 2, 2)),
        ([(1, None), (None, None), (1, 2)], (3, 2, 0)),
        ([], (0, 0, 0)),
    ],
)
def test_key_profile_counts_duplicate_groups_and_null_key_rows_once(
    spark, keys, expected
):
    assert collect_sorted(
        key_profile(create_metadata_df(spark, keys, "a int, b int"), ["a", "b"])
    ) == [expected]


def test_top_row_per_key_does_not_mix_values_across_rows(spark):
    df = create_metadata_df(
        spark, [(1, 2, None), (1, 1, "z"), (1, None, "z")], "k int, a int, b string"
    )
    top_df = top_row_per_key(df, ["k"], ["a", "b"], count("*").alias("n"))
    assert collect_sorted(top_df) == [(1, 2, None, 3)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_uses_skew_join_even_when_lookup_is_aggregated(
    spark, settings, how
):
    key = when(col("id") < 10_000, 7).otherwise(col("id"))
    df = spark.range(30_000, numPartitions=30).select(
        key.alias("k"), F.hash("id").alias("noise")
    )
    lookup_df = spark.range(40_000).groupBy((col("id") % 20_000).alias("k")).count()
    with settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "40",
        }
    ):
        joined_df = lookup_join(df, lookup_df, ["k"], how)
        assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "k", how))
    assert "skew=true" in plan(joined_df, "simple")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_balances_hot_key_without_changing_results(spark, how):
    key = when(col("id") < 10_000, 7).when(col("id") < 29_990, col("id"))
    df = spark.range(30_000).withColumn("k", key)
    lookup_df = spark.range(25_000).select(
        col("id").alias("k"), F.hash("id").alias("v")
    )

    hot_keys = find_hot_keys(df, "k")
    assert hot_keys == {7: 6}
    joined_df = salted_lookup(
        df, lookup_df, "k", how, hot_keys | {12_345: 2, 29_000: 9}, spread_by="id"
    )
    assert collect_sorted(joined_df) == collect_sorted(
        lookup_join(df, lookup_df, ["k"], how)
    )
    partition_counts_df = (
        joined_df.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 10_000


def test_find_hot_keys_does_not_cap_the_number_of_keys(spark, settings):
    df = spark.range(30_000).select((col("id") % 250).alias("k"))
    with settings({"spark.sql.shuffle.partitions": "200"}):
        assert find_hot_keys(df, "k") == dict.fromkeys(range(250), 2)


@pytest.mark.parametrize("keys", [["k"], []])
def test_sliced_window_matches_native_window(spark, keys):
    rng = random.Random(1)
    skewed_keys = [None] * 20 + [7] * 40 + list(range(40))
    rows = [
        (rng.choice(skewed_keys), t, rng.randint(-5, 5), rng.choice([None, "a"]))
        for t in range(900)
    ]
    df = create_metadata_df(spark, rows, "k int, t int, n int, s string")

    window = SlicedWindow(keys, ["t"])
    sliced_df = window.slice(df)
    assert (
        sliced_df.groupBy(SLICE_COLUMN).count().agg(F.max("count")).first()[0] < 900 / 4
    )

    # The second predicate filters out entire slices; values must still propagate across them.
    for predicate in (lit(True), ~col("t").between(20, 880)):
        actual_df = window.measure(
            sliced_df.filter(predicate),
            a=RunningSum("n"),
            b=Total("n"),
            c=Lag("s"),
            d=Lead("s"),
        )
        native_window = Window.partitionBy(*keys).orderBy("t")
        expected_df = df.filter(predicate).select(
            "t",
            F.sum("n").over(native_window),
            F.sum("n").over(Window.partitionBy(*keys)),
            lag(struct("s")).over(native_window),
            lead(struct("s")).over(native_window),
        )
        assert collect_sorted(actual_df.select("t", *"abcd")) == collect_sorted(
            expected_df
        )


def test_rows_are_numbered_without_gaps(spark):
    df = spark.range(1000).select((col("id") * -3).alias("x")).repartition(5)
    numbered_df = add_row_numbers(df.orderBy("x"), "n", start=2**40)
    assert collect_sorted(numbered_df) == [
        (x, 2**40 + i) for i, x in enumerate(range(-2997, 1, 3))
    ]


def test_medians_are_exact(spark):
    rng = random.Random(2)
    keys = [0] * 50 + list(range(100))
    rows = [(rng.choice(keys), rng.randint(0, 60) / 4) for _ in range(900)]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    df = create_metadata_df(spark, [*rows, (0, None)], "k int, v double")
    expected = [
        (key, statistics.median(group), len(group)) for key, group in groups.items()
    ]
    assert_same_rows(exact_medians(df, ["k"], "v").collect(), expected)


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [*zip(chain, chain[1:], strict=False), *((999, n) for n in range(500, 700))]
    edges += [(1000, 1001), (1001, 1002), (1002, 1000), (1001, 1000), (2000, 2000)]
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((node, 500) for node in [*range(501, 700), 999]),
        *((node, 1000) for node in (1001, 1002)),
    ]
    assert (
        collect_sorted(
            connected_components(create_metadata_df(spark, edges, "a long, b long"))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("least_baskets", "chunk_size"), [(1, 4), (2, 4), (4, 2), (7, 6), (4, 64)]
)
def test_frequent_pairs_are_exact(spark, least_baskets, chunk_size):
    rng = random.Random(4)
    baskets = [
        rng.sample(range(40), rng.choice([1, 2, 3, 5, 8, 9, 9, 20])) for _ in range(40)
    ]
    baskets += [range(300), *baskets[:8], *baskets[:3], *[range(30, 50)] * 5]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    df = create_metadata_df(spark, basket_items, "basket long, item long")
    pairs_df = find_frequent_pairs(df, least_baskets, chunk_size)
    assert collect_sorted(pairs_df) == sorted(
        (*pair, n) for pair, n in counts.items() if n >= least_baskets
    )


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, prev_row[j] + 1, prev_row[j - 1] + (x != y)))
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize("crowd", [1, 200])
def test_edit_distance_join_finds_all_pairs_within_threshold(spark, crowd):
    rng = random.Random(5)

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "😀"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    base_strings = [
        "".join(rng.choices("abé😀", k=length))
        for length in (1, 2, 3, 5, 6, 7, 12, 13, 40)
    ]
    entries = {add_typos(base) for base in base_strings * 8}
    entries |= {f"branchoffice{n:03}" for n in range(0, 150, 7)}
    probes = {add_typos(entry) for entry in sorted(entries) * 2}
    expected = [
        (p, e, d)
        for p, e in product(probes, entries)
        if (d := edit_distance(p, e)) <= 2
    ]

    dfs = (
        create_metadata_df(spark, zip(texts), "s string") for texts in (probes, entries)
    )
    assert collect_sorted(edit_distance_join(*dfs, crowd)) == sorted(expected)


def test_unpivot_sheet_emits_one_row_per_cell_regardless_of_type(spark):
    currency_schema = "target_currency string, original_currency string"
    schema = (
        f"{currency_schema}, ` 31/01/2024` string, note string, `29/02/2024` double"
    )
    rows = [("USD", "A", "n/a", "x", 0.00001), ("USD", "B", "0.123456785", "x", None)]
    wide_df = create_metadata_df(spark, rows, schema)
    assert collect_sorted(unpivot_sheet(wide_df, FX_AVG_RATE)) == [
        ("A", "USD", date(2024, 1, 31), None),
        ("A", "USD", date(2024, 2, 29), Decimal("0.00001")),
        ("B", "USD", date(2024, 1, 31), Decimal("0.12345679")),
        ("B", "USD", date(2024, 2, 29), None),
    ]
    with pytest.raises(ValueError, match="no_date_columns"):
        unpivot_sheet(create_metadata_df(spark, [], currency_schema), FX_AVG_RATE)


def test_align_to_schema_applies_defaults_only_to_missing_columns(spark):
    target_schema = StructType.fromDDL("a long, b string, c string, d string")
    source_df = create_metadata_df(spark, [(None, "1")], "b string, a string")
    aligned_df = align_to_schema(
        source_df, target_schema, {"b": lit("default"), "c": lit("default")}
    )
    assert collect_sorted(aligned_df) == [(1, None, "default", None)]


def test_align_to_schema_rejects_unknown_columns_and_invalid_values(spark, settings):
    target_schema = StructType.fromDDL("a long")
    with pytest.raises(ValueError, match="no column named z"):
        align_to_schema(create_metadata_df(spark, [], "z long"), target_schema)
    with settings({"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(PySparkException, match="a holds a value that is no bigint"):
            align_to_schema(
                create_metadata_df(spark, [("x",)], "a string"), target_schema
            ).collect()
        with pytest.raises(PySparkException, match="a holds a value that is no bigint"):
            align_to_schema(
                create_metadata_df(spark, [(1.9,)], "a double"), target_schema
            ).collect()
