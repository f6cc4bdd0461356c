import random
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, lit, octet_length

from tallyhouse.llm.flow import FlowNetwork
from tallyhouse.llm.resharding import Layout, plan_transfers, reshard
from tests.comparing import collect_sorted


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_solves_assignment_problem(seed):
    rng = random.Random(seed)
    network = FlowNetwork()
    size = 5
    costs = [[rng.randrange(9) for _ in range(size)] for _ in range(size)]
    for a in range(size):
        network.connect("source", ("a", a), capacity=3)
        network.connect(("b", a), "sink", capacity=3)
        for b in range(size):
            network.connect(("a", a), ("b", b), costs[a][b])
    total_cost = sum(
        costs[a][b] * n
        for ((_, a), (_, b)), n in network.cheapest_flow("source", "sink")
    )
    assignments = permutations(range(size))
    assert total_cost == 3 * min(
        sum(costs[a][b] for a, b in enumerate(assignment)) for assignment in assignments
    )


def test_plan_transfers_moves_only_surplus_and_prefers_same_zone():
    rng = random.Random(0)
    sizes = {shard: rng.randrange(1000) for shard in range(3000)}
    capacities = [700] * 2500
    transfers = plan_transfers(sizes, capacities)
    surplus = sum(
        max(size - (700 if shard < 2500 else 0), 0) for shard, size in sizes.items()
    )
    assert (
        sum(size for source, target, size in transfers if source != target) == surplus
    )

    zone_transfers = plan_transfers(
        {0: 10, 1: 10}, [5] * 4, zone_of=lambda shard: shard in (0, 3)
    )
    assert zone_transfers == [(0, 0, 5), (0, 3, 5), (1, 1, 5), (1, 2, 5)]
    with pytest.raises(ValueError, match="cannot hold"):
        plan_transfers({0: 10}, [4, 5])


def create_source_layout(spark, folder, *shards: list[tuple]) -> Layout:
    folder.mkdir()
    schema = pa.schema(
        {"doc_id": "int64", "text": "string", "uri": "string", "_metadata": "int32"}
    )
    for shard_id, rows in enumerate(shards):
        records = [
            {"doc_id": n, "text": text, "uri": "x", "_metadata": 1} for n, text in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{shard_id}.parquet"
        )
    return Layout.of_table(spark.read.parquet(str(folder)))


def size():
    return coalesce(octet_length("text"), lit(0)) + 1


def test_reshard_balances_shards_and_assigns_unique_slots(spark, tmp_path):
    rng = random.Random(1)
    random_rows = [(n, "é" * rng.randrange(100)) for n in range(500)]
    edge_case_rows = [(7, "copy" * 20)] * 600 + [
        (None, None),
        (None, ""),
        (8, "long" * 4000),
    ]
    before = create_source_layout(
        spark,
        tmp_path / "old shards 100%",
        random_rows,
        edge_case_rows,
        [],
        [(9, "alone")],
    )
    after, _ = reshard(
        spark, before, [1] * 6, size(), str(tmp_path / "new"), file_bytes=8000
    )

    resharded_df = after.read(spark)
    original_df = before.read(spark)
    assert collect_sorted(resharded_df.drop("shard", "slot")) == collect_sorted(
        original_df.drop("shard", "slot")
    )
    shards = (
        resharded_df.groupBy("shard").agg(F.sum(size()), collect_list("slot")).collect()
    )
    assert sorted(shard for shard, _, _ in shards) == list(range(6))
    assert all(sorted(slots) == list(range(len(slots))) for _, _, slots in shards)
    assert max(n for _, n, _ in shards) < 1.03 * min(n for _, n, _ in shards)


def test_reshard_reuses_files_with_no_outgoing_rows(spark, tmp_path):
    before = create_source_layout(
        spark, tmp_path / "old", *([(1, "x" * 9)] * n for n in (20, 10, 50))
    )
    after, transfers = reshard(spark, before, [1] * 4, size())
    assert set(before.files) & set(after.files) == set(before.files[:2])
    assert [t for t in transfers if t.source != t.target] == [(2, 1, 100), (2, 3, 200)]

    after.save(spark, f"{tmp_path}/layout.json")
    downsized, _ = reshard(
        spark, Layout.load(spark, f"{tmp_path}/layout.json"), [3, 1], size()
    )
    assert Counter(row.shard for row in downsized.read(spark).collect()) == {
        0: 60,
        1: 20,
    }
    assert reshard(spark, downsized, [3, 1], size())[0] == downsized


def test_layout_rejects_partitioned_table(spark, tmp_path):
    spark.range(2).withColumn("day", lit(1)).write.partitionBy("day").parquet(
        f"{tmp_path}/t"
    )
    with pytest.raises(ValueError, match="would be lost"):
        Layout.of_table(spark.read.parquet(f"{tmp_path}/t"))


def test_reshard_handles_empty_table(spark, tmp_path):
    after, transfers = reshard(
        spark, create_source_layout(spark, tmp_path / "old", []), [1, 1], size()
    )
    assert (after.read(spark).collect(), transfers) == ([], [])
