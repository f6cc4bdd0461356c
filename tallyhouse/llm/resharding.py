"""Change the number or sizes of a corpus's shards while minimizing data movement.

A layout lists the Parquet files of each shard. A minimum-cost flow from the old sizes to the new
capacities determines how many bytes to transfer between shards. Whole blocks of rows are assigned
to match that plan, and only files that lose a block are rewritten. Existing files are never
modified or deleted, so the old layout stays readable even if a run fails.
"""

import heapq
import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.flow import FlowNetwork
from tallyhouse.llm.rows import BROADCAST_ROWS
from tallyhouse.session import new_scratch_folder, create_metadata_df
from tallyhouse.sources.files import FileSystem, literal_path

# Per-byte cost of moving data between shards within a zone and across zones, respectively.
_MOVE_COST, _FAR_MOVE_COST = 1, 4


class ShardFile(NamedTuple):
    shard: int
    uri: str
    rows: int


class Transfer(NamedTuple):
    """A transfer of ``size`` bytes between shards. If source equals target, they stay in place."""

    source: int
    target: int
    size: int


class _Block(NamedTuple):
    uri: str
    number: int
    rows: int
    size: int


@dataclass(frozen=True)
class Layout:
    """The schema and ``files`` of a sharded table, with each shard's files in read order."""

    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def of_table(cls, table: DataFrame) -> "Layout":
        """Build a layout from a Parquet table, with one shard per non-empty file in path order."""
        uri = table.metadataColumn("_metadata").file_path
        row_counts = sorted(table.groupBy(uri).count().collect())
        if any(
            f"/{name}=" in path for path, _ in row_counts[:1] for name in table.columns
        ):
            raise ValueError("Columns that exist only as folder names would be lost.")
        return cls(
            table.schema,
            [ShardFile(shard, *row) for shard, row in enumerate(row_counts)],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Layout":
        schema, files = json.loads(FileSystem(spark, path).first_line(path)).values()
        return cls(StructType.fromJson(schema), [ShardFile(**file) for file in files])

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically write the layout to a new JSON manifest."""
        manifest = {
            "schema": self.schema.jsonValue(),
            "files": [f._asdict() for f in self.files],
        }
        FileSystem(spark, path).create(path, json.dumps(manifest))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, adding or replacing ``shard`` and ``slot`` (position within the shard)."""
        shard_row_counts, file_offsets = Counter(), []
        for file in self.files:
            file_offsets.append((file.uri, file.shard, shard_row_counts[file.shard]))
            shard_row_counts[file.shard] += file.rows
        offsets_df = _create_lookup_df(
            spark, file_offsets, "uri string, shard int, first_slot long"
        )
        data_columns = [
            name for name in self.schema.names if name.lower() not in ("shard", "slot")
        ]
        return (
            _scan_files(spark, self.schema, self.files)
            .join(offsets_df, "uri")
            .select(
                *(col("row")[name].alias(name) for name in data_columns),
                "shard",
                (col("first_slot") + col("index")).alias("slot"),
            )
        )


def plan_transfers(
    sizes: dict[int, int],
    capacities: Sequence[int],
    zone_of: Callable[[int], Hashable] = lambda shard: None,
) -> list[Transfer]:
    """Return the minimum-cost transfers that fit the old shard ``sizes`` into ``capacities``.

    Data left in place costs nothing, and transfers across zones (such as racks or regions) cost
    more than those within one. Transfers are routed through a hub node per zone, which avoids an
    edge for every pair of shards.
    """
    if sum(sizes.values()) > sum(capacities):
        raise ValueError("The new shards cannot hold the old ones.")
    network = FlowNetwork()
    for shard, size in sizes.items():
        network.connect("source", ("old", shard), capacity=size)
        network.connect(("old", shard), ("new", shard))
        network.connect(("old", shard), ("zone", zone_of(shard)), _MOVE_COST)
        network.connect(("old", shard), "anywhere", _FAR_MOVE_COST)
    for shard, capacity in enumerate(capacities):
        network.connect(("zone", zone_of(shard)), ("new", shard))
        network.connect("anywhere", ("new", shard))
        network.connect(("new", shard), "sink", capacity=capacity)
    flow_paths = network.cheapest_flow("source", "sink")
    return sorted(
        Transfer(nodes[0][1], nodes[-1][1], size) for nodes, size in flow_paths
    )


def reshard(
    spark: SparkSession,
    layout: Layout,
    shares: Sequence[int],
    size: Column,
    output: str | None = None,
    zone_of: Callable[[int], Hashable] = lambda shard: None,
    blocks_per_shard: int = 128,
    file_bytes: int = 256 * 2**20,
) -> tuple[Layout, list[Transfer]]:
    """Redistribute bytes in proportion to ``shares`` and return the new layout and transfers.

    ``size`` is each row's size in bytes, with null treated as 0. A block is either a range of small
    rows in a file or a single large row, so a shard can deviate from its target size by about one
    block. Rows are never split, even if larger than a shard. They are identified by file and row
    index, so nulls, ties and duplicates have no effect. New files of about ``file_bytes`` are
    written to a new directory under ``output``, or under the shared directory by default.
    Planning needs about ``blocks_per_shard`` entries per shard, regardless of the row count.
    """
    rows_df = _scan_files(spark, layout.schema, layout.files, size)
    file_sizes = dict(rows_df.groupBy("uri").agg(F.sum("size")).collect())
    old_sizes = Counter()
    for file in layout.files:
        old_sizes[file.shard] += max(file_sizes.get(file.uri, 0), 1)
    total_bytes = old_sizes.total()
    capacities = [-(-total_bytes * share // sum(shares)) for share in shares]

    block_bytes = total_bytes // (len(shares) * blocks_per_shard) + 1
    strides = [
        (file.uri, file.rows * block_bytes // (file_sizes.get(file.uri) or 1) + 1)
        for file in layout.files
    ]
    block_id = when(col("size") > block_bytes, -1 - col("index"))
    block_id = block_id.otherwise(expr("index div stride"))

    def scan_with_block_ids(files: Sequence[ShardFile]) -> DataFrame:
        scanned_df = _scan_files(spark, layout.schema, files, size)
        joined_df = scanned_df.join(
            _create_lookup_df(spark, strides, "uri string, stride long"), "uri"
        )
        return joined_df.withColumn("number", block_id)

    block_stats_df = (
        scan_with_block_ids(layout.files)
        .groupBy("uri", "number")
        .agg(count("*"), F.sum("size"))
    )
    shard_by_uri = {file.uri: file.shard for file in layout.files}
    assignments = _assign_blocks_to_shards(
        [_Block(*row) for row in block_stats_df.collect()],
        shard_by_uri,
        plan_transfers(old_sizes, capacities, zone_of),
    )

    bytes_by_route = Counter()
    for block, target in assignments.items():
        bytes_by_route[shard_by_uri[block.uri], target] += block.size
    affected_uris = {
        block.uri
        for block, target in assignments.items()
        if target != shard_by_uri[block.uri]
    }
    rewritten_files = _write_shards(
        scan_with_block_ids(
            [file for file in layout.files if file.uri in affected_uris]
        ),
        {
            block: target
            for block, target in assignments.items()
            if block.uri in affected_uris
        },
        new_scratch_folder(spark, "shards", output),
        file_bytes,
    )
    files = [
        file for file in layout.files if file.uri not in affected_uris
    ] + rewritten_files
    transfers = sorted(Transfer(*route, size) for route, size in bytes_by_route.items())
    return Layout(layout.schema, sorted(files, key=lambda file: file.shard)), transfers


def _assign_blocks_to_shards(
    blocks: list[_Block], shard_by_uri: dict[str, int], transfers: list[Transfer]
) -> dict[_Block, int]:
    """Assign each block, largest first, to its shard's transfer with the most bytes remaining."""
    heaps_by_source = defaultdict(list)
    for source, target, size in transfers:
        heapq.heappush(heaps_by_source[source], (-size, target))
    assignments = {}
    for block in sorted(blocks, key=lambda block: (-block.size, block)):
        neg_remaining, assignments[block] = (
            heap := heaps_by_source[shard_by_uri[block.uri]]
        )[0]
        heapq.heapreplace(heap, (neg_remaining + block.size, assignments[block]))
    return assignments


def _write_shards(
    rows_df: DataFrame, assignments: dict[_Block, int], output_dir: str, file_bytes: int
) -> list[ShardFile]:
    """Write each block to its shard, splitting large shards into files with one task each."""
    if not assignments:
        return []
    shard_bytes = Counter()
    partition_ids = {}
    block_partitions = []
    for block, shard in sorted(assignments.items()):
        partition_id = partition_ids.setdefault(
            (shard, shard_bytes[shard] // file_bytes), len(partition_ids)
        )
        block_partitions.append((block.uri, block.number, partition_id))
        shard_bytes[shard] += block.size
    spark = rows_df.sparkSession
    # Use a random suffix to avoid a name collision with the data columns.
    partition_column = f"part_{uuid.uuid4().hex[:8]}"
    schema = f"uri string, number long, {partition_column} int"
    assigned_df = rows_df.join(
        _create_lookup_df(spark, block_partitions, schema), ["uri", "number"]
    )
    sorted_df = assigned_df.repartitionById(
        len(partition_ids), partition_column
    ).sortWithinPartitions(partition_column, "uri", "index")
    sorted_df.select(partition_column, "row.*").write.partitionBy(
        partition_column
    ).parquet(output_dir)

    reader = spark.read.schema(rows_df.schema["row"].dataType).option(
        "recursiveFileLookup", True
    )
    files = Layout.of_table(reader.parquet(literal_path(output_dir))).files
    if sum(file.rows for file in files) != sum(block.rows for block in assignments):
        raise OSError(f"{output_dir} does not hold the rows that were written to it.")
    shard_by_dir = {
        f"{partition_column}={partition_id}": shard
        for (shard, _), partition_id in partition_ids.items()
    }
    return [
        file._replace(shard=shard_by_dir[file.uri.split("/")[-2]]) for file in files
    ]


def _scan_files(
    spark: SparkSession,
    schema: StructType,
    files: Sequence[ShardFile],
    size: Column | None = None,
) -> DataFrame:
    """Read each record as a ``row`` struct with its ``size``, file ``uri`` and row ``index``."""
    table = spark.read.schema(schema).parquet(
        *(literal_path(unquote(f.uri)) for f in files)
    )
    metadata = table.metadataColumn("_metadata")
    return table.select(
        struct("*").alias("row"),
        greatest(lit(size).cast("long"), lit(0)).alias("size"),
        metadata.file_path.alias("uri"),
        metadata.row_index.alias("index"),
    )


def _create_lookup_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    df = create_metadata_df(spark, rows, schema)
    return broadcast(df) if len(rows) <= BROADCAST_ROWS else df
