"""Consecutive row numbers without moving all rows to a single partition.

Each task numbers its rows locally, then each block is offset by the total size of the preceding
blocks. The rows are materialized between the two steps so that a task retried after executor loss
cannot assign different numbers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyhouse.session import materialize, create_metadata_df


def add_row_numbers(
    df: DataFrame, output_column: str, start: int = 1, blocks: Sequence[str] = ()
) -> DataFrame:
    """Number the rows from ``start`` in their physical order, without shuffling them.

    Rows are numbered in partition order unless ``blocks`` names non-null columns that identify and
    order contiguous ranges within a partition, such as file splits.
    """
    position_columns = {
        "_partition": spark_partition_id(),
        "_local": monotonically_increasing_id(),
    }
    indexed = materialize(df.withColumns(position_columns))
    blocks = list(blocks) or ["_partition"]

    # Safe to collect: one row per task or split, which the driver already tracks for scheduling.
    block_stats = indexed.groupBy(*blocks).agg(count("*"), F.min("_local")).collect()
    offsets, next_number = [], start
    for *block_key, row_count, min_local_id in sorted(block_stats):
        offsets.append((*block_key, next_number - min_local_id))
        next_number += row_count

    schema = f"{indexed.select(*blocks).schema.toDDL()}, _shift bigint"
    with_offsets = indexed.join(
        broadcast(create_metadata_df(df.sparkSession, offsets, schema)), blocks
    )
    return with_offsets.select(
        *df.columns, (col("_local") + col("_shift")).alias(output_column)
    )
