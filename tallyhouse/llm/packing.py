"""Pack tokenized documents into training sequences with minimal padding.

Only documents longer than a sequence are split (Ding et al., 2024). The packing plan is computed
from a histogram of piece lengths, and each piece is joined to it by length and rank within that
length. This packs the whole corpus globally while keeping the plan to a few thousand rows.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    flatten,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.packing_plan import Placement, plan_packing
from tallyhouse.llm.token_ids import ID_TYPE, encoder_for
from tallyhouse.llm.workers import prepare_workers
from tallyhouse.session import materialize, create_metadata_df

MAX_SEQUENCE_TOKENS = 2048


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = MAX_SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id`` and split into pieces of up to ``capacity`` tokens.

    Returns the id, ``piece``, its ``start`` offset in the document, ``length``, ``token_ids`` and
    their checksum ``ids_crc32``. Only a document's last piece can be shorter than ``capacity``. A
    null or empty text yields one piece containing only ``eos_token_id``. Duplicate rows and rows
    with a null id get their own pieces. ``tokenizer_file`` is read only on the driver.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        broadcast_tokenizer = spark.sparkContext.broadcast(file.read())
    eos_bytes = np.array([eos_token_id], ID_TYPE).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            row_indices, starts, pieces = [], [], []
            for row_idx, encoded in enumerate(
                encoder_for(broadcast_tokenizer.value).encode(batch["text"])
            ):
                token_ids = np.frombuffer(encoded + eos_bytes, "<i4")
                for start in range(0, len(token_ids), capacity):
                    row_indices.append(row_idx)
                    starts.append(start)
                    pieces.append(token_ids[start : start + capacity])
            yield pa.record_batch(
                {
                    "id": batch["id"].take(row_indices),
                    "piece": pa.array(
                        [start // capacity for start in starts], pa.int32()
                    ),
                    "start": starts,
                    "length": list(map(len, pieces)),
                    "ids_crc32": list(map(zlib.crc32, pieces)),
                    "token_ids": pa.array(pieces, pa.list_(pa.int32())),
                }
            )

    texts = documents.select(
        documents[id_column].alias("id"),
        documents[text_column].cast("string").alias("text"),
    )
    piece_schema = (
        "piece int, start long, length long, ids_crc32 long, token_ids array<int>"
    )
    pieces = texts.mapInArrow(
        tokenize_batches,
        f"id {texts.schema['id'].dataType.simpleString()}, {piece_schema}",
    )
    return pieces.withColumnRenamed("id", id_column)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_TOKENS,
    length_column: str = "length",
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Existing columns with those names are overwritten. Pieces of equal length are interchangeable,
    and duplicate rows are placed separately. Both columns are null for pieces whose length is null,
    non-positive or greater than ``capacity``.
    """
    spark = pieces.sparkSession
    input_df = pieces.drop("sequence_id", "offset")
    length = input_df[length_column].cast("long")
    indexed_df = materialize(
        input_df.select(
            struct("*").alias("piece"),
            when(length.between(1, capacity), length).otherwise(0).alias("length"),
            monotonically_increasing_id().alias("row"),
        )
    )
    length_counts = dict(
        indexed_df.filter(col("length") > 0).groupBy("length").count().collect()
    )
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan_df = create_metadata_df(spark, plan_packing(length_counts, capacity), schema)

    ranked_df = _rank_within_length(indexed_df)
    rank = col("rank")
    pieces_per_sequence = col("abreast")
    join_condition = (ranked_df["length"] == plan_df["length"]) & (
        rank >= col("first_rank")
    )
    placed_df = ranked_df.join(
        broadcast(plan_df), join_condition & (rank < col("end_rank")), "left"
    )
    slot_index = (rank - col("first_rank")) % pieces_per_sequence
    return placed_df.select(
        "piece.*",
        expr("first_sequence + (rank - first_rank) div abreast").alias("sequence_id"),
        (col("first_offset") + slot_index * plan_df["length"]).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``token_ids`` and its attention mask boundaries, ``piece_offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "token_ids")))
    sequences = packed.filter(isnotnull("sequence_id")).groupBy("sequence_id")
    return sequences.agg(
        flatten(sorted_pieces["token_ids"]).alias("token_ids"),
        sorted_pieces["offset"].alias("piece_offsets"),
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, salting to avoid skew on common lengths."""
    num_salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = pieces.withColumn("salt", pmod(xxhash64("row"), lit(num_salts)))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    bucket_counts = salted_df.groupBy("length", "salt").count()
    bucket_offsets = bucket_counts.select(
        "length", "salt", (running_total - col("count")).alias("shift")
    )
    local_rank = row_number().over(Window.partitionBy("length", "salt").orderBy("row"))
    numbered_df = salted_df.withColumn("place", local_rank).join(
        bucket_offsets, ["length", "salt"]
    )
    return numbered_df.select(
        "piece", "length", (col("shift") + col("place") - 1).alias("rank")
    )
