"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py /data/corpus /data/sequences

The source directory contains the Parquet tables ``documents`` and ``benchmark``. Each stage
consumes the output of the previous one. All stages except the last preserve their input columns,
and every stage accepts an empty table.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.language import drop_unidentified, train_language_models
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import tokenize_into_pieces, pack_pieces
from tallyhouse.llm.personal_data import redact_personal_data, train_tagger
from tallyhouse.llm.personal_data_examples import generate_synthetic_examples
from tallyhouse.llm.queries import default_tokenizer_path
from tallyhouse.llm.rows import read_table
from tallyhouse.session import build_session, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match no language labelled in ``lang``."""
    return drop_unidentified(docs, train_language_models(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ``doc_id`` per group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    redacted_df = redact_personal_data(
        docs, train_tagger(generate_synthetic_examples(spark))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    A null or empty text produces a single chunk containing only the end-of-document id.
    """
    packed_df = pack_pieces(tokenize_into_pieces(docs, default_tokenizer_path()))
    return packed_df.select(*packed_df.drop("token_ids").columns, "token_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing the output of each one in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    source, target = sys.argv[1:]
    run(build_session(), source).write.parquet(target)
