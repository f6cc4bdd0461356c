"""Queries that run each operator over a whole corpus, with the signature ``(spark, source)``.

``source`` is a directory containing the Parquet tables ``documents`` (doc_id, text, lang),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url,
html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.identifiers import IDENTIFIER_KINDS
from tallyhouse.llm.language import identify_languages, train_language_models
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.packing import tokenize_into_pieces, pack_pieces
from tallyhouse.llm.personal_data import find_personal_data, train_tagger
from tallyhouse.llm.personal_data_examples import generate_synthetic_examples
from tallyhouse.llm.quality import apply_quality_rules, train_quality_rules
from tallyhouse.llm.resharding import Layout, reshard
from tallyhouse.llm.rows import read_table
from tallyhouse.llm.text_statistics import RATIOS, compute_text_statistics
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tallyhouse.session import materialize

# Per-record storage overhead in a shard, excluding the text.
_RECORD_BYTES = 16


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents that share at least 75% of their five-word shingles."""
    return find_near_duplicates(read_table(spark, source, "documents"))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that hold a benchmark item, verbatim or with other parameters."""
    documents = read_table(spark, source, "documents")
    return find_contamination(documents, read_table(spark, source, "benchmark"))


def balanced_shards(
    spark: SparkSession, source: str, shards: int = 40, output: str | None = None
) -> DataFrame:
    """Reshard the documents into shards of equal byte size and return each row's placement.

    If ``output`` is set, the new files and their ``layout.json`` manifest are written there.
    """
    row_size = coalesce(octet_length("text"), lit(0)).cast("long") + _RECORD_BYTES
    old_layout = Layout.of_table(read_table(spark, source, "documents"))
    new_layout, _ = reshard(spark, old_layout, [1] * shards, row_size, output)
    if output:
        new_layout.save(spark, f"{output}/layout.json")
    return new_layout.read(spark).select(
        "doc_id",
        row_size.alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score all documents for toxicity, holding out 20% of the labels for evaluation."""
    documents = read_table(spark, source, "documents")
    held_out = _is_in_fold(0, of=5)
    model = train_toxicity_model(
        documents, read_table(spark, source, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's rule-based identifier counts and hash, plus all detected spans."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_identifiers(kind: str) -> Column:
        return size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    tagger = train_tagger(generate_synthetic_examples(spark))
    rule_spans = F.filter("spans", lambda span: ~span["learned"])
    return find_personal_data(read_table(spark, source, "documents"), tagger).select(
        "doc_id",
        *(count_identifiers(kind).alias(f"n_{kind}") for kind in IDENTIFIER_KINDS),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Identify each document's language, holding out 25% of the documents for evaluation."""
    documents = read_table(spark, source, "documents")
    held_out = _is_in_fold(2, of=4)
    predictions = identify_languages(
        documents, train_language_models(documents.filter(~held_out))
    )
    return predictions.select("doc_id", held_out, *predictions.columns[1:])


def packed_sequences(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    documents = read_table(spark, source, "documents")
    pieces = tokenize_into_pieces(documents, tokenizer or default_tokenizer_path())
    return pack_pieces(pieces.drop("token_ids"))


def page_articles(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    articles = extract_main_text(read_table(spark, source, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Train quality rules on labelled documents and return each document's verdict and reason."""
    statistics = materialize(
        compute_text_statistics(read_table(spark, source, "documents"))
    )
    rules = train_quality_rules(statistics, read_table(spark, source, "labels"))
    return apply_quality_rules(statistics, rules).drop(*RATIOS)


def _is_in_fold(fold: int, of: int) -> Column:
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % of
    return bucket.eqNullSafe(fold).alias("held_out")
