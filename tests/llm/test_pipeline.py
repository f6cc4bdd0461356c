"""Tests for the pipeline stages on a synthetic corpus and the queries on the sample tables."""

import os

import pytest
from pyspark.sql.functions import avg, expr

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.__main__ import main
from tallyhouse.llm.rows import read_table
from tallyhouse.session import materialize, create_metadata_df
from tests.comparing import collect_sorted
from tests.llm.made_up import documents, generate_text

BENCHMARK_ITEM = generate_text(30, 9000)
CLEAN_DOCS = {n: generate_text(80, n) for n in range(100)} | {
    None: generate_text(80, 100),
    101: generate_text(9000, 101),
}
INJECTED_DOCS = {
    200: None,
    201: "",
    202: "completely different words that belong with no learned language whatever "
    * 3,
    300: CLEAN_DOCS[1],
    301: f"{CLEAN_DOCS[2]} kaki",
    400: f"{generate_text(80, 400)} {BENCHMARK_ITEM}",
    500: f"{generate_text(80, 500)} kaki@example.org",
}


def write_corpus(spark, output_dir, texts: list[tuple]) -> str:
    rows = [
        (n, text, None if n == 202 else "north", len(text or "")) for n, text in texts
    ]
    docs_df = documents(spark, rows, ", lang string, n_chars long")
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    benchmark_df = create_metadata_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_stages_process_injected_documents_and_preserve_clean_ones(spark, tmp_path):
    source_dir = write_corpus(
        spark, tmp_path, [*(CLEAN_DOCS | INJECTED_DOCS).items(), (3, CLEAN_DOCS[3])]
    )
    docs_df = read_table(spark, source_dir, "documents")
    schema, injected_ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, source_dir))
        assert docs_df.dtypes == schema
        injected_ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.filter("doc_id >= 200").collect())
        )
    assert injected_ids_by_stage == [[300, 301, 400, 500], [400, 500], [500], [500]]

    expected = CLEAN_DOCS | {500: f"{generate_text(80, 500)} [EMAIL]"}
    actual = collect_sorted(docs_df.select("doc_id", "text", "n_chars"))
    assert len(actual) == len(expected)
    assert set(actual) == {(n, text, len(text)) for n, text in expected.items()}
    pieces = corpus_pipeline.pack(spark, docs_df, source_dir).collect()
    assert {piece.doc_id for piece in pieces} == expected.keys()
    assert all(piece.offset + len(piece.token_ids) <= 2048 for piece in pieces)


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    ("query", "table", "is_right", "least"),
    [
        (queries.document_languages, "documents", "lang_pred = lang", 0.99),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.95),
    ],
)
def test_accuracy_on_held_out_sample_rows(
    spark, sample_tables, query, table, is_right, least
):
    held_out_df = query(spark, sample_tables).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, sample_tables, table), "doc_id")
    assert labelled_df.agg(avg(expr(is_right).cast("int"))).first()[0] >= least


@pytest.mark.parametrize(
    ("query", "table", "key"),
    [
        (queries.balanced_shards, "documents", "doc_id"),
        (queries.personal_data_spans, "documents", "doc_id"),
        (queries.quality_verdicts, "documents", "doc_id"),
        (queries.page_articles, "pages", "page_id"),
    ],
)
def test_query_returns_one_row_per_input_row(spark, query, table, key):
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    expected = collect_sorted(read_table(spark, source_dir, table).select(key))
    assert collect_sorted(query(spark, source_dir).select(key)) == expected


def test_cli_writes_query_result(spark, sample_tables, tmp_path):
    main(["page_articles", sample_tables, f"{tmp_path}/articles"], spark)
    assert spark.read.parquet(f"{tmp_path}/articles").filter("n_chars = 0").isEmpty()
