"""Tests for the corpus queries on provided, edge-case and empty datasets."""

import pytest

from assaymill.llm import queries, queries_sql
from assaymill.llm.corpus import read_corpus_table
from tests.compare import assert_same_rows
from tests.llm.texts import assert_equals_sql, documents, generate_prose

WITH_SQL = {
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.repeated_windows: queries_sql.REPEATED_WINDOWS,
}
WITHOUT_SQL = [
    queries.document_languages,
    queries.document_quality,
    queries.repeated_bytes,
    queries.source_mix,
    queries.similar_documents,
]


@pytest.mark.parametrize("tables", ["small_data", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", WITH_SQL)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_equals_sql(query(spark, data_dir), WITH_SQL[query], data_dir)


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", WITHOUT_SQL)
def test_query_returns_one_complete_row_per_document(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    non_null_df = query(spark, data_dir).drop("source").dropna()
    docs = read_corpus_table(spark, data_dir, "documents")
    assert_same_rows(non_null_df.select("doc_id"), docs.select("doc_id"))


def test_reports_repeated_passages_below_removal_threshold(any_scale, tmp_path):
    short_passage, long_passage = (
        " ".join(f"{prefix}{n}" for n in range(51)) for prefix in ("a", "lengthy")
    )
    assert len(short_passage) < 400 <= len(long_passage)
    texts = [
        f"one {short_passage} two",
        f"three {short_passage}",
        long_passage,
        long_passage,
        generate_prose(1, 500),
        None,
    ]
    documents(any_scale, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    result_df = queries.repeated_bytes(any_scale, str(tmp_path))

    assert_same_rows(
        result_df.select("doc_id", "n_removed", "n_repeated_words"),
        [
            (0, 0, 51),
            (1, 0, 51),
            (2, len(long_passage), 51),
            (3, len(long_passage), 51),
            (4, 0, 0),
            (5, 0, 0),
        ],
    )


@pytest.mark.parametrize(
    ("query", "truth", "is_right"),
    [
        (queries.document_languages, "documents", "lang = lang_pred"),
        (queries.document_quality, "labels", "quality = predicted"),
    ],
)
def test_accuracy_on_held_out_documents(spark, medium_data, query, truth, is_right):
    held_out_df = query(spark, medium_data).filter("held_out AND score BETWEEN 0 AND 1")
    labeled_df = held_out_df.join(
        read_corpus_table(spark, medium_data, truth), "doc_id"
    )
    n_labeled, accuracy = labeled_df.selectExpr(
        "count(*)", f"avg(int({is_right}))"
    ).first()
    assert n_labeled > 100 and accuracy >= 0.98
