"""Tests for the corpus pipeline stages, using injected defects. All texts are synthetic."""

import pytest

import corpus_pipeline
from tests.compare import collect_tuples
from tests.llm.texts import (
    documents,
    generate_prose,
    with_clashing_columns,
    with_words_changed,
)
from tests.tables import make_df

STAGES = dict(corpus_pipeline.STAGES)


def test_removes_injected_defects_and_preserves_clean_documents(spark, tmp_path):
    clean = {n: generate_prose(n, 100 + 3 * n) for n in range(40)}
    low_quality = {n: generate_prose(n, 90).replace(" ", "### ") for n in range(40, 55)}
    duplicates = {60: clean[3], 61: with_words_changed(clean[30], 70)}
    passage = generate_prose(100, 80)
    question = generate_prose(101, 20)
    overlapping = {n: f"{generate_prose(n, 90)}{n % 10}{passage}" for n in (70, 71)}
    texts = (
        clean
        | low_quality
        | duplicates
        | overlapping
        | {80: f"{generate_prose(80, 99)} {question}"}
    )
    tables = {
        # Two similarly sized sources split the word budget 3:1, so the first hits its cap.
        "documents": documents(
            spark, [(n, text, "en", "ab"[n % 2]) for n, text in texts.items()]
        ),
        "labels": make_df(
            spark, "doc_id long, quality int", [(n, int(n < 40)) for n in range(50)]
        ),
        "benchmark": make_df(spark, "item_id long, text string", [(1, question)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    mixed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()

    expected = clean | {
        n: text.removesuffix(passage) for n, text in overlapping.items()
    }
    assert dict(zip(mixed.doc_id, mixed.text)) == expected
    assert (mixed.n_chars == mixed.text.str.len()).all()
    assert set(mixed[mixed.source == "a"].doc_id.value_counts()) == {2}
    n_words = [
        sum(len(text.split()) for text in corpus)
        for corpus in (mixed.text, expected.values())
    ]
    assert n_words[0] == pytest.approx(1.5 * n_words[1], rel=0.02)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_tables(spark, empty_corpus, name):
    texts = {1: None, 2: "", 3: generate_prose(3, 30_000), 4: "twice"}
    rows = [*texts.items(), (4, "twice"), (None, "no id")]
    docs = with_clashing_columns(documents(spark, rows))

    result_df, empty_result_df = (
        STAGES[name](spark, df, empty_corpus) for df in (docs, docs.limit(0))
    )

    assert (
        result_df.dtypes == empty_result_df.dtypes == docs.dtypes
        and empty_result_df.isEmpty()
    )
    expected = rows if name == "quality" else texts.items()
    assert set(collect_tuples(result_df.select("doc_id", "text", "spans"))) == {
        (*row, "mine") for row in expected
    }
