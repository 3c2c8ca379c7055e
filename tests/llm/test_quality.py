"""Tests for text statistics, the rule ensemble and the classifier. Low-quality texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from assaymill.llm.quality import filter_by_quality, quality_score, train_quality_model
from assaymill.llm.rule_ensemble import fit_rule_ensemble
from assaymill.llm.text_statistics import STATISTICS, text_statistics
from tests.compare import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.texts import documents, generate_prose, with_clashing_columns
from tests.tables import make_df

LABEL_SCHEMA = "doc_id long, quality int"


def make_sample_text(seed: int) -> str:
    """Return prose for an even seed, or one of three kinds of low-quality text for an odd seed."""
    prose = generate_prose(seed, 60 + seed % 200)
    low_quality = [
        prose.upper().replace(" ", "!! "),
        prose.replace(" ", "### "),
        "buy now " * (9 + seed),
    ]
    return low_quality[seed % 3] if seed % 2 else prose


def test_computes_statistics_for_short_null_and_empty_texts(spark):
    docs = documents(spark, enumerate(["Ab 1 é,\nAb 1 é,\n\nlonger $", None, ""]))
    (stats,), *blank_rows = collect_tuples(docs.select(text_statistics(col("text"))))
    char_counts = {
        "lower": 10,
        "upper": 2,
        "digit": 2,
        "space": 8,
        "punctuation": 2,
        "symbol": 1,
    }
    assert stats == pytest.approx(
        {f"{name}_share": count / 25 for name, count in char_counts.items()}
        | {"n_words": 8, "bytes_per_word": 19 / 8, "words_per_line": 8 / 3}
        | {
            "short_word_share": 7 / 8,
            "distinct_word_share": 5 / 8,
            "top_word_share": 2 / 8,
        }
        | {"distinct_trigram_share": 7 / 8, "distinct_line_share": 2 / 3}
    )
    assert blank_rows == [(dict.fromkeys(STATISTICS, 0),)] * 2


def test_sparse_ensemble_learns_conjunction_and_compiles_to_native_expression(spark):
    features = np.random.default_rng(0).random((3000, 5))
    labels = ((features[:, 0] > 0.3) & (features[:, 1] <= 0.6)).astype(float)

    model = fit_rule_ensemble(dict(zip("abcde", features[:2000].T)), labels[:2000])

    held_out_df = make_df(
        spark, ", ".join(f"{name} double" for name in "abcde"), features[2000:].tolist()
    )
    scored_df = held_out_df.repartition(1).select(model.probability(struct(*"abcde")))
    assert np.mean((np.ravel(collect_tuples(scored_df)) >= 0.5) == labels[2000:]) > 0.99
    assert (
        len(model.weights) < 25
        and " and " in str(model)
        and "Python" not in get_physical_plan(scored_df)
    )


def test_model_trained_on_capped_sample_rejects_unseen_low_quality_text(spark):
    docs = documents(spark, {n: make_sample_text(n) for n in range(300)})
    labels = make_df(spark, LABEL_SCHEMA, [(n, 1 - n % 2) for n in range(5000)])
    model = train_quality_model(
        with_clashing_columns(docs), labels, max_training_rows=120
    )
    assert model == train_quality_model(
        docs.repartition(5), labels, max_training_rows=120
    )

    rows = [(n, make_sample_text(n)) for n in (*range(400, 460), 400)] + [
        (None, generate_prose(0, 250))
    ]
    unseen_df = with_clashing_columns(documents(spark, rows))
    assert_same_rows(
        filter_by_quality(unseen_df, model),
        unseen_df.filter("doc_id IS NULL OR doc_id % 2 = 0"),
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(1, None), (None, 1), (2, 7), (3, 0), (3, 1), (9, 1)], 0.5),
        ([(1, 1), (1, 1), (2, 1)], 0.75),
    ],
    ids=["none", "none usable", "one class"],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, {1: "a", 2: None, 3: ""})
    model = train_quality_model(docs, make_df(spark, LABEL_SCHEMA, labels))
    assert_same_rows(docs.select(quality_score(col("text"), model)), [(score,)] * 3)
