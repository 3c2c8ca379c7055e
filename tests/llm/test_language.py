"""Tests that compare language identification with a pure Python reference implementation."""

import math
from collections import Counter

import pytest

from assaymill.errors import UsageError
from assaymill.llm.language import count_features, identify_languages
from tests.compare import assert_same_rows
from tests.llm.texts import LANGUAGES, documents, generate_prose, with_clashing_columns

TRAINING_TEXTS = {
    lang: generate_prose(n, 400 - n, lang).replace(".", "")
    for n, lang in enumerate(LANGUAGES)
}


def features(word, order):
    padded = f" {word} "
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def predict_language(text):
    counts = {
        (lang, order): Counter(
            feature for word in sample.split() for feature in features(word, order)
        )
        for lang, sample in TRAINING_TEXTS.items()
        for order in range(5)
    }

    def compute_cost(word, lang):
        for order in (0, 4, 3, 2, 1):
            lang_counts = counts[lang, order]
            known_features = [
                x
                for x in features(word, order)
                if any(counts[candidate, order][x] for candidate in TRAINING_TEXTS)
            ]
            if known_features:
                costs = [
                    (
                        -math.log10(lang_counts[x] / lang_counts.total())
                        if lang_counts[x]
                        else 7
                    )
                    for x in known_features
                ]
                return sum(costs) / len(costs)

    words = text.split()
    likelihoods = {
        lang: 10 ** -(sum(compute_cost(word, lang) for word in words) / len(words))
        for lang in TRAINING_TEXTS
    }
    return max(likelihoods, key=likelihoods.get), max(likelihoods.values()) / sum(
        likelihoods.values()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, text, lang) for n, (lang, text) in enumerate(TRAINING_TEXTS.items())]
    invalid_rows = [(8, "the the the", None), (9, None, "xx")]
    return count_features(with_clashing_columns(documents(spark, rows + invalid_rows)))


def test_scores_known_words_and_backs_off_to_longest_known_ngrams(spark, model):
    texts = [generate_prose(50, 12, lang).replace(".", "") for lang in LANGUAGES]
    texts += ["the", "der the und", "qqpfqq", "zzψzz", "ththththth", "中文 und"]
    predictions_df = identify_languages(documents(spark, enumerate(texts)), model)
    assert_same_rows(
        predictions_df,
        [(n, *predict_language(text)) for n, text in enumerate(texts)],
        tolerance=1e-5,
    )


def test_scores_long_text_without_truncation(spark, model):
    text = (
        f"{generate_prose(1, 20_000, 'en')} {generate_prose(2, 30_000, 'de').upper()}"
    )
    assert (
        identify_languages(documents(spark, {1: text}), model).first().lang_pred == "de"
    )


def test_handles_non_alphabetic_text_ties_and_null_or_duplicate_ids(spark, model):
    rows = [(1, None), (2, ""), (2, "12 ?́"), (None, "中")]
    predictions_df = identify_languages(
        with_clashing_columns(documents(spark, rows)), model.filter("order = 0")
    )
    assert_same_rows(
        predictions_df,
        [(1, "und", 0.0), (2, "und", 0.0), (2, "und", 0.0), (None, "en", 1 / 3)],
    )


def test_empty_model_predicts_undetermined_and_oversized_model_raises(spark, model):
    docs = documents(spark, {1: "the"})
    assert_same_rows(identify_languages(docs, model.limit(0)), [(1, "und", 0.0)])
    with pytest.raises(UsageError, match="raise min_frequency"):
        identify_languages(docs, model, max_cells=10)
