"""Test spot signatures against a plain Python reference for chains and similarities."""

import re
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from assaymill.llm.spot_signatures import (
    COMMON_WORDS,
    are_similar,
    fingerprint,
    length_partition,
    fingerprint_similarity,
    cluster_near_duplicates,
)
from tests.compare import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.brute_force import connected_components, jaccard
from tests.llm.texts import (
    documents,
    generate_prose,
    with_clashing_columns,
    with_words_changed,
)
from tests.tables import make_df

ARTICLE = generate_prose(1, 150)
TEXTS = [
    ARTICLE,
    ARTICLE.upper().replace(" ", ",\n"),
    f"Home | News | Sport | Contact {ARTICLE}",
    *(with_words_changed(ARTICLE, *range(0, stop, 6)) for stop in (12, 24, 36, 150)),
    " ".join(ARTICLE.split()[:130]),
    " ".join(ARTICLE.split()[:60]),
    generate_prose(2, 150, "de"),
    generate_prose(3, 90, "el"),
    with_words_changed(generate_prose(3, 90, "el"), 40),
    "the",
    "!!!",
    "???",
    "",
    None,
]


def compute_expected_signatures(text, distance=1, chain=3):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    anchors = [i for i, word in enumerate(words) if word in COMMON_WORDS] or range(
        len(words)
    )
    following = {
        i: [x for x in words[i + 1 :] if x not in COMMON_WORDS] for i in anchors
    }
    signatures = {
        (words[i], *following[i][distance - 1 :: distance][:chain]) for i in anchors
    }
    return signatures or ({text} if text else set())


@pytest.mark.parametrize("shape", [{}, {"distance": 2, "chain": 2}])
def test_fingerprint_similarity_equals_jaccard_of_signatures(spark, shape):
    pairs = list(combinations(TEXTS, 2))
    fingerprints = [fingerprint(col(name), **shape) for name in "ab"]
    actual_df = make_df(spark, "a string, b string", pairs).select(
        fingerprint_similarity(*fingerprints), are_similar(*fingerprints, 0.8)
    )
    expected = [
        jaccard(
            compute_expected_signatures(a, **shape),
            compute_expected_signatures(b, **shape),
        )
        for a, b in pairs
    ]
    assert collect_tuples(actual_df) == [(value, value >= 0.8) for value in expected]


def test_fingerprint_ignores_formatting_and_boilerplate_but_not_edits(spark):
    long_text = generate_prose(5, 50_000)
    texts = [*TEXTS[:3], long_text, with_words_changed(long_text, 49_998)]
    fingerprints_df = documents(spark, enumerate(texts)).select(
        fingerprint(col("text"))
    )
    original, reformatted, with_boilerplate, long_original, long_edited = (
        collect_tuples(fingerprints_df)
    )
    assert original == reformatted == with_boilerplate and long_original != long_edited
    assert "Python" not in get_physical_plan(fingerprints_df)


def test_candidate_sets_are_at_most_one_length_partition_apart(spark):
    partitions = dict(
        collect_tuples(
            spark.range(1, 3000).select("id", length_partition(col("id"), 0.8))
        )
    )
    assert all(partitions[n * 5 // 4] - partitions[n] <= 1 for n in range(1, 2000))


@pytest.mark.parametrize(("session", "threshold"), [("spark", 0.8), ("at_scale", 0.35)])
def test_clusters_match_all_pairs_comparison(request, session, threshold):
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[0])]
    docs_df = with_clashing_columns(documents(request.getfixturevalue(session), rows))
    signatures = [compute_expected_signatures(text) for text in TEXTS]
    pairs = combinations(range(len(signatures)), 2)
    edges = [
        (a, b) for a, b in pairs if jaccard(signatures[a], signatures[b]) >= threshold
    ]
    assert_same_rows(
        cluster_near_duplicates(docs_df, threshold),
        connected_components(range(len(signatures)), edges).items(),
    )


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
