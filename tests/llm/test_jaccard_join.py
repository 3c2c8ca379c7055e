"""Tests that check the similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from assaymill.errors import UsageError
from assaymill.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    join_similar,
    find_similar_pairs,
)
from assaymill.llm.minhash import Banding, choose_banding, sketches
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.brute_force import connected_components, jaccard
from tests.llm.texts import (
    documents,
    generate_prose,
    with_clashing_columns,
    with_words_changed,
)


def build_corpus() -> dict[int, str | None]:
    rng = random.Random(1)
    cluster_text = generate_prose(1, 150)
    chain_text = generate_prose(2, 120)
    long_text = generate_prose(3, 20_000)
    texts = [
        with_words_changed(cluster_text, *rng.sample(range(150), n % 4))
        for n in range(60)
    ]
    texts += [
        with_words_changed(chain_text, *range(5, stop, 6)) for stop in range(0, 100, 12)
    ]
    # Sets of 40 and 50 n-grams are exactly at the threshold; sets of 39 and 50 are just below it.
    texts += [
        " ".join(generate_prose(seed, 54).split()[:n])
        for seed, n in ((4, 54), (4, 44), (5, 54), (5, 43))
    ]
    texts += [
        long_text,
        with_words_changed(long_text, 19_990),
        cluster_text.upper().replace(" ", "\n\t"),
    ]
    texts += [
        "two words",
        "Two  words",
        "two words more",
        "ha " * 9,
        "ha " * 99,
        None,
        "",
        " ",
        "",
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def grams(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


TEXTS = build_corpus()
NGRAM_SETS = {doc_id: grams(text) for doc_id, text in TEXTS.items()}
SIMILAR_PAIRS = {
    (a, b): similarity
    for a, b in combinations(sorted(NGRAM_SETS), 2)
    if NGRAM_SETS[a] and (similarity := jaccard(NGRAM_SETS[a], NGRAM_SETS[b])) >= 0.8
}
COMPONENTS = connected_components(NGRAM_SETS, SIMILAR_PAIRS)
EXACT_MATCH_COMPONENTS = connected_components(
    NGRAM_SETS, [pair for pair, similarity in SIMILAR_PAIRS.items() if similarity == 1]
)
SMALL_BLOCKS = SimilarityConfig(block_grams=1500)


def make_edge_case_documents(spark):
    first_row = next(iter(TEXTS.items()))
    return with_clashing_columns(
        documents(spark, [*TEXTS.items(), first_row, (None, first_row[1])])
    )


@pytest.mark.parametrize(
    ("session", "similarity"),
    [("spark", SimilarityConfig()), ("at_scale", SMALL_BLOCKS)],
)
def test_components_and_pair_counts_match_brute_force(request, session, similarity):
    result_df = join_similar(
        make_edge_case_documents(request.getfixturevalue(session)), similarity
    )
    pair_counts = {
        doc_id: sum(doc_id in pair for pair in SIMILAR_PAIRS) for doc_id in NGRAM_SETS
    }
    assert_same_rows(
        result_df,
        [
            (
                doc_id,
                COMPONENTS[doc_id],
                pair_counts[doc_id],
                EXACT_MATCH_COMPONENTS[doc_id],
            )
            for doc_id in NGRAM_SETS
        ],
    )


def test_returns_each_similar_pair_of_distinct_sets_once(spark):
    expected = [
        (*pair, score)
        for pair, score in SIMILAR_PAIRS.items()
        if set(pair) <= set(EXACT_MATCH_COMPONENTS.values())
    ]
    assert_same_rows(
        find_similar_pairs(make_edge_case_documents(spark), SMALL_BLOCKS), expected
    )


def test_keeps_smallest_id_per_component(spark):
    docs = make_edge_case_documents(spark)
    expected_df = docs.filter(docs.doc_id.isin(*COMPONENTS.values())).distinct()
    assert_same_rows(drop_near_duplicates(docs, SMALL_BLOCKS), expected_df)


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert choose_banding(0.8, 0.999, 128) == Banding(bands=18, rows=5)
    assert (
        Banding(17, 5).recall(0.8) < 0.999 and Banding(128 // 6, 6).recall(0.8) < 0.999
    )
    with pytest.raises(UsageError):
        choose_banding(0.1, 0.999, 4)


def test_band_collision_rate_matches_theoretical_probability(spark):
    word_lists = [generate_prose(seed, 54).split() for seed in range(1000)]
    texts = [" ".join(words[:size]) for words in word_lists for size in (54, 44)]
    sketches_df = sketches(documents(spark, enumerate(texts)), 5, Banding(18, 5))
    bands = [
        set(doc_bands)
        for _, doc_bands in sorted(
            collect_tuples(sketches_df.select("doc_id", "bands"))
        )
    ]
    collision_counts = [
        len(left & right) for left, right in zip(bands[::2], bands[1::2])
    ]
    assert (
        sum(collision_counts) / 18_000 == pytest.approx(0.8**5, rel=0.05)
        and collision_counts.count(0) <= 5
    )
