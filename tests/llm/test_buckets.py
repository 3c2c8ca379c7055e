"""Tests for oversized bucket splitting and leader selection. All texts are synthetic."""

import random
from itertools import combinations

from assaymill.llm.buckets import choose_leaders, split_oversized_buckets
from assaymill.llm.jaccard_join import SimilarityConfig, find_similar_pairs
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.brute_force import jaccard
from tests.llm.texts import documents, generate_prose, with_words_changed
from tests.tables import make_df

MEMBER_SCHEMA = "doc_id long, copies long, bucket long, n long"


def links_of(ngram_sets: dict[int, set]) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(sorted(ngram_sets), 2)
        if jaccard(ngram_sets[a], ngram_sets[b]) >= 0.8
    ]


def test_bucket_split_prunes_dissimilar_documents_and_preserves_similar_pairs(
    any_scale,
):
    rng, passage = random.Random(0), set(range(1, 17))
    dissimilar_sets = {
        n: passage | set(range(100 * n, 100 * n + 5)) for n in range(10, 30)
    }
    # The passage and a superset with four extra n-grams are exactly at the similarity threshold.
    ngram_sets = {1: passage, 2: passage | {91, 92, 93, 94}} | dissimilar_sets
    for n in range(40, 100):
        group_ngrams = range(100 * (n - n % 3), 100 * (n - n % 3) + 9)
        ngram_sets[n] = passage | set(rng.sample(group_ngrams, rng.randint(2, 9)))
    members_df = make_df(
        any_scale, MEMBER_SCHEMA, [(n, 1, 0, len(ngram_sets)) for n in ngram_sets]
    )
    rows = [(n, 1, sorted(ngrams)) for n, ngrams in ngram_sets.items()]
    ngrams_df = any_scale.createDataFrame(
        rows, "doc_id long, copies long, grams array<long>"
    )

    buckets = {n: set() for n in ngram_sets}
    for n, bucket in collect_tuples(
        split_oversized_buckets(members_df, ngrams_df, 0.8, 4).select(
            "doc_id", "bucket"
        )
    ):
        buckets[n].add(bucket)

    similar_pairs = links_of(ngram_sets)
    assert (1, 2) in similar_pairs and all(
        buckets[a] & buckets[b] for a, b in similar_pairs
    )
    assert any(0 not in buckets[a] for a, _ in similar_pairs)
    assert not any(buckets[n] for n in dissimilar_sets)


def test_finds_near_duplicates_among_documents_with_shared_passage(spark):
    texts = {
        n: f"{generate_prose(1000, 300)} {generate_prose(n, 20 + 6 * n)}"
        for n in range(30)
    }
    texts |= {100 + n: with_words_changed(texts[n], 50, 310) for n in range(0, 30, 4)}
    words_by_id = {n: text.split() for n, text in texts.items()}
    ngram_sets = {
        n: set(zip(*(words[offset:] for offset in range(5))))
        for n, words in words_by_id.items()
    }

    pairs_df = find_similar_pairs(documents(spark, texts), SimilarityConfig(crowd=3))

    assert_same_rows(pairs_df.select("doc_id", "other_id"), links_of(ngram_sets))


def test_leader_is_most_central_document_rather_than_smallest_id(any_scale):
    buckets = [(1, 5, 6, 7), (5, 7, 8), (2, 6, 7, 8), (20, 21)]
    rows = [(n, 1, bucket, len(ids)) for bucket, ids in enumerate(buckets) for n in ids]
    assert_same_rows(
        choose_leaders(make_df(any_scale, MEMBER_SCHEMA, rows)).select(
            "doc_id", "leader"
        ),
        [(n, 7) for n in (1, 2, 5, 6, 7, 8)] + [(20, 20), (21, 20)],
    )
