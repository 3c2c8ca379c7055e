"""Test suffix-array deduplication against brute-force counts of byte and word windows."""

import random
from collections import Counter
from itertools import groupby

import pytest

from assaymill.llm.corpus import read_corpus_table
from assaymill.llm.suffix_dedup import (
    ShardingConfig,
    remove_repeated_bytes,
    find_repeated_word_spans,
    remove_repeated_passages,
)
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.texts import documents, generate_prose, with_clashing_columns


def assert_removal_matches_brute_force(docs_df, size, sharding=ShardingConfig()):
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text in collect_tuples(docs_df.select("doc_id", "text"))
    }
    window_counts = Counter(
        hash(x[i : i + size]) for x in texts.values() for i in range(len(x) - size + 1)
    )
    expected = []
    for doc_id, text in texts.items():
        is_removed = [False] * len(text)
        for i in range(len(text) - size + 1):
            if window_counts[hash(text[i : i + size])] > 1:
                is_removed[i : i + size] = [True] * size
        remaining_bytes = bytes(
            byte for byte, removed in zip(text, is_removed) if not removed
        )
        n_spans = sum(removed for removed, _ in groupby(is_removed))
        expected.append((doc_id, len(text), sum(is_removed), n_spans, remaining_bytes))

    actual_df = remove_repeated_bytes(docs_df, size, sharding)
    assert_same_rows(
        actual_df.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept"),
        expected,
    )


def assert_word_spans_match_brute_force(docs_df, size, sharding=ShardingConfig()):
    texts = {
        doc_id: tuple((text or "").encode().split())
        for doc_id, text in collect_tuples(docs_df.select("doc_id", "text"))
    }
    window_counts = Counter(
        x[i : i + size] for x in texts.values() for i in range(len(x) - size + 1)
    )
    expected = []
    for doc_id, words in texts.items():
        spans = []
        for i in range(len(words) - size + 1):
            if window_counts[words[i : i + size]] > 1:
                start = spans.pop()[0] if spans and i <= spans[-1][1] else i
                spans.append((start, i + size))
        expected += [(doc_id, *span) for span in spans]

    actual_df = find_repeated_word_spans(docs_df, size, sharding).rows
    assert expected
    assert_same_rows(actual_df.selectExpr("doc_id", "inline(spans)"), expected)


def test_byte_dedup_on_sample_corpus(spark, small_data):
    assert_removal_matches_brute_force(
        read_corpus_table(spark, small_data, "documents"), 400
    )


def test_byte_dedup_handles_boundary_lengths_overlaps_and_long_texts(any_scale):
    at_limit = generate_prose(1, 99)[:400]
    below_limit = generate_prose(2, 99)[:399]
    split_text = generate_prose(3, 99)[:500]
    long_text = generate_prose(4, 15_000)
    texts = [
        f"<{at_limit}>",
        f"[{at_limit}]",
        f"<{below_limit}>",
        f"[{below_limit}]",
        split_text[:250],
        split_text[250:],
        split_text,
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "xyz" * 500,
        long_text + long_text[32_500:33_100],
        long_text[65_400:66_000],
    ]
    assert_removal_matches_brute_force(
        documents(any_scale, enumerate([*texts, None, ""])), 400
    )


@pytest.mark.parametrize(
    ("size", "sharding"),
    [
        (1, ShardingConfig()),
        (13, ShardingConfig(symbols=2000, memory_rows=256)),
        (13, ShardingConfig(symbols=60)),
    ],
    ids=["single bytes", "spilling shards", "crowded anchors"],
)
def test_byte_dedup_on_two_letter_alphabet(spark, size, sharding):
    rng = random.Random(size)
    texts = ["".join(rng.choices("ab", [5, 1], k=rng.randrange(70))) for _ in range(30)]
    assert_removal_matches_brute_force(
        documents(spark, enumerate([*texts, "é", "ü"])), size, sharding
    )


def test_word_spans_handle_boundary_lengths_whitespace_and_long_texts(any_scale):
    at_limit = generate_prose(1, 50, "el")
    below_limit = generate_prose(2, 49)
    split_words = generate_prose(3, 60).split()
    long_doc = generate_prose(4, 40_000).split()
    texts = [
        f"< {at_limit} >",
        at_limit.replace(" ", "\r\n\t"),
        f"< {below_limit} >",
        f"[ {below_limit} ]",
    ]
    texts += map(
        " ".join,
        [
            split_words[:30],
            split_words[30:],
            split_words,
            long_doc + long_doc[32_300:32_900],
        ],
    )
    texts += ["a " * 50, "b " * 51, "x y z " * 100, None, "", " \n"]
    assert_word_spans_match_brute_force(documents(any_scale, enumerate(texts)), 50)


@pytest.mark.parametrize(
    "sharding",
    [ShardingConfig(symbols=2000, memory_rows=256), ShardingConfig(symbols=60)],
    ids=["spilling shards", "crowded anchors"],
)
def test_word_spans_on_two_word_vocabulary(spark, sharding):
    rng = random.Random(13)
    texts = [
        " ".join(rng.choices(["a", "bé"], [5, 1], k=rng.randrange(70)))
        for _ in range(30)
    ]
    assert_word_spans_match_brute_force(
        documents(spark, enumerate(texts)), 13, sharding
    )


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = generate_prose(1, 80)
    # In UTF-8, Ã and Ń share their second byte, and é and è share their first byte.
    rows = [
        (1, f"one Ã{passage}é."),
        (2, f"two Ń{passage}è!"),
        (3, f"\n{passage}"),
        (4, None),
    ]
    rows += [
        (5, " "),
        (6, generate_prose(2, 90)),
        (6, generate_prose(2, 90)),
        (None, generate_prose(2, 90)),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))

    deduplicated_df = remove_repeated_passages(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    expected = {1: "one .", 2: "two !", 4: None, 5: " ", 6: generate_prose(2, 90)}
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "spans"),
        [(*row, "mine") for row in expected.items()],
    )
