"""Test level-wise window doubling against a brute-force lookup of every window."""

import random
from collections import Counter

import pytest

from assaymill.llm import substring_dedup
from assaymill.llm.substring_dedup import longest_repeats, remove_repeated_windows
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.texts import documents, generate_prose, with_clashing_columns

rng = random.Random(1)
WORDS = {
    doc_id: rng.choices(["a", "b", "A"], [12, 4, 1], k=rng.randrange(80))
    for doc_id in rng.sample(range(-99, 99), 50)
}


def sliding_windows(words, size):
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def make_partitioned_documents(spark):
    return documents(
        spark, {doc_id: " ".join(words) for doc_id, words in WORDS.items()}
    ).repartition(4)


@pytest.mark.parametrize(
    ("session", "size", "first_level"),
    [("spark", 13, 4), ("at_scale", 8, 1), ("spark", 1, 4)],
)
def test_removes_windows_seen_in_earlier_documents(
    request, monkeypatch, session, size, first_level
):
    monkeypatch.setattr(substring_dedup, "_WINDOWS_PER_ROUTE", 100)
    expected, seen = [], set()
    for doc_id, words in sorted(WORDS.items()):
        starts = [
            i for i, window in enumerate(sliding_windows(words, size)) if window in seen
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(size)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        expected.append((doc_id, len(words), len(removed_positions), remaining_words))
        seen.update(sliding_windows(words, size))

    actual_df = remove_repeated_windows(
        make_partitioned_documents(request.getfixturevalue(session)), size, first_level
    )

    assert_same_rows(
        [(*row[:3], row[3].split()) for row in collect_tuples(actual_df)], expected
    )


def test_preserves_whitespace_and_handles_nulls_and_duplicate_rows(spark):
    passage = generate_prose(1, 13)
    short_passage = generate_prose(2, 12)
    long_text = generate_prose(3, 50_000)
    rows = [
        (1, f"{passage} {passage} | {short_passage}"),
        (2, f" Title\n\n{passage}\n{short_passage}\tend "),
    ]
    rows += [
        (3, f"{long_text} {passage}"),
        (3, f"{long_text} {passage}"),
        (4, None),
        (None, long_text),
    ]
    assert_same_rows(
        remove_repeated_windows(with_clashing_columns(documents(spark, rows))),
        [
            (1, 39, 0, rows[0][1]),
            (2, 27, 13, f" Title\n\n{short_passage}\tend "),
            (3, 50_013, 13, f"{long_text} "),
            (4, 0, 0, ""),
        ],
    )


def test_window_size_doubles_until_no_window_repeats(spark):
    expected = dict.fromkeys(WORDS, 0)
    for size in (4, 8, 16, 32, 64):
        counts = Counter(
            window
            for words in WORDS.values()
            for window in sliding_windows(words, size)
        )
        for doc_id, words in WORDS.items():
            if any(counts[window] > 1 for window in sliding_windows(words, size)):
                expected[doc_id] = size
    assert_same_rows(
        longest_repeats(make_partitioned_documents(spark)), expected.items()
    )
    assert longest_repeats(documents(spark, [])).isEmpty()
