"""Tests that compare winnowing with a brute-force sliding window search."""

import random

import pytest
from pyspark.sql.functions import lit, sequence, transform, xxhash64

from assaymill.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.texts import documents, generate_prose, with_clashing_columns
from tests.tables import make_df

BENCHMARK_SCHEMA = "item_id long, text string"


def search(words, items, window):
    matched_positions, matched_item_ids = set(), set()
    for item_id, item in enumerate(items):
        size = min(len(item), window)
        windows = [item[i : i + size] for i in range(len(item) - size + 1) if size]
        for start in (i for i in range(len(words)) if words[i : i + size] in windows):
            matched_positions.update(range(start, start + size))
            matched_item_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(
    ("session", "window"), [("spark", 10), ("spark", 3), ("at_scale", 10)]
)
def test_finds_every_matching_window_despite_hash_ties(request, session, window):
    spark = request.getfixturevalue(session)
    rng = random.Random(window)
    texts = [
        rng.choices("abc", [20, 20, 1], k=size) for size in (*range(14), *[120] * 20)
    ]
    items = [["c"], *(rng.choices("ab", k=size) for size in (0, *range(5, 13), 25, 40))]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = make_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))

    contamination_df = find_contamination(docs, benchmark, window).drop("spans")

    assert_same_rows(
        contamination_df,
        [(n, *search(words, items, window)) for n, words in enumerate(texts)],
    )


def test_fingerprints_are_sparse_and_cover_every_window(spark):
    hashes = transform(sequence(lit(1), lit(5000)), lambda word: xxhash64(word))
    (fingerprints,) = spark.range(1).select(winnow(hashes, 10)).first()
    assert [
        i
        for fingerprint in fingerprints
        for i in range(fingerprint.first, fingerprint.last + 1)
    ] == list(range(4991))
    assert len(fingerprints) == pytest.approx(5000 * 2 / 7, rel=0.1)


def test_reports_spans_and_handles_edge_case_items_and_documents(spark):
    question = "one two three four five six seven eight nine ten"
    rows = [
        (1, f"{generate_prose(1, 40_000)} {question.upper().replace(' ', ',_')}!"),
        (2, question.removesuffix(" ten")),
        (3, "ÉTÉ or été"),
        (3, "ÉTÉ or été"),
        (4, None),
        (None, question),
    ]
    items = [
        (10, question),
        (9, question),
        (9, question),
        (None, "été"),
        (5, None),
        (6, "..."),
    ]
    docs, benchmark = map(
        with_clashing_columns,
        (documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items)),
    )

    assert sorted(collect_tuples(find_contamination(docs, benchmark))) == [
        (1, 40_010, 10, [{"start": 40_000, "stop": 40_010}], ["10", "9"]),
        (2, 9, 0, [], []),
        (3, 3, 1, [{"start": 2, "stop": 3}], []),
        (4, 0, 0, [], []),
    ]
    assert_same_rows(
        drop_contaminated(docs, benchmark), docs.filter("doc_id IN (2, 4)")
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4
