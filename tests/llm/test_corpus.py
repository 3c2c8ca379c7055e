"""Tests for edge-case row handling and shared operator helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from assaymill.llm.arrays import (
    CHUNK_BYTES,
    get_bytes_and_offsets,
    iter_chunks,
    find_words,
    hash_words,
)
from assaymill.llm.corpus import deduplicate_by_id
from assaymill.llm.expressions import merge_spans
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.texts import documents
from tests.tables import make_df


def test_deduplicates_by_id_and_drops_null_ids(any_scale):
    rows = [
        (1, "b"),
        (1, "a", "fr"),
        (1, "a", "en"),
        (2, "c"),
        (2, None),
        (None, "d"),
        (3, "e"),
    ]
    deduplicated_df = deduplicate_by_id(documents(any_scale, [*rows, *rows, (4, "f")]))
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "lang"),
        [(1, "a", "en"), (2, None, None), (3, "e", None), (4, "f", None)],
    )


def test_unique_ids_do_not_shuffle_texts(spark):
    assert "Exchange" not in get_physical_plan(
        deduplicate_by_id(documents(spark, {1: "a", 2: "b"}))
    )


def test_duplicate_ids_do_not_add_shuffle_to_downstream_plans(any_scale):
    deduplicated_df = deduplicate_by_id(
        documents(any_scale, [(1, "a"), (1, "b"), (2, "c")])
    )
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)


def test_merges_overlapping_nested_and_adjacent_spans(spark):
    spans_df = make_df(
        spark, "start int, stop int", [(0, 9), (2, 3), (9, 10), (12, 14), (11, 13)] * 2
    )
    assert spans_df.agg(merge_spans()).first()[0] == [(0, 10), (11, 14)]


def test_chunks_are_bounded_without_splitting_texts():
    sizes = [CHUNK_BYTES // 2] * 3 + [3 * CHUNK_BYTES, 0, 1]
    batch = pa.record_batch({"text": ["x" * size for size in sizes]})
    assert [len(chunk) for chunk in iter_chunks([batch, batch[:0]])] == [2, 2, 2]


@given(
    st.lists(
        st.lists(st.sampled_from([" ", "\n", "\0", "a", "é", "long" * 5])).map("".join)
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    data, offsets = get_bytes_and_offsets(pa.array(["passed over", *texts])[1:])
    word_spans = find_words(data, offsets)
    words = [
        data[start:stop].tobytes()
        for start, stop in zip(word_spans.starts, word_spans.stops)
    ]
    assert words == [word for text in texts for word in text.encode().split()]
    assert np.diff(word_spans.bounds).tolist() == [
        len(text.encode().split()) for text in texts
    ]
    hashes = hash_words(data, word_spans).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))
