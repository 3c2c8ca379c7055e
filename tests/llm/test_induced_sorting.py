"""Tests that compare the external-memory structures and suffix sorter with pure Python sorting."""

import heapq
import os
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaymill.llm.external_memory import SpillConfig, PriorityQueue, Spool
from assaymill.llm.induced_sorting import suffix_array
from tests.llm.texts import generate_prose

symbols = st.lists(st.integers(0, 2) | st.integers(0, 40), max_size=9)
# Constant runs, periodic patterns and long monotonic runs are special cases in induced sorting.
repeated_runs = st.builds(
    lambda pattern, n_repeats: pattern * n_repeats, symbols, st.integers(1, 6)
)
monotonic_runs = st.builds(sorted, symbols, reverse=st.booleans())
texts = st.lists(repeated_runs | monotonic_runs, max_size=8).map(
    lambda parts: sum(parts, [])
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("spills")


@settings(deadline=None, max_examples=150)
@given(texts, st.sampled_from([8, 64, 10_000]), st.integers(1, 50))
def test_suffix_and_lcp_arrays_match_brute_force(folder, text, memory_rows, chunk_size):
    chunks = [
        np.array(text[i : i + chunk_size]) for i in range(0, len(text), chunk_size)
    ]
    actual = np.concatenate(
        list(suffix_array(SpillConfig(folder.as_uri(), memory_rows), chunks))
    )

    suffix_order = sorted(range(len(text)), key=lambda pos: text[pos:])
    common_prefixes = [
        os.path.commonprefix([text[a:], text[b:]])
        for a, b in zip([len(text), *suffix_order], suffix_order)
    ]
    assert actual.tolist() == [
        [pos, len(prefix)] for pos, prefix in zip(suffix_order, common_prefixes)
    ]


def test_sorts_large_text_within_memory_budget(tmp_path):
    text = (generate_prose(1, 15_000) + generate_prose(2, 4_000) * 2).encode()
    chunks = np.array_split(np.frombuffer(text, np.uint8), 1000)
    actual = np.empty((len(text), 2), np.int64)
    offset = 0

    tracemalloc.start()
    for block in suffix_array(SpillConfig(tmp_path.as_uri(), memory_rows=2048), chunks):
        actual[offset : (offset := offset + len(block))] = block
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert peak_bytes < len(text) * 64 / 3 and not list(tmp_path.iterdir())
    assert sorted(actual[:, 0]) == list(range(len(text)))
    for prev_pos, (pos, lcp) in zip(actual[:, 0].tolist(), actual[1:].tolist()):
        assert text[prev_pos : prev_pos + lcp] == text[pos : pos + lcp]
        assert (
            text[prev_pos + lcp : prev_pos + lcp + 1] < text[pos + lcp : pos + lcp + 1]
        )


def test_priority_queue_keeps_stable_order_when_spilling(tmp_path):
    rng, heap = np.random.default_rng(1), []
    queue = PriorityQueue(SpillConfig(tmp_path.as_uri(), memory_rows=20))
    for step in range(300):
        sorted_run = np.column_stack(
            [np.sort(rng.integers(0, 30, 9)), 9 * step + np.arange(9)]
        )
        queue.push(sorted_run)
        for row in sorted_run.tolist():
            heapq.heappush(heap, row)
        assert queue.peek(6)[:4].tolist() == [heapq.heappop(heap) for _ in range(4)]
        queue.skip(4)
    assert list(tmp_path.iterdir())
    assert np.concatenate(list(queue.drain())).tolist() == sorted(heap)


def test_spool_reads_backwards_across_memory_and_disk(tmp_path):
    rows = np.arange(202).reshape(-1, 2)
    spool = Spool(
        SpillConfig(tmp_path.as_uri(), memory_rows=35), np.array_split(rows, 10)
    )
    assert np.concatenate(list(spool.backwards())).tolist() == rows[::-1].tolist()
