"""NumPy views of Arrow text columns, and executor-side hashing of words and windows."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

# Texts are processed in chunks of about this size to bound task memory. A longer text is never
# split, so its memory use is proportional to its length.
CHUNK_BYTES = 2**21
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# An odd constant with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# The two multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Longer words are rare enough to be hashed individually.
_SHORT_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``CHUNK_BYTES``, unless the session already sets a limit.

    Several copies of a batch are held off-heap, where Spark cannot spill them.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


def release_memory() -> None:
    """Release unused Arrow pool memory, which a reused Python worker would otherwise retain."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches``, each with about ``max_bytes`` of the non-null ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        for start, stop in pairwise(
            run_bounds(counts_to_offsets(sizes)[:-1] // max_bytes)
        ):
            yield batch.slice(start, stop - start)
    release_memory()


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's bytes and value offsets, including the end offset."""
    large_binary = column.cast(pa.large_binary())
    _, offsets_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose n-th value is ``data[offsets[n] : offsets[n + 1]]``."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``counts`` with a leading zero."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and position within the group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit ``values``."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return mix(first * GOLDEN_RATIO_64 + second)


def powers(base: int, count: int) -> np.ndarray:
    """Return ``base`` raised to the powers 1, 2, ..., ``count``, modulo 2**64."""
    return np.cumprod(np.full(count, base, np.uint64))


class RollingHash:
    """Polynomial rolling hash over any range of a sequence of up to ``capacity`` symbols.

    Adversarial text can force collisions, so use it only to find candidate matches, never to
    decide what to remove.
    """

    def __init__(self, capacity: int) -> None:
        self._up = powers(int(GOLDEN_RATIO_64), capacity)
        self._down = (
            powers(pow(int(GOLDEN_RATIO_64), -1, 2**64), capacity) * _MIX_MULTIPLIERS[0]
        )

    def prefixes(self, symbols: np.ndarray) -> np.ndarray:
        """Compute the prefix hashes of ``symbols`` for use with :meth:`between`."""
        prefix_hashes = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._up[: len(symbols)], out=prefix_hashes[1:])
        return prefix_hashes

    def between(
        self,
        prefix_hashes: np.ndarray,
        starts: np.ndarray | slice,
        stops: np.ndarray | slice,
    ) -> np.ndarray:
        """Return the hashes of the half-open ranges ``[starts, stops)``."""
        return (prefix_hashes[stops] - prefix_hashes[starts]) * self._down[starts]


class WordSpans(NamedTuple):
    """Word spans of consecutive texts. Text n has the spans ``bounds[n] : bounds[n + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


def find_runs(mask: np.ndarray, text_offsets: np.ndarray) -> WordSpans:
    """Find the maximal runs of true values in ``mask``, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[text_offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    stops = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return WordSpans(starts, stops, np.searchsorted(starts, text_offsets))


def find_words(data: np.ndarray, text_offsets: np.ndarray) -> WordSpans:
    """Find the byte spans delimited by ASCII whitespace (space, tab through carriage return)."""
    return find_runs((data != 32) & ((data < 9) | (data > 13)), text_offsets)


def hash_words(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each whole word, processing eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = words.stops - words.starts
    hashes = mix(lengths.astype(np.uint64))
    hashes = mix(
        hashes ^ (uint64_view[words.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )

    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        block = (
            uint64_view[words.starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[words.starts[i] : words.stops[i]])
    return hashes
