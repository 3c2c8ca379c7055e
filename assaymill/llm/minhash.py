"""Word n-gram sets and their banded MinHash signatures for locality-sensitive hashing (LSH).

Based on Broder, "On the Resemblance and Containment of Documents" (1997), and chapter 3 of
Leskovec, Rajaraman and Ullman, "Mining of Massive Datasets".
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, lower

from assaymill.errors import UsageError
from assaymill.llm.arrays import (
    get_bytes_and_offsets,
    iter_chunks,
    expand_counts,
    find_words,
    hash_pairs,
    hash_words,
    mix,
    counts_to_offsets,
    run_bounds,
)

# Large sets are permuted in slices of this many n-grams.
_SLICE_SIZE = 2048


class Banding(NamedTuple):
    """LSH parameters: sets are candidates if all ``rows`` hashes match in any of the ``bands``."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard ``similarity`` are candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    raise UsageError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def with_ngram_sets(texts: DataFrame, n: int) -> DataFrame:
    """Replace the non-null ``text`` with ``grams``, the sorted 64-bit hashes of its word n-grams.

    Text is lowercased and split on ASCII whitespace. Fewer than ``n`` words form a single n-gram.
    """
    schema = (
        texts.drop("text").withColumn("grams", lit(None).cast("array<long>")).schema
    )
    return _lower_case(texts).mapInArrow(partial(_append_ngram_sets, n), schema)


def sketches(texts: DataFrame, n: int, banding: Banding) -> DataFrame:
    """Return the n-gram set ``size``, 128-bit ``digest`` and LSH ``bands`` for each ``doc_id``."""
    schema = "doc_id long, size long, digest binary, bands array<long>"
    return _lower_case(texts).mapInArrow(partial(_sketch, n, banding), schema)


def _lower_case(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", lower("text"))


def _hash_ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    words = find_words(data, offsets)
    n_words = np.diff(words.bounds)
    # Zero-pad each text so that one with fewer than n words still forms a complete n-gram.
    starts = counts_to_offsets(n_words + n)
    text_indices, word_positions = expand_counts(n_words)
    padded = np.zeros(starts[-1], np.uint64)
    padded[starts[text_indices] + word_positions] = hash_words(data, words)
    ngrams = reduce(
        hash_pairs, (padded[shift : len(padded) - n + shift] for shift in range(n))
    )

    counts = np.maximum(n_words - n + 1, n_words > 0)
    sorted_ngrams = (
        np.sort(ngrams[start : start + count]) for start, count in zip(starts, counts)
    )
    return [values[run_bounds(values)[:-1]] for values in sorted_ngrams]


def _to_list_array(values: np.ndarray, sizes: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(counts_to_offsets(sizes), values.view(np.int64))


def _append_ngram_sets(
    n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        ngram_sets = _hash_ngram_sets(chunk["text"], n)
        ngrams = _to_list_array(
            np.concatenate(ngram_sets), [len(hashes) for hashes in ngram_sets]
        )
        yield chunk.drop_columns("text").append_column("grams", ngrams)


def _sketch(
    n: int, banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # The n-gram hashes are well mixed, so multiplying by an odd number is an adequate permutation.
    seeds = mix(np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64))
    multipliers = (seeds.astype(np.uint32) | 1)[:, None]
    for chunk in iter_chunks(batches):
        ngram_sets = _hash_ngram_sets(chunk["text"], n)
        signatures = np.full((len(ngram_sets), len(seeds)), 2**32 - 1, np.uint32)
        for signature, ngrams in zip(signatures, ngram_sets):
            for start, stop in pairwise(
                range(0, len(ngrams) + _SLICE_SIZE, _SLICE_SIZE)
            ):
                permuted = multipliers * ngrams[start:stop].astype(np.uint32)
                np.minimum(signature, permuted.min(axis=1), out=signature)
        band_rows = np.split(signatures.astype(np.uint64), banding.rows, axis=1)
        band_hashes = reduce(hash_pairs, band_rows, seeds[: banding.bands])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "size": [len(ngrams) for ngrams in ngram_sets],
                "digest": [xxhash.xxh3_128_digest(ngrams) for ngrams in ngram_sets],
                "bands": _to_list_array(
                    band_hashes.ravel(), [banding.bands] * len(ngram_sets)
                ),
            }
        )
