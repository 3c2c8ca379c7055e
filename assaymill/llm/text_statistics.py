"""Language-agnostic, document-level text statistics for quality filtering."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from assaymill.llm.arrays import (
    get_bytes_and_offsets,
    iter_chunks,
    find_runs,
    find_words,
    hash_pairs,
    hash_words,
    run_bounds,
)

# The ASCII characters of each class. Every other character counts as a lowercase letter.
_CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": string.whitespace,
    "punctuation": ".,;:'\"()-",
    "symbol": "!#$%&*+/<=>?@[\\]^_`{|}~",
}
STATISTICS = (
    *(f"{name}_share" for name in _CHARACTER_CLASSES),
    "n_words",
    "bytes_per_word",
    "words_per_line",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "distinct_line_share",
)
# Words up to this many bytes are mostly function words, which keyword lists lack.
_SHORT_WORD_LENGTH = 3


def text_statistics(text: Column) -> Column:
    """Return a struct of the doubles named in ``STATISTICS``. All are 0 for empty or null text."""
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return arrow_udf(_compute_statistics_array, schema)(coalesce(text, lit("")))


def _compute_statistics_array(texts: pa.Array) -> pa.Array:
    chunk_stats = [
        _compute_statistics(chunk["text"])
        for chunk in iter_chunks([pa.record_batch({"text": texts})])
    ]
    columns = [
        np.concatenate([stats[name] for stats in chunk_stats], dtype=float)
        for name in STATISTICS
    ]
    return pa.StructArray.from_arrays(columns, STATISTICS)


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    n_texts = len(texts)
    words = find_words(data, offsets)
    lines = find_runs(data != ord("\n"), offsets)
    n_words = np.diff(words.bounds)
    n_lines = np.diff(lines.bounds)
    word_rows, line_rows = (
        np.repeat(np.arange(n_texts), count) for count in (n_words, n_lines)
    )
    lengths = words.stops - words.starts
    hashes = hash_words(data, words)

    trigrams = hash_pairs(hash_pairs(hashes[:-2], hashes[1:-1]), hashes[2:])
    in_same_text = word_rows[:-2] == word_rows[2:]
    distinct_words, top_word_count = _count_values(hashes, word_rows, n_texts)
    distinct_trigrams, _ = _count_values(
        trigrams[in_same_text], word_rows[2:][in_same_text], n_texts
    )
    distinct_lines, _ = _count_values(hash_words(data, lines), line_rows, n_texts)

    per_word = 1 / np.maximum(n_words, 1)
    per_line = 1 / np.maximum(n_lines, 1)
    return _character_shares(data, offsets) | {
        "n_words": n_words,
        "bytes_per_word": np.bincount(word_rows, lengths, n_texts) * per_word,
        "words_per_line": n_words * per_line,
        "short_word_share": np.bincount(
            word_rows, lengths <= _SHORT_WORD_LENGTH, n_texts
        )
        * per_word,
        "distinct_word_share": distinct_words * per_word,
        "top_word_share": top_word_count * per_word,
        # The last two words do not start a trigram, so count them as distinct.
        "distinct_trigram_share": (distinct_trigrams + np.minimum(n_words, 2))
        * per_word,
        "distinct_line_share": distinct_lines * per_line,
    }


def _character_shares(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    byte_to_class = np.zeros(256, np.int64)
    for class_id, chars in enumerate(_CHARACTER_CLASSES.values()):
        byte_to_class[list(chars.encode())] = class_id
    # UTF-8 continuation bytes get their own class, which is excluded from the counts.
    byte_to_class[0x80:0xC0] = len(_CHARACTER_CLASSES)
    n_texts = len(offsets) - 1
    n_classes = len(_CHARACTER_CLASSES) + 1
    bins = (
        np.repeat(np.arange(n_texts) * n_classes, np.diff(offsets))
        + byte_to_class[data]
    )
    counts = np.bincount(bins, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )[:, :-1]
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return {f"{name}_share": share for name, share in zip(_CHARACTER_CLASSES, shares.T)}


def _count_values(
    hashes: np.ndarray, row_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct value count and the frequency of its most common value."""
    row_bits = np.uint64(n_texts.bit_length())
    shift = np.uint64(64) - row_bits
    keys = np.sort(row_indices.astype(np.uint64) << shift | hashes >> row_bits)
    offsets = run_bounds(keys)
    run_rows = (keys[offsets[:-1]] >> shift).astype(np.int64)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, run_rows, np.diff(offsets))
    return np.bincount(run_rows, minlength=n_texts), max_counts
