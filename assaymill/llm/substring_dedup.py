"""Substring deduplication of word sequences using prefix doubling.

Based on Karp, Miller and Rosenberg, "Rapid Identification of Repeated Patterns in Strings, Trees
and Arrays" (1972). A window can only be a duplicate if both of its halves are. Each level therefore
compares only the windows whose halves were marked at the previous level, using a hash combined from
the hashes of those halves. Doubling stops when no candidates remain or at the target length.

Between levels, each document has a bitmap with one bit per word. Within a level, windows are
deduplicated map-side and shuffled in packed binary columns, many per row. They are deduplicated
again reduce-side, so a passage shared by a third of all documents takes no more memory than any
other. In the shuffled rows, ``route`` is the shuffle bucket, ``names`` holds the window hashes and
``places`` holds their word positions.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

from assaymill.llm.arrays import (
    WordSpans,
    binary_column,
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
from assaymill.llm.corpus import select_document_texts
from assaymill.operators.joins import Lookup
from assaymill.sources.scratch import keeping_last_table, materialize

# Target number of windows per shuffle bucket.
_WINDOWS_PER_ROUTE = 2**20
# Rough estimate, used only to choose the number of shuffle buckets for the first level.
_BYTES_PER_WORD = 5


def remove_repeated_windows(
    docs: DataFrame, n_words: int = 13, first_level: int = 4
) -> DataFrame:
    """Remove every window of ``n_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    on the original input. Doubling starts at ``first_level`` words, since nearly all shorter
    windows repeat; this does not affect the result. Windows are considered equal if their 64-bit
    hashes and shuffle buckets match.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text`` for each document.
    Words are removed along with their trailing whitespace. Null text is treated as empty, null and
    duplicate ids follow :func:`~assaymill.llm.corpus.deduplicate_by_id`, and other columns are
    ignored.
    """
    texts = select_document_texts(docs)
    shorter_lengths = takewhile(
        lambda length: length < n_words, _doubling_lengths(first_level)
    )
    levels = [
        *(_Level(length) for length in shorter_lengths),
        _Level(n_words, spare_first=True),
    ]
    with keeping_last_table(docs.sparkSession):
        *_, (_, marks) = _run_levels(texts, iter(levels))
    return _with_marks(texts, marks).mapInArrow(
        partial(_remove_marked_windows, n_words),
        "doc_id long, n_words long, n_removed long, text string",
    )


def longest_repeats(docs: DataFrame, first_level: int = 4) -> DataFrame:
    """Find each document's longest repeated window by doubling until no duplicates remain.

    Returns ``doc_id`` and ``repeat_words``: the largest length among ``first_level`` times 1, 2,
    4, ... at which one of the document's windows occurs elsewhere, including in the same document,
    or 0 if there is none. Nulls and duplicate ids are handled as in :func:`remove_repeated_windows`.
    """
    texts = select_document_texts(docs)
    repeat_lengths = texts.select("doc_id", lit(0).alias("length"))
    with keeping_last_table(docs.sparkSession):
        levels = (
            _Level(length, is_reported=True)
            for length in _doubling_lengths(first_level)
        )
        for level, marks in _run_levels(texts, levels):
            repeat_lengths = repeat_lengths.union(
                marks.rows.select("doc_id", lit(level.length))
            )
        longest = repeat_lengths.groupBy("doc_id").agg(
            F.max("length").alias("repeat_words")
        )
        return materialize(longest, "longest-repeats")


class _Level(NamedTuple):
    """A doubling pass that marks duplicate windows of ``length`` words.

    With ``spare_first``, occurrences in the document with the smallest id are left unmarked.
    """

    length: int
    spare_first: bool = False
    is_reported: bool = False

    @property
    def name_type(self) -> type:
        """The hash dtype. 32 bits suffice if a collision only keeps a candidate one more level."""
        return np.uint64 if self.spare_first or self.is_reported else np.uint32


class _Windows(NamedTuple):
    names: np.ndarray
    docs: np.ndarray
    places: np.ndarray

    def take(self, indices: np.ndarray) -> "_Windows":
        return _Windows(*(column[indices] for column in self))


def _doubling_lengths(first: int) -> Iterator[int]:
    return (first * 2**step for step in count())


def _run_levels(
    texts: DataFrame, levels: Iterator[_Level]
) -> Iterator[tuple[_Level, Lookup]]:
    """Yield each level with its ``marks`` table, stopping after the first level with no marks."""
    n_windows = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    candidate_docs, half = texts, 0
    for level in levels:
        n_routes = n_windows // _WINDOWS_PER_ROUTE + 1
        # Sort so that a retried task deduplicates the same windows as the original attempt.
        marks = Lookup.of(
            candidate_docs.sortWithinPartitions("doc_id")
            .mapInArrow(
                partial(_emit_candidates, level, half, n_routes),
                "route long, names binary, docs binary, places binary",
            )
            .groupBy("route")
            .applyInArrow(
                _make_candidate_resolver(level, n_routes),
                "route long, docs binary, places binary",
            )
            .groupBy("route")
            .applyInArrow(
                _build_mark_bitmaps, "doc_id long, n_marks long, marks binary"
            )
        )
        yield level, marks
        if not (n_windows := marks.rows.agg(F.sum("n_marks")).first()[0]):
            return
        candidate_docs = marks.attach(texts, ["doc_id"], "doc_id")
        half = level.length


def _with_marks(texts: DataFrame, marks: Lookup) -> DataFrame:
    marked = marks.attach(texts, ["doc_id"], "doc_id", "left")
    return marked.withColumn("marks", coalesce("marks", lit(b"")))


def _read_marks(chunk: pa.RecordBatch, words: WordSpans) -> np.ndarray:
    """Return a mask over the chunk's words that is true where a marked window starts."""
    bitmaps, offsets = get_bytes_and_offsets(chunk["marks"])
    set_bits = np.flatnonzero(np.unpackbits(bitmaps).view(bool))
    shifts = np.repeat(
        words.bounds[:-1] - 8 * offsets[:-1],
        np.diff(set_bits.searchsorted(8 * offsets)),
    )
    is_marked = np.zeros(len(words.starts), bool)
    is_marked[set_bits + shifts] = True
    return is_marked


def _half_window_names(
    names: np.ndarray, length: int, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the two possibly overlapping halves of each window, given word hashes in ``names``."""
    width = 1
    while 2 * width < length:
        names = hash_pairs(names[:-width], names[width:])
        width = 2 * width
    return names[starts], names[starts + length - width]


def _resolve_duplicate_windows(
    windows: _Windows, level: _Level
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of the duplicates within ``windows`` and of one representative per hash."""
    order = windows.names.argsort()
    offsets = run_bounds(windows.names[order])
    group_sizes = np.diff(offsets)
    if not level.spare_first:
        return order[np.repeat(group_sizes > 1, group_sizes)], order[offsets[:-1]]
    doc_ids = windows.docs[order]
    in_later_doc = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, offsets[:-1]), group_sizes
    )
    first_indices = order[~in_later_doc]
    return (
        order[in_later_doc],
        first_indices[run_bounds(windows.names[first_indices])[:-1]],
    )


def _pack_for_shuffle(
    windows: _Windows,
    indices: np.ndarray,
    hashes: np.ndarray,
    n_routes: int,
    fields: Sequence[str],
) -> pa.RecordBatch:
    """Pack the ``fields`` of the selected windows into one row per shuffle bucket, in text order.

    Text order makes the document ids highly compressible in the shuffle.
    """
    sorted_keys = np.sort(
        (hashes[indices] % np.uint64(n_routes)).view(np.int64) << 32 | indices
    )
    routes, indices = sorted_keys >> 32, sorted_keys & 0xFFFFFFFF
    offsets = run_bounds(routes)
    packed = {
        name: binary_column(getattr(windows, name)[indices], offsets) for name in fields
    }
    return pa.record_batch({"route": routes[offsets[:-1]], **packed})


def _pack_marks(windows: _Windows, marked: np.ndarray, n_routes: int) -> pa.RecordBatch:
    return _pack_for_shuffle(
        windows, marked, mix(windows.docs.view(np.uint64)), n_routes, ("docs", "places")
    )


def _unpack(batch: pa.RecordBatch, field: str, kind: type) -> np.ndarray:
    return get_bytes_and_offsets(batch[field])[0].view(kind)


def _emit_candidates(
    level: _Level, half: int, n_routes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each chunk, emit one candidate per hash, then known duplicates with null ``names``."""
    for chunk in iter_chunks(batches):
        data, offsets = get_bytes_and_offsets(chunk["text"])
        words = find_words(data, offsets)
        n_words = np.diff(words.bounds)
        row_indices, positions = expand_counts(n_words)
        starts = np.flatnonzero(positions + level.length <= n_words[row_indices])
        if half:
            is_marked = _read_marks(chunk, words)
            starts = starts[is_marked[starts] & is_marked[starts + level.length - half]]

        left, right = _half_window_names(hash_words(data, words), level.length, starts)
        doc_ids = chunk["doc_id"].to_numpy()[row_indices[starts]]
        windows = _Windows(
            hash_pairs(left, right), doc_ids, positions[starts].astype(np.int32)
        )
        marked, representatives = _resolve_duplicate_windows(windows, level)

        windows = windows._replace(names=windows.names.astype(level.name_type))
        yield _pack_for_shuffle(
            windows,
            representatives,
            hash_pairs(~right, left),
            n_routes,
            _Windows._fields,
        )
        marks = _pack_marks(windows, marked, n_routes)
        yield marks.add_column(1, "names", pa.nulls(len(marks), pa.binary()))


def _make_candidate_resolver(level: _Level, n_routes: int):
    def resolve_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Mark the duplicates in one shuffle bucket, retaining one representative per hash."""
        buffer: list[_Windows] = []
        n_buffered, limit = 0, _WINDOWS_PER_ROUTE

        def compact_buffer() -> pa.RecordBatch:
            windows = _Windows(*map(np.concatenate, zip(*buffer)))
            marked, representatives = _resolve_duplicate_windows(windows, level)
            buffer[:] = [windows.take(np.sort(representatives))]
            return _pack_marks(windows, marked, n_routes)

        for chunk in iter_chunks(batches, "docs"):
            yield chunk.filter(chunk["names"].is_null()).drop_columns("names")
            candidates = chunk.drop_null()
            dtypes = (level.name_type, np.int64, np.int32)
            buffer.append(
                _Windows(*map(partial(_unpack, candidates), _Windows._fields, dtypes))
            )
            if (n_buffered := n_buffered + len(buffer[-1].names)) > limit:
                yield compact_buffer()
                n_buffered = len(buffer[0].names)
                limit = max(limit, 2 * n_buffered)
        yield compact_buffer()

    return resolve_candidates


def _build_mark_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate marked positions into one bitmap per document."""
    parts = [
        (_unpack(batch, "docs", np.int64), _unpack(batch, "places", np.int32))
        for batch in batches
    ]
    doc_ids, positions = map(np.concatenate, zip(*parts))
    encoded = pa.array(doc_ids).dictionary_encode()
    doc_indices = encoded.indices.to_numpy()
    n_bytes = np.zeros(len(encoded.dictionary), np.int32)
    np.maximum.at(n_bytes, doc_indices, positions // 8 + 1)
    offsets = counts_to_offsets(n_bytes)
    bits = np.zeros(8 * offsets[-1], bool)
    bits[8 * offsets[doc_indices] + positions] = True
    yield pa.record_batch(
        {
            "doc_id": encoded.dictionary,
            "n_marks": np.add.reduceat(bits, 8 * offsets[:-1], dtype=np.int64),
            "marks": binary_column(np.packbits(bits), offsets),
        }
    )


def _remove_marked_windows(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        data, offsets = get_bytes_and_offsets(chunk["text"])
        words = find_words(data, offsets)
        n_words = np.diff(words.bounds)
        row_indices, positions = expand_counts(n_words)
        is_marked = _read_marks(chunk, words)

        # Only a representative may be marked, so propagate to equal windows in the same document.
        has_marks = np.diff(get_bytes_and_offsets(chunk["marks"])[1]) > 0
        starts = np.flatnonzero(
            (positions + length <= n_words[row_indices]) & has_marks[row_indices]
        )
        hashes = hash_pairs(
            *_half_window_names(hash_words(data, words), length, starts)
        )
        hashes = hash_pairs(hashes, row_indices[starts].astype(np.uint64))
        starts = starts[
            np.asarray(pc.is_in(hashes, pa.array(hashes[is_marked[starts]])))
        ]

        is_removed = _coverage_mask(starts, starts + length, len(row_indices))
        next_starts = np.minimum(
            np.append(words.starts, len(data))[1:], offsets[row_indices + 1]
        )
        spans = words.starts[is_removed], next_starts[is_removed]
        n_removed_bytes = np.bincount(
            row_indices[is_removed], spans[1] - spans[0], len(chunk)
        ).astype(np.int64)
        remaining = binary_column(
            data[~_coverage_mask(*spans, len(data))],
            offsets - counts_to_offsets(n_removed_bytes),
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": n_words,
                "n_removed": np.bincount(row_indices[is_removed], minlength=len(chunk)),
                "text": remaining.view(pa.string()),
            }
        )


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the ranges.

    Neither ``starts`` nor ``stops`` may contain duplicates.
    """
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] += 1
    deltas[stops] -= 1
    return deltas.cumsum(dtype=np.int32)[:-1] > 0
