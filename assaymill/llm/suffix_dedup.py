"""Deduplication of long repeated byte strings using sharded suffix arrays.

Implements the exact-substring deduplication of Lee et al., "Deduplicating Training Data Makes
Language Models Better" (2022). A suffix array of the whole corpus would have to be built on a
single node, so the corpus is sharded by content instead:

1. Each window of ``min_bytes`` has an anchor, or minimizer: its fixed-length substring with the
   lowest hash. Consecutive windows with the same anchor form a piece. Equal windows have equal
   anchors, so only pieces that share an anchor are compared, and no other text is shuffled.
2. Identical pieces are deduplicated by their 128-bit hash into one variant with a count.
3. Variants are partitioned into shards by anchor. Each shard is sorted by external induced sorting,
   and adjacent suffixes with a long enough common prefix identify the windows that variants share.
4. A skewed anchor, with too many variants for one shard, is split recursively with longer anchors.
   An anchor that spans the whole window has a single variant, so this handles passages of any
   frequency. Long variants are also split again, so only the regions where they differ are sorted.

The same steps find repeated passages measured in words, using each word's hash as a symbol.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    min_by,
    size,
    struct,
    substring,
    transform,
    when,
)

from assaymill.llm.arrays import (
    GOLDEN_RATIO_64,
    RollingHash,
    binary_column,
    get_bytes_and_offsets,
    iter_chunks,
    expand_counts,
    find_runs,
    find_words,
    hash_words,
    limit_arrow_batch_size,
    counts_to_offsets,
    release_memory,
)
from assaymill.llm.corpus import (
    join_doc_results,
    select_document_texts,
    deduplicate_by_id,
)
from assaymill.llm.expressions import (
    bind,
    indices,
    merge_spans,
    spans_or_empty,
    total_span_length,
)
from assaymill.llm.external_memory import SpillConfig, with_previous
from assaymill.llm.induced_sorting import suffix_array
from assaymill.operators.joins import Lookup
from assaymill.sources.files import qualify_path
from assaymill.sources.scratch import (
    keeping_last_table,
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)

# Number of windows processed at a time when choosing anchors, sized to fit in the CPU cache.
_SLAB_SIZE = 2**15
# Above this many anchor positions per window, splitting variants again is cheaper than sorting.
_MAX_SORTED_POSITIONS = 100
# A shard's alphabet consists of the 256 byte values, the end-of-piece separator, and then the
# symbol ids of anchors and words.
_END_OF_PIECE = 256
_N_NAMES = 2**30
# An odd step keeps symbol ids unique and scatters them; the sorter is slow on increasing sequences.
_NAME_STEP = int(GOLDEN_RATIO_64) * _N_NAMES >> 64 | 1


@dataclass(frozen=True)
class ShardingConfig:
    """Shard size and memory settings. They do not affect the results.

    ``symbols`` is the target shard size and the most that one anchor can contribute to a shard.
    Each queue or sequence of the sorter holds ``memory_rows`` 64-byte tuples in memory and spills
    the rest to the shared folder.
    """

    symbols: int = 2**20
    memory_rows: int = 2**18


@dataclass(frozen=True)
class _SplitConfig:
    window: int
    anchor: int
    symbol_bytes: int

    @property
    def places(self) -> int:
        """Anchor positions per window; also the window length with its anchor as one symbol."""
        return self.window - self.anchor + 1

    def symbols_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a binary column's symbols and offsets (each text's start, then the final end)."""
        data, offsets = get_bytes_and_offsets(texts)
        return data.view(f"u{self.symbol_bytes}"), offsets // self.symbol_bytes


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, sharding: ShardingConfig = ShardingConfig()
) -> Lookup:
    """Return the ``doc_id`` and repeated ``spans`` of each document that has any.

    A byte of the UTF-8 text is repeated if it lies in a substring of ``min_bytes`` that also occurs
    at another position, including in the same document and even if the two overlap. Substrings
    never cross document boundaries. Spans are the maximal runs of repeated bytes and cover all
    occurrences. Null text is treated as empty, null and duplicate ids follow
    :func:`~assaymill.llm.corpus.deduplicate_by_id`, and other columns are ignored.
    """
    texts = select_document_texts(docs).select(
        col("doc_id").alias("id"), col("text").cast("binary")
    )
    limit_arrow_batch_size(docs.sparkSession)
    with keeping_last_table(docs.sparkSession):
        return _repeated_spans(texts, min_bytes, sharding, symbol_bytes=1)


def find_repeated_word_spans(
    docs: DataFrame, min_words: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> Lookup:
    """Like :func:`find_repeated_spans`, with the minimum length and ``spans`` measured in words.

    This finds passages of many short words regardless of their byte length. Words are split on
    ASCII whitespace and compared by 64-bit hash.
    """
    limit_arrow_batch_size(docs.sparkSession)
    with keeping_last_table(docs.sparkSession):
        word_hashes = select_document_texts(docs).mapInArrow(
            _hash_texts, "id long, text binary"
        )
        return _repeated_spans(
            materialize(word_hashes, "words"), min_words, sharding, symbol_bytes=8
        )


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove the exact bytes found by :func:`find_repeated_spans`, even if that splits a character.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` and the ``kept`` bytes per document.
    """
    texts = select_document_texts(docs)
    with_spans = find_repeated_spans(texts, min_bytes, sharding).attach(
        texts, ["doc_id"], "doc_id", "left"
    )
    data = col("text").cast("binary")
    spans = spans_or_empty("spans")
    return with_spans.select(
        "doc_id",
        F.length(data).cast("long").alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        spans.alias("spans"),
        _remove_spans(data, spans, whole_characters=False).cast("binary").alias("kept"),
    )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove repeated spans from ``text``, preserving all other columns.

    A character is removed if any of its bytes is repeated. Documents left with only whitespace are
    dropped. Documents without repeated spans pass through unchanged, even if null or empty.
    """
    docs = deduplicate_by_id(docs)
    text = col("row.text")
    is_unchanged = isnull("spans")
    deduped_text = _remove_spans(
        text.cast("binary"), col("spans"), whole_characters=True
    )
    return (
        join_doc_results(docs, find_repeated_spans(docs, min_bytes, sharding))
        .withColumn(
            "row",
            col("row").withField(
                "text", when(is_unchanged, text).otherwise(deduped_text)
            ),
        )
        .filter(is_unchanged | text.rlike(r"\S"))
        .select("row.*")
    )


def _remove_spans(data: Column, spans: Column, whole_characters: bool) -> Column:
    """Concatenate the bytes of ``data`` outside the sorted ``spans`` into a string."""

    def concat_gaps(text_bytes: Column) -> Column:
        def align_boundary(offset: Column, step: int) -> Column:
            def is_char_start(position: Column) -> Column:
                return ~substring(text_bytes, position + 1, 1).between(
                    lit(b"\x80"), lit(b"\xbf")
                )

            candidates = (
                [offset + step * n for n in range(4)] if whole_characters else []
            )
            return coalesce(
                *(when(is_char_start(position), position) for position in candidates),
                offset,
            )

        def extract_gap(index: Column) -> Column:
            start = align_boundary(coalesce(get(spans, index - 1)["stop"], lit(0)), 1)
            stop = align_boundary(
                coalesce(get(spans, index)["start"], F.length(text_bytes)), -1
            )
            return substring(text_bytes, start + 1, stop - start).cast("string")

        return array_join(transform(indices(size(spans) + 1), extract_gap), "")

    return bind(data, concat_gaps)


def _repeated_spans(
    texts: DataFrame, window: int, sharding: ShardingConfig, symbol_bytes: int
) -> Lookup:
    ranges = _repeated_ranges(
        texts, _SplitConfig(window, window - window // 3, symbol_bytes), sharding
    )
    return Lookup.of(
        ranges.groupBy(col("id").alias("doc_id")).agg(merge_spans().alias("spans"))
    )


def _repeated_ranges(
    texts: DataFrame, cut: _SplitConfig, sharding: ShardingConfig
) -> DataFrame:
    """Return ranges (``id``, ``start``, ``stop``) covering the repeated windows of ``texts``."""
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, start int, length int, lead int, copies int, anchor long, variant binary"
    with keeping_last_table(texts.sparkSession):
        pieces = materialize(
            texts.mapInArrow(partial(_split_into_pieces, cut), schema), "pieces"
        )
        anchor_counts = pieces.groupBy("anchor").agg(F.sum("copies").alias("n"))
        shared_anchors = Lookup.of(anchor_counts.filter(col("n") > 1).select("anchor"))
        pieces = materialize(
            shared_anchors.attach(pieces, ["anchor"], "id"), "shared-pieces"
        )

    variants = materialize(
        pieces.groupBy("anchor", "variant", "length", "lead").agg(
            F.sum("copies").alias("copies"),
            F.min("id").alias("id"),
            min_by("start", "id").alias("start"),
        ),
        "variants",
    )
    singletons = variants.filter(col("copies") == 1)
    start, length = col("start"), col("length")
    shared_ranges = _find_cross_variant_ranges(texts, variants, cut, sharding).toDF(
        "variant", "from", "to"
    )
    singleton_ranges = singletons.join(shared_ranges.hint("merge"), "variant").select(
        "id", (start + col("from")).alias("start"), (start + col("to")).alias("stop")
    )
    # A duplicate piece is repeated in full. Copies collapsed into one row span consecutive windows.
    duplicate_pieces = Lookup.of(singletons.select("variant")).attach(
        pieces, ["variant"], "id", "left_anti"
    )
    stop = start + length + (col("copies") - 1) * (length - cut.window + 1)
    return singleton_ranges.union(duplicate_pieces.select("id", start, stop))


def _find_cross_variant_ranges(
    texts: DataFrame, variants: DataFrame, cut: _SplitConfig, sharding: ShardingConfig
) -> DataFrame:
    """Return ranges (variant, start, stop) covering the windows shared by different variants."""
    n_symbols = col("length") - cut.anchor + 2
    needs_comparison = (count("*") > 1) & (F.min("copies") == 1)
    is_oversized = (F.sum(n_symbols) > sharding.symbols) | lit(
        cut.places > _MAX_SORTED_POSITIONS
    )
    anchors = variants.groupBy("anchor").agg(
        needs_comparison.alias("is_contested"),
        (is_oversized & lit(cut.places > 1)).alias("is_crowded"),
    )
    candidates = Lookup.of(anchors.filter("is_contested")).attach(
        variants, ["anchor"], "variant"
    )
    candidate_list = collect_list(
        struct("anchor", "variant", "start", "length", "lead", "is_crowded")
    )
    candidates_by_id = Lookup.of(
        candidates.groupBy("id").agg(candidate_list.alias("wanted"))
    )

    def with_text(data: Column) -> Column:
        def add_text_field(variant: Column) -> Column:
            start, length = (
                variant[name] * cut.symbol_bytes for name in ("start", "length")
            )
            return variant.withField("text", substring(data, start + 1, length))

        return transform("wanted", add_text_field)

    needs_split = col("is_crowded")
    variant_texts, metrics = materialize_with_metrics(
        candidates_by_id.attach(texts, ["id"], "id").select(
            inline(bind(col("text"), with_text))
        ),
        "contested-variants",
        symbols=F.sum(when(~needs_split, n_symbols)),
        crowded=count_if(needs_split),
    )
    spark = texts.sparkSession
    spill_config = SpillConfig(
        qualify_path(spark, create_scratch_folder(spark, "spills")),
        sharding.memory_rows,
    )
    n_shards = metrics["symbols"] // sharding.symbols + 1
    ranges = (
        variant_texts.filter(~needs_split)
        .repartition(n_shards, "anchor")
        .select("variant", "lead", "text")
        .mapInArrow(
            partial(_sort_shard, cut, spill_config), "id binary, start int, stop int"
        )
    )
    if not metrics["crowded"]:
        return ranges
    texts_to_split = variant_texts.filter(needs_split).select(
        col("variant").alias("id"), "text"
    )
    finer_config = replace(cut, anchor=cut.anchor + cut.places // 2)
    return ranges.union(_repeated_ranges(texts_to_split, finer_config, sharding))


def _hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each text as the sequence of its word hashes."""
    for chunk in iter_chunks(batches):
        data, offsets = get_bytes_and_offsets(chunk["text"])
        words = find_words(data, offsets)
        hashes = binary_column(hash_words(data, words), words.bounds)
        yield pa.record_batch({"id": chunk["doc_id"], "text": hashes})


def _choose_anchors(data: np.ndarray, cut: _SplitConfig) -> tuple[np.ndarray, ...]:
    """Return the window indices where the anchor changes, and each new anchor's start and hash."""
    hasher = RollingHash(_SLAB_SIZE + cut.window)
    # Store the position in the low bits of each hash so that ties go to the leftmost anchor.
    positions = np.arange(_SLAB_SIZE + cut.places, dtype=np.uint64)
    position_mask = np.uint64(2 ** len(positions).bit_length() - 1)
    results, last_anchor = [], -1
    for base in range(0, len(data) - cut.window + 1, _SLAB_SIZE):
        slab = data[base : base + _SLAB_SIZE + cut.window - 1]
        n_anchors = len(slab) - cut.anchor + 1
        hashes = hasher.between(
            hasher.prefixes(slab), slice(n_anchors), slice(cut.anchor, None)
        )
        minima = hashes & ~position_mask | positions[:n_anchors]
        width = 1
        while step := min(width, cut.places - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        anchor_starts = (minima & position_mask).view(np.int64)
        changes = np.flatnonzero(
            np.diff(anchor_starts, prepend=last_anchor - base) != 0
        )
        results.append(
            (
                base + changes,
                base + anchor_starts[changes],
                hashes[anchor_starts[changes]],
            )
        )
        last_anchor = base + anchor_starts[-1]
    return tuple(map(np.concatenate, zip(*results)))


def _split_into_pieces(
    cut: _SplitConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per piece, collapsing consecutive copies into a single row.

    ``lead`` is the offset of the anchor within the piece, in symbols.
    """
    for chunk in iter_chunks(batches):
        data, offsets = cut.symbols_of(chunk["text"])
        has_window = np.diff(offsets) >= cut.window
        if not has_window.any():
            continue
        changes, anchor_starts, hashes = _choose_anchors(data, cut)
        # A piece also ends where its windows would cross into the next text.
        limits = offsets[1:] - cut.window + 1
        boundaries = np.unique(
            np.concatenate([changes, offsets[:-1][has_window], limits[has_window]])
        )
        row_indices = offsets.searchsorted(boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < limits[row_indices]
        row_indices = row_indices[in_bounds]
        starts = boundaries[:-1][in_bounds]
        stops = boundaries[1:][in_bounds] + cut.window - 1
        anchor_indices = changes.searchsorted(starts, "right") - 1

        view, ranges = memoryview(data), zip(starts.tolist(), stops.tolist())
        digests = b"".join(
            [xxhash.xxh3_128_digest(view[start:stop]) for start, stop in ranges]
        )
        variants = np.frombuffer(digests, np.uint64).reshape(-1, 2)
        is_new_run = (variants[1:] != variants[:-1]).any(axis=1) | (
            row_indices[1:] != row_indices[:-1]
        )
        run_starts = np.flatnonzero(np.append(True, is_new_run))
        yield pa.record_batch(
            {
                "id": chunk["id"].take(row_indices[run_starts]),
                "start": (starts - offsets[row_indices])[run_starts].astype(np.int32),
                "length": (stops - starts)[run_starts].astype(np.int32),
                "lead": (anchor_starts[anchor_indices] - starts)[run_starts].astype(
                    np.int32
                ),
                "copies": np.diff(run_starts, append=len(starts)).astype(np.int32),
                "anchor": hashes[anchor_indices[run_starts]].view(np.int64),
                "variant": binary_column(
                    variants[run_starts].ravel(), 2 * np.arange(len(run_starts) + 1)
                ),
            }
        )


def _sort_shard(
    cut: _SplitConfig, disk: SpillConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the repeated windows of one shard by streaming it through the suffix sorter.

    Every window of a piece contains the piece's anchor, so the anchor is encoded as one symbol.
    Only the list of pieces, anchors and words and one flag per position stay in memory.
    """
    variants, piece_lengths, vocabulary = [], [], {}

    def assign_symbol_ids(keys: Iterable[bytes | int]) -> np.ndarray:
        codes = np.array(
            [vocabulary.setdefault(key, len(vocabulary)) for key in keys], np.int64
        )
        return _END_OF_PIECE + 1 + codes * _NAME_STEP % _N_NAMES

    def iter_symbols() -> Iterator[np.ndarray]:
        for chunk in iter_chunks(batches, max_bytes=disk.memory_rows):
            data, data_offsets = cut.symbols_of(chunk["text"])
            anchor_starts, n_symbols = (
                chunk["lead"].to_numpy(),
                np.diff(data_offsets) - cut.anchor + 2,
            )
            row_indices, positions = expand_counts(n_symbols)
            sources = (
                data_offsets[row_indices]
                + positions
                + (positions > anchor_starts[row_indices]) * (cut.anchor - 1)
            )
            text = data.take(sources, mode="clip")
            text_offsets = counts_to_offsets(n_symbols)
            text = (
                text if cut.symbol_bytes == 1 else assign_symbol_ids(text.tolist())
            ).astype(np.int32)
            anchors = (
                data[start : start + cut.anchor].tobytes()
                for start in data_offsets[:-1] + anchor_starts
            )
            text[text_offsets[:-1] + anchor_starts] = assign_symbol_ids(anchors)
            text[text_offsets[1:] - 1] = _END_OF_PIECE
            variants.extend(chunk["variant"].to_pylist())
            piece_lengths.extend(n_symbols.tolist())
            yield from np.split(text, range(disk.page_rows, len(text), disk.page_rows))

    suffixes = suffix_array(disk, iter_symbols())
    offsets = counts_to_offsets(np.array(piece_lengths, np.int64))
    is_repeated = np.zeros(offsets[-1], bool)
    for block, previous in with_previous(suffixes, 0):
        is_match = block[:, 1] >= cut.places
        starts = np.concatenate([block[is_match, 0], previous[is_match, 0]])
        is_window = starts + cut.places < offsets[offsets.searchsorted(starts, "right")]
        is_repeated[starts[is_window]] = True
    release_memory()

    runs = find_runs(is_repeated, offsets)
    piece_indices, _ = expand_counts(np.diff(runs.bounds))
    yield pa.record_batch(
        {
            "id": pa.array(variants, pa.binary()).take(piece_indices),
            "start": (runs.starts - offsets[piece_indices]).astype(np.int32),
            "stop": (runs.stops - offsets[piece_indices] + cut.window - 1).astype(
                np.int32
            ),
        }
    )
