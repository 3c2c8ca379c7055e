"""Detect benchmark contamination in training documents, using only built-in Spark functions.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). The fingerprint of a run of words is the minimum hash of its k-grams. Adjacent runs usually
share a fingerprint, so a text has far fewer fingerprints than words. A fingerprint depends only on
its run, so every run shared by two texts is guaranteed to produce a hit. Each hit is then extended
to the full windows that selected it, and these are matched exactly against the benchmark. Hash
collisions therefore cannot cause false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from assaymill.llm.corpus import (
    select_document_texts,
    deduplicate_by_id,
    exclude_documents,
)
from assaymill.llm.expressions import (
    ascii_lower,
    bind,
    find_all,
    indices,
    merge_spans,
    spans_or_empty,
    map_sliding_windows,
    total_span_length,
)
from assaymill.operators.joins import Lookup
from assaymill.sources.scratch import keeping_last_table, materialize

# Matches a run of ASCII letters, digits and non-ASCII characters. Assumes A-Z is lowercased.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Flag the words in ``docs`` that are covered by a matching benchmark window.

    A window is ``window_size`` consecutive words of an item's ``text``. A shorter item is a single
    window, and an item without words has none. Matching ignores ASCII case and punctuation.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_hit``, the merged hit ``spans``
    as word offsets, and the sorted, distinct ``item_ids`` as strings. Null text has no words. Rows
    that share an ``item_id`` are parts of one item; an item with a null id is matched but not
    listed. Null and duplicate document ids follow :func:`~assaymill.llm.corpus.deduplicate_by_id`,
    other columns are ignored, and an empty benchmark flags nothing.
    """
    texts = select_document_texts(docs)
    with keeping_last_table(docs.sparkSession):
        windows = Lookup.of(_benchmark_windows(benchmark, window_size))
        hits = materialize(_find_hits(texts, windows.rows, window_size), "hits")
        matches = _extend_hits(texts, hits, windows, window_size)
        spans = spans_or_empty("spans")
        report = hits.drop("hits").join(matches.hint("merge"), "doc_id", "left")
        return materialize(
            report.select(
                "doc_id",
                "n_words",
                total_span_length(spans).alias("n_hit"),
                spans.alias("spans"),
                coalesce("item_ids", array()).alias("item_ids"),
            ),
            "contamination",
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Return the documents not flagged by :func:`find_contamination`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, find_contamination(docs, benchmark, window_size).filter(col("n_hit") > 0)
    )


def winnow(word_hashes: Column, run_length: int) -> Column:
    """Select fingerprints that guarantee a hit for any ``run_length`` consecutive words.

    Each is a struct of the ``fingerprint`` and the start offsets of the ``first`` and ``last`` runs
    that selected it. The k-gram size is half the run length, rounded up.
    """
    k = (run_length + 1) // 2
    minima = map_sliding_windows(
        map_sliding_windows(word_hashes, k, xxhash64), run_length - k + 1, least
    )

    def collapse_repeats(min_hashes: Column) -> Column:
        def build_fingerprint(starts: Column, first: Column, i: Column) -> Column:
            last = coalesce(get(starts, i + 1), size(min_hashes)) - 1
            fingerprint = xxhash64(min_hashes[first], lit(run_length))
            return struct(
                fingerprint.alias("fingerprint"),
                first.alias("first"),
                last.alias("last"),
            )

        positions = indices(size(min_hashes))
        change_points = F.filter(
            positions, lambda pos: ~min_hashes[pos].eqNullSafe(get(min_hashes, pos - 1))
        )
        return bind(
            change_points,
            lambda starts: transform(
                starts, lambda pos, i: build_fingerprint(starts, pos, i)
            ),
        )

    return bind(minima, collapse_repeats)


def _tokenize(text_col: str = "text") -> Column:
    return find_all(ascii_lower(col(text_col)), _WORD_PATTERN)


def _hash_tokens(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _extract_phrase(
    words: Column, start: Column, length: Column, window_size: int
) -> Column:
    """Join up to ``length`` words from ``start``. Avoids ``slice``, which would copy all words."""
    phrase_words = (
        when(length > offset, get(words, start + offset))
        for offset in range(window_size)
    )
    return concat_ws(" ", *phrase_words)


def _benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each distinct window's ``phrase``, ``length`` in words and ``item_ids``."""

    def extract_windows(words: Column) -> Column:
        length = least(size(words), lit(window_size))
        starts = indices(when(length > 0, size(words) - length + 1))
        return transform(
            starts, lambda start: _extract_phrase(words, start, length, window_size)
        )

    phrases = benchmark.select(
        col("item_id").cast("string"),
        explode(bind(_tokenize(), extract_windows)).alias("phrase"),
    )
    distinct_phrases = phrases.groupBy("phrase").agg(
        collect_set("item_id").alias("item_ids")
    )
    return distinct_phrases.withColumn("length", size(split("phrase", " ")))


def _find_hits(texts: DataFrame, windows: DataFrame, window_size: int) -> DataFrame:
    """Return ``n_words`` and ``hits`` (candidate window start ranges and lengths) per document."""
    # Index short items by their first 1, 2, 4, ... words to limit the run lengths to winnow.
    length = col("length")
    prefix_length = F.pow(2, F.length(F.bin(length)) - 1).cast("int")
    windows = windows.withColumn(
        "run", when(length == window_size, window_size).otherwise(prefix_length)
    )
    run_lengths = sorted(windows.agg(collect_set("run")).first()[0]) or [window_size]

    prefix_hashes = _hash_tokens(F.slice(split("phrase", " "), 1, col("run")))
    fingerprint_cases = [
        when(col("run") == n, winnow(prefix_hashes, n)[0]["fingerprint"])
        for n in run_lengths
    ]
    index = Lookup.of(
        windows.select(
            coalesce(*fingerprint_cases).alias("fingerprint"), "length"
        ).distinct()
    )

    def fingerprint_document(hashes: Column) -> Column:
        doc_fingerprints = concat(*(winnow(hashes, n) for n in run_lengths))
        return array(
            struct(size(hashes).alias("n_words"), doc_fingerprints.alias("found"))
        )

    fingerprints = (
        texts.select(
            "doc_id", inline(bind(_hash_tokens(_tokenize()), fingerprint_document))
        )
        .select("doc_id", "n_words", posexplode_outer("found").alias("number", "one"))
        .select("doc_id", "n_words", "number", "one.*")
    )
    # Keep each document's first row even without a hit, to preserve its word count.
    is_hit = length.isNotNull()
    return (
        index.attach(fingerprints, ["fingerprint"], "doc_id", "left")
        .filter(is_hit | (coalesce("number", lit(0)) == 0))
        .groupBy("doc_id", col("n_words").cast("long").alias("n_words"))
        .agg(
            collect_list(when(is_hit, struct("first", "last", "length"))).alias("hits")
        )
    )


def _extend_hits(
    texts: DataFrame, hits: DataFrame, windows: Lookup, window_size: int
) -> DataFrame:
    """Return ``spans`` and ``item_ids`` for documents where a hit extends to an exact match."""

    def extract_candidates(words: Column) -> Column:
        def expand_hit(hit: Column) -> Column:
            return transform(
                sequence(hit["first"], hit["last"]),
                lambda start: struct(
                    start.alias("start"),
                    _extract_phrase(words, start, hit["length"], window_size).alias(
                        "phrase"
                    ),
                ),
            )

        return flatten(transform("hits", expand_hit))

    docs_with_hits = Lookup.of(hits.filter(size("hits") > 0).drop("n_words"))
    candidates = docs_with_hits.attach(texts, ["doc_id"], "doc_id").select(
        "doc_id", inline(bind(_tokenize(), extract_candidates))
    )
    item_ids = array_sort(array_distinct(flatten(collect_set("item_ids"))))
    return (
        windows.attach(candidates, ["phrase"], "doc_id")
        .withColumn("stop", col("start") + col("length"))
        .groupBy("doc_id")
        .agg(merge_spans().alias("spans"), item_ids.alias("item_ids"))
    )
