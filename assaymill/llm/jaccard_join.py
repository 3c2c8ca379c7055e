"""Jaccard similarity self-join on word n-gram sets, using MinHash LSH banding.

Documents with identical sets are deduplicated first. The distinct sets are shuffled by band hash,
and those that share a bucket are verified exactly. Candidate pairs are never materialized:

* Oversized buckets are split, so sets that only share a common passage move to smaller buckets.
* Each candidate is assigned to a group (the ``home`` column) keyed by its leader, the most central
  set in its buckets. Large groups are partitioned into blocks, and two blocks form a tile if their
  groups share a bucket. A tile compares its sets by matrix multiplication. Tile size is bounded,
  and each pair belongs to only one tile.
* Sets similar enough to their leader form its core group. Results for pairs within a core are
  inferred from that similarity, so even a very large core takes linear time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from assaymill.llm.arrays import limit_arrow_batch_size, run_bounds
from assaymill.llm.buckets import (
    choose_leaders,
    split_oversized_buckets,
    drop_singleton_buckets,
)
from assaymill.llm.classes import assign_class_ids
from assaymill.llm.corpus import (
    select_document_texts,
    deduplicate_by_id,
    exclude_documents,
)
from assaymill.llm.minhash import choose_banding, with_ngram_sets, sketches
from assaymill.operators.joins import Lookup, salted_join
from assaymill.sources.scratch import keeping_last_table, materialize

# When sizing blocks, count each set as at least this many n-grams to bound the sets per block.
_MIN_LOAD = 256
# Number of n-gram columns per matrix multiplication in a tile.
_COLUMNS = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose word ``n``-gram Jaccard similarity meets ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with
    higher probability. There are no false positives. A block holds about ``block_grams`` n-grams,
    and buckets with more than ``crowd`` sets are split; neither setting affects recall.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 128
    block_grams: int = 2**18
    crowd: int = 64


def join_similar(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Self-join the documents on similarity and aggregate the links per document.

    Returns ``doc_id``, ``class_id`` (the smallest id in its connected component), ``n_links`` (the
    number of other documents linked to it, duplicates included) and ``representative`` (the
    smallest id with the same set). A null or empty text has no n-grams and therefore no links.
    Null and duplicate ids are handled as in :func:`~assaymill.llm.corpus.deduplicate_by_id`, and
    other columns are ignored.
    """
    with keeping_last_table(docs.sparkSession):
        # By the triangle inequality, sets within half the maximum Jaccard distance of their leader
        # are all linked to each other.
        stages = _JoinStages(docs, config, core_threshold=(1 + config.threshold) / 2)
        verified = stages.summarise_tiles()
        core_members = stages.places.rows.filter("home.is_core")
        links = (
            verified.select("doc_id", "n_links")
            .union(core_members.select("doc_id", col("home_copies") - col("copies")))
            .union(stages.distinct.rows.select("doc_id", col("copies") - 1))
            .filter(col("n_links") > 0)
        )
        totals = links.groupBy(col("doc_id").alias("representative")).agg(
            F.sum("n_links").alias("n")
        )
        with_counts = Lookup.of(totals).attach(
            stages.classify(verified), ["representative"], "doc_id", "left"
        )
        n_links = coalesce("n", lit(0)).alias("n_links")
        return materialize(
            with_counts.select("doc_id", "class_id", n_links, "representative"),
            "similar",
        )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per link that :func:`join_similar` counts between distinct representatives.

    Returns ``doc_id``, the greater ``other_id`` and their ``jaccard``. A group of m near-duplicates
    produces about m * m / 2 pairs, so use this only to inspect a corpus or class of moderate size.
    """

    def list_links(table: pa.Table) -> pa.Table:
        tile = _compute_jaccard_tile(table)
        left, right = np.nonzero(tile.jaccard >= config.threshold)
        pair_ids = np.sort(
            [tile.ids[tile.left[left]], tile.ids[tile.right[right]]], axis=0
        )
        return pa.table(
            {
                "doc_id": pair_ids[0],
                "other_id": pair_ids[1],
                "jaccard": tile.jaccard[left, right],
            }
        )

    with keeping_last_table(docs.sparkSession):
        stages = _JoinStages(docs, config, core_threshold=float("inf"))
        return stages.for_each_tile(
            list_links, "doc_id long, other_id long, jaccard double"
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document in each :func:`join_similar` class, with all its columns."""
    docs = deduplicate_by_id(docs)
    with keeping_last_table(docs.sparkSession):
        # Sets linked to the same leader are in one class, whether or not they are linked directly.
        stages = _JoinStages(docs, config, core_threshold=config.threshold)
        classes = stages.classify(stages.summarise_tiles())
        duplicates = materialize(
            classes.filter(col("doc_id") != col("class_id")), "near-copies"
        )
    return exclude_documents(docs, duplicates)


class _JoinStages:
    """The materialized intermediate results of a similarity join.

    ``distinct`` has one row per distinct set, keyed by its representative's ``doc_id``. ``members``
    lists the members of buckets with at least two sets, ``sets`` holds their n-grams, and
    ``places`` holds their group and block assignments.
    """

    def __init__(
        self, docs: DataFrame, config: SimilarityConfig, core_threshold: float
    ) -> None:
        self.threshold = config.threshold
        limit_arrow_batch_size(docs.sparkSession)
        texts = select_document_texts(docs)
        banding = choose_banding(config.threshold, config.recall, config.max_hashes)
        self.sketches = materialize(sketches(texts, config.n, banding), "sketches")
        self.distinct = Lookup.of(
            self.sketches.filter(col("size") > 0)
            .groupBy("digest", "bands")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        )

        with keeping_last_table(docs.sparkSession):
            self.members = self._fill_buckets(texts, config)

        candidates = Lookup.of(choose_leaders(self.members))
        self.sets = Lookup.of(
            with_ngram_sets(candidates.attach(texts, ["doc_id"], "doc_id"), config.n)
        )
        self.places = self._place(core_threshold, config.block_grams)

    def _fill_buckets(self, texts: DataFrame, config: SimilarityConfig) -> DataFrame:
        entries = self.distinct.rows.select(
            "doc_id", "copies", explode("bands").alias("bucket")
        )
        members, max_bucket_size = drop_singleton_buckets(entries)
        if max_bucket_size <= config.crowd:
            return members
        oversized_members = members.filter(col("n") > config.crowd).select(
            "doc_id", "copies"
        )
        member_texts = Lookup.of(oversized_members.distinct()).attach(
            texts, ["doc_id"], "doc_id"
        )
        sets = materialize(with_ngram_sets(member_texts, config.n), "crowd")
        return split_oversized_buckets(members, sets, config.threshold, config.crowd)

    def _place(self, core_threshold: float, block_grams: int) -> Lookup:
        """Assign each candidate a group and block; ``home_copies`` counts the group's documents."""
        sets = self.sets.rows
        leaders = Lookup.of(sets.select("leader").distinct())
        aliased_sets = sets.select(
            col("doc_id").alias("leader"), col("grams").alias("leader_grams")
        )
        # Full n-gram sets are too large to broadcast through the driver.
        leader_sets = leaders.attach(aliased_sets, ["leader"], "leader")
        joined = salted_join(sets, leader_sets, ["leader"], "doc_id")
        with_overlap = joined.withColumn(
            "shared", size(array_intersect("grams", "leader_grams"))
        )
        jaccard = col("shared") / (size("grams") + size("leader_grams") - col("shared"))
        is_core = (jaccard >= core_threshold).alias("is_core")
        load = greatest(size("grams"), lit(_MIN_LOAD)).alias("load")
        candidates = materialize(
            with_overlap.select("doc_id", "copies", "leader", is_core, load), "tenants"
        )

        groups = candidates.groupBy("leader", "is_core").agg(
            least(ceil(F.sum("load") / block_grams), count("*")).alias("n_blocks"),
            F.sum("copies").alias("home_copies"),
        )
        assigned = Lookup.of(groups).attach(candidates, ["leader", "is_core"], "doc_id")
        group = struct("leader", "is_core", "n_blocks").alias("home")
        block = pmod(xxhash64("doc_id"), col("n_blocks")).alias("block")
        return Lookup.of(
            assigned.select("doc_id", "copies", "home_copies", group, block)
        )

    def for_each_tile(
        self, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each tile and materialize the result.

        Each set is replicated to the tiles that pair its block with the groups in its buckets.
        """
        assigned = self.places.attach(
            self.members.select("doc_id", "bucket"), ["doc_id"], "bucket"
        )
        bucket_groups = Lookup.of(
            assigned.select("bucket", col("home").alias("other")).distinct()
        )
        block_key = struct("home", "block")
        other_key = struct(
            col("other").alias("home"), col("other_block").alias("block")
        )
        tile_assignments = (
            bucket_groups.attach(assigned, ["bucket"], "doc_id")
            .filter(~(col("home.is_core") & (col("home") == col("other"))))
            .select("doc_id", "home", "block", "other")
            .distinct()
            .withColumn(
                "other_block", explode(sequence(lit(0), col("other.n_blocks") - 1))
            )
            .select(
                "doc_id",
                concat(
                    least(block_key, other_key).cast("string"),
                    greatest(block_key, other_key).cast("string"),
                ).alias("tile"),
                (block_key <= other_key).alias("is_left"),
                (block_key >= other_key).alias("is_right"),
            )
        )
        tile_sets = Lookup.of(tile_assignments).attach(
            self.sets.rows.drop("leader"), ["doc_id"], "doc_id"
        )
        return materialize(
            tile_sets.groupBy("tile").applyInArrow(func, schema), "tiles"
        )

    def summarise_tiles(self) -> DataFrame:
        """Return ``n_links`` and the smallest reachable id (``reaches``) per tile and linked set."""
        threshold = self.threshold
        return self.for_each_tile(
            lambda table: _summarise_links(table, threshold),
            "doc_id long, n_links long, reaches long",
        )

    def classify(self, verified: DataFrame) -> DataFrame:
        """Return the ``doc_id``, ``representative`` and ``class_id`` of every document."""
        leader_edges = self.places.rows.filter("home.is_core").select(
            "doc_id", "home.leader"
        )
        classes = assign_class_ids(
            verified.select("doc_id", "reaches").union(leader_edges)
        )
        duplicated_sets = self.distinct.rows.filter(col("copies") > 1)
        representatives = Lookup.of(
            duplicated_sets.select("digest", col("doc_id").alias("first"))
        )
        documents = representatives.attach(
            self.sketches.select("doc_id", "digest"), ["digest"], "doc_id", "left"
        )
        nodes = documents.select("doc_id", coalesce("first", "doc_id").alias("node"))
        return classes.attach(nodes, ["node"], "doc_id", "left").select(
            "doc_id",
            col("node").alias("representative"),
            coalesce("class_id", "node").alias("class_id"),
        )


class _Tile(NamedTuple):
    """The ``jaccard`` matrix of ``left`` by ``right`` rows, with self and mirrored pairs zeroed."""

    ids: np.ndarray
    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray


def _compute_jaccard_tile(table: pa.Table) -> _Tile:
    ngrams = table["grams"].combine_chunks()
    sizes = ngrams.value_lengths().to_numpy()
    left, right = (
        np.flatnonzero(table[side].to_numpy()) for side in ("is_left", "is_right")
    )
    overlap = np.zeros((len(left), len(right)))
    for matrix in _iter_incidence_slices(ngrams):
        overlap += matrix[left] @ matrix[right].T
    if np.array_equal(left, right):
        overlap = np.triu(overlap, 1)
    jaccard = overlap / (sizes[left, None] + sizes[right] - overlap)
    return _Tile(table["doc_id"].to_numpy(), left, right, jaccard)


def _iter_incidence_slices(ngrams: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield column slices of the binary set-by-n-gram matrix, for n-grams in at least two sets."""
    ngram_ids = ngrams.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(ngram_ids) > 1
    shared_indices = np.flatnonzero(is_shared[ngram_ids])
    shared_indices = shared_indices[ngram_ids[shared_indices].argsort()]
    rows = ngrams.value_parent_indices().to_numpy()[shared_indices]
    slices, columns = np.divmod(
        is_shared.cumsum()[ngram_ids[shared_indices]] - 1, _COLUMNS
    )
    for start, stop in pairwise(run_bounds(slices)):
        matrix = np.zeros((len(ngrams), columns[stop - 1] + 1), np.float32)
        matrix[rows[start:stop], columns[start:stop]] = 1
        yield matrix


def _summarise_links(table: pa.Table, threshold: float) -> pa.Table:
    table = table.sort_by("doc_id")
    tile = _compute_jaccard_tile(table)
    copies = table["copies"].to_numpy()
    left, right = np.nonzero(tile.jaccard >= threshold)
    endpoints = tile.left[left], tile.right[right]
    src = np.concatenate(endpoints)
    dst = np.concatenate(endpoints[::-1])
    n_links = np.bincount(src, copies[dst], len(table)).astype(np.int64)

    # Find connected components by propagating the minimum row index until the labels converge.
    labels = np.arange(len(table))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    summary = pa.table(
        {"doc_id": tile.ids, "n_links": n_links, "reaches": tile.ids[labels]}
    )
    return summary.filter(n_links > 0)
