"""Candidate buckets for set similarity joins, with skew handling for oversized buckets.

A members table has one row per set (``doc_id``, with its number of ``copies``) and ``bucket``,
along with the bucket size ``n``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, inline, row_number, struct

from assaymill.llm.arrays import run_bounds
from assaymill.operators.joins import Lookup
from assaymill.sources.scratch import materialize, materialize_with_metrics

# Subtracted from the threshold so that floating-point rounding never shortens a prefix.
_EPSILON = 1e-9


def drop_singleton_buckets(entries: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of buckets with at least two ``entries``, and the largest bucket size."""
    sizes = entries.groupBy("bucket").agg(count("*").alias("n"))
    non_singletons = Lookup.of(sizes.filter(col("n") > 1)).attach(
        entries, ["bucket"], "doc_id"
    )
    members, metrics = materialize_with_metrics(
        non_singletons, "members", largest=F.max("n")
    )
    return members, metrics["largest"]


def split_oversized_buckets(
    members: DataFrame, sets: DataFrame, threshold: float, max_size: int
) -> DataFrame:
    """Move sets from buckets larger than ``max_size`` to small ones, preserving matching pairs.

    Documents that share a passage land in the same buckets, however much they otherwise differ.
    ``sets`` has the ``grams`` of all members of such buckets. This uses prefix filtering: if a set
    of m n-grams meets the similarity ``threshold`` with another, their rarest shared n-gram is in
    its prefix, i.e. its m - ceil(threshold * m) + 1 rarest n-grams (Chaudhuri, Ganti and Kaushik,
    "A Primitive Operator for Similarity Joins in Data Cleaning", 2006). Each prefix n-gram found in
    at most ``max_size`` sets therefore becomes a bucket, and a set whose entire prefix is that rare
    can be removed from the oversized buckets.
    """
    size = F.size("grams")
    n_prefix = (size - ceil(size * (threshold - _EPSILON)) + 1).alias("n_prefix")
    inverted_index = sets.select(
        struct("doc_id", "copies", n_prefix).alias("set"), "grams"
    ).mapInArrow(
        _build_inverted_index,
        "bucket long, n long, sets array<struct<doc_id long, copies long, n_prefix long>>",
    )
    postings = materialize(inverted_index, "postings")
    doc_freqs = postings.groupBy("bucket").agg(F.sum("n").alias("n"))
    frequent_grams = Lookup.of(doc_freqs.filter(col("n") > max_size).drop("n"))
    by_frequency = Window.partitionBy("doc_id").orderBy("n", "bucket")
    prefixes = materialize(
        frequent_grams.attach(postings, ["bucket"], "sets", "left_anti")
        .withColumn("n", F.sum("n").over(Window.partitionBy("bucket")))
        .select("bucket", "n", inline("sets"))
        .withColumn("n_after", col("n_prefix") - row_number().over(by_frequency))
        .filter("n_after = 0 OR (n_after > 0 AND n > 1)"),
        "prefixes",
    )

    is_oversized = col("n") > max_size
    columns = ["doc_id", "copies", "bucket"]
    reassigned_ids = prefixes.filter("n_after = 0").select("doc_id")
    remaining = members.filter(is_oversized).join(
        reassigned_ids.hint("merge"), "doc_id", "left_anti"
    )
    small_buckets = (
        members.filter(~is_oversized).select(columns).union(prefixes.select(columns))
    )
    rebucketed, _ = drop_singleton_buckets(
        materialize(small_buckets.union(remaining.select(columns)), "entries")
    )
    return rebucketed


def choose_leaders(members: DataFrame) -> DataFrame:
    """Return each ``doc_id``, its ``copies`` and ``leader``, the most central set in its buckets.

    Centrality is the total size of a set's buckets, with ties broken by the smaller id. The set
    closest to a near-duplicate group's base text is in all the group's large buckets, so the group
    gets a single leader. With several leaders, its subgroups would be compared pairwise.
    """
    scored = members.withColumn(
        "remoteness", -F.sum("n").over(Window.partitionBy("doc_id"))
    )
    most_central = F.min(struct("remoteness", "doc_id")).alias("best")
    candidates = Lookup.of(scored.groupBy("bucket").agg(most_central)).attach(
        members, ["bucket"], "doc_id"
    )
    return candidates.groupBy("doc_id", "copies").agg(
        F.min("best")["doc_id"].alias("leader")
    )


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct n-grams with their posting list ``sets`` and its length ``n``."""
    for batch in batches:
        grams = batch["grams"].flatten().to_numpy()
        order = grams.argsort(kind="stable")
        offsets = run_bounds(grams[order])
        postings = batch["set"].take(batch["grams"].value_parent_indices().take(order))
        yield pa.record_batch(
            {
                "bucket": grams[order[offsets[:-1]]],
                "n": np.diff(offsets),
                "sets": pa.ListArray.from_arrays(offsets, postings),
            }
        )
