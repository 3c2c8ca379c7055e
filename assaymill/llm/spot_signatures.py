"""Document fingerprints built from spot signatures, using only built-in Spark functions.

Based on Theobald, Siddharth and Paepcke, "SpotSigs: Robust and Efficient Near Duplicate Detection
in Large Web Collections" (2008). A signature is a stopword (the anchor) plus a chain of the content
words that follow it. Anchors are frequent in prose and rare in menus and lists, so the signature
set represents a page's main content rather than its boilerplate.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    lower,
    max_by,
    nvl,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from assaymill.llm.classes import assign_class_ids
from assaymill.llm.corpus import select_document_texts
from assaymill.llm.expressions import bind, find_all, indices
from assaymill.operators.joins import Lookup, salted_join
from assaymill.sources.scratch import keeping_last_table, materialize

# Articles, conjunctions, prepositions and auxiliaries of English, German, French and Spanish.
COMMON_WORDS = (
    *"a an the and of to in is was are be it that this for with".split(),
    *"der die das den dem ein eine und von zu mit ist".split(),
    *"le la les un une des du de et est que pour".split(),
    *"el los las una del y en es por con".split(),
)

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Bounds are relaxed by this much so that rounding errors never prune a pair right at the threshold.
_EPSILON = 1e-9


def fingerprint(
    text: Column,
    anchors: Sequence[str] = COMMON_WORDS,
    distance: int = 1,
    chain: int = 3,
) -> Column:
    """Return the full ``text``'s signatures as sorted, distinct, space-separated 64-bit hex hashes.

    A chain takes every ``distance``-th content word after its anchor until it has ``chain`` words
    or the text ends. Case and punctuation are ignored. If the text has no anchors, every word is
    used as an anchor. A text without words is hashed as a single signature, except that empty or
    null text has no signatures.
    """

    def hash_chain(
        words: Column, anchor_pos: Column, content: Column, start: Column
    ) -> Column:
        chain_words = (
            get(content, start + (distance * n - 1)) for n in range(1, chain + 1)
        )
        return xxhash64(words[anchor_pos], *chain_words)

    def extract_signatures(words: Column) -> Column:
        def hash_all_chains(content: Column) -> Column:
            positions = indices(size(words))
            anchor_positions = F.filter(positions, lambda i: words[i].isin(*anchors))
            # The anchor with index n is preceded by n other anchors and i - n content words.
            anchored = transform(
                anchor_positions, lambda i, n: hash_chain(words, i, content, i - n)
            )
            fallback = transform(
                positions, lambda i: hash_chain(words, i, content, i + 1)
            )
            return (
                when(size(content) < size(words), anchored)
                .when((size(words) == 0) & (text != ""), array(xxhash64(text)))
                .otherwise(fallback)
            )

        return bind(F.filter(words, lambda word: ~word.isin(*anchors)), hash_all_chains)

    signatures = sort_array(
        array_distinct(bind(find_all(lower(text), _WORD_PATTERN), extract_signatures))
    )
    return array_join(transform(signatures, lambda value: F.hex(value)), " ")


def split_fingerprint(fingerprint: Column) -> Column:
    """Split a ``fingerprint`` into an array of signatures."""
    return when(fingerprint != "", split(fingerprint, " ")).otherwise(array())


def length_partition(n_signatures: Column, threshold: float) -> Column:
    """Return a set's length partition. Sets two partitions apart cannot meet ``threshold``."""
    return floor(log(greatest(n_signatures, lit(1))) / (_EPSILON - math.log(threshold)))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' signature sets, or 1 if both are empty."""
    return _compare_signature_sets(left, right, _jaccard)


def are_similar(left: Column, right: Column, threshold: float) -> Column:
    """Return whether the similarity meets ``threshold``, pruning by length before intersecting."""
    return _compare_signature_sets(
        left, right, partial(_meets_threshold, threshold=threshold)
    )


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, anchors: Sequence[str] = COMMON_WORDS
) -> DataFrame:
    """Assign each ``doc_id`` a ``class_id``, the smallest id in its connected component.

    Two documents are connected if their fingerprint similarity is at least ``threshold``, with no
    false negatives. Identical fingerprints are merged first, so null and empty texts form one
    cluster. Null and duplicate ids are handled by :func:`~assaymill.llm.corpus.deduplicate_by_id`.

    Candidate pairs come from an inverted index keyed by length partition and rare signature. Each
    set is compared with the first set in each of its posting lists, which links most
    near-duplicates in linear time. Only sets still outside a posting list's largest cluster are
    then compared with the list's other members.
    """
    texts = select_document_texts(docs)
    with keeping_last_table(docs.sparkSession):
        fingerprint_col = fingerprint(col("text"), anchors).alias("fingerprint")
        fingerprints = materialize(
            texts.select("doc_id", fingerprint_col), "fingerprints"
        )
        deduped = Lookup.of(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        signature_sets = deduped.derive(
            lambda df: df.select(
                "node", split_fingerprint(col("fingerprint")).alias("set")
            )
        )
        postings = materialize(_index(signature_sets.rows, threshold), "postings")

        list_heads = Lookup.of(
            postings.groupBy("list").agg(F.min("node").alias("partner"))
        )
        edges = _verify(
            list_heads.attach(postings, ["list"], "node"), signature_sets, threshold
        )
        edges = edges.union(
            _verify(_find_unconnected_pairs(postings, edges), signature_sets, threshold)
        )

        nodes = deduped.attach(fingerprints, ["fingerprint"], "doc_id").drop(
            "fingerprint"
        )
        clusters = assign_class_ids(edges).attach(nodes, ["node"], "doc_id", "left")
        class_id = coalesce("class_id", "node").alias("class_id")
        return materialize(clusters.select("doc_id", class_id), "classes")


def _compare_signature_sets(
    left_fingerprint: Column,
    right_fingerprint: Column,
    compare: Callable[[Column, Column], Column],
) -> Column:
    return bind(
        split_fingerprint(left_fingerprint),
        lambda left: bind(
            split_fingerprint(right_fingerprint), lambda right: compare(left, right)
        ),
    )


def _jaccard(left: Column, right: Column) -> Column:
    def compute_ratio(n_shared: Column) -> Column:
        return nvl(try_divide(n_shared, size(left) + size(right) - n_shared), lit(1.0))

    return bind(size(array_intersect(left, right)), compute_ratio)


def _meets_threshold(left: Column, right: Column, threshold: float) -> Column:
    """Check the similarity. The length ratio is an upper bound that cheaply prunes most pairs."""
    sizes = size(left), size(right)
    can_prune = try_divide(least(*sizes), greatest(*sizes)) < threshold
    return when(can_prune, False).otherwise(_jaccard(left, right) >= threshold)


def _index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Add each ``node`` to a posting ``list`` for each prefix signature, in two length partitions.

    This is prefix filtering: if a set of n signatures meets the threshold with another set, their
    rarest shared signature is among its n - ceil(threshold * n) + 1 rarest.
    """
    exploded = signature_sets.select(
        "node", size("set").alias("size"), explode("set").alias("signature")
    )
    shared_counts = Lookup.of(
        exploded.groupBy("signature").count().filter(col("count") > 1)
    )
    rarity_window = Window.partitionBy("node").orderBy(
        asc_nulls_first("count"), "signature"
    )
    prefix_length = col("size") - ceil(col("size") * (threshold - _EPSILON)) + 1
    partition = length_partition(col("size"), threshold)
    list_keys = array([xxhash64(p, "signature") for p in (partition, partition + 1)])
    return (
        shared_counts.attach(exploded, ["signature"], "node", "left")
        .withColumn("rank", row_number().over(rarity_window))
        .filter((col("rank") <= prefix_length) & isnotnull("count"))
        .select("node", explode(list_keys).alias("list"))
    )


def _find_unconnected_pairs(postings: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the pairs that share a posting list but are not yet connected through ``edges``."""
    clustered = assign_class_ids(edges).attach(postings, ["node"], "list", "left")
    clustered = materialize(
        clustered.withColumn("class_id", coalesce("class_id", "node")), "placed"
    )
    largest_cluster = max_by("class_id", struct("count", "class_id")).alias("largest")
    largest_by_list = Lookup.of(
        clustered.groupBy("list", "class_id")
        .count()
        .groupBy("list")
        .agg(largest_cluster)
    )
    minority_postings = (
        largest_by_list.attach(clustered, ["list"], "node")
        .filter(col("class_id") != col("largest"))
        .select(
            "list", col("node").alias("partner"), col("class_id").alias("partner_class")
        )
    )
    pairs = salted_join(clustered, minority_postings, ["list"], "node")
    return pairs.filter(col("class_id") != col("partner_class"))


def _verify(
    candidates: DataFrame, signature_sets: Lookup, threshold: float
) -> DataFrame:
    """Return the distinct (``node``, ``partner``) pairs whose similarity meets ``threshold``."""
    endpoints = greatest("node", "partner").alias("node"), least(
        "node", "partner"
    ).alias("partner")
    pairs = (
        candidates.filter(col("node") != col("partner")).select(*endpoints).distinct()
    )
    partner_sets = signature_sets.derive(lambda df: df.toDF("partner", "partner_set"))
    joined = partner_sets.attach(
        signature_sets.attach(pairs, ["node"], "partner"), ["partner"], "node"
    )
    similar_pairs = joined.filter(
        _meets_threshold(col("set"), col("partner_set"), threshold)
    )
    return materialize(similar_pairs.select("node", "partner"), "links")
