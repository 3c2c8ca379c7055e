"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each step
maps every node to the neighbour, itself included, with the lowest hash. This shrinks any graph by
a constant factor, so a path of length n takes about log n steps, versus n for label propagation,
and the total cost is little more than that of the first step. The hashes are seeded, so task
retries are deterministic.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    xxhash64,
)

from assaymill.operators.columns import struct_array
from assaymill.operators.joins import Lookup
from assaymill.sources.scratch import materialize_with_metrics

# Reusing the seed for a second step merges all leaves of a star into its centre's representative.
_STEPS_PER_SEED = 2


def connected_components(edges: DataFrame) -> Lookup:
    """Map each ``node`` that has an edge to another node to its ``component``.

    ``edges`` has two bigint columns, the endpoints of each edge. A component is identified by one
    of its nodes.
    """
    mappings: list[Lookup] = []
    while True:
        unique_edges, metrics = materialize_with_metrics(
            _normalize_edges(edges), "links", n=count("*")
        )
        if not metrics["n"]:
            break
        mappings.append(
            _choose_representatives(unique_edges, seed=len(mappings) // _STEPS_PER_SEED)
        )
        edges = _contract_edges(unique_edges, mappings[-1])
    if not mappings:
        return Lookup(unique_edges.toDF("node", "component"), 0)
    return reduce(_compose_mappings, reversed(mappings))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("a", "b").filter(col("a") != col("b"))
    return pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> Lookup:
    a, b = col("a"), col("b")
    candidates = edges.select(
        inline(struct_array(("node", "offer"), [(a, a), (a, b), (b, a), (b, b)]))
    )
    # A string seed is not inlined in the generated code, so Spark compiles that code only once.
    representative = min_by("offer", xxhash64(lit(str(seed)), "offer"))
    return Lookup.of(candidates.groupBy("node").agg(representative.alias("component")))


def _contract_edges(edges: DataFrame, mapping: Lookup) -> DataFrame:
    """Replace each endpoint with its representative, turning most edges into self-loops."""
    contracted = edges.withColumn("link", xxhash64("a", "b"))
    for endpoint in edges.columns:
        representatives = Lookup(
            mapping.rows.toDF(endpoint, f"new_{endpoint}"), mapping.n_bytes
        )
        contracted = representatives.attach(
            contracted, [endpoint], "link", sample_from=edges
        )
    return contracted.select("new_a", "new_b")


def _compose_mappings(later: Lookup, earlier: Lookup) -> Lookup:
    """Remap each representative in ``earlier`` through ``later``, keeping it if unmatched."""

    def remap(mapping: DataFrame) -> DataFrame:
        joined = later.attach(
            mapping.toDF("origin", "node"), ["node"], "origin", "left"
        )
        return joined.select("origin", coalesce("component", "node")).toDF(
            "node", "component"
        )

    return earlier.derive(remap)
