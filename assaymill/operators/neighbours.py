"""Exact k-nearest-neighbour search within groups of any size, over a few standardized columns.

Each group's points are recursively split on their highest-variance column to build a tree of
non-overlapping bounding boxes. A query traverses the tree twice, with one join per level: first to
the most promising leaf, whose points bound the search radius, and then to every box within that
radius. Each query therefore visits only a few leaves, even if it lies far from the indexed points.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    get,
    greatest,
    lit,
    min_by,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    var_pop,
    when,
)

from assaymill.functions.numeric import sum_columns, round_to
from assaymill.operators.joins import Lookup
from assaymill.operators.numbering import sort_and_number
from assaymill.sources.scratch import keeping_last_table, materialize

# Nodes with more points than this are split evenly, so each child has at least half this many.
_LEAF_POINTS = 256
_MAX_PARTS = 4
# Each tree level covers three rounds of splitting.
_FAN_OUT = _MAX_PARTS**3
_MAX_NEIGHBOURS = 16
_QUERIES_PER_TASK = 20_000


def find_nearest_neighbours(
    df: DataFrame,
    group_col: str,
    id_col: str,
    columns: Sequence[str],
    is_reference: Column,
    k: int,
    decimals: int,
) -> DataFrame:
    """Find up to ``k`` nearest reference points in the same group for each non-reference row.

    Returns the unique ``id_col``, ``group_col``, a one-based ``rank``, the ``neighbour`` ID and the
    Euclidean ``distance`` rounded to ``decimals`` places. Ties are broken by the smaller ID.
    """
    if k > _MAX_NEIGHBOURS:
        raise ValueError(f"at most {_MAX_NEIGHBOURS} neighbours can be asked for")
    base_cols = [group_col, id_col, *columns]
    # Among points with identical coordinates, only the first k can ever be selected.
    duplicate_rank = row_number().over(
        Window.partitionBy(group_col, *columns).orderBy(id_col)
    )
    points_df = (
        df.filter(is_reference)
        .select(*base_cols, duplicate_rank.alias("place"))
        .filter(col("place") <= k)
    )
    leaves, levels = _build_trees(points_df.drop("place"), group_col, id_col, columns)

    # Query rows are small but compute-heavy, so size-based partitioning would give too few tasks.
    queries_df = df.filter(~is_reference).select(*base_cols)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, queries_df.count() // _QUERIES_PER_TASK + 1)

    def start_at_root(input_df: DataFrame) -> DataFrame:
        return input_df.repartition(n_partitions, id_col).withColumn(
            "node", lit(0).cast("long")
        )

    radii_df = _with_search_radius(
        start_at_root(queries_df), leaves, levels, group_col, id_col, columns, k
    )
    frontier_df = start_at_root(materialize(radii_df, "radii"))
    # A point just beyond the radius can still win a tie once the distances are rounded.
    padded_radius = col("radius") + 2 * 10**-decimals
    for level in levels:
        frontier_df = (
            level.attach(frontier_df, [group_col, "node"], id_col)
            .select(*base_cols, "radius", explode("boxes").alias("box"))
            .filter(
                sqrt(_squared_distance_to_box(columns, col("box"))) <= padded_radius
            )
            .select(*base_cols, "radius", "box.node")
        )
    distance = sqrt(_squared_distance(columns, col("point")))
    candidates_df = (
        leaves.attach(frontier_df, [group_col, "node"], id_col)
        .select(*base_cols, "radius", explode("points").alias("point"))
        .filter(distance <= padded_radius)
        .select(
            id_col,
            group_col,
            "point.neighbour",
            round_to(distance, decimals).alias("distance"),
        )
    )
    rank = row_number().over(
        Window.partitionBy(id_col).orderBy("distance", "neighbour")
    )
    ranked_df = candidates_df.select(
        id_col, group_col, rank.alias("rank"), "neighbour", "distance"
    )
    return ranked_df.filter(col("rank") <= k)


def _with_search_radius(
    queries_df: DataFrame,
    leaves: Lookup,
    levels: Sequence[Lookup],
    group_col: str,
    id_col: str,
    columns: Sequence[str],
    k: int,
) -> DataFrame:
    """Route each query from the root to one leaf and add a ``radius`` that covers ``k`` points.

    Arrays are exploded and re-aggregated because higher-order functions do not support codegen.
    """
    base_cols = [group_col, id_col, *columns]
    box = col("box")
    # A large box's nearest corner may be empty, so also score the distance to its centroid.
    box_score = _squared_distance_to_box(columns, box) + _squared_distance(
        columns, box["mean"]
    )
    probes_df = queries_df.groupBy(*base_cols, "node").agg(count("*").alias("copies"))
    for level in levels:
        probes_df = (
            level.attach(probes_df, [group_col, "node"], id_col)
            .select(*base_cols, "copies", explode("boxes").alias("box"))
            .select(*base_cols, "copies", "box.node", box_score.alias("remoteness"))
            .groupBy(*base_cols, "copies")
            .agg(min_by("node", "remoteness").alias("node"))
        )
    # Bucket the leaf's points round-robin; the minima of k buckets come from k distinct points.
    n_buckets = 2 * k
    sq_distances = (
        when(col("hand") == bucket, col("square")) for bucket in range(n_buckets)
    )
    bucket_minima = array(
        *(F.min(sq_distance.otherwise(math.inf)) for sq_distance in sq_distances)
    )
    return (
        leaves.attach(probes_df, [group_col, "node"], id_col)
        .select(*base_cols, "copies", posexplode("points").alias("place", "point"))
        .withColumn("hand", col("place") % n_buckets)
        .withColumn("square", _squared_distance(columns, col("point")))
        .groupBy(*base_cols, "copies")
        .agg(sqrt(get(sort_array(bucket_minima), k - 1)).alias("radius"))
        .select(
            *base_cols,
            explode(array_repeat("radius", expr("int(copies)"))).alias("radius"),
        )
    )


def _squared_distance(columns: Sequence[str], point: Column) -> Column:
    """Return the squared Euclidean distance from the row to ``point``."""
    deltas = (point[c] - col(c) for c in columns)
    return sum_columns(delta * delta for delta in deltas)


def _squared_distance_to_box(columns: Sequence[str], box: Column) -> Column:
    """Return the minimum squared Euclidean distance from the row to the bounding ``box``."""
    deltas = (
        greatest(box["low"][c] - col(c), col(c) - box["high"][c], lit(0.0))
        for c in columns
    )
    return sum_columns(delta * delta for delta in deltas)


def _build_trees(
    points_df: DataFrame, group_col: str, id_col: str, columns: Sequence[str]
) -> tuple[Lookup, list[Lookup]]:
    """Build a lookup of leaf ``points`` and one lookup of child ``boxes`` per level, root first."""
    box_aggs = {"low": F.min, "high": F.max, "mean": avg}

    def build_box_exprs(from_boxes: bool) -> list[Column]:
        return [
            struct(
                *(agg_fn(f"{name}.{c}" if from_boxes else c).alias(c) for c in columns)
            ).alias(name)
            for name, agg_fn in box_aggs.items()
        ]

    with keeping_last_table(points_df.sparkSession):
        assigned_df, n_nodes = _partition_into_leaves(
            points_df, group_col, id_col, columns
        )
        leaf_points = collect_list(
            struct(col(id_col).alias("neighbour"), *columns)
        ).alias("points")
        leaves = Lookup.of(
            assigned_df.groupBy(group_col, "node").agg(
                leaf_points, *build_box_exprs(from_boxes=False)
            )
        )

    current_level, levels = leaves, []
    while n_nodes > 1:
        n_nodes = max(n_nodes // _FAN_OUT, 1)
        boxes = collect_list(struct("node", *box_aggs)).alias("boxes")
        by_parent = current_level.rows.groupBy(
            group_col, (col("node") % n_nodes).alias("node")
        )
        current_level = Lookup.of(
            by_parent.agg(boxes, *build_box_exprs(from_boxes=True))
        )
        levels.insert(0, current_level.derive(lambda df: df.drop(*box_aggs)))
    return leaves.derive(lambda df: df.drop(*box_aggs)), levels


def _partition_into_leaves(
    points_df: DataFrame, group_col: str, id_col: str, columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the points with their leaf ``node`` ID, and the maximum leaf count at this depth.

    Each split prepends a base-``_MAX_PARTS`` digit to the node ID. Splits are rank-based, so
    neither ties nor outliers can unbalance them.
    """
    node_keys = [group_col, "node"]
    variances = array(*map(var_pop, columns))
    split_axis = (
        array_position(variances, array_max(variances)).cast("int").alias("widest")
    )
    n_children_sql = f"least(ceil(n_points / {_LEAF_POINTS}), {_MAX_PARTS})"
    child_index = expr(f"(number - first) * {n_children_sql} DIV n_points")

    points_df = materialize(points_df.withColumn("node", lit(0).cast("long")), "points")
    leaf_dfs, n_nodes = [], 1
    while True:
        node_stats_df = points_df.groupBy(*node_keys).agg(
            count("*").alias("n_points"), split_axis
        )
        oversized_nodes = Lookup.of(
            node_stats_df.filter(col("n_points") > _LEAF_POINTS)
        )
        if not oversized_nodes.n_bytes:
            return reduce(DataFrame.unionByName, leaf_dfs, points_df), n_nodes
        leaf_dfs.append(
            oversized_nodes.attach(points_df, node_keys, id_col, "left_anti")
        )
        axis_value = element_at(array(*columns), col("widest"))
        to_split_df = oversized_nodes.attach(points_df, node_keys, id_col).withColumn(
            "along", axis_value
        )
        numbered_df, _ = sort_and_number(
            to_split_df, [*node_keys, "along", id_col], "number"
        )
        node_offsets = Lookup.of(
            numbered_df.groupBy(*node_keys).agg(F.min("number").alias("first"))
        )
        child_id = (col("node") + child_index * n_nodes).alias("node")
        points_df = node_offsets.attach(numbered_df, node_keys, id_col).select(
            group_col, id_col, *columns, child_id
        )
        n_nodes *= _MAX_PARTS
