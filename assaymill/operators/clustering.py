"""Lloyd's k-means on a few standardized columns, starting from a given cluster assignment.

MLlib's DataFrame k-means does not accept initial clusters and may leave some empty. Starting from
a known assignment guarantees a deterministic result whose cost is no worse than that baseline.
Each iteration is one scan with map-side aggregation; only sums are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    expr,
    lit,
    struct,
)

from assaymill.errors import AssaymillError
from assaymill.functions.numeric import sum_columns

_MAX_ITERATIONS = 500
# The warm-start grid has six bins per column; the outer two are unbounded.
_GRID_INTERVAL = "floor(greatest(-3, least(2, {} / 0.7D)))"


@dataclass(frozen=True)
class Clusters:
    """A fitted model. Points are assigned to the nearest of ``seeds``; ``means`` are centroids."""

    columns: Sequence[str]
    seeds: np.ndarray
    means: np.ndarray

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's ``cluster`` and its ``squared_distance`` to that cluster's mean."""
        return points.withColumn(
            "cluster", _nearest_centre(self.columns, self.seeds)
        ).withColumn(
            "squared_distance",
            _squared_distances(self.columns, self.means)[col("cluster")],
        )


def k_means(
    points: DataFrame,
    columns: Sequence[str],
    initial_labels: Column,
    k: int,
    tolerance: float = 1e-4,
    max_reassigned_fraction: float = 0.02,
) -> Clusters:
    """Run k-means to convergence from ``initial_labels``, which define at most ``k`` clusters.

    Converges when another iteration would reduce the sum of squared distances by at most the
    relative ``tolerance`` and reassign at most ``max_reassigned_fraction`` of the points.
    No cluster is empty; there are fewer than ``k`` only if there are fewer distinct points.
    """
    seeds = _warm_start_centres(points, columns, initial_labels)
    if not len(seeds):
        return Clusters(columns, seeds, seeds)

    sum_of_squares = points.agg(
        F.sum(sum_columns(col(name) ** 2 for name in columns))
    ).first()[0]
    model, target_k = None, k
    for _ in range(_MAX_ITERATIONS):
        previous_cluster = _nearest_centre(columns, model.seeds) if model else lit(0)
        transitions, counts, sums = _aggregate_points(
            points, columns, previous_cluster, _nearest_centre(columns, seeds)
        )
        old_labels, new_labels = transitions.T
        cost, next_cost = (
            sum_of_squares - _explained_sum_of_squares(labels, counts, sums)
            for labels in (old_labels, new_labels)
        )
        is_stable = (
            counts[old_labels != new_labels].sum()
            <= max_reassigned_fraction * counts.sum()
        )
        if model and is_stable and cost - next_cost <= tolerance * abs(cost):
            return model
        means = _means(new_labels, counts, sums)
        if len(means) < target_k:
            target_k = points.select(*columns).distinct().limit(k).count()
        model = (
            Clusters(columns, seeds, means)
            if len(seeds) == len(means) == target_k
            else None
        )
        seeds = means
        if len(seeds) < target_k:
            seeds = np.vstack([seeds, _find_farthest_point(points, columns, seeds)])
    raise AssaymillError(f"the clusters did not settle in {_MAX_ITERATIONS} steps")


def _warm_start_centres(
    points: DataFrame, columns: Sequence[str], initial_labels: Column
) -> np.ndarray:
    """Compute initial centres by clustering coarse grid cells, so many iterations cost one scan.

    Cells are also split by ``initial_labels``, so the result is never worse than that assignment.
    """
    bins = [expr(_GRID_INTERVAL.format(column)) for column in columns]
    cells, counts, sums = _aggregate_points(points, columns, initial_labels, *bins)
    if not len(cells):
        return np.empty((0, len(columns)))
    labels = cells[:, 0]
    cell_means = sums / counts[:, None]
    for _ in range(_MAX_ITERATIONS):
        centres = _means(labels, counts, sums)
        new_labels = np.square(cell_means[:, None] - centres).sum(axis=2).argmin(axis=1)
        if (new_labels == labels).all():
            break
        labels = new_labels
    return centres


def _aggregate_points(
    points: DataFrame, columns: Sequence[str], *keys: Column
) -> list[np.ndarray]:
    """Group by ``keys`` and return the key values, point counts and column sums."""
    totals = points.groupBy(
        [key.alias(f"_key_{index}") for index, key in enumerate(keys)]
    ).agg(count("*"), *(F.sum(column) for column in columns))
    table = np.array(sorted(totals.collect()), dtype=float).reshape(
        -1, len(totals.columns)
    )
    return [table[:, : len(keys)], table[:, len(keys)], table[:, len(keys) + 1 :]]


def _means(labels: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    masks = [labels == label for label in np.unique(labels)]
    return np.array([sums[mask].sum(axis=0) / counts[mask].sum() for mask in masks])


def _explained_sum_of_squares(
    labels: np.ndarray, counts: np.ndarray, sums: np.ndarray
) -> float:
    """Return the sum of squares about the origin minus the within-cluster sum of squares."""
    masks = [labels == label for label in np.unique(labels)]
    return sum(
        np.square(sums[mask].sum(axis=0)).sum() / counts[mask].sum() for mask in masks
    )


def _squared_distances(columns: Sequence[str], centres: np.ndarray) -> Column:
    distances = [
        " + ".join(
            f"pow({column} - ({value!r}D), 2)" for column, value in zip(columns, centre)
        )
        for centre in centres.tolist()
    ]
    return expr(f"array({', '.join(distances)})").cast("array<double>")


def _nearest_centre(columns: Sequence[str], centres: np.ndarray) -> Column:
    distances = _squared_distances(columns, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _find_farthest_point(
    points: DataFrame, columns: Sequence[str], centres: np.ndarray
) -> list[float]:
    """Return the point farthest from its nearest centre."""
    distance = array_min(_squared_distances(columns, centres))
    return points.agg(F.max(struct(distance, array(*columns)))).first()[0][1]
