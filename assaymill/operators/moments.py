"""Means and covariances for fitting linear models in closed form."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    covar_samp,
    lit,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from assaymill.functions.numeric import sum_columns

# Relative standard deviations and eigenvalues below this are treated as rounding noise.
_NOISE_TOLERANCE = 1e-12
# Scaling doubles by this factor keeps their sum of squares from overflowing.
_DOWNSCALE_FACTOR = 2.0**-600


def is_non_constant(column: str) -> Column:
    """Return an aggregate that checks for multiple distinct values; variance is unreliable here."""
    return F.min(column) < F.max(column)


def correlation(x: str, y: str) -> Column:
    """Return an aggregate for the Pearson correlation, null if either column is constant."""
    pearson_r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(is_non_constant(x) & is_non_constant(y), pearson_r)


def slope(x: str, y: str) -> Column:
    """Return an aggregate for the least-squares slope of ``y`` on ``x``, null for constant ``x``."""
    return when(is_non_constant(x), try_divide(covar_pop(x, y), var_pop(x)))


def standard_scores(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[int, dict[str, Column]]:
    """Return the row count and a z-score expression per column (0 for constant columns)."""
    z_scores: dict[str, Column] = {}
    for factor in (1.0, _DOWNSCALE_FACTOR):
        scaled_cols = {
            name: col(name) * factor for name in columns if name not in z_scores
        }
        if not scaled_cols:
            break
        agg_exprs = [
            struct(avg(x), when(is_non_constant(x), stddev_pop(x))) for x in scaled_cols
        ]
        n_rows, *stats = (
            rows.withColumns(scaled_cols).agg(F.count("*"), *agg_exprs).first()
        )
        for name, (mean, stddev) in zip(scaled_cols, stats):
            if not stddev:
                z_scores[name] = lit(0.0)
            elif np.isfinite(stddev):
                z_scores[name] = (scaled_cols[name] - mean) / stddev
    return n_rows, {name: z_scores[name] for name in columns}


@dataclass(frozen=True)
class Moments:
    """The count, means and sample covariance matrix of a set of columns; NaN where undefined."""

    columns: tuple[str, ...]
    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments in a single aggregation. ``columns`` must not contain nulls."""
        n_columns = len(columns)
        upper_indices = np.triu_indices(n_columns)
        count, mean, covariances = rows.agg(
            F.count("*"),
            array([avg(column) for column in columns]),
            array([covar_samp(columns[i], columns[j]) for i, j in zip(*upper_indices)]),
        ).first()
        cov_matrix = np.empty((n_columns, n_columns))
        cov_matrix[upper_indices] = cov_matrix.T[upper_indices] = np.array(
            covariances, dtype=float
        )
        return cls(tuple(columns), count, np.array(mean, dtype=float), cov_matrix)

    def leading(self, n_columns: int) -> "Moments":
        """Return the moments of the first ``n_columns`` columns."""
        submatrix = self.covariance[:n_columns, :n_columns]
        return Moments(
            self.columns[:n_columns], self.count, self.mean[:n_columns], submatrix
        )

    def whitening(self) -> np.ndarray | None:
        """Return a whitening matrix W where W'W is the inverse covariance, or None if not invertible.

        Invertibility is checked on the correlation matrix, so it is independent of column units.
        """
        if self.count <= len(self.columns) or not np.isfinite(self.covariance).all():
            return None
        stddev = np.sqrt(np.diag(self.covariance))
        if (stddev <= _NOISE_TOLERANCE * np.abs(self.mean)).any():
            return None
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.covariance / np.outer(stddev, stddev)
        )
        if eigenvalues[0] <= _NOISE_TOLERANCE:
            return None
        return (eigenvectors / np.sqrt(eigenvalues)).T / stddev

    def weighted_deviation(self, weights: np.ndarray) -> Column:
        """Return the weighted sum of a row's deviations from the column means."""
        terms = zip(self.columns, self.mean.tolist(), weights.tolist())
        return sum_columns(
            (col(column) - mean) * weight for column, mean, weight in terms
        )
