"""NumPy reference implementations of the statistics under test."""

from collections.abc import Sequence

import numpy as np


def quantile(values: np.ndarray, level: float) -> float | None:
    """Return the linearly interpolated quantile, ignoring NaN, or None if undefined or infinite."""
    sorted_values = np.sort(values[~np.isnan(values)])
    if not len(sorted_values):
        return None
    position = (len(sorted_values) - 1) * level
    neighbours = sorted_values[[int(np.floor(position)), int(np.ceil(position))]]
    return (
        float(np.quantile(neighbours, position % 1))
        if np.isfinite(neighbours).all()
        else None
    )


def is_outlier(values: np.ndarray, q1: float, q3: float) -> np.ndarray:
    """Return a mask of the values outside the Tukey fences (1.5 * IQR)."""
    return (values < q1 - 1.5 * (q3 - q1) - 1e-9) | (
        values > q3 + 1.5 * (q3 - q1) + 1e-9
    )


def trim_outliers(
    values: np.ndarray,
) -> tuple[int, np.ndarray, float | None, float | None]:
    """Remove outliers until none remain. Return the iteration count, inliers and final fences."""
    remaining = values[np.isfinite(values)]
    n_iterations = 0
    while len(remaining):
        q1, q3 = np.quantile(remaining, [0.25, 0.75])
        outlier_mask = is_outlier(remaining, q1, q3)
        if not outlier_mask.any():
            return n_iterations, remaining, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        remaining = remaining[~outlier_mask]
        n_iterations = n_iterations + 1
    return 0, remaining, None, None


def assert_quantile_estimates(
    estimates: Sequence[float],
    values: np.ndarray,
    levels: Sequence[float],
    rank_error: float,
) -> None:
    """Assert that the estimates are sorted and each rank is within ``rank_error`` of its level."""
    values = values[~np.isnan(values)]
    assert list(estimates) == sorted(estimates)
    for estimate, level in zip(estimates, levels, strict=True):
        assert values.min() <= estimate <= values.max()
        assert (values < estimate).sum() <= (level + rank_error) * len(values) + 1
        assert (values <= estimate).sum() >= (level - rank_error) * len(values) - 1
