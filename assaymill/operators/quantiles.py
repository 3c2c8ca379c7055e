"""Exact quantiles of whole columns, linearly interpolated at position (n - 1) * probability."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from assaymill.operators.histogram import Histogram, query_histograms

QUARTILES = (0.25, 0.5, 0.75)


@dataclass(frozen=True)
class SortedValues:
    """A view of ``size`` values in ascending order, accessed by zero-based index through ``at``."""

    size: int
    at: Callable[[int], float]

    @classmethod
    def of(cls, histogram: Histogram) -> "SortedValues":
        """Create a view of all values in a column from its histogram."""
        return cls(histogram.n_values, histogram.value_at)

    def run(self, start: int, end: int) -> "SortedValues":
        """Return the slice from ``start`` (inclusive) to ``end`` (exclusive)."""
        return SortedValues(end - start, lambda index: self.at(start + index))

    def quantile(self, probability: float) -> float | None:
        """Return the quantile at ``probability``; None if it is not finite or the view is empty."""
        if self.size == 0:
            return None
        position = (self.size - 1) * probability
        low = self.at(math.floor(position))
        high = self.at(math.ceil(position))
        fraction = position % 1
        value = low if low == high else low * (1 - fraction) + high * fraction
        return value if math.isfinite(value) else None


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, list[float | None]]:
    """Compute each column's quantiles at ``probabilities``; exact when ``rank_error`` is 0."""

    def compute_quantiles(histogram: Histogram) -> list[float | None]:
        return [
            SortedValues.of(histogram).quantile(probability)
            for probability in probabilities
        ]

    return query_histograms(df, columns, compute_quantiles, rank_error)


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the median of each of ``columns``, or None for a column with no finite median."""
    return {
        column: median
        for column, (median,) in column_quantiles(df, columns, [0.5]).items()
    }
