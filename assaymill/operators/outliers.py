"""Outlier detection with Tukey's fences, based on each column's interquartile range (IQR)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from assaymill.functions.numeric import indicator
from assaymill.operators.columns import alias_columns
from assaymill.operators.group_quantiles import group_quantiles
from assaymill.operators.histogram import Histogram, query_histograms
from assaymill.operators.quantiles import SortedValues

Number = TypeVar("Number", float, Column)

# Distance from each quartile to its fence, as a multiple of the IQR.
IQR_MULTIPLIER = 1.5
# A value must be more than this far outside a fence, so floating-point error cannot flag it.
FENCE_TOLERANCE = 1e-9


def compute_fences(q1: Number, q3: Number) -> tuple[Number, Number]:
    """Return the lower and upper fences for the given quartiles."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def is_low_outlier(value: Column, lower_fence: Column | float | None) -> Column:
    """Return whether ``value`` is below the lower fence, or null if either is null."""
    return value < lit(lower_fence) - FENCE_TOLERANCE


def is_high_outlier(value: Column, upper_fence: Column | float | None) -> Column:
    """Return whether ``value`` is above the upper fence, or null if either is null."""
    return value > lit(upper_fence) + FENCE_TOLERANCE


@dataclass(frozen=True)
class Fences:
    """A column's quartiles and fences. The fences are None unless both quartiles are finite."""

    q1: float | None
    q3: float | None
    lower: float | None = None
    upper: float | None = None

    @classmethod
    def around(cls, values: SortedValues) -> "Fences":
        """Compute the quartiles and fences of ``values``."""
        q1 = values.quantile(0.25)
        q3 = values.quantile(0.75)
        if q1 is None or q3 is None:
            return cls(q1, q3)
        return cls(q1, q3, *compute_fences(q1, q3))

    def flag(self, value: Column) -> Column:
        """Return 1 if ``value`` is an outlier, otherwise 0."""
        return indicator(
            is_low_outlier(value, self.lower) | is_high_outlier(value, self.upper)
        )


def column_fences(df: DataFrame, columns: Sequence[str]) -> dict[str, Fences]:
    """Compute the fences for each of ``columns`` over all rows."""
    return query_histograms(
        df, columns, lambda histogram: Fences.around(SortedValues.of(histogram))
    )


def outlier_flags(fences: Mapping[str, Fences]) -> dict[str, Column]:
    """Build a ``<column>_outlier`` flag expression for each column in ``fences``."""
    return {f"{column}_outlier": fences[column].flag(col(column)) for column in fences}


def flag_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an outlier flag for each of ``columns``, using fences computed from ``df``."""
    return df.withColumns(outlier_flags(column_fences(df, columns)))


def get_outlier_flag_columns(df: DataFrame) -> list[Column]:
    """Return the columns of ``df`` whose names end in ``_outlier``."""
    return [col(name) for name in df.columns if name.endswith("_outlier")]


def group_fences(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], salt_col: str
) -> DataFrame:
    """Return one row per group, with the fences ``<column>_lower`` and ``<column>_upper``."""
    fences = {}
    for column in columns:
        bounds = compute_fences(col(f"{column}_q1"), col(f"{column}_q3"))
        fences[f"{column}_lower"], fences[f"{column}_upper"] = bounds
    quartiles = group_quantiles(df, keys, columns, {"q1": 0.25, "q3": 0.75}, salt_col)
    return quartiles.select(*keys, *alias_columns(fences))


@dataclass(frozen=True)
class TrimResult:
    """The result of iteratively removing outliers until none remain.

    ``kept`` is the value range retained across all iterations. It can be narrower than the final
    ``fences``, because removed values are never restored.
    """

    repetitions: int
    fences: Fences
    kept: tuple[float, float]


def trim_until_stable(df: DataFrame, columns: Sequence[str]) -> dict[str, TrimResult]:
    """Apply Tukey's rule to each column iteratively until no more values are removed.

    The remaining values always form a contiguous slice of the sorted column, so no rows are
    rewritten and all iterations share the same few passes over the data.
    """

    def trim(histogram: Histogram) -> TrimResult:
        start = 0
        end = histogram.n_values
        n_iterations = 0
        low, high = float("-inf"), float("inf")
        while True:
            fences = Fences.around(SortedValues.of(histogram).run(start, end))
            if fences.lower is not None:
                low = max(low, fences.lower - FENCE_TOLERANCE)
                high = min(high, fences.upper + FENCE_TOLERANCE)
            index_range = histogram.count_below(low), histogram.count_up_to(high)
            if index_range == (start, end):
                return TrimResult(n_iterations, fences, (low, high))
            (start, end), n_iterations = index_range, n_iterations + 1

    return query_histograms(df, columns, trim)
