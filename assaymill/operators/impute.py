"""Median imputation for missing measurements."""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnull, lit

from assaymill.operators.columns import double_literal
from assaymill.operators.histogram import Histogram
from assaymill.operators.outliers import Fences
from assaymill.operators.quantiles import QUARTILES, SortedValues


def filled(fill_values: Mapping[str, float | None]) -> dict[str, Column]:
    """Return each column as a double, with nulls replaced by its fill value if it has one."""
    return {
        column: coalesce(column, double_literal(value))
        for column, value in fill_values.items()
    }


def imputation_flags(fill_values: Mapping[str, float | None]) -> dict[str, Column]:
    """Return a flag per column that is true where :func:`filled` imputes a value."""
    return {
        column: lit(False) if value is None else isnull(column)
        for column, value in fill_values.items()
    }


class ImputationStats(NamedTuple):
    """A column's median, plus its outlier fences and finite-value quartiles after imputation."""

    median: float | None
    fences: Fences
    finite_quartiles: list[float | None]


def plan_filling(histogram: Histogram) -> ImputationStats:
    """Compute post-imputation statistics without scanning the imputed column.

    Imputation inserts copies of the median in the middle of the sorted column, so every position
    in the result either holds the median or maps to a known position in the original.
    """
    original = SortedValues.of(histogram)
    median = original.quantile(0.5)
    n_imputed = 0 if median is None else histogram.n_missing
    midpoint = original.size // 2

    def get_value_at(position: int) -> float:
        if position < midpoint:
            return original.at(position)
        return (
            median
            if position < midpoint + n_imputed
            else original.at(position - n_imputed)
        )

    imputed = SortedValues(original.size + n_imputed, get_value_at)
    finite = imputed.run(
        histogram.count_up_to(-math.inf), histogram.count_below(math.inf) + n_imputed
    )
    return ImputationStats(
        median, Fences.around(imputed), [finite.quantile(q) for q in QUARTILES]
    )
