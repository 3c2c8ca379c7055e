"""Numeric expressions that safely handle nulls, NaNs, infinities and very large values."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    isnotnull,
    least,
    lit,
    log,
    reflect,
    rint,
    signum,
    try_divide,
    when,
)

# Upper bound on abs(log(x)) for any finite positive double.
_LOG_LIMIT = 750.0


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def indicator(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``columns``."""
    return reduce(operator.add, columns)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical OR."""
    return reduce(operator.or_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all ``columns`` are non-null."""
    return reduce(operator.and_, (isnotnull(column) for column in columns))


def round_to(value: Column, scale: int) -> Column:
    """Round to ``scale`` decimal places, with ties rounded away from zero.

    Rounding to 10 places first removes floating-point summation error, so a mean that falls on a
    decimal tie rounds the same way regardless of summation order.
    """
    return F.round(F.round(value, 10), scale)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def cut(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Bin ``value`` into the labelled intervals (-inf, e1], (e1, e2], ..., (en, +inf].

    A value on an edge falls in the lower bin. Null, NaN and negative infinity map to null.
    """
    if len(labels) != len(edges) + 1 or list(edges) != sorted(set(edges)):
        raise ValueError(
            "edges must ascend, and there must be one label more than edges"
        )
    label_expr = when(value == -math.inf, lit(None).cast("string"))
    for edge, label in zip([*edges, math.inf], labels):
        label_expr = label_expr.when(value <= edge, label)
    return label_expr


def ceil_to_multiple(value: Column, step: Column | float) -> Column:
    """Round ``value`` up to the nearest multiple of ``step``.

    Unlike ``ceil``, this is not limited to the range of a bigint.
    """
    rounded_quotient = rint(value / step)
    return (rounded_quotient + indicator(rounded_quotient * step < value)) * step


def log_bucket(value: Column, resolution: int) -> Column:
    """Return the index of a log-scale bucket with a relative width of ``1 / resolution``.

    The index is non-decreasing in ``value`` and stays within ``1500 * resolution`` of zero, so it
    can range-partition data of any scale without sampling. Zero, each infinity and null get their
    own buckets.
    """
    log_magnitude = least(log(F.abs(value)), lit(_LOG_LIMIT))
    return signum(value).cast("long") * floor((log_magnitude + _LOG_LIMIT) * resolution)


def student_t_p_value(t_statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value from Student's t distribution.

    Uses the regularized incomplete beta function from Commons Math, which is bundled with Spark.
    """
    # Above this cap the distribution changes by less than 1e-8, while beta_arg loses precision.
    capped_dof = least(degrees_of_freedom, lit(1e8))
    beta_arg = try_divide(capped_dof, capped_dof + t_statistic * t_statistic)
    p_value = reflect(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        beta_arg,
        capped_dof / 2,
        lit(0.5),
    )
    return when(
        beta_arg.isNotNull() & degrees_of_freedom.isNotNull(), p_value.cast("double")
    )
