"""Batch-level faults in instrument readings that checks on individual values cannot detect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    least,
    lit,
    signum,
    sqrt,
    try_divide,
    when,
)

from assaymill.operators.columns import double_literal, non_finite_as_null
from assaymill.operators.moments import correlation, slope
from assaymill.operators.quantiles import QUARTILES, column_quantiles
from assaymill.schemas import SCREENED_MEASURES

# Clip values to this many interquartile ranges (IQRs) from the median, so a few extreme outliers
# cannot trigger a fault.
_MAX_DISTANCE = 2.0
# A fault must exceed both a significance threshold (standard errors) and an effect size (IQRs).
_MIN_EVIDENCE = 4.5
_MIN_SHIFT, _MIN_DRIFT = 1.0, 0.25


def detect_delivery_faults(readings: DataFrame) -> DataFrame:
    """Compare each screened measure in each batch against the readings of all batches.

    ``shift`` is the mean signed distance from the overall median, and ``drift`` is the change in
    the linear trend from the batch's first reading to its last, both in IQRs.
    The ``verdict`` is ``missing``, ``drifting``, ``shifted`` (e.g. a wrong unit) or ``sound``.
    """
    rows = non_finite_as_null(readings)
    distances = {}
    for name, quartiles in column_quantiles(rows, SCREENED_MEASURES, QUARTILES).items():
        q1, median, q3 = map(double_literal, quartiles)
        deviation = col(name) - median
        magnitude = least(try_divide(F.abs(deviation), q3 - q1), lit(_MAX_DISTANCE))
        distances[name] = signum(deviation) * magnitude

    n_values, shift, drift = map(col, ("n_values", "shift", "drift"))
    batch_stats = (
        rows.withColumns(distances)
        .unpivot(["batch_id", "reading_id"], list(distances), "measure", "distance")
        .withColumn(
            "place", when(isnotnull("distance"), col("reading_id").cast("double"))
        )
        .groupBy("batch_id", "measure")
        .agg(
            count("distance").alias("n_values"),
            avg("distance").alias("shift"),
            (slope("place", "distance") * (F.max("place") - F.min("place"))).alias(
                "drift"
            ),
            correlation("place", "distance").alias("trend"),
        )
    )
    has_trend, has_offset = (
        F.abs(x) * sqrt(n_values) > _MIN_EVIDENCE for x in ("trend", shift)
    )
    verdict = (
        when(n_values == 0, "missing")
        .when(has_trend & (F.abs(drift) > _MIN_DRIFT), "drifting")
        .when(has_offset & (F.abs(shift) > _MIN_SHIFT), "shifted")
        .otherwise("sound")
    )
    return batch_stats.withColumn("verdict", verdict).drop("trend")
