"""Running aggregates in descending order, within groups too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc_nulls_first, lit

from assaymill.functions.numeric import log_bucket

_SLICE_RESOLUTION = 10_000


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    agg_fn: Callable[[str], Column],
) -> DataFrame:
    """Add ``higher``: ``value_col`` aggregated over the group's rows with a higher ``order_col``.

    ``df`` must have one row per group and value of the numeric ``order_col``, where null sorts
    highest. ``agg_fn`` must be ``sum``, ``min`` or ``max``. The top row of each group gets null.

    A plain window would process a whole group in one task. Instead, each group is split into slices
    within which ``order_col`` varies by 0.01%. Only the slice totals go through a single task. Each
    slice then gets an offset row aggregating the preceding slices and is processed independently.
    """

    def aggregate_preceding(window: WindowSpec) -> Column:
        return agg_fn(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    sliced = df.withColumns(
        {
            "_slice": log_bucket(col(order_col), _SLICE_RESOLUTION),
            "_is_level": lit(True),
        }
    )
    group_window = Window.partitionBy(*keys).orderBy(desc_nulls_first("_slice"))
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(agg_fn(value_col).alias(value_col))
        .withColumns(
            {value_col: aggregate_preceding(group_window), "_is_level": lit(False)}
        )
    )
    slice_window = Window.partitionBy("_slice", *keys).orderBy(
        "_is_level", desc_nulls_first(order_col)
    )
    return (
        sliced.unionByName(offsets, allowMissingColumns=True)
        .withColumn("higher", aggregate_preceding(slice_window))
        .filter("_is_level")
        .drop("_slice", "_is_level")
    )


def count_ties_and_higher(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count the equal (``n_tied``) and higher (``n_higher``) rows per group and distinct value.

    Ties are pre-aggregated before any shuffle, so frequent values do not cause skew.
    """
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("n_tied"))
    return with_running_aggregate(counts, keys, value_col, "n_tied", F.sum).select(
        *keys, value_col, "n_tied", coalesce("higher", lit(0)).alias("n_higher")
    )
