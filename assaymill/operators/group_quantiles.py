"""Exact quantiles per group, for any number of groups of any size.

Uses the same algorithm as :mod:`assaymill.operators.histogram`, but keeps the bins in a table
because one histogram per group may be too much to collect. A bin covers ``size`` sorted values from
``low`` to ``high``, starting at rank ``start`` among the ``n_values`` of its group and column.
Bins without a target rank are dropped, and bins with an unresolved one are split in another pass.
Window functions only run over bins, and the number of bins per group is bounded.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    inline,
    isnotnull,
    struct,
    when,
)

from assaymill.functions.numeric import any_of, finite_or_null, log_bucket
from assaymill.operators.columns import alias_columns, unpivot_values
from assaymill.operators.joins import Lookup, estimate_row_bytes
from assaymill.sources.scratch import materialize_with_metrics

# Initial bins are 4% wide: coarse enough for map-side aggregation even with many groups.
_FIRST_RESOLUTION = 25
_PARTS_PER_SPLIT = 2**16


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    salt_by: str,
    bins_per_split: int = _PARTS_PER_SPLIT,
) -> DataFrame:
    """Return one row per group, with a ``<column>_<name>`` quantile for each named probability.

    Groups with no values are omitted. Quantiles are linearly interpolated at position
    (n - 1) * probability, and non-finite results become null. Scans ``df`` twice, plus once for
    each factor of ``bins_per_split`` in the number of distinct values in a bin.
    """
    series_keys = [*keys, "place"]
    values_df = (
        unpivot_values(df, columns, *keys)
        .filter(isnotnull("value"))
        .withColumn("cell", log_bucket(col("value"), _FIRST_RESOLUTION))
    )
    bins_df = _count_cells(values_df, series_keys).withColumn(
        "n_values", F.sum("size").over(Window.partitionBy(series_keys))
    )

    ranks = [
        rank
        for probability in probabilities.values()
        for rank in _bounding_ranks(probability)
    ]
    has_target_rank = any_of(_contains_rank(rank) for rank in ranks)
    needs_split = any_of(_is_rank_unresolved(rank) for rank in ranks)
    while True:
        bins_df, metrics = materialize_with_metrics(
            bins_df.filter(has_target_rank),
            "cells",
            n_bytes=F.sum(when(needs_split, estimate_row_bytes(bins_df))),
            largest=F.max(when(needs_split, col("size"))),
        )
        if metrics["largest"]:
            lookup = Lookup(
                _collect_bins(bins_df.filter(needs_split), keys), metrics["n_bytes"]
            )
            matched_df = _match_values_to_bins(
                lookup.attach(df, keys, salt_by), keys, columns
            )
            bins_df = bins_df.filter(~needs_split).unionByName(
                _split_bins(matched_df, series_keys, bins_per_split)
            )
        if metrics["largest"] <= bins_per_split:
            return _interpolate_quantiles(
                bins_df.filter(has_target_rank), keys, columns, probabilities
            )


def _count_cells(values_df: DataFrame, parent_keys: Sequence[str]) -> DataFrame:
    """Aggregate values into bins by ``cell``; ``start`` is relative to the parent group."""
    bins_df = values_df.groupBy(*parent_keys, "cell").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("size"),
    )
    running_count = F.sum("size").over(Window.partitionBy(*parent_keys).orderBy("cell"))
    return bins_df.withColumn("start", running_count - col("size")).drop("cell")


def _collect_bins(bins_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each group's bins into an array. There is at most one bin per target rank."""
    bin_struct = struct([name for name in bins_df.columns if name not in keys])
    return bins_df.groupBy(*keys).agg(collect_list(bin_struct).alias("_cells"))


def _match_values_to_bins(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Pair each value with the bin in ``_cells`` that contains it, dropping unmatched values."""
    cases = [
        when(col("place") == index, col(name)) for index, name in enumerate(columns)
    ]
    return (
        df.select(*keys, *columns, inline("_cells"))
        .withColumn("value", coalesce(*cases).cast("double"))
        .filter(col("value").between(col("low"), col("high")))
    )


def _split_bins(
    matched_df: DataFrame, series_keys: Sequence[str], bins_per_split: int
) -> DataFrame:
    """Split small bins by distinct value and large bins into equal-width sub-bins."""
    value = col("value")
    low = col("low")
    high = col("high")
    sub_bin_id = when(col("size") <= bins_per_split, value).otherwise(
        floor((value - low) / (high - low) * bins_per_split)
    )
    binned_df = matched_df.withColumns({"cell": sub_bin_id, "offset": col("start")})
    sub_bins_df = _count_cells(binned_df, [*series_keys, "n_values", "offset"])
    return sub_bins_df.withColumn("start", col("offset") + col("start")).drop("offset")


def _interpolate_quantiles(
    bins_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Interpolate quantiles from bins in which every target rank is resolved."""
    column_filters = {
        column: col("place") == index for index, column in enumerate(columns)
    }
    quantiles = {}
    for name, probability in probabilities.items():
        exprs = [
            *map(_value_at_rank, _bounding_ranks(probability)),
            _quantile_position(probability) % 1,
        ]
        for column in columns:
            low, high, fraction = (
                F.max(when(column_filters[column], expr)) for expr in exprs
            )
            quantile = when(low == high, low).otherwise(
                low * (1 - fraction) + high * fraction
            )
            quantiles[f"{column}_{name}"] = finite_or_null(quantile)
    return bins_df.groupBy(*keys).agg(*alias_columns(quantiles))


def _quantile_position(probability: float) -> Column:
    return (col("n_values") - 1) * probability


def _bounding_ranks(probability: float) -> tuple[Column, Column]:
    position = _quantile_position(probability)
    return floor(position), ceil(position)


def _last_rank() -> Column:
    return F.expr("start + size - 1")


def _contains_rank(rank: Column) -> Column:
    return rank.between(col("start"), _last_rank())


def _is_rank_unresolved(rank: Column) -> Column:
    """Check whether ``rank`` is strictly inside a non-constant bin, where its value is unknown."""
    return F.expr("low < high") & (rank > col("start")) & (rank < _last_rank())


def _value_at_rank(rank: Column) -> Column:
    return when(rank == col("start"), col("low")).when(
        _contains_rank(rank), col("high")
    )
