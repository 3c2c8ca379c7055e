"""Exact order statistics for entire columns, without sorting or shuffling their values.

Spark's exact ``percentile`` gathers every distinct value in one task. Instead, the first pass here
counts values in bins about 1% wide to find the bin containing each target rank. Later passes split
only those bins, into 4096 sub-bins each, until the result no longer depends on an estimate. Each
pass is a single scan of all columns with map-side aggregation. Measurements with a few decimal
places take two passes at any scale; a trillion distinct values take about five.

Only bin counts are collected to the driver: at most 300,000 per column in the first pass if the
values span every magnitude of a double, and a few hundred for real-world data.
"""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, floor, lit, struct

from assaymill.functions.numeric import log_bucket
from assaymill.operators.columns import constant_table, unpivot_values
from assaymill.schemas import DOUBLE, INT, layout

Answer = TypeVar("Answer")

_INITIAL_RESOLUTION = 100
_MISSING_BIN = 2000 * _INITIAL_RESOLUTION
_MAX_COLUMNS = 2**16
_BINS_PER_SPLIT = 4096
# Limit per column; any remaining bins are deferred to the next pass.
_MAX_SPLITS_PER_PASS = 32
_SPLITS_SCHEMA = layout(place=INT, low=DOUBLE, high=DOUBLE)


class Bin(NamedTuple):
    """The minimum, maximum and count of a contiguous range of sorted values."""

    low: float
    high: float
    size: int


class Histogram:
    """A binned summary of one column's sorted values.

    Queries are answered in memory. When a result is estimated within a bin, that bin is recorded
    in ``guessed``, unless its fraction of the values is at most ``rank_error``.
    """

    def __init__(
        self, bins: Iterable[Bin], n_missing: int, rank_error: float = 0.0
    ) -> None:
        self._cells = sorted(bins)
        self._starts = [0, *accumulate(bin_.size for bin_ in self._cells)]
        self._rank_error = rank_error
        self.n_values = self._starts[-1]
        self.n_missing = n_missing
        self.guessed: list[Bin] = []

    def value_at(self, rank: int) -> float:
        """Return the value at the zero-based ``rank`` in ascending order."""
        index = bisect_right(self._starts, rank) - 1
        bin_ = self._cells[index]
        offset = rank - self._starts[index]
        if offset == 0 or bin_.low == bin_.high:
            return bin_.low
        if offset == bin_.size - 1:
            return bin_.high
        self._note_guess(bin_)
        return bin_.low + (bin_.high - bin_.low) * (offset / (bin_.size - 1))

    def count_below(self, threshold: float) -> int:
        """Count the values less than ``threshold``."""
        index = bisect_left(self._cells, threshold, key=lambda bin_: bin_.high)
        if index == len(self._cells) or threshold <= self._cells[index].low:
            return self._starts[index]
        bin_ = self._cells[index]
        if bin_.size > 2:
            self._note_guess(bin_)
        fraction = (threshold - bin_.low) / (bin_.high - bin_.low)
        return self._starts[index] + 1 + round(fraction * (bin_.size - 2))

    def count_up_to(self, threshold: float) -> int:
        """Count the values less than or equal to ``threshold``."""
        if threshold == math.inf:
            return self.n_values
        return self.count_below(math.nextafter(threshold, math.inf))

    def refined(
        self, parent_bins: Sequence[Bin], sub_bins: Iterable[Bin]
    ) -> "Histogram":
        """Return a new histogram with ``parent_bins`` replaced by ``sub_bins``."""
        unchanged_bins = [bin_ for bin_ in self._cells if bin_ not in parent_bins]
        return Histogram([*unchanged_bins, *sub_bins], self.n_missing, self._rank_error)

    def _note_guess(self, bin_: Bin) -> None:
        if bin_.size > self._rank_error * self.n_values and bin_ not in self.guessed:
            self.guessed.append(bin_)


def query_histograms(
    df: DataFrame,
    columns: Sequence[str],
    query_fn: Callable[[Histogram], Answer],
    rank_error: float = 0.0,
) -> dict[str, Answer]:
    """Evaluate ``query_fn`` on the histogram of each column, refining bins as needed.

    ``query_fn`` must be a pure function of a :class:`Histogram`. It is re-evaluated after every
    pass, so it can derive ranks from earlier results without a dedicated pass. Null and NaN count
    as missing; infinities count as values. A nonzero ``rank_error`` allows ranks to be off by that
    fraction of the value count, which avoids the later passes.
    """
    initial_bins = _aggregate_bins(
        unpivot_values(df, columns), columns, _initial_bin_id("value")
    )
    histograms = {}
    for column in columns:
        bins = [bin_ for bin_ in initial_bins[column] if bin_.low is not None]
        n_missing = sum(bin_.size for bin_ in initial_bins[column] if bin_.low is None)
        histograms[column] = Histogram(bins, n_missing, rank_error)

    while True:
        results = {column: query_fn(histograms[column]) for column in columns}
        bins_to_split = {
            column: histogram.guessed[:_MAX_SPLITS_PER_PASS]
            for column, histogram in histograms.items()
            if histogram.guessed
        }
        if not bins_to_split:
            return results
        sub_bins = _refine_bins(df, bins_to_split)
        for column, parent_bins in bins_to_split.items():
            histograms[column] = histograms[column].refined(
                parent_bins, sub_bins[column]
            )


def _initial_bin_id(value_col: str) -> Column:
    """Encode a value's column index and first-pass bin as a single ID."""
    bucket = log_bucket(col(value_col), _INITIAL_RESOLUTION)
    return coalesce(bucket, lit(_MISSING_BIN)) * _MAX_COLUMNS + col("place")


def _refine_bins(
    df: DataFrame, bins_to_split: Mapping[str, Sequence[Bin]]
) -> dict[str, list[Bin]]:
    """Split the given bins into equal-width sub-bins in a single scan."""
    bounds = [
        (column_index, bin_.low, bin_.high)
        for column_index, bins in enumerate(bins_to_split.values())
        for bin_ in bins
    ]
    bins = constant_table(df.sparkSession, _SPLITS_SCHEMA, bounds).select(
        _initial_bin_id("low").alias("first_cell"), "low", "high"
    )
    value = col("value")
    low = col("low")
    high = col("high")
    is_in_bin = (_initial_bin_id("value") == col("first_cell")) & value.between(
        low, high
    )
    matched_df = unpivot_values(df, list(bins_to_split)).join(
        broadcast(bins), is_in_bin
    )
    sub_bin_id = floor((value - low) / (high - low) * _BINS_PER_SPLIT)
    return _aggregate_bins(
        matched_df, list(bins_to_split), col("place"), low, sub_bin_id
    )


def _aggregate_bins(
    values_df: DataFrame, columns: Sequence[str], *bin_keys: Column
) -> dict[str, list[Bin]]:
    """Aggregate unpivoted values by ``bin_keys`` and collect the bins for each column."""
    stats = struct(F.min("place"), F.min("value"), F.max("value"), count("*"))
    bins_by_column = defaultdict(list)
    stats_df = (
        values_df.groupBy(*bin_keys).agg(stats.alias("figures")).select("figures.*")
    )
    for column_index, low, high, size in stats_df.collect():
        bins_by_column[columns[column_index]].append(Bin(low, high, size))
    return bins_by_column
