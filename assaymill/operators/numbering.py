"""Consecutive row numbers without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
)

from assaymill.operators.joins import fits_broadcast, estimate_fixed_row_bytes
from assaymill.sources.scratch import materialize

# A block covers 2**6 consecutive keys, so its bitmap fits in one bigint.
_BLOCK_BITS = 6
_MAX_BLOCK_OFFSET = 2**_BLOCK_BITS - 1
_WINDOW_ROWS = 4000


class NumberedRows(NamedTuple):
    """Numbered rows backed by a materialized table, and their row count."""

    rows: DataFrame
    n_rows: int


def sort_and_number(
    rows: DataFrame, order: Sequence[str], number: str, step: Column | int = 1
) -> NumberedRows:
    """Add ``number`` as the running total of a small ``step``, sorted by the unique key ``order``.

    Rows are range-partitioned about evenly, numbered within each partition and materialized, which
    fixes the partition boundaries. Only per-partition totals are collected to the driver.
    """
    # A window would add another shuffle. Instead, generate IDs before and after adding ``step``
    # extra copies of each row; their difference is the running total of the steps.
    local_numbers_df = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
        .withColumn("_copy", explode(sequence(lit(0), lit(step))))
        .withColumn(number, monotonically_increasing_id() - col("_row"))
        .filter(col("_copy") == step)
    )
    materialized_df = materialize(local_numbers_df.drop("_row", "_copy"), "ranges")

    partition_stats = (
        materialized_df.groupBy("_range").agg(F.max(number), F.count("*")).collect()
    )
    totals = {index: total for index, total, _ in partition_stats}
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        col("_range")
    ]
    numbered_df = materialized_df.withColumn(number, offset + col(number)).drop(
        "_range"
    )
    return NumberedRows(numbered_df, sum(count for _, _, count in partition_stats))


def with_adjacent_values(
    rows: DataFrame, number: str, step: int, **values: Column
) -> DataFrame:
    """Add ``values`` from the previous (``step`` -1) or next (1) row by the consecutive ``number``.

    Windows run over small chunks of rows, with boundary rows replicated into the adjacent chunk.
    """
    chunk_id, consumer_chunk_id = (
        floor((col(number) - shift) / _WINDOW_ROWS) for shift in (0, step)
    )
    chunk_window = Window.partitionBy("_stretch").orderBy(number)
    return (
        rows.withColumn(
            "_stretch", explode(array_distinct(array(chunk_id, consumer_chunk_id)))
        )
        .withColumns(
            {
                name: lead(value, step).over(chunk_window)
                for name, value in values.items()
            }
        )
        .filter(col("_stretch") == chunk_id)
        .drop("_stretch")
    )


class RowNumbers:
    """One-based numbers for ``rows`` matching ``predicate``, by the unique integer key ``order``.

    The rows themselves are never sorted. Their keys are aggregated into an index with one entry per
    block of 64 consecutive keys, holding a bitmap of the matching keys and their running count.
    A row's block entry is enough to determine whether it matches and what its number is.
    """

    def __init__(
        self, rows: DataFrame, order: Sequence[str], predicate: Column | bool = True
    ) -> None:
        *prefix_keys, self._inner = order
        self._block_key = [*prefix_keys, "_block"]
        key_bit = call_function("shiftleft", lit(predicate).cast("long"), self._place())
        blocks_df = (
            self._with_block(rows)
            .groupBy(self._block_key)
            .agg(bit_or(key_bit).alias("_bits"), F.count("*").alias("_n_rows"))
        )
        n_matching = bit_count("_bits")
        self._index, n_blocks = sort_and_number(
            blocks_df, self._block_key, "_last_number", n_matching
        )
        n_bytes = n_blocks * estimate_fixed_row_bytes(self._index.drop("_n_rows"))
        self.needs_shuffle = not fits_broadcast(rows.sparkSession, n_bytes)

    def n_rows(self) -> Column:
        """Return a scalar subquery for the total row count, regardless of the predicate."""
        return self._index.agg(coalesce(F.sum("_n_rows"), lit(0))).scalar()

    def attach(self, rows: DataFrame, number: str) -> DataFrame:
        """Filter any ``rows`` to the keys that matched the predicate and add their ``number``.

        Shuffles only if the index is too large to broadcast. Blocks are too small to cause skew.
        """
        index_df = (
            self._index.hint("merge") if self.needs_shuffle else broadcast(self._index)
        )
        remaining_bits = call_function(
            "shiftrightunsigned", col("_bits"), self._place()
        )
        return (
            self._with_block(rows)
            .join(index_df, self._block_key)
            .filter(remaining_bits.bitwiseAND(1) == 1)
            .withColumn(number, col("_last_number") - bit_count(remaining_bits) + 1)
            .select(*rows.columns, number)
        )

    def _with_block(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_block", shiftright(self._inner, _BLOCK_BITS))

    def _place(self) -> Column:
        return col(self._inner).bitwiseAND(_MAX_BLOCK_OFFSET).cast("int")
