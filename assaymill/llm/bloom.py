"""A blocked Bloom filter, built and probed using only built-in Spark functions.

Based on Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007). All
bits of a key fall in one block, so the filter is a table with one row per block and a probe is a
single equi-join. A block has eight 64-bit words, and a key sets one bit in each.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from assaymill.operators.joins import Lookup

_WORD_COLUMNS = tuple(f"_word_{i}" for i in range(8))
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A probabilistic set of strings with rare false positives and no false negatives."""

    blocks: Lookup
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, bits_per_key: float = 16
    ) -> "BlockedBloomFilter":
        """Build a filter on column ``key``. 16 bits per key gives about 0.1% false positives."""
        n_blocks = max(1, math.ceil(df.count() * bits_per_key / _BLOCK_BITS))
        words = [
            bit_or(mask).alias(word) for word, mask in zip(_WORD_COLUMNS, _bits(key))
        ]
        blocks = df.groupBy(_block(key, n_blocks).alias("_block")).agg(*words)
        return cls(Lookup.of(blocks), n_blocks)

    def probe(
        self, df: DataFrame, key: str, output_col: str, spread_by: str
    ) -> DataFrame:
        """Add the boolean ``output_col``, which is false only if ``key`` is not in the filter.

        The filter is broadcast if its measured size allows; otherwise rows are shuffled by block.
        """
        keyed_df = df.withColumn("_block", _block(key, self.n_blocks))
        is_set = [
            col(word).bitwiseAND(mask) != 0
            for word, mask in zip(_WORD_COLUMNS, _bits(key))
        ]
        might_contain = coalesce(reduce(operator.and_, is_set), lit(False))
        joined_df = self.blocks.attach(keyed_df, ["_block"], spread_by, "left")
        return joined_df.withColumn(output_col, might_contain).drop(
            "_block", *_WORD_COLUMNS
        )


def _block(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks))


def _bits(key: str) -> list[Column]:
    """Return the key's single-bit mask for each word, selected by six bits of a second hash."""
    second_hash = xxhash64(lit("bits"), key)
    positions = (
        shiftrightunsigned(second_hash, 6 * i).bitwiseAND(63)
        for i in range(len(_WORD_COLUMNS))
    )
    one = lit(1).cast("long")
    return [call_function("shiftleft", one, pos.cast("int")) for pos in positions]
