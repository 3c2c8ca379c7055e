"""Null-safe many-to-one joins that handle skewed keys.

``salt_by`` always names a column that distinguishes rows with the same join key, such as a row ID.
The salt is a hash of that column and never random, so a retried task partitions rows the same way.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    nvl,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from assaymill.functions.numeric import sum_columns
from assaymill.operators.columns import constant_table
from assaymill.schemas import INT, LONG, layout
from assaymill.sources.scratch import materialize_with_metrics

# Session config key and default for the maximum size of a broadcast lookup table.
MAX_BROADCAST_BYTES_CONF = "spark.assaymill.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 128 * 2**20
# Size of a row in Spark's hash table, excluding variable-length data.
_BYTES_PER_ROW = 48
_BYTES_PER_COLUMN = 12

# Session config key and default for the row count at which a key is considered hot.
HOT_KEY_ROWS_CONF = "spark.assaymill.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000
# The sample is sized so that each hot key is expected to appear at least this many times.
_HOT_SAMPLE_ROWS = 50
# Salt only the hottest keys. Any other has at most 0.01% of the rows; Spark's skew join handles it.
_MAX_HOT_KEYS = 10_000
# A key at the hot threshold gets the fewest salts; the count scales with key frequency.
_MIN_SALTS = 4
_MAX_SALTS = 2**16
_HOT_KEYS_SCHEMA = layout(_key_hash=LONG, _n_salts=INT)


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` with null-safe equality, so nulls match as in ``groupBy``."""
    right_keys = {key: f"_partner_{key}" for key in keys}

    def build_condition(key: str) -> Column:
        left, right = col(key), col(right_keys[key])
        return left.eqNullSafe(right) if df.schema[key].nullable else left == right

    joined_df = df.join(
        lookup_df.withColumnsRenamed(right_keys),
        [build_condition(key) for key in keys],
        how,
    )
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: coalesce(key, right_keys[key]) for key in keys}
        )
    return joined_df.drop(*right_keys.values())


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    sample_from: DataFrame | None = None,
    strategy: str = "merge",
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``df`` to distribute them across tasks.

    Hot keys are detected from a small sample, and only their lookup rows are replicated. Sampling
    affects partitioning, never the result. If ``df`` is expensive to compute, pass a cheaper source
    of its keys as ``sample_from``. ``strategy`` is the join hint: ``merge`` or ``shuffle_hash``.
    """
    key_hash = xxhash64(*keys, *map(isnull, keys))
    hot_keys = _find_hot_keys(
        (df if sample_from is None else sample_from).select(key_hash)
    )
    df, lookup_df = (side.withColumn("_key_hash", key_hash) for side in (df, lookup_df))
    if not hot_keys:
        return _shuffle_join(df, lookup_df, keys, how, strategy)

    hot_keys_df = broadcast(constant_table(df.sparkSession, _HOT_KEYS_SCHEMA, hot_keys))
    n_salts = coalesce("_n_salts", lit(1))
    row_salt = pmod(F.hash(salt_by), n_salts)
    all_salts = sequence(lit(0), n_salts - 1)
    salted_df = (
        df.join(hot_keys_df, "_key_hash", "left")
        .withColumn("_salt", row_salt)
        .drop("_n_salts")
    )
    replicated_df = lookup_df.join(hot_keys_df, "_key_hash", "left").withColumn(
        "_salt", explode(all_salts)
    )
    joined_df = _shuffle_join(salted_df, replicated_df, [*keys, "_salt"], how, strategy)
    if how == "full":
        # A hot key always exists on the left side, so drop its replicas for unused salts.
        joined_df = joined_df.filter(isnull("_n_salts") | isnotnull(salt_by))
    return joined_df.drop("_n_salts", "_salt")


def estimate_fixed_row_bytes(lookup_df: DataFrame) -> int:
    """Estimate the broadcast size of one row, excluding variable-length data."""
    return _BYTES_PER_ROW + _BYTES_PER_COLUMN * len(lookup_df.columns)


def estimate_row_bytes(lookup_df: DataFrame) -> Column:
    """Estimate the broadcast size of each row, allowing for string keys being stored twice."""
    field_sizes = [
        _variable_length_bytes(col(field.name), field.dataType)
        for field in lookup_df.schema
    ]
    return sum_columns(field_sizes) * 2 + estimate_fixed_row_bytes(lookup_df)


def _variable_length_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of ``value`` beyond its fixed 8-byte slot."""
    zero = lit(0).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return nvl(octet_length(value), zero)
    if isinstance(data_type, StructType):
        return sum_columns(
            [
                _variable_length_bytes(value[field.name], field.dataType) + 8
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        total = aggregate(
            value,
            zero,
            lambda acc, x: acc + _variable_length_bytes(x, data_type.elementType) + 8,
        )
        return nvl(total, zero)
    return zero


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Check that broadcast joins are enabled and ``n_bytes`` is within the broadcast limit."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return n_bytes <= int(
        spark.conf.get(MAX_BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES))
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table and its size, which is usually small but grows with the data."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize ``df``, estimating its broadcast size during the write."""
        materialized_df, metrics = materialize_with_metrics(
            df, "lookup", n_bytes=F.sum(estimate_row_bytes(df))
        )
        return cls(materialized_df, metrics["n_bytes"])

    def derive(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Return a copy with ``transform`` applied. The transform must not increase the size."""
        return replace(self, rows=transform(self.rows))

    def attach(
        self,
        df: DataFrame,
        keys: Sequence[str],
        salt_by: str,
        how: str = "inner",
        sample_from: DataFrame | None = None,
        strategy: str = "merge",
    ) -> DataFrame:
        """Join to ``df``, broadcasting the lookup if it fits and using :func:`salted_join` if not."""
        if fits_broadcast(df.sparkSession, self.n_bytes):
            return join_null_safe(df, broadcast(self.rows), keys, how)
        return salted_join(df, self.rows, keys, salt_by, how, sample_from, strategy)


def _shuffle_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, strategy: str
) -> DataFrame:
    """Join with the hash as the first key, as it sorts faster than strings with a common prefix.

    Without the hint, Spark might broadcast a large lookup whose files compress well.
    """
    return join_null_safe(df, lookup_df.hint(strategy), ["_key_hash", *keys], how).drop(
        "_key_hash"
    )


def _find_hot_keys(hashes_df: DataFrame) -> list[tuple[int, int]]:
    """Detect hot keys by sampling and return each hash with a salt count scaled to its frequency."""
    hot_key_rows = int(
        hashes_df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS))
    )
    threshold = min(_HOT_SAMPLE_ROWS, hot_key_rows)
    counts_df = (
        hashes_df.toDF("hash")
        .sample(threshold / hot_key_rows, seed=0)
        .groupBy("hash")
        .count()
    )
    top_keys = (
        counts_df.filter(col("count") >= threshold)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return [
        (key_hash, min(_MIN_SALTS * count // threshold, _MAX_SALTS))
        for key_hash, count in top_keys
    ]
