"""Find duplicate keys and deduplicate rows using an explicit ordering.

These operators use aggregations instead of window functions. With map-side aggregation, even a key
with a billion duplicates shuffles only one row per task. Null is treated as a regular key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct, xxhash64
from pyspark.sql.types import BooleanType, NumericType

from assaymill.operators.columns import alias_columns
from assaymill.operators.joins import Lookup


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, plus ``aggs`` over all the key's rows.

    An aggregate replaces any existing column of the same name. The fast path applies when all
    non-key columns are numeric or boolean and ``order_by`` is a single such column, which must
    then be non-null.
    """
    return _deduplicate_by_key(df, keys, order_by, aggs, last=False)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Like :func:`first_per_key`, but keep the row with the highest ``order_by``."""
    return _deduplicate_by_key(df, keys, order_by, aggs, last=True)


def prefilter_groups(
    df: DataFrame, key: str, condition: Column, salt_col: str
) -> DataFrame:
    """Prefilter ``df`` to the few keys whose rows satisfy the aggregate ``condition``.

    Groups by key hash to avoid shuffling long keys. ``condition`` must be monotonic (stay true as a
    group gains rows), so hash collisions can cause false positives but never false negatives.
    """
    hashed = df.withColumn("_hash", xxhash64(key))
    groups = hashed.groupBy("_hash").agg(condition.alias("_is_met"))
    matching_hashes = Lookup.of(groups.filter("_is_met").select("_hash"))
    return matching_hashes.attach(hashed, ["_hash"], salt_col, "left_semi").drop(
        "_hash"
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: dict[str, Column],
    last: bool,
) -> DataFrame:
    agg_fn, agg_by_fn = (F.max, max_by) if last else (F.min, min_by)
    retained_cols = [name for name in df.columns if name not in aggs]
    value_cols = [
        *order_by,
        *(name for name in retained_cols if name not in (*keys, *order_by)),
    ]
    dtypes = [df.schema[name].dataType for name in value_cols]
    if len(order_by) == 1 and all(
        isinstance(dtype, NumericType | BooleanType) for dtype in dtypes
    ):
        value_aggs = {name: agg_by_fn(name, order_by[0]) for name in value_cols}
        return (
            df.groupBy(*keys)
            .agg(*alias_columns(value_aggs | aggs))
            .select(*retained_cols, *aggs)
        )

    # Strings and structs force a sort aggregate; a hash sorts faster than keys sharing a prefix.
    deduplicated = df.groupBy(F.hash(*keys), *keys).agg(
        agg_fn(struct(value_cols)).alias("_chosen"), *alias_columns(aggs)
    )
    return deduplicated.select(*keys, "_chosen.*", *aggs).select(*retained_cols, *aggs)
