"""Descending ranks within groups.

A rank is 1 plus the number of rows in the group with a higher value, so ties share a rank and leave
gaps. Nulls rank first. Ranks are computed on the distinct values and joined back, so neither a
large group nor a heavily repeated value ends up in a single task.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_first,
    isnull,
    row_number,
    when,
)

from assaymill.functions.numeric import any_of
from assaymill.operators.columns import alias_columns, unpivot_values
from assaymill.operators.joins import (
    Lookup,
    fits_broadcast,
    estimate_fixed_row_bytes,
    salted_join,
)
from assaymill.operators.running import with_running_aggregate, count_ties_and_higher
from assaymill.session import run_concurrently
from assaymill.sources.scratch import materialize_with_metrics


def with_ranks(
    df: DataFrame, value_col: str, groupings: Mapping[str, Sequence[str]], salt_col: str
) -> DataFrame:
    """Add ranks by ``value_col``. ``groupings`` maps each rank column name to its grouping keys."""

    def build_rank_lookup(rank_col: str, keys: Sequence[str]) -> Lookup:
        counts = count_ties_and_higher(df, keys, value_col)
        return Lookup.of(
            counts.select(*keys, value_col, (col("n_higher") + 1).alias(rank_col))
        )

    lookups = run_concurrently(
        df.sparkSession,
        *(partial(build_rank_lookup, *grouping) for grouping in groupings.items()),
    )
    ranked = df
    for lookup, keys in zip(lookups, groupings.values()):
        ranked = lookup.attach(ranked, [*keys, value_col], salt_col, sample_from=df)
    return ranked


def with_mean_ranks(df: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """Add a global ``<column>_rank`` for each of ``columns``, which must be doubles without NaN.

    Tied rows get the mean of their positions. ``id_col`` must be unique. Ranks for low-cardinality
    columns are broadcast; all other columns share one salted join.
    """
    counts = count_ties_and_higher(unpivot_values(df, columns), ["place"], "value")
    mean_rank = col("n_higher") + (col("n_tied") + 1) / 2
    filters = {column: col("place") == index for index, column in enumerate(columns)}
    ranks, n_distinct = materialize_with_metrics(
        counts.select("place", "value", mean_rank.alias("rank")),
        "ranks",
        **{column: count_if(condition) for column, condition in filters.items()},
    )
    ranked, shuffle_cols = df, []
    for column in columns:
        column_ranks = (
            ranks.filter(filters[column]).drop("place").toDF(column, f"{column}_rank")
        )
        n_bytes = n_distinct[column] * estimate_fixed_row_bytes(column_ranks)
        if fits_broadcast(df.sparkSession, n_bytes):
            ranked = Lookup(column_ranks, n_bytes).attach(ranked, [column], id_col)
        else:
            shuffle_cols.append(column)
    if not shuffle_cols:
        return ranked

    unpivoted = unpivot_values(df, columns, id_col).filter(
        any_of(map(filters.get, shuffle_cols))
    )
    joined = salted_join(unpivoted, ranks, ["place", "value"], id_col)
    pivot_exprs = {
        f"{column}_rank": F.max(when(filters[column], col("rank")))
        for column in shuffle_cols
    }
    return ranked.join(joined.groupBy(id_col).agg(*alias_columns(pivot_exprs)), id_col)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    n: int,
    rank_col: str,
    salt_col: str,
) -> DataFrame:
    """Return the rows whose rank within their group is at most ``n``, including ties.

    Only a group's ``n`` highest distinct values can qualify, and Spark applies that limit in every
    task before the window's shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(desc_nulls_first(value_col))
    ranks = (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("_tied"))
        .withColumn("_level", row_number().over(window))
        .filter(col("_level") <= n)
        .select(
            *keys,
            value_col,
            (F.sum("_tied").over(window) - col("_tied") + 1).alias(rank_col),
        )
        .filter(col(rank_col) <= n)
    )
    return Lookup.of(ranks).attach(df, [*keys, value_col], salt_col)


def pareto_front(
    df: DataFrame, keys: Sequence[str], x: str, y: str, salt_col: str
) -> DataFrame:
    """Return the non-dominated rows of each group, maximizing both ``x`` and ``y``.

    Avoids pairwise comparison: a point must have the highest ``y`` at its ``x`` and exceed the
    running maximum of ``y`` over all higher ``x``.
    """
    max_y_per_x = df.groupBy(*keys, x).agg(F.max(y).alias(y))
    front = with_running_aggregate(max_y_per_x, keys, x, y, F.max).filter(
        isnull("higher") | (col(y) > col("higher"))
    )
    join_keys = [*keys, x, y]
    return Lookup.of(front.select(join_keys)).attach(
        df, join_keys, salt_col, "left_semi"
    )
