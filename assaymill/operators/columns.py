"""Helpers for renaming columns, normalizing missing values and reshaping DataFrames."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    inline,
    isnotnull,
    lit,
    nanvl,
    posexplode,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from assaymill.functions.numeric import finite_or_null


def standardize_columns(df: DataFrame) -> DataFrame:
    """Lower-case all column names and replace spaces with underscores, raising on collisions."""
    names = [name.lower().replace(" ", "_") for name in df.columns]
    name_counts = Counter(names)
    colliding = [old for old, new in zip(df.columns, names) if name_counts[new] > 1]
    if colliding:
        raise ValueError(f"columns {colliding} would get the same name")
    return df.toDF(*names)


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Lower-case all column names."""
    return df.toDF(*[name.lower() for name in df.columns])


def columns_of_type(df: DataFrame, type_name: str) -> list[str]:
    """Return the names of the columns whose SQL type is ``type_name``."""
    return [name for name, dtype in df.dtypes if dtype == type_name]


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since NaN compares greater than any threshold."""
    double_cols = columns_of_type(df, "double")
    return df.withColumns({name: nanvl(name, lit(None)) for name in double_cols})


def non_finite_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    double_cols = columns_of_type(df, "double")
    return df.withColumns({name: finite_or_null(col(name)) for name in double_cols})


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in ``columns`` with its key."""
    return [column.alias(name) for name, column in columns.items()]


def double_literal(value: float | None) -> Column:
    """Return a literal of type double, even if ``value`` is None."""
    return expr("double(NULL)") if value is None else lit(float(value))


def constant_table(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small DataFrame. Unlike ``createDataFrame``, this starts no Python workers."""
    return rows_from_json(
        spark, schema, json.dumps([dict(zip(schema.names, row)) for row in rows])
    )


def melt(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Unpivot ``measures`` into (keys, measure, value) rows, dropping null values."""
    values = [col(measure).cast("double").alias(measure) for measure in measures]
    return df.unpivot(list(keys), values, "measure", "value").filter(isnotnull("value"))


def unpivot_values(df: DataFrame, columns: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot into (id_cols, place, value) rows, where ``place`` is the index into ``columns``.

    Like :func:`melt`, with a key that is cheap to group by. NaN becomes null, and nulls are kept.
    """
    values = array([nanvl(col(column).cast("double"), lit(None)) for column in columns])
    return df.select(*id_cols, posexplode(values).alias("place", "value"))


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null.

    Aggregating the union by key is a skew-resistant alternative to an outer join.
    """
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def struct_array(
    names: Sequence[str], rows: Iterable[Sequence[Column | str | float]]
) -> Column:
    """Build an array of structs with the fields ``names``. Non-Column values become literals."""
    return array(
        [
            struct([lit(value).alias(name) for name, value in zip(names, row)])
            for row in rows
        ]
    )


def rows_from_json(
    spark: SparkSession, schema: StructType, json_text: str
) -> DataFrame:
    """Parse a JSON array of objects into a DataFrame."""
    return spark.tvf.inline(from_json(lit(json_text), ArrayType(schema)))


def aggregate_to_rows(
    df: DataFrame,
    names: Sequence[str],
    row_exprs: Iterable[Sequence[Column | str | float]],
) -> DataFrame:
    """Evaluate aggregates over all of ``df``, returning one row per entry in ``row_exprs``.

    Uses a single scan, whereas a union of queries would need one per output row. Every output row
    is present even if ``df`` is empty.
    """
    return aggregate_and_explode(df, struct_array(names, row_exprs))


def aggregate_and_explode(df: DataFrame, agg_expr: Column) -> DataFrame:
    """Evaluate an aggregate that returns an array of structs and explode it into rows."""
    return df.agg(agg_expr.alias("lines")).select(inline("lines"))
