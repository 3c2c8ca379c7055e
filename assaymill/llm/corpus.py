"""Corpus table helpers, and the edge-case rules shared by all operators.

* Null text is treated as empty, and text is never truncated.
* Operators read only the columns they name, so other columns cannot collide with their own.
* Row-wise operators return a result for every row, regardless of its id.
* Operators that compare documents identify them by id; see :func:`deduplicate_by_id`.
* Empty input produces an empty result with the usual schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, min_by, struct

from assaymill.operators.joins import Lookup, fits_broadcast
from assaymill.sources.files import require_exists
from assaymill.sources.scratch import materialize
from assaymill.sources.tables import table_location


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table from ``data_dir``."""
    location = table_location(data_dir, name)
    require_exists(spark, location, f"table {name}")
    return spark.read.parquet(location)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null ``key``.

    Rows with a null id are dropped because no result could reference them. Among rows that share an
    id, the one whose ``content_col`` sorts first (nulls first) is kept. If ids are already unique,
    only the id column is scanned and no full rows are shuffled. Otherwise the selected rows are
    materialized once, so later passes over the result do not shuffle text.
    """
    non_null_df = df.filter(isnotnull(key))
    duplicate_ids = (
        non_null_df.groupBy(key).count().filter(col("count") > 1).select(key)
    )
    if not duplicate_ids.count():
        return non_null_df

    def keep_first(candidates: DataFrame) -> DataFrame:
        first_row = min_by("row", struct(content_col, col("row").cast("string")))
        return materialize(
            candidates.groupBy(key).agg(first_row.alias("row")).select("row.*"),
            "firsts",
        )

    duplicate_lookup = Lookup.of(duplicate_ids)
    packed_df = non_null_df.select(key, content_col, struct("*").alias("row"))
    if not fits_broadcast(df.sparkSession, duplicate_lookup.n_bytes):
        return keep_first(packed_df)
    unique_df = duplicate_lookup.attach(
        packed_df, [key], content_col, "left_anti"
    ).select("row.*")
    return unique_df.union(
        keep_first(duplicate_lookup.attach(packed_df, [key], content_col))
    )


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Return each document's bigint ``doc_id`` and ``text``, both non-null."""
    text = coalesce("text", lit("")).alias("text")
    return deduplicate_by_id(docs.select(col("doc_id").cast("long"), text))


def join_doc_results(docs: DataFrame, results: Lookup, how: str = "left") -> DataFrame:
    """Join ``results`` on ``doc_id``, with all columns of ``docs`` nested in a ``row`` struct.

    The struct prevents name collisions between the caller's columns and the result columns.
    """
    packed_df = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    return results.attach(packed_df, ["doc_id"], "doc_id", how)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the ``docs`` whose ``doc_id`` is not in ``excluded``, preserving all columns."""
    return join_doc_results(
        docs, Lookup.of(excluded.select("doc_id")), "left_anti"
    ).select("row.*")
