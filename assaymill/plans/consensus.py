"""Build one consensus record per compound from all its submissions, rather than just the first."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, median, when

from assaymill.functions.text import blank_as_null, compound_key
from assaymill.operators.columns import non_finite_as_null, union_tables
from assaymill.operators.dedupe import first_per_key
from assaymill.operators.group_quantiles import group_quantiles
from assaymill.operators.joins import Lookup
from assaymill.schemas import FIELDS, MEASURES
from assaymill.session import run_concurrently
from assaymill.sources.scratch import materialize_partitioned

_COMPOUND_KEYS = ["first_row_id"]
# Spark's built-in median buffers a group's values in one task, which is cheapest up to this size.
_SMALL_GROUP_ROWS = 1000


class ConsolidationResult(NamedTuple):
    """The consensus ``records``, and each raw row's assigned record or reason for exclusion."""

    records: DataFrame
    assignments: DataFrame


def consolidate(
    raw: DataFrame, small_group_rows: int = _SMALL_GROUP_ROWS
) -> ConsolidationResult:
    """Merge rows that share a normalized name, if at least one of them has a structure.

    A record takes the ID and name of its first row, the most frequent structure and target (ties go
    to the earliest), and the exact median of each measure's finite values. Potency depends on the
    target, so rows with a different target are excluded from the pic50 median.
    """
    df = _materialize_by_group_size(_with_compound_groups(raw), small_group_rows)
    is_first = col("row_id") == col("first_row_id")
    is_singleton = col("group_size") == "single"
    duplicates = df.filter(~is_singleton)
    smiles_modes, target_modes = run_concurrently(
        raw.sparkSession,
        lambda: _mode_per_compound(duplicates, "smiles"),
        lambda: _mode_per_compound(duplicates, "target"),
    )

    with_target = target_modes.attach(duplicates, _COMPOUND_KEYS, "row_id", "left")
    matches_target = isnull("target") | (col("target") == col("usual_target"))
    medians = _medians_per_compound(
        with_target.withColumn("pic50", when(matches_target, col("pic50")))
    )
    merged = (
        smiles_modes.attach(with_target.filter(is_first), _COMPOUND_KEYS, "row_id")
        .withColumns({"smiles": col("usual_smiles"), "target": col("usual_target")})
        .drop(*MEASURES)
        .join(medians, _COMPOUND_KEYS, "left")
    )
    singletons = df.filter(is_singleton & isnotnull("name") & isnotnull("smiles"))
    records = union_tables(merged, singletons).select(
        *_COMPOUND_KEYS, *FIELDS, "n_rows", "n_spellings"
    )

    no_structure = isnull("smiles") & isnull("usual_smiles")
    reason = when(isnull("name"), "blank_name").when(no_structure, "no_structure")
    assignments = smiles_modes.attach(df, _COMPOUND_KEYS, "row_id", "left").select(
        "row_id",
        when(reason.isNull(), col("first_row_id")).alias("first_row_id"),
        reason.alias("reason"),
    )
    return ConsolidationResult(records, assignments)


def _with_compound_groups(raw: DataFrame) -> DataFrame:
    """Add ``first_row_id``, ``n_rows`` and ``n_spellings``, computed by shuffling only names."""
    blank_to_null_exprs = {
        name: blank_as_null(col(name)) for name in ("name", "smiles")
    }
    df = non_finite_as_null(raw.select("row_id", *FIELDS)).withColumns(
        blank_to_null_exprs
    )
    df = df.withColumn("key", compound_key(col("name")))
    compounds = (
        df.filter(isnotnull("name"))
        .groupBy("key", "name")
        .agg(F.min("row_id").alias("row_id"), count("*").alias("n"))
        .groupBy("key")
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.sum("n").alias("n_rows"),
            count("*").alias("n_spellings"),
        )
    )
    joined = Lookup.of(compounds.filter(col("n_rows") > 1)).attach(
        df, ["key"], "row_id", "left"
    )
    with_counts = joined.fillna(1, ["n_rows", "n_spellings"]).drop("key")
    return with_counts.withColumn("first_row_id", coalesce("first_row_id", "row_id"))


def _materialize_by_group_size(df: DataFrame, small_group_rows: int) -> DataFrame:
    """Materialize ``df`` partitioned by ``group_size``, so later steps can prune partitions."""
    n_rows = col("n_rows")
    group_size = when(n_rows == 1, "single").when(n_rows <= small_group_rows, "small")
    with_group_size = df.withColumn("group_size", group_size.otherwise("large"))
    return materialize_partitioned(with_group_size, "submissions", "group_size")


def _mode_per_compound(df: DataFrame, column: str) -> Lookup:
    """Return each compound's most frequent value of ``column``, as ``usual_<column>``."""
    counts = (
        df.filter(isnotnull(column))
        .groupBy(*_COMPOUND_KEYS, col(column).alias(f"usual_{column}"))
        .agg((-count("*")).alias("rarity"), F.min("row_id").alias("row_id"))
    )
    return Lookup.of(
        first_per_key(counts, _COMPOUND_KEYS, ["rarity", "row_id"]).drop(
            "rarity", "row_id"
        )
    )


def _medians_per_compound(df: DataFrame) -> DataFrame:
    is_small = col("group_size") == "small"
    small_group_medians = (
        df.filter(is_small)
        .groupBy(_COMPOUND_KEYS)
        .agg(*(median(name).alias(name) for name in MEASURES))
    )
    return small_group_medians.union(
        group_quantiles(
            df.filter(~is_small), _COMPOUND_KEYS, MEASURES, {"median": 0.5}, "row_id"
        )
    )
