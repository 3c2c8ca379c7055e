"""Warehouse table constraints, and reconciliation checks that verify a load lost no rows."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    when,
)

from assaymill.functions.druglikeness import is_validated
from assaymill.functions.numeric import finite_or_null
from assaymill.operators.columns import union_tables
from assaymill.operators.constraints import Constraints
from assaymill.operators.dedupe import first_per_key
from assaymill.plans.cleaning import has_structure
from assaymill.schemas import (
    CLEANED_COMPOUNDS,
    COUNT_MEASURES,
    LOAD_OUTCOMES,
    WAREHOUSE_COMPOUNDS,
)

LOADED, REFUSED = "loaded", "refused"

# Constraints on the externally supplied text columns of the compounds table.
DECLARED_CONSTRAINTS = Constraints(
    primary_key="record_id",
    not_null=("record_id", "name", "smiles"),
    widths={
        "record_id": 10,
        "name": 100,
        "smiles": 500,
        "target": 50,
        "data_quality": 20,
    },
)
# The width of record_id is reported but not enforced: it would cap the table at 999,999 rows.
ENFORCED_CONSTRAINTS = replace(
    DECLARED_CONSTRAINTS,
    widths={
        name: width
        for name, width in DECLARED_CONSTRAINTS.widths.items()
        if name != "record_id"
    },
)
# A full load also includes the class columns, so their widths are enforced too.
LOAD_CONSTRAINTS = replace(
    ENFORCED_CONSTRAINTS,
    widths={**ENFORCED_CONSTRAINTS.widths, "solubility_class": 30, "potency_class": 20},
)


def with_integer_counts(df: DataFrame) -> DataFrame:
    """Round hba and hbd to integers (half away from zero); values that do not fit become null."""
    return df.withColumns(
        {name: F.round(name).try_cast("int") for name in COUNT_MEASURES}
    )


def validate_for_load(cleaned: DataFrame) -> DataFrame:
    """Cast cleaned rows to the table's types and add the load timestamp and ``outcome``.

    Rows that violate a constraint are rejected with a ``reason`` and keep their unrounded counts.
    """
    is_rejected = ~LOAD_CONSTRAINTS.are_met()
    rejection_details = {f"cleaned_{name}": col(name) for name in COUNT_MEASURES}
    rejection_details["reason"] = LOAD_CONSTRAINTS.reason()
    outcomes = cleaned.withColumns(
        {
            **{
                name: when(is_rejected, value)
                for name, value in rejection_details.items()
            },
            "outcome": when(is_rejected, REFUSED).otherwise(LOADED),
            "load_timestamp": current_timestamp(),
        }
    )
    return with_integer_counts(outcomes).select(LOAD_OUTCOMES.names)


def select_loaded_rows(outcomes: DataFrame) -> DataFrame:
    """Select the warehouse table rows from the output of :func:`validate_for_load`."""
    return outcomes.filter(col("outcome") == LOADED).select(WAREHOUSE_COMPOUNDS.names)


def select_rejected_rows(outcomes: DataFrame) -> DataFrame:
    """Select the rejected rows with their cleaned values and rejection ``reason``."""
    unrounded_counts = {name: col(f"cleaned_{name}") for name in COUNT_MEASURES}
    rejected = outcomes.filter(col("outcome") == REFUSED).withColumns(unrounded_counts)
    return rejected.select(*CLEANED_COMPOUNDS.names, "reason")


def load_account(
    raw: DataFrame, quarantine: DataFrame, table: DataFrame, summary: DataFrame
) -> DataFrame:
    """Build a row count reconciliation per target.

    Removed rows are recounted from ``raw`` and the rest are counted from the load's output, so the
    counts reconcile only if cleaning and loading were correct.
    """
    projected = raw.select(
        "row_id", "name", "target", has_structure().alias("has_structure")
    )
    n_rows = count("*")
    counts = _merge_target_metrics(
        raw.groupBy("target").agg(n_rows.alias("n_raw")),
        first_per_key(projected, ["name"], ["row_id"])
        .groupBy("target")
        .agg(n_rows.alias("n_first"), count_if(~col("has_structure")).alias("n_blank")),
        quarantine.groupBy("target").agg(n_rows.alias("n_quarantined")),
        table.groupBy("target").agg(n_rows.alias("n_loaded")),
        summary.select("target", col("n_compounds").alias("n_in_summary")),
    )
    n_duplicates = (col("n_raw") - col("n_first")).alias("n_duplicates")
    return counts.select(
        "target",
        "n_raw",
        n_duplicates,
        "n_blank",
        "n_quarantined",
        "n_loaded",
        "n_in_summary",
    )


def find_count_mismatches(reconciliation: DataFrame) -> DataFrame:
    """Return the rows of :func:`load_account` whose counts do not reconcile."""
    return reconciliation.filter(
        "n_raw != n_duplicates + n_blank + n_quarantined + n_loaded OR n_in_summary != n_loaded"
    )


def find_view_mismatches(
    table: DataFrame, summary: DataFrame, top_three: DataFrame
) -> DataFrame:
    """The targets for which the views disagree with the table.

    The summary must count all of a target's rows. Its top three must be headed by its highest
    potency, and hold at least three compounds if it has that many.
    """
    # Missing potencies rank first, so map them to NaN, which Spark sorts above every number.
    potency = coalesce(finite_or_null(col("pic50")), lit(math.nan))
    return _merge_target_metrics(
        table.groupBy("target").agg(
            count("*").alias("n_loaded"),
            count_if(is_validated()).alias("n_validated"),
            F.max(when(is_validated(), potency)).alias("best"),
        ),
        summary.select("target", col("n_compounds").alias("n_in_summary")),
        top_three.groupBy("target").agg(
            count("*").alias("n_listed"),
            F.min(when(col("potency_rank") == 1, potency)).alias("best_listed"),
        ),
    ).filter(
        "n_in_summary != n_loaded OR best_listed != best OR n_listed < least(n_validated, 3)"
    )


def _merge_target_metrics(*metric_dfs: DataFrame) -> DataFrame:
    """Merge DataFrames with one row per target, filling missing metrics with 0."""
    combined = union_tables(*metric_dfs)
    aggs = [F.max(name).alias(name) for name in combined.columns if name != "target"]
    return combined.groupBy("target").agg(*aggs).fillna(0)
