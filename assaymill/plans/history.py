"""Registry audit trail: the full version history (SCD Type 2) of records that a merge overwrites."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnull, lit, struct, when

from assaymill.operators.columns import nan_as_null, union_tables
from assaymill.operators.joins import Lookup
from assaymill.operators.numbering import sort_and_number, with_adjacent_values
from assaymill.plans.loading import ENFORCED_CONSTRAINTS
from assaymill.schemas import RECORD_CONTENT_COLUMNS, RECORD_HISTORY


def build_record_history(registry: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one row per record version, with its validity interval and changed fields.

    The registered row is the first version, followed by valid revisions ordered by time and id.
    No-op revisions do not create a version. Only records with revisions are sorted, and no window
    is partitioned by record, so a heavily revised record does not cause skew.
    """
    columns = ["record_id", *RECORD_CONTENT_COLUMNS]
    registered = nan_as_null(registry).select(
        *columns, col("load_timestamp").alias("valid_from")
    )
    revised = nan_as_null(revisions.filter(ENFORCED_CONSTRAINTS.are_met())).select(
        *columns, "revision_id", "revised_at", col("revised_at").alias("valid_from")
    )
    revised_ids = Lookup.of(revised.select("record_id").distinct())
    originals, unrevised = (
        revised_ids.attach(registered, ["record_id"], "record_id", how)
        for how in ("left_semi", "left_anti")
    )
    single_versions = unrevised.withColumns(
        {"version_no": lit(1), "is_current": lit(True)}
    )
    versions = _number_versions(
        _filter_changed_entries(union_tables(originals, revised.distinct()))
    )
    return union_tables(versions, single_versions).select(RECORD_HISTORY.names)


def _filter_changed_entries(entries: DataFrame) -> DataFrame:
    """Keep entries that create or change a record. Registered rows sort first (nulls first)."""
    ordered, _ = sort_and_number(
        entries, ["record_id", "revised_at", "revision_id"], "entry_no"
    )
    with_previous = with_adjacent_values(
        ordered, "entry_no", -1, before=struct("record_id", *RECORD_CONTENT_COLUMNS)
    )
    diffs = [
        when(expr(f"NOT ({name} <=> before.{name})"), name)
        for name in RECORD_CONTENT_COLUMNS
    ]
    changed_fields = when(
        col("record_id") == col("before.record_id"), concat_ws(",", *diffs)
    )
    with_changes = with_previous.withColumn("changed_fields", changed_fields).drop(
        "before"
    )
    return with_changes.filter(~col("changed_fields").eqNullSafe(""))


def _number_versions(changes: DataFrame) -> DataFrame:
    ordered, _ = sort_and_number(changes, ["entry_no"], "number")
    first_versions = ordered.filter(isnull("changed_fields")).select(
        "record_id", col("number").alias("first")
    )
    with_next = with_adjacent_values(
        ordered, "number", 1, after=struct("record_id", "valid_from")
    )
    is_current = ~col("record_id").eqNullSafe(col("after.record_id"))
    version_columns = {
        "version_no": col("number") - col("first") + 1,
        "valid_to": when(~is_current, col("after.valid_from")),
        "is_current": is_current,
    }
    joined = Lookup.of(first_versions).attach(
        with_next, ["record_id"], "number", sample_from=ordered
    )
    return joined.withColumns(version_columns)
