"""Incremental registry updates: insert new compounds and upsert revised records."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    every,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    unix_micros,
    when,
)

from assaymill.functions.druglikeness import VALIDATED
from assaymill.functions.text import record_id, record_number
from assaymill.operators.columns import nan_as_null, non_finite_as_null, union_tables
from assaymill.operators.dedupe import first_per_key, last_per_key
from assaymill.operators.impute import filled
from assaymill.operators.joins import salted_join
from assaymill.operators.merging import MergeRule
from assaymill.operators.numbering import RowNumbers
from assaymill.operators.quantiles import column_medians
from assaymill.plans.cleaning import has_structure, number_retained_rows
from assaymill.plans.loading import ENFORCED_CONSTRAINTS, with_integer_counts
from assaymill.schemas import FIELDS, MEASURES, RECORD_CONTENT_COLUMNS, REGISTRY_RECORDS
from assaymill.session import run_concurrently
from assaymill.sources.scratch import materialize

_SUBMITTED_FIELDS = ("smiles", "target", *MEASURES)
# A submission is assigned its record ID and quality status only after it is accepted.
_SUBMISSION_CONSTRAINTS = replace(
    ENFORCED_CONSTRAINTS,
    not_null=(),
    widths={
        name: width
        for name, width in ENFORCED_CONSTRAINTS.widths.items()
        if name in FIELDS
    },
)


def diff_feed(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Report which compounds a full refresh from ``raw`` would insert, update, keep or delete."""
    named_rows = raw.filter(isnotnull("name")).select("row_id", *FIELDS)
    retained = number_retained_rows(named_rows, ["row_id"]).attach(
        named_rows, "record_no"
    )
    incoming = _prefix_incoming_fields(
        non_finite_as_null(retained.drop("record_no")), _SUBMITTED_FIELDS
    )
    existing = non_finite_as_null(registry)
    joined = salted_join(existing, incoming, ["name"], "record_id", "full")
    unmatched_status = when(isnull("record_id"), "new").when(isnull("row_id"), "absent")
    return _compare_records(
        joined, _SUBMITTED_FIELDS, unmatched_status, ["name", "record_id", "row_id"]
    )


def diff_revisions(revisions: DataFrame, registry: DataFrame) -> DataFrame:
    """Report whether each record's latest valid revision would insert, update or keep it."""
    latest = _prefix_incoming_fields(
        _latest_versions(revised_records(revisions)), RECORD_CONTENT_COLUMNS
    )
    joined = latest.join(nan_as_null(registry), "record_id", "left")
    unmatched_status = when(isnull("name"), "new")
    return _compare_records(
        joined, RECORD_CONTENT_COLUMNS, unmatched_status, ["record_id", "revision_id"]
    )


def _prefix_incoming_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    return df.withColumnsRenamed({field: f"offered_{field}" for field in fields})


def _compare_records(
    joined: DataFrame,
    fields: Sequence[str],
    unmatched_status: Column,
    id_cols: Sequence[str],
) -> DataFrame:
    """Compare existing and incoming ``fields``, returning ``status`` and ``changed_fields``.

    ``unmatched_status`` is the status of rows missing one side of the join, and null otherwise.
    """
    diff_exprs = [
        when(expr(f"NOT ({field} <=> offered_{field})"), field) for field in fields
    ]
    changed_fields = when(unmatched_status.isNull(), concat_ws(",", *diff_exprs))
    matched_status = when(col("listed") == "", "same").otherwise("changed")
    return joined.withColumn("listed", changed_fields).select(
        *id_cols,
        coalesce(unmatched_status, matched_status).alias("status"),
        nullif("listed", lit("")).alias("changed_fields"),
    )


class AdmissionResult(NamedTuple):
    """The records to insert into the registry, and the submissions that violate its constraints."""

    records: DataFrame
    rejects: DataFrame


def admit_new_compounds(raw: DataFrame, registry: DataFrame) -> AdmissionResult:
    """Create a record from the first row of each unregistered name, if that row has a structure.

    Missing values are imputed with the registry's medians, and IDs continue after its highest ID.
    """

    def validate_and_number_rows() -> tuple[DataFrame, RowNumbers]:
        new_rows = materialize(_first_rows_of_new_names(raw, registry), "new-names")
        return new_rows.filter(~col("fits")), RowNumbers(
            new_rows, ["row_id"], col("fits")
        )

    (invalid_rows, row_numbers), medians, max_record_no = run_concurrently(
        registry.sparkSession,
        validate_and_number_rows,
        lambda: column_medians(non_finite_as_null(registry), MEASURES),
        lambda: registry.agg(F.max(record_number(col("record_id")))).first()[0] or 0,
    )
    submissions = non_finite_as_null(raw.select("row_id", *FIELDS))
    accepted = row_numbers.attach(submissions, "place").withColumns(filled(medians))
    records = with_integer_counts(accepted).withColumns(
        {
            "record_id": record_id(col("place") + max_record_no),
            "data_quality": lit(VALIDATED),
            "load_timestamp": current_timestamp(),
        }
    )
    rejects = _SUBMISSION_CONSTRAINTS.rejects(submissions).join(
        invalid_rows, "row_id", "left_semi"
    )
    return AdmissionResult(as_unrevised_records(records), rejects)


def _first_rows_of_new_names(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each new name's first ``row_id`` and whether it meets the constraints (``fits``).

    A single shuffle both deduplicates the names and identifies the unregistered ones.
    """
    incoming = raw.filter(isnotnull("name")).select(
        "name",
        "row_id",
        has_structure().alias("has_structure"),
        _SUBMISSION_CONSTRAINTS.are_met().alias("fits"),
    )
    combined = union_tables(incoming, registry.select("name"))
    first_rows = first_per_key(
        combined, ["name"], ["row_id"], is_new=every(isnotnull("row_id"))
    )
    return first_rows.filter(col("is_new") & col("has_structure")).select(
        "row_id", "fits"
    )


def as_unrevised_records(registry: DataFrame) -> DataFrame:
    """Convert registry rows to records with null revision metadata."""
    null_revision_cols = {
        "revision_id": lit(None).cast("long"),
        "revised_at": lit(None).cast("timestamp"),
    }
    return registry.withColumns(null_revision_cols).select(REGISTRY_RECORDS.names)


def revised_records(revisions: DataFrame) -> DataFrame:
    """Convert the ``revisions`` that meet the table's constraints to record versions."""
    valid = nan_as_null(revisions.filter(ENFORCED_CONSTRAINTS.are_met()))
    return valid.withColumn("load_timestamp", current_timestamp()).select(
        REGISTRY_RECORDS.names
    )


def _latest_versions(records: DataFrame) -> DataFrame:
    """Return the latest version of each record; any revision supersedes an unrevised version.

    If a revision is delivered twice, the copy loaded first is kept, so redelivery is idempotent.
    """
    versions = records.withColumn("seniority", -unix_micros("load_timestamp"))
    order_cols = ["revised_at", "revision_id", "seniority"]
    return last_per_key(versions, ["record_id"], order_cols).drop("seniority")


LATEST_REVISION_WINS = MergeRule(
    "record_id", _latest_versions, matters="revision_id IS NOT NULL"
)
