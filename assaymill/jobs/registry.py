"""Incremental registry updates between full refreshes. All jobs here are idempotent."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from assaymill.operators.columns import nan_as_null
from assaymill.operators.joins import Lookup
from assaymill.operators.merging import MergingTable, insert_if_absent
from assaymill.plans import changes, summary_totals
from assaymill.plans.history import build_record_history
from assaymill.plans.loading import ENFORCED_CONSTRAINTS
from assaymill.schemas import (
    COMPOUND_REVISIONS,
    LONG,
    RECORD_HISTORY,
    REGISTRY_RECORDS,
    TEXT,
    TYPED_FIELDS,
    layout,
)
from assaymill.session import run_concurrently
from assaymill.sources.files import join_path
from assaymill.sources.scratch import materialize, scratch_scope
from assaymill.sources.versioned import VersionedTable

_REJECTED_REVISIONS_SCHEMA = layout(COMPOUND_REVISIONS, reason=TEXT)
_REJECTED_SUBMISSIONS_SCHEMA = layout(layout(row_id=LONG), TYPED_FIELDS, reason=TEXT)


def open_records_table(spark: SparkSession, folder: str) -> MergingTable:
    """Open the records table of the working copy in ``folder``."""
    versions = VersionedTable(spark, join_path(folder, "records"), REGISTRY_RECORDS)
    return MergingTable(versions, changes.LATEST_REVISION_WINS)


class Registry:
    """A working copy of the read-only registry ``source_df``, stored in ``folder``."""

    def __init__(self, source_df: DataFrame, folder: str) -> None:
        self.spark = source_df.sparkSession
        self.folder = folder
        self._origin = changes.as_unrevised_records(nan_as_null(source_df))
        self._table = open_records_table(self.spark, folder)
        self._versions = self._table.versions
        self.rejected_revisions = VersionedTable(
            self.spark,
            join_path(folder, "rejected_revisions"),
            _REJECTED_REVISIONS_SCHEMA,
        )
        self.rejected_submissions = VersionedTable(
            self.spark,
            join_path(folder, "rejected_submissions"),
            _REJECTED_SUBMISSIONS_SCHEMA,
        )

    def read(self) -> DataFrame:
        """Return the current records, each with the revision that produced it, if any."""
        return self._table.read() if self._versions.exists() else self._origin

    def n_writes(self) -> int:
        """Return the number of writes to the records table, which increases with every change."""
        commits = self._versions.commits()
        return commits[-1].version + 1 if commits else 0

    def create(self) -> None:
        """Create the working copy if it does not exist."""
        if not self._versions.exists():
            self._versions.replace(self._origin)

    @scratch_scope()
    def append_new(self, raw_df: DataFrame) -> DataFrame:
        """Append submitted compounds whose names are new, and return the written rows."""
        self._table.fold_if_due()
        admit = partial(changes.admit_new_compounds, raw_df, self.read())
        admission, _ = run_concurrently(self.spark, admit, self.create)
        appended, _ = run_concurrently(
            self.spark,
            lambda: self._versions.append(admission.records),
            lambda: insert_if_absent(
                self.rejected_submissions, admission.rejects, "row_id"
            ),
        )
        return appended

    def upsert(self, revisions: DataFrame) -> None:
        """Upsert ``revisions`` by rewriting the table, checking the primary key before commit."""
        merged = changes.LATEST_REVISION_WINS.apply(
            self.read(), changes.revised_records(revisions)
        )

        def rewrite_table() -> None:
            with self._versions.staged(merged) as staged_df:
                ENFORCED_CONSTRAINTS.check_primary_key(staged_df)

        run_concurrently(self.spark, rewrite_table, lambda: self._quarantine(revisions))

    def upsert_deferred(self, revisions: DataFrame) -> DataFrame:
        """Upsert a small batch of ``revisions``, deferring compaction until it is worth the cost.

        Returns the latest version of each record in the batch.
        """
        self.create()
        revised, _ = run_concurrently(
            self.spark,
            lambda: self._table.merge(changes.revised_records(revisions)),
            lambda: self._quarantine(revisions),
        )
        return revised

    @scratch_scope()
    def write_history(self, revisions: DataFrame) -> DataFrame:
        """Write and return the source records' version history, given all ``revisions``."""
        history = VersionedTable(
            self.spark, join_path(self.folder, "history"), RECORD_HISTORY
        )
        history_df, _ = run_concurrently(
            self.spark,
            lambda: history.replace(build_record_history(self._origin, revisions)),
            lambda: self._quarantine(revisions),
        )
        return history_df

    def _quarantine(self, revisions: DataFrame) -> None:
        insert_if_absent(
            self.rejected_revisions,
            ENFORCED_CONSTRAINTS.rejects(revisions),
            "revision_id",
        )


class IncrementalSummary:
    """A materialized per-target summary of a :class:`Registry`, maintained incrementally.

    The stored totals are tagged with the registry's :meth:`~Registry.n_writes`. If they become
    stale after an interruption or an external write, they are fully recomputed.
    """

    def __init__(self, registry: Registry) -> None:
        self._registry = registry
        self._totals = VersionedTable(
            registry.spark,
            join_path(registry.folder, "summary_totals"),
            summary_totals.TOTALS_SCHEMA,
        )

    def read(self) -> DataFrame:
        """Return the stored summary."""
        return summary_totals.totals_to_summary(self._totals.read())

    def catch_up(self) -> None:
        """Recompute and store the summary if it is missing or stale."""
        n_writes = self._registry.n_writes()
        if not self._totals.has_batch(n_writes):
            self._totals.replace(
                summary_totals.compute_totals(self._registry.read()), n_writes
            )

    @scratch_scope()
    def upsert(self, revisions: DataFrame) -> None:
        """Upsert ``revisions`` into the registry and apply the resulting delta to the summary."""
        self._registry.create()
        self.catch_up()
        previous_df = self._registry.read()
        delta = summary_totals.compute_totals_delta(
            previous_df, self._registry.upsert_deferred(revisions)
        )
        totals = materialize(
            summary_totals.apply_totals_delta(self._totals.read(), delta), "totals"
        )
        self._totals.replace(self._recount_worn(totals), self._registry.n_writes())

    def _recount_worn(self, totals: DataFrame) -> DataFrame:
        needs_recompute = summary_totals.needs_recompute()
        targets_to_recompute = totals.filter(needs_recompute).select("target")
        if targets_to_recompute.isEmpty():
            return totals
        records = Lookup.of(targets_to_recompute).attach(
            self._registry.read(), ["target"], "record_id"
        )
        return totals.filter(~needs_recompute).unionByName(
            summary_totals.compute_totals(records)
        )
