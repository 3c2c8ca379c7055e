"""Upserts into a large keyed table, with cost proportional to the changes rather than the table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from assaymill.operators.joins import join_null_safe
from assaymill.sources.files import size_in_bytes
from assaymill.sources.versioned import NO_BATCH, VersionedTable

# Rewrite the base table once pending changes exceed this fraction of its size.
_MAX_PENDING_RATIO = 0.5


@dataclass(frozen=True)
class MergeRule:
    """Upsert logic for a table with one row per ``key``.

    ``resolve`` deduplicates rows by key, and its result must not depend on how they were batched.
    An existing row that fails the ``matters`` predicate is replaced by any change to its key.
    """

    key: str
    resolve: Callable[[DataFrame], DataFrame]
    matters: str = "true"

    def apply(self, target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return the result of upserting ``changes_df`` into ``target_df``.

        Only changed keys are resolved. If there are few enough for Spark to broadcast, the
        remaining target rows pass through without a shuffle.
        """
        changed_keys_df = changes_df.select(self.key).distinct()
        matched_df = join_null_safe(
            target_df.filter(self.matters), changed_keys_df, [self.key], "left_semi"
        )
        unchanged_df = join_null_safe(
            target_df, changed_keys_df, [self.key], "left_anti"
        )
        return unchanged_df.unionByName(
            self.resolve(matched_df.unionByName(changes_df))
        )


class MergingTable:
    """A merge-on-read table for frequent upserts.

    Changes are appended as separate commits and merged at read time. Small commits are compacted
    together, and the base table is rewritten only once they reach a large fraction of its size.
    """

    def __init__(self, versions: VersionedTable, rule: MergeRule) -> None:
        self.versions = versions
        self._rule = rule

    def read(self) -> DataFrame:
        """Return one row per key, with all changes applied."""
        commits = self.versions.commits()
        base_df = self.versions.read(commits[:1])
        if len(commits) <= 1:
            return base_df
        return self._rule.apply(base_df, self.versions.read(commits[1:]))

    def merge(self, changes_df: DataFrame, batch_id: int = NO_BATCH) -> DataFrame:
        """Deduplicate ``changes_df`` by key, append the result and return the written rows."""
        written_df = self.versions.append(self._rule.resolve(changes_df), batch_id)
        self.fold_if_due()
        return written_df

    def fold_if_due(self) -> None:
        """Rewrite the table if pending changes are large, or compact them if there are many."""
        spark = self.versions.spark
        commit_sizes = [
            size_in_bytes(spark, commit.location) for commit in self.versions.commits()
        ]
        base_size = sum(commit_sizes[:1])
        pending_sizes = commit_sizes[1:]
        if sum(pending_sizes) > _MAX_PENDING_RATIO * base_size:
            self.versions.replace(self.read())
        else:
            self.versions.compact_if_scattered(condense=self._rule.resolve)


def insert_if_absent(table: VersionedTable, df: DataFrame, key: str) -> None:
    """Deduplicate ``df`` by ``key`` and insert the rows whose key is not yet in the table."""
    new_rows_df = df.dropDuplicates([key]).join(table.read(), key, "left_anti")
    table.append(new_rows_df)
    table.compact_if_scattered()
