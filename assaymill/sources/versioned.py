"""A versioned Parquet table with atomic commits.

Each write goes to a new folder and becomes visible only once its empty commit marker exists.
An interrupted job therefore leaves the write either fully committed or not applied at all.
Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from assaymill.sources.files import NewFolder, join_path, list_names, size_in_bytes

SNAPSHOT = "snapshot"
APPEND = "addition"
NO_BATCH = -1
# A compaction commit of kind "from7" replaces the commits from version 7 onward.
_MERGED_FROM = "from"
_MAX_APPENDS = 16


class Commit(NamedTuple):
    """A committed write. A snapshot replaces all existing rows; an append adds to them."""

    version: int
    kind: str
    batch_id: int
    location: str


class VersionedTable:
    """A versioned table stored in ``folder``. Reads return no rows until the first commit."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._folder = folder
        self._partition_by = partition_by
        self._markers = join_path(folder, "_commits")
        self._written: dict[int, list[NewFolder]] = {}

    def commits(self) -> list[Commit]:
        """Return the commits not superseded by a snapshot or compaction, oldest first."""
        active_commits = []
        for name in list_names(self.spark, self._markers):
            version, kind, batch_id, _ = name.split("_")
            if kind == SNAPSHOT:
                active_commits.clear()
            elif kind != APPEND:
                start_version = int(kind.removeprefix(_MERGED_FROM))
                active_commits = [
                    commit
                    for commit in active_commits
                    if commit.version < start_version
                ]
            active_commits.append(
                Commit(int(version), kind, int(batch_id), join_path(self._folder, name))
            )
        return active_commits

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self.commits())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is committed, assuming batch IDs increase monotonically."""
        return any(commit.batch_id >= batch_id for commit in self.commits())

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the rows in ``commits``, defaulting to all active commits."""
        commits = self.commits() if commits is None else commits
        if not commits:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        return self._read_folders(*(commit.location for commit in commits))

    def replace(self, rows: DataFrame, batch_id: int = NO_BATCH) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        with self.staged(rows, SNAPSHOT, batch_id) as written_df:
            return written_df

    def append(self, rows: DataFrame, batch_id: int = NO_BATCH) -> DataFrame:
        """Append ``rows`` to the table and return the written rows."""
        with self.staged(rows, APPEND, batch_id) as written_df:
            return written_df

    def compact_if_scattered(
        self,
        max_additions: int = _MAX_APPENDS,
        condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Compact recent commits to speed up reads once the commit count exceeds ``max_additions``.

        Compaction stops at the first older commit larger than all newer ones combined. Each row is
        therefore rewritten O(log n) times, and small batches do not force a large table rewrite.
        """
        commits = self.commits()
        if len(commits) <= max_additions:
            return
        sizes = [size_in_bytes(self.spark, commit.location) for commit in commits]
        start_index = len(commits) - 2
        while start_index > 0 and sizes[start_index - 1] <= sum(sizes[start_index:]):
            start_index -= 1
        compacted_df = condense(self.read(commits[start_index:]))
        with self.staged(compacted_df, f"{_MERGED_FROM}{commits[start_index].version}"):
            return

    @contextmanager
    def staged(
        self, rows: DataFrame, kind: str = SNAPSHOT, batch_id: int = NO_BATCH
    ) -> Iterator[DataFrame]:
        """Stage ``rows``, yield the staged DataFrame, and commit unless the block raises."""
        prior_commits = self.commits()
        version = prior_commits[-1].version + 1 if prior_commits else 0
        batch_id = max([batch_id, *(commit.batch_id for commit in prior_commits)])
        name = f"{version:010d}_{kind}_{batch_id}_{uuid.uuid4().hex}"

        data_folder = NewFolder(self.spark, join_path(self._folder, name))
        try:
            rows.select(self.schema.names).write.parquet(
                data_folder.location, "append", self._partition_by
            )
            yield self._read_folders(data_folder.location)
        except Exception:
            data_folder.remove()
            raise
        marker = NewFolder(self.spark, join_path(self._markers, name))
        self._written[version] = [marker, data_folder]

        if kind != APPEND:
            self._remove_own_versions(
                kept={version, *(commit.version for commit in prior_commits)}
            )

    def _read_folders(self, *locations: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*locations)

    def _remove_own_versions(self, kept: set[int]) -> None:
        """Delete this writer's versions not in ``kept`` to limit storage use in long-running jobs.

        The previous table state is retained for in-flight readers. Versions written by other
        runs are never deleted.
        """
        for version in sorted(self._written.keys() - kept):
            for folder in self._written.pop(version):
                folder.remove()
