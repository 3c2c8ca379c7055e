"""Large keyed tables that are updated incrementally from a stream.

Key cardinality is close to the row count, too high for a state store, so the output table
serves as the state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from assaymill.jobs.registry import Registry
from assaymill.operators.columns import nan_as_null
from assaymill.operators.dedupe import first_per_key
from assaymill.operators.merging import MergeRule, MergingTable
from assaymill.plans.cleaning import has_structure
from assaymill.schemas import LONG, TYPED_FIELDS, layout
from assaymill.sources.files import join_path
from assaymill.sources.versioned import VersionedTable
from assaymill.streaming.base import StreamingJob

_DEDUPLICATED_SCHEMA = layout(layout(row_id=LONG), TYPED_FIELDS, n_removed=LONG)


class FirstRows(StreamingJob):
    """Deduplicates a raw stream by name, keeping the lowest ``row_id`` regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        versioned_table = VersionedTable(
            spark, join_path(folder, "table"), _DEDUPLICATED_SCHEMA
        )
        self._table = MergingTable(
            versioned_table, MergeRule("name", _deduplicate_by_name)
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        prepared_df = (
            nan_as_null(stream)
            .withColumn("n_removed", lit(0))
            .select(_DEDUPLICATED_SCHEMA.names)
        )
        return prepared_df.writeStream.foreachBatch(self._merge)

    def read(self) -> DataFrame:
        # Filter on read: a blank first row must be stored to suppress later rows with the same name.
        return self._table.read().filter(has_structure())

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._table.versions.has_batch(batch_id):
            self._table.merge(batch_df, batch_id)


class RevisionFeed(StreamingJob):
    """Upserts a stream of revisions into ``registry``.

    Each record stores its revision time, so stale and duplicate revisions need no extra handling.
    """

    def __init__(self, registry: Registry) -> None:
        super().__init__(registry.spark, registry.folder)
        self._registry = registry

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(
            lambda revisions_df, _: self._registry.upsert_deferred(revisions_df)
        )

    def read(self) -> DataFrame:
        return self._registry.read()


def _deduplicate_by_name(rows: DataFrame) -> DataFrame:
    """Keep the first row per name, carrying over the ``n_removed`` counts of earlier merges."""
    n_removed = F.sum(col("n_removed") + 1) - 1
    return first_per_key(rows, ["name"], ["row_id"], n_removed=n_removed)
