"""Small dashboard tables that are fully overwritten after each micro-batch."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, StructType

from assaymill.functions.druglikeness import is_validated
from assaymill.operators.columns import non_finite_as_null
from assaymill.plans.deliveries import daily_quality
from assaymill.plans.reports import to_finite_compounds, select_most_potent, summarize
from assaymill.schemas import COMPOUND_SUMMARY, DOUBLE, LONG, TEXT, layout
from assaymill.sources.files import join_path
from assaymill.sources.scratch import scratch_scope
from assaymill.sources.versioned import VersionedTable
from assaymill.streaming.base import StreamingJob


class _Dashboard(StreamingJob):
    schema: StructType

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = VersionedTable(spark, join_path(folder, "table"), self.schema)

    def read(self) -> DataFrame:
        return self._table.read()


class _RunningAggregate(_Dashboard):
    """A streaming aggregation with one row of partial aggregates per group in the state store."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        aggregated_df = self.aggregate(stream_df)
        return aggregated_df.writeStream.outputMode("complete").foreachBatch(
            self._table.replace
        )

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation over ``stream_df``."""


class LiveSummary(_RunningAggregate):
    """Maintains a per-target summary of a stream of registry records."""

    schema = COMPOUND_SUMMARY

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return summarize(to_finite_compounds(stream_df))


class DailyQuality(_RunningAggregate):
    """Maintains quality metrics for raw rows by measurement date. Late rows update past dates."""

    schema = layout(
        measured_day=DateType(),
        n_rows=LONG,
        n_late=LONG,
        n_blank_smiles=LONG,
        n_missing_values=LONG,
        n_candidates=LONG,
    )

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return daily_quality(stream_df)


class Leaderboard(_Dashboard):
    """Maintains the three most potent validated compounds per target, including ties.

    A record's rank can never improve, so records outside the top three can be discarded. The
    output table is the only state needed.
    """

    schema = layout(
        record_id=TEXT, name=TEXT, target=TEXT, pic50=DOUBLE, potency_rank=LONG
    )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        validated_df = non_finite_as_null(stream_df.filter(is_validated()))
        return validated_df.select(self.schema.names[:-1]).writeStream.foreachBatch(
            self._challenge
        )

    @scratch_scope()
    def _challenge(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._table.has_batch(batch_id):
            combined_df = self.read().drop("potency_rank").unionByName(batch_df)
            self._table.replace(select_most_potent(combined_df), batch_id)
