"""Streaming jobs that process each submission once, on arrival."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from assaymill.jobs.ingest import Ingested
from assaymill.operators.columns import non_finite_as_null
from assaymill.operators.key_set import KeySet
from assaymill.operators.outliers import column_fences
from assaymill.plans import intake
from assaymill.plans.screening import build_arrival_alerts
from assaymill.schemas import (
    INGEST_OUTCOMES,
    INT,
    LONG,
    SCREENED_MEASURES,
    TEXT,
    layout,
)
from assaymill.session import run_concurrently
from assaymill.sources.files import join_path
from assaymill.sources.scratch import scratch_scope
from assaymill.sources.tables import read_parquet
from assaymill.sources.versioned import VersionedTable
from assaymill.streaming.base import StreamingJob

_ALERT_SCHEMA = layout(row_id=LONG, name=TEXT, target=TEXT, alert=TEXT, n_outliers=INT)


class FileIngestion(StreamingJob):
    """Parses streamed files. One file sink commits parsed rows and quarantine entries atomically."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        stream_writer = intake.validate_lines(
            intake.split_into_lines(stream_df)
        ).writeStream.format("parquet")
        return stream_writer.partitionBy("outcome").option(
            "path", join_path(self.folder, "ingested")
        )

    def read(self) -> DataFrame:
        return self.ingested().rows

    def ingested(self) -> Ingested:
        """Return the typed rows and quarantine entries committed so far."""
        location = join_path(self.folder, "ingested")
        outcomes_df = read_parquet(
            self.spark, location, INGEST_OUTCOMES, "ingested table"
        )
        return Ingested.from_outcomes(outcomes_df)


class ArrivalScreening(StreamingJob):
    """Emits alerts for raw rows that are new candidates or outliers relative to ``registry``."""

    def __init__(self, registry: DataFrame, folder: str) -> None:
        super().__init__(registry.sparkSession, folder)
        self._registry = registry
        self._alerts = VersionedTable(
            self.spark, join_path(folder, "alerts"), _ALERT_SCHEMA
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        fences, registered_names = run_concurrently(
            self.spark,
            lambda: column_fences(
                non_finite_as_null(self._registry), SCREENED_MEASURES
            ),
            lambda: KeySet.store(
                self._registry, "name", join_path(self.folder, "registered_names")
            ),
        )

        @scratch_scope()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self._alerts.has_batch(batch_id):
                self._alerts.append(
                    build_arrival_alerts(batch_df, registered_names, fences), batch_id
                )
                self._alerts.compact_if_scattered()

        return stream_df.writeStream.foreachBatch(process_batch)

    def read(self) -> DataFrame:
        return self._alerts.read()
