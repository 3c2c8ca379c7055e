"""Base class for streaming jobs, which store their checkpoint and output in one folder."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from assaymill.sources.files import join_path


class StreamingJob(ABC):
    """A streaming job that resumes from its checkpoint when restarted with the same ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or using ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream_df).trigger(**trigger)
        return writer.option(
            "checkpointLocation", join_path(self.folder, "checkpoint")
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the job's output."""
        self.start(stream_df).awaitTermination()
        return self.read()

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer for ``stream_df``. It must be idempotent, as batches may be replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output committed so far."""
