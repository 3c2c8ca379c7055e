"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from assaymill.queries.inputs import registry, create_scratch_registry
from assaymill.sources.scratch import create_scratch_folder
from assaymill.sources.tables import stream_table
from assaymill.streaming.arrivals import ArrivalScreening, FileIngestion
from assaymill.streaming.dashboards import DailyQuality, Leaderboard, LiveSummary
from assaymill.streaming.tables import FirstRows, RevisionFeed


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming CSV files into typed rows and append them exactly once."""
    job = FileIngestion(spark, create_scratch_folder(spark, "file-ingestion"))
    return job.catch_up(stream_table(spark, data_dir, "raw_files"))


def stream_first_row_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by name regardless of arrival order, then drop rows with blank SMILES."""
    job = FirstRows(spark, create_scratch_folder(spark, "first-rows"))
    return job.catch_up(stream_table(spark, data_dir, "raw_compounds"))


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate data quality metrics by measurement date, updating them for late-arriving rows."""
    job = DailyQuality(spark, create_scratch_folder(spark, "daily-quality"))
    return job.catch_up(stream_table(spark, data_dir, "raw_compounds"))


def stream_screen_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on incoming rows outside the registry's IQR fences and on new drug-like candidates."""
    job = ArrivalScreening(
        registry(spark, data_dir), create_scratch_folder(spark, "screening")
    )
    return job.catch_up(stream_table(spark, data_dir, "raw_compounds"))


def stream_compound_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the per-target summary as records are loaded."""
    job = LiveSummary(spark, create_scratch_folder(spark, "live-summary"))
    return job.catch_up(stream_table(spark, data_dir, "compound_registry"))


def stream_top_three_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of the three most potent validated compounds per target."""
    job = Leaderboard(spark, create_scratch_folder(spark, "leaderboard"))
    return job.catch_up(stream_table(spark, data_dir, "compound_registry"))


def stream_upsert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revisions into a copy of the registry, handling duplicate and out-of-order records."""
    job = RevisionFeed(create_scratch_registry(spark, data_dir))
    registry_df = job.catch_up(stream_table(spark, data_dir, "compound_revisions"))
    return registry_df.drop("load_timestamp", "revised_at")
