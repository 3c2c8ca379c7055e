"""Parse submitted files into typed rows and quarantine malformed input."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from assaymill.jobs.csv_folder import CsvFolder
from assaymill.plans import intake
from assaymill.sources.files import join_path
from assaymill.sources.published import publish
from assaymill.sources.raw_zone import RawZone
from assaymill.sources.scratch import scratch_scope


class Ingested(NamedTuple):
    """The typed rows and quarantine entries written by ingestion."""

    rows: DataFrame
    quarantine: DataFrame

    @classmethod
    def from_outcomes(cls, df: DataFrame) -> "Ingested":
        """Split :func:`assaymill.plans.intake.validate_lines` output into rows and quarantine."""
        return cls(
            intake.select_accepted_rows(df), intake.select_quarantine_entries(df)
        )


def ingest(spark: SparkSession, raw_zone: str, output: str) -> Ingested:
    """Parse every file in the raw zone and write the results to ``output``."""
    return ingest_lines(
        intake.split_into_lines(RawZone(spark, raw_zone).files()), output
    )


@scratch_scope()
def ingest_csv_folder(spark: SparkSession, location: str, output: str) -> Ingested:
    """Parse CSV files of any size in place, also writing a file_id-to-path map to ``output``."""
    folder = CsvFolder(spark, location)
    publish(folder.listing.drop("file_path"), join_path(output, "files"))
    return ingest_lines(folder.lines(), output)


def ingest_lines(lines_df: DataFrame, output: str) -> Ingested:
    """Write accepted and quarantined rows as partitions of one table, parsing each line once."""
    published_df = publish(
        intake.validate_lines(lines_df),
        join_path(output, "ingested"),
        partition_by="outcome",
    )
    return Ingested.from_outcomes(published_df)


def write_rejects(files_df: DataFrame, output: str) -> DataFrame:
    """Write row-level validation errors for the labs to correct, excluding file-level errors."""
    errors_df = intake.select_quarantine_entries(
        intake.validate_lines(intake.split_into_lines(files_df))
    )
    return publish(
        errors_df.filter(errors_df.field != intake.FILE_SCOPE),
        join_path(output, "rejects"),
    )
