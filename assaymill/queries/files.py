"""Queries for ingesting submitted CSV files and exporting the registry."""

from pyspark.sql import DataFrame, SparkSession

from assaymill.jobs.clean import clean_files
from assaymill.jobs.export import export_csv
from assaymill.jobs.ingest import ingest, write_rejects
from assaymill.jobs.land import land
from assaymill.plans import intake
from assaymill.queries.inputs import raw_files, registry
from assaymill.sources.scratch import create_scratch_folder
from assaymill.sources.tables import table_location


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every submitted file unchanged in a raw zone and list the zone's contents."""
    return land(
        spark,
        table_location(data_dir, "raw_files"),
        create_scratch_folder(spark, "raw-zone"),
    )


def ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines into typed rows with source file and line number; quarantine unparseable ones."""
    return ingest(
        spark,
        _land_to_raw_zone(spark, data_dir),
        create_scratch_folder(spark, "ingested"),
    ).rows


def clean_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all submitted files as one dataset, publish the result as CSV and read it back."""
    return clean_files(
        spark,
        _land_to_raw_zone(spark, data_dir),
        create_scratch_folder(spark, "cleaned-zone"),
    )


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unparseable lines and malformed numbers, with location and text, for the lab to fix."""
    return write_rejects(
        raw_files(spark, data_dir), create_scratch_folder(spark, "rejects")
    )


def standardize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each file's headers to standard names, showing collisions and unknown columns."""
    return intake.parse_headers(raw_files(spark, data_dir))


def file_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file against the raw schema and count its parseable lines and cells."""
    return intake.intake_report(intake.split_into_lines(raw_files(spark, data_dir)))


def export_registry_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the registry as CSV and read it back as a downstream consumer would."""
    return export_csv(registry(spark, data_dir), create_scratch_folder(spark, "export"))


def _land_to_raw_zone(spark: SparkSession, data_dir: str) -> str:
    raw_zone = create_scratch_folder(spark, "raw-zone")
    land(spark, table_location(data_dir, "raw_files"), raw_zone)
    return raw_zone
