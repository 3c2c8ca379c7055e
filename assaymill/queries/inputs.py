"""Input table readers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from assaymill.jobs.registry import Registry
from assaymill.plans.reports import to_finite_compounds, with_derived_fields
from assaymill.sources.scratch import create_scratch_folder
from assaymill.sources.tables import read_table


def raw_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the submitted rows, typed but not cleaned."""
    return read_table(spark, data_dir, "raw_compounds")


def raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the submitted CSV files, one row per file."""
    return read_table(spark, data_dir, "raw_files")


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the compound registry as stored."""
    return read_table(spark, data_dir, "compound_registry")


def revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corrected and new records to be upserted into the registry."""
    return read_table(spark, data_dir, "compound_revisions")


def read_compound_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the compound registry as stored and add the derived fields."""
    return with_derived_fields(registry(spark, data_dir))


def compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the registry, replace non-finite measures with null and add the derived fields."""
    return to_finite_compounds(registry(spark, data_dir))


def create_scratch_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Copy the registry to a scratch folder so that changes do not affect the source."""
    return Registry(registry(spark, data_dir), create_scratch_folder(spark, "registry"))
