"""Data quality queries for laboratory submissions."""

from pyspark.sql import DataFrame, SparkSession

from assaymill.jobs.consolidate import consolidate_submissions
from assaymill.plans import deliveries, identity, instruments, measurements, screening
from assaymill.queries.inputs import raw_compounds, raw_files
from assaymill.sources.scratch import create_scratch_folder
from assaymill.sources.tables import read_table


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per field and across the whole input."""
    return measurements.missing_profile(raw_compounds(spark, data_dir))


def dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows dropped during cleaning, with reasons, and flag recoverable compounds."""
    return deliveries.dropped_rows(raw_compounds(spark, data_dir))


def batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained after cleaning and their missing values for each delivery."""
    return deliveries.batch_quality(raw_compounds(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery's outlier rate with the overall rate to detect unit errors."""
    return deliveries.delivery_drift(raw_compounds(spark, data_dir))


def resubmitted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files resubmitted with identical content and link each to the original file."""
    return deliveries.find_resubmitted_files(raw_files(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of compounds, structures and targets per month and overall."""
    return deliveries.estimate_distinct_counts(raw_compounds(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate names with conflicting values that keep-first deduplication would discard."""
    return identity.find_duplicate_conflicts(raw_compounds(spark, data_dir))


def shared_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find structures submitted under multiple names, which deduplication by name misses."""
    return identity.shared_structures(raw_compounds(spark, data_dir))


def compound_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names linked by shared structures to identify synonyms and mislabelled compounds."""
    return identity.build_identity_groups(raw_compounds(spark, data_dir))


def target_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pIC50 gap between the top two targets of compounds tested on multiple kinases."""
    return screening.selectivity(read_table(spark, data_dir, "kinase_panel"))


def delivery_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing measures, unit errors and drift in deliveries of lab readings."""
    return instruments.detect_delivery_faults(
        read_table(spark, data_dir, "lab_readings")
    )


def consolidate_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each compound's submissions, across name variants, into one consensus record."""
    raw_df = raw_compounds(spark, data_dir)
    return consolidate_submissions(
        raw_df, create_scratch_folder(spark, "consensus")
    ).records
