"""Queries for the full cleaning pipeline and its individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assaymill.functions.druglikeness import derived_fields
from assaymill.functions.numeric import sum_columns
from assaymill.functions.text import record_id
from assaymill.jobs.clean import (
    clean_table,
    clean_table_with_estimates,
    drop_missing_structures,
)
from assaymill.operators.columns import nan_as_null
from assaymill.operators.numbering import RowNumbers
from assaymill.operators.outliers import get_outlier_flag_columns, flag_outliers
from assaymill.plans import cleaning, measurements
from assaymill.queries.inputs import raw_compounds
from assaymill.schemas import MEASURES, SCREENED_MEASURES
from assaymill.sources.scratch import create_scratch_folder


def clean_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned dataset: one validated, imputed, classified and numbered row per name."""
    return clean_table(
        raw_compounds(spark, data_dir), create_scratch_folder(spark, "cleaned-zone")
    )


def approx_clean_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean with approximate medians and quartiles, and report the estimates and their effect."""
    cleaned_zone = create_scratch_folder(spark, "cleaned-zone")
    return clean_table_with_estimates(raw_compounds(spark, data_dir), cleaned_zone)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw rows and return totals, class counts and summary statistics."""
    return cleaning.clean(raw_compounds(spark, data_dir), ["row_id"]).quality_report()


def cleaning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input, dropped and output row counts, plus imputation counts and fill values."""
    return cleaning.cleaning_log(raw_compounds(spark, data_dir), ["row_id"])


def first_row_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by name, keeping the first row in input order and counting its duplicates."""
    return cleaning.first_row_per_name(raw_compounds(spark, data_dir), ["row_id"])


def drop_blank_smiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a non-blank SMILES string."""
    df = drop_missing_structures(raw_compounds(spark, data_dir))
    return df.select("row_id", "name", "smiles", "target")


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's measures, imputing missing values with the exact column median."""
    df = measurements.fill_with_medians(raw_compounds(spark, data_dir))
    return df.select("row_id", *MEASURES, "n_filled")


def target_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with the per-target median, falling back to the column median."""
    return measurements.fill_with_target_medians(raw_compounds(spark, data_dir))


def lipinski_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's Rule of Five violation count and compliance flag."""
    return _select_derived_fields(
        spark, data_dir, "lipinski_violations", "lipinski_compliant"
    )


def ligand_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's potency per unit of molecular weight."""
    return _select_derived_fields(spark, data_dir, "ligand_efficiency")


def property_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's solubility class and potency class."""
    return _select_derived_fields(spark, data_dir, "solubility_class", "potency_class")


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartiles, IQR fences and outlier counts of the four screened measures."""
    return measurements.build_fence_report(raw_compounds(spark, data_dir))


def iqr_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each raw row's screened measures that fall outside the global IQR fences."""
    flagged = flag_outliers(
        nan_as_null(raw_compounds(spark, data_dir)), SCREENED_MEASURES
    )
    flags = get_outlier_flag_columns(flagged)
    return flagged.select("row_id", *flags, sum_columns(flags).alias("n_outliers"))


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers iteratively and return the converged ranges of the screened measures."""
    return measurements.compute_converged_fences(raw_compounds(spark, data_dir))


def assign_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a consecutive, deterministic number and record ID to each raw row in input order."""
    df = raw_compounds(spark, data_dir).select("row_id", "name")
    numbered = RowNumbers(df, ["row_id"]).attach(df, "record_no")
    return numbered.withColumn("record_id", record_id(col("record_no")))


def _select_derived_fields(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    df = nan_as_null(raw_compounds(spark, data_dir))
    return df.withColumns(derived_fields()).select("row_id", "name", *fields)
