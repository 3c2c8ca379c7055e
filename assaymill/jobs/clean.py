"""Clean raw rows or files and publish the results to the cleaned zone.

The zone contains the cleaned rows as Parquet (``compounds_parquet``) or CSV (``compounds_csv``), a
``cleaning_log`` of what was dropped, imputed and flagged, and a ``quality_report``. File inputs
also produce an ``ingested`` table, which includes the quarantine entries. Runs that use approximate
quantiles write them to ``estimates``.
"""

import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import StructType

from assaymill.jobs.ingest import Ingested, ingest
from assaymill.operators.columns import rows_from_json
from assaymill.plans.cleaning import CleaningResult, clean, has_structure
from assaymill.schemas import CLEANED_COMPOUNDS, CLEANING_LOG, QUALITY_REPORT
from assaymill.session import run_concurrently
from assaymill.sources.files import join_path
from assaymill.sources.published import publish, read_published
from assaymill.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

# Maximum rank error of approximate medians and quartiles, as a fraction of the row count.
ESTIMATE_RANK_ERROR = 0.0005

_LOG_FOLDER = "cleaning_log"
_REPORT_FOLDER = "quality_report"


@scratch_scope()
def clean_table(raw: DataFrame, cleaned_zone: str) -> DataFrame:
    """Clean typed rows in ``row_id`` order, publish them as Parquet and return the result."""
    return _publish(clean(raw, ["row_id"]), cleaned_zone, "parquet")


@scratch_scope()
def clean_table_with_estimates(raw: DataFrame, cleaned_zone: str) -> DataFrame:
    """Like :func:`clean_table`, but use approximate quantiles and return them with their impact."""
    result = clean(raw, ["row_id"], ESTIMATE_RANK_ERROR)
    estimates_df, _ = run_concurrently(
        raw.sparkSession,
        lambda: publish(result.statistics(), join_path(cleaned_zone, "estimates")),
        lambda: _publish(result, cleaned_zone, "parquet"),
    )
    return estimates_df


def clean_files(spark: SparkSession, raw_zone: str, cleaned_zone: str) -> DataFrame:
    """Clean all files in the raw zone as one dataset and return the rows published as CSV."""
    return clean_ingested(ingest(spark, raw_zone, cleaned_zone), cleaned_zone)


@scratch_scope()
def clean_ingested(ingested: Ingested, cleaned_zone: str) -> DataFrame:
    """Clean parsed rows in file and line order and return the rows published as CSV."""
    return _publish(clean(ingested.rows, ["file_id", "line_no"]), cleaned_zone, "csv")


def read_cleaned(spark: SparkSession, cleaned_zone: str, file_format: str) -> DataFrame:
    """Read the cleaned rows published in ``file_format``."""
    path = _rows_folder(cleaned_zone, file_format)
    return read_published(spark, path, CLEANED_COMPOUNDS, "cleaned zone", file_format)


def read_log(spark: SparkSession, cleaned_zone: str) -> DataFrame:
    """Read the log of what the latest cleaning run dropped, imputed and flagged."""
    return read_published(
        spark, join_path(cleaned_zone, _LOG_FOLDER), CLEANING_LOG, "cleaning log"
    )


def read_quality_report(spark: SparkSession, cleaned_zone: str) -> DataFrame:
    """Read the quality report from the latest cleaning run."""
    return read_published(
        spark, join_path(cleaned_zone, _REPORT_FOLDER), QUALITY_REPORT, "report"
    )


def drop_missing_structures(raw: DataFrame) -> DataFrame:
    """Drop rows with a blank SMILES. Dropped rows are counted only if INFO logging is enabled."""
    if logger.isEnabledFor(logging.INFO):
        n_rows, n_dropped = raw.agg(count("*"), count_if(~has_structure())).first()
        logger.info("dropped %d of %d rows for a blank smiles", n_dropped, n_rows)
    return raw.filter(has_structure())


def _rows_folder(cleaned_zone: str, file_format: str) -> str:
    return join_path(cleaned_zone, f"compounds_{file_format}")


def _publish(result: CleaningResult, cleaned_zone: str, file_format: str) -> DataFrame:
    """Write the cleaned rows, then the log and quality metrics observed during that write."""
    spark = result.survivors.rows.sparkSession
    log_observation = Observation()
    report_observation = Observation()
    observed_df = result.observed_rows(log_observation, report_observation)
    published_df = publish(
        observed_df, _rows_folder(cleaned_zone, file_format), file_format
    )

    def write_metrics(
        observation: Observation, schema: StructType, subdir: str
    ) -> None:
        publish(
            rows_from_json(spark, schema, observation.get["lines"]),
            join_path(cleaned_zone, subdir),
        )

    run_concurrently(
        spark,
        lambda: write_metrics(log_observation, CLEANING_LOG, _LOG_FOLDER),
        lambda: write_metrics(report_observation, QUALITY_REPORT, _REPORT_FOLDER),
    )
    steps = json.loads(log_observation.get["lines"])
    logger.info(
        "cleaning: %s", ", ".join(f"{step['step']}={step['n']}" for step in steps)
    )
    return published_df
