"""Queries for warehouse loads and incremental updates between loads."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from assaymill.jobs.clean import clean_table
from assaymill.jobs.reconcile import reconcile
from assaymill.jobs.refresh import RefreshPipeline
from assaymill.jobs.registry import IncrementalSummary
from assaymill.jobs.warehouse import Warehouse
from assaymill.plans import changes, loading
from assaymill.plans.reports import SUMMARY_VIEW
from assaymill.queries.inputs import (
    raw_compounds,
    registry,
    revisions,
    create_scratch_registry,
)
from assaymill.sources.scratch import create_scratch_folder
from assaymill.sources.tables import table_location


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw rows and load them into ``compounds``, enforcing types and constraints."""
    return _load_warehouse(raw_compounds(spark, data_dir)).table()


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load and reconcile raw, loaded, removed and quarantined row counts per target."""
    raw_df = raw_compounds(spark, data_dir)
    return _load_warehouse(raw_df).account_for(raw_df)


def reconcile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, load and report, then reconcile the cleaning metrics with the reported metrics."""
    cleaned_zone = create_scratch_folder(spark, "cleaned-zone")
    warehouse = _load_warehouse(raw_compounds(spark, data_dir), cleaned_zone)
    return reconcile(cleaned_zone, warehouse, create_scratch_folder(spark, "reports"))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from submitted files to reports and return the refreshed summary view."""
    pipeline = RefreshPipeline(spark, *_refresh_locations(spark, data_dir))
    pipeline.start()
    return pipeline.warehouse.table(SUMMARY_VIEW)


def resume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after the clean stage, resume it, and report which stages were reused."""
    locations = _refresh_locations(spark, data_dir)
    RefreshPipeline(spark, *locations).start(stop_after="clean")
    return RefreshPipeline(spark, *locations).resume()


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the not-null, length and primary key violations in the pending revisions."""
    return loading.DECLARED_CONSTRAINTS.violations(
        revisions(spark, data_dir), "revision_id"
    )


def feed_registry_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which compounds a full refresh would add, update, leave unchanged or remove."""
    return changes.diff_feed(raw_compounds(spark, data_dir), registry(spark, data_dir))


def append_new_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the unregistered compounds, continuing the registry's ID sequence."""
    appended_df = create_scratch_registry(spark, data_dir).append_new(
        raw_compounds(spark, data_dir)
    )
    return appended_df.drop("load_timestamp", "revision_id", "revised_at")


def revision_registry_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the records the revisions would insert and the fields they would update."""
    return changes.diff_revisions(revisions(spark, data_dir), registry(spark, data_dir))


def upsert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid revision for each record ID and return the updated registry."""
    scratch_registry = create_scratch_registry(spark, data_dir)
    scratch_registry.upsert(revisions(spark, data_dir))
    return scratch_registry.read().drop("load_timestamp", "revised_at")


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each record with its validity period and changed fields."""
    return create_scratch_registry(spark, data_dir).write_history(
        revisions(spark, data_dir)
    )


def maintain_compound_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally apply the revisions to the stored per-target summary and return it."""
    summary = IncrementalSummary(create_scratch_registry(spark, data_dir))
    summary.upsert(revisions(spark, data_dir))
    return summary.read()


def _load_warehouse(raw_df: DataFrame, cleaned_zone: str | None = None) -> Warehouse:
    spark = raw_df.sparkSession
    cleaned_zone = cleaned_zone or create_scratch_folder(spark, "cleaned-zone")
    clean_table(raw_df, cleaned_zone)
    warehouse = Warehouse(
        spark, create_scratch_folder(spark, "warehouse"), _scratch_database_name()
    )
    warehouse.load(cleaned_zone, "parquet")
    return warehouse


def _refresh_locations(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    source = table_location(data_dir, "raw_files")
    return source, create_scratch_folder(spark, "refresh"), _scratch_database_name()


def _scratch_database_name() -> str:
    """Generate a unique database name so a scratch load never repoints the production table."""
    return f"assaymill_scratch_{uuid.uuid4().hex}"
