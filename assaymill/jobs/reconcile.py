"""Reconcile the published reports against the cleaning job's quality report."""

from pyspark.sql import DataFrame

from assaymill.jobs.analyse import run_script
from assaymill.jobs.clean import read_quality_report
from assaymill.jobs.warehouse import Warehouse, assert_no_violations
from assaymill.plans.reconciliation import reconciliation, find_unreconciled_metrics
from assaymill.schemas import LONG, TEXT, layout
from assaymill.sources.files import join_path
from assaymill.sources.published import publish, read_published

_REPORT_SCHEMAS = {
    "quality_metrics": layout(metric=TEXT, value=TEXT),
    "solubility_profile": layout(solubility_class=TEXT, n_compounds=LONG),
}


def reconcile(cleaned_zone: str, warehouse: Warehouse, output: str) -> DataFrame:
    """Write the standard reports for ``warehouse`` and reconcile them against its source zone.

    All counts come from persisted data. The reconciliation table is also written and returned.
    Raises an error if any metric fails to reconcile.
    """
    warehouse_df = warehouse.stored_rows()
    spark = warehouse_df.sparkSession
    quality_df = read_quality_report(spark, cleaned_zone)
    run_script(warehouse_df, output)
    report_dfs = {
        name: read_published(spark, join_path(output, name), schema, "report")
        for name, schema in _REPORT_SCHEMAS.items()
    }
    metrics_df = reconciliation(
        quality_df, warehouse.quarantine(), warehouse_df, **report_dfs
    )
    published_df = publish(metrics_df, join_path(output, "reconciliation"))
    assert_no_violations(
        find_unreconciled_metrics(published_df), "the reports do not balance"
    )
    return published_df
