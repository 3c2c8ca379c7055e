"""Consolidate the replicate measurements that cleaning would drop as duplicates."""

from pyspark.sql import DataFrame

from assaymill.plans.consensus import ConsolidationResult, consolidate
from assaymill.session import run_concurrently
from assaymill.sources.files import join_path
from assaymill.sources.published import publish
from assaymill.sources.scratch import scratch_scope


@scratch_scope()
def consolidate_submissions(raw: DataFrame, output: str) -> ConsolidationResult:
    """Write the consensus ``records`` and row ``assignments``, overwriting previous results."""
    records_df, assignments_df = consolidate(raw)
    published_dfs = run_concurrently(
        raw.sparkSession,
        lambda: publish(records_df, join_path(output, "records")),
        lambda: publish(assignments_df, join_path(output, "assignments")),
    )
    return ConsolidationResult(*published_dfs)
