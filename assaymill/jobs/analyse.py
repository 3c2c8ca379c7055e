"""Generate the summary, chart data, top candidates and SQL reports published after each load."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc_nulls_first, lit

from assaymill.errors import UsageError
from assaymill.operators.columns import lower_case_columns
from assaymill.plans import charts, reports
from assaymill.plans.property_space import cluster_by_properties
from assaymill.plans.scripts import Statement, split_script
from assaymill.schemas import COMPOUND_SUMMARY
from assaymill.session import run_concurrently
from assaymill.sources.files import join_path
from assaymill.sources.published import publish, read_published

_SUMMARY_FOLDER = "target_summary"


class Analysis(NamedTuple):
    """The results of :func:`analyse`, each read from the subdirectory of the same name."""

    target_summary: DataFrame
    target_potency_chart: DataFrame
    property_scatter_points: DataFrame
    solubility_chart: DataFrame
    top_candidates: DataFrame
    metrics: DataFrame


def analyse(records_df: DataFrame, output: str) -> Analysis:
    """Analyse ``records_df`` and write the results to ``output``, overwriting previous results."""
    compounds_df = reports.to_finite_compounds(records_df)

    def write_report(name: str, df: DataFrame) -> DataFrame:
        return publish(df, join_path(output, name))

    def write_summary_and_chart() -> tuple[DataFrame, DataFrame]:
        sorted_df = reports.summarize(compounds_df).orderBy(
            desc_nulls_first("avg_pic50"), "target"
        )
        summary_df = write_report(_SUMMARY_FOLDER, sorted_df)
        return summary_df, write_report(
            "target_potency_chart", charts.target_potency_chart(summary_df)
        )

    summary_and_chart, *other_reports = run_concurrently(
        records_df.sparkSession,
        write_summary_and_chart,
        lambda: write_report(
            "property_scatter_points", charts.scatter_points(compounds_df)
        ),
        lambda: write_report("solubility_chart", charts.solubility_chart(compounds_df)),
        lambda: write_report("top_candidates", reports.top_candidates(records_df)),
        lambda: write_report("metrics", reports.headline_metrics(compounds_df)),
    )
    return Analysis(*summary_and_chart, *other_reports)


def read_target_summary(spark: SparkSession, output: str) -> DataFrame:
    """Read the target summary that :func:`analyse` wrote to ``output``."""
    return read_published(
        spark, join_path(output, _SUMMARY_FOLDER), COMPOUND_SUMMARY, "analysis"
    )


def run_script(
    records_df: DataFrame, output: str, script: str = reports.STANDING_REPORTS
) -> DataFrame:
    """Run the SQL in ``script`` against ``records_df`` and write each result to its own directory.

    Queries can reference ``compounds`` and its views. All queries are validated before any runs, so
    a typo fails fast. Returns one row of result metadata per statement.
    """
    spark = records_df.sparkSession
    statements = split_script(script)
    if not statements:
        raise UsageError("the script holds no statement")
    reports.register_temp_views(
        reports.with_outlier_flags(reports.with_derived_fields(records_df))
    )

    def write_result(statement: Statement, df: DataFrame) -> DataFrame:
        # A statement such as CREATE TEMPORARY VIEW has no result to save.
        published_df = (
            publish(df, join_path(output, statement.name)) if df.columns else df
        )
        return published_df.agg(
            lit(statement.number).alias("statement_no"),
            lit(statement.name).alias("report"),
            count("*").alias("n_rows"),
            lit(",".join(df.columns)).alias("column_names"),
        )

    tasks = [
        partial(write_result, stmt, lower_case_columns(spark.sql(stmt.sql)))
        for stmt in statements
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))


def cluster_property_space(records_df: DataFrame, output: str) -> DataFrame:
    """Cluster ``records_df``, write the cluster centres and sizes, and return the assignments."""
    clusters = cluster_by_properties(reports.to_finite_compounds(records_df))
    publish(clusters.centres, join_path(output, "cluster_centres"))
    return clusters.members
