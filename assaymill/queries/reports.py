"""Views, reports and chart data for the registered compounds.

All queries treat NaN and infinite measures as missing and compare targets by exact match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from assaymill.jobs.analyse import analyse, run_script
from assaymill.jobs.tables import open_table
from assaymill.plans import charts, profiles, reports, screening, targets
from assaymill.plans.reports import run_standard_report, with_outlier_flags
from assaymill.queries.inputs import read_compound_table, compounds, registry
from assaymill.sources.scratch import create_scratch_folder
from assaymill.sources.tables import read_table, table_location


def run_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the target summary, chart data and shortlist, and return four summary metrics."""
    table = open_table(spark, table_location(data_dir, "compound_registry"))
    return analyse(table, create_scratch_folder(spark, "analysis")).metrics


def run_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and save the six standard SQL reports, and return their row counts and column names."""
    return run_script(
        registry(spark, data_dir), create_scratch_folder(spark, "sql-reports")
    )


def compound_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return compound count, mean properties and compliance per target, by descending count."""
    summary_df = reports.read_view(
        read_compound_table(spark, data_dir), reports.SUMMARY_VIEW
    )
    return summary_df.orderBy(desc("n_compounds"), "target")


def potency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validated compound's potency rank within its target."""
    return reports.read_view(read_compound_table(spark, data_dir), reports.RANKING_VIEW)


def top_three_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most potent validated compounds per target, including ties."""
    return reports.top_three_per_target(compounds(spark, data_dir))


def target_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate potency, lipophilicity and molecular weight of validated rows per target."""
    return run_standard_report(
        read_compound_table(spark, data_dir), "target_statistics"
    )


def druglike_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated, Lipinski-compliant, high-potency compounds, most potent first."""
    return run_standard_report(
        read_compound_table(spark, data_dir), "druglike_candidates"
    )


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Lipinski-compliant, high-potency compounds, regardless of validation status."""
    return reports.top_candidates(registry(spark, data_dir))


def cross_target_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validated compound's potency rank and deviation from the mean for its target."""
    return run_standard_report(
        read_compound_table(spark, data_dir), "cross_target_comparison"
    )


def solubility_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lipophilicity, potency, molecular weight and compliance by solubility class."""
    return run_standard_report(
        read_compound_table(spark, data_dir), "solubility_profile"
    )


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return compounds with an outlier in any screened measure, with a flag per measure."""
    return run_standard_report(
        with_outlier_flags(read_compound_table(spark, data_dir)), "outlier_report"
    )


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six data quality metrics as (metric, value) rows."""
    return run_standard_report(
        with_outlier_flags(read_compound_table(spark, data_dir)), "quality_metrics"
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the compounds in each solubility and potency class, including empty classes."""
    return profiles.class_distribution(compounds(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of the five continuous measures."""
    return profiles.numeric_summary(compounds(spark, data_dir))


def potency_solubility_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validated and compliant compounds by potency and solubility class, with totals."""
    return profiles.class_matrix(compounds(spark, data_dir))


def lipinski_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count compounds by target and combination of Rule of Five violations."""
    return screening.rule_breakdown(compounds(spark, data_dir))


def ligand_efficiency_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 1% of validated compounds by ligand efficiency, overall and per target."""
    return screening.find_efficiency_leaders(compounds(spark, data_dir))


def candidate_tradeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the potency-solubility Pareto front of each target's compliant compounds."""
    return screening.candidate_tradeoffs(compounds(spark, data_dir))


def compliant_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest same-target candidates per high-potency, non-compliant compound."""
    return screening.find_compliant_alternatives(compounds(spark, data_dir))


def target_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate validated compounds by the kinase classes of their targets."""
    catalogue_df = read_table(spark, data_dir, "kinase_targets")
    return targets.class_summary(compounds(spark, data_dir), catalogue_df)


def unlisted_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the registry's kinase symbols missing from the catalogue and suggest matches."""
    catalogue_df = read_table(spark, data_dir, "kinase_targets")
    return targets.find_unlisted_symbols(registry(spark, data_dir), catalogue_df)


def target_potency_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart values and labels for mean potency by target."""
    return charts.target_potency_chart(reports.summarize(compounds(spark, data_dir)))


def solubility_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart values and labels for validated compound counts by solubility class."""
    return charts.solubility_chart(compounds(spark, data_dir))


def property_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points for potency against lipophilicity and molecular weight."""
    return charts.scatter_points(compounds(spark, data_dir))


def property_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin both scatter panels into grid counts so that plotting scales to any number of points."""
    return charts.scatter_grid(compounds(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted plot sample of 1,000 compounds per compliance category."""
    return charts.scatter_sample(compounds(spark, data_dir))
