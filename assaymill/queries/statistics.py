"""Statistical tests and models for the registered compounds."""

from pyspark.sql import DataFrame, SparkSession

from assaymill.jobs.analyse import cluster_property_space
from assaymill.plans import potency_model, property_space, targets
from assaymill.queries.inputs import compounds, registry
from assaymill.sources.scratch import create_scratch_folder


def property_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of measures."""
    return property_space.compute_correlations(compounds(spark, data_dir))


def target_potency_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test of each target's mean potency against that of all other compounds."""
    return targets.run_potency_t_tests(compounds(spark, data_dir))


def target_potency_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-target linear regressions of potency on lipophilicity and on molecular weight."""
    return targets.fit_potency_trends(compounds(spark, data_dir))


def target_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values outside their target's IQR fences."""
    return targets.find_outliers_within_target(compounds(spark, data_dir))


def approx_target_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for five measures per target, using approximate quartiles."""
    return targets.box_plot_stats(compounds(spark, data_dir))


def solubility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict solubility from the other physical properties and impute it where missing."""
    return property_space.predict_solubility(compounds(spark, data_dir))


def multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous combinations of values, even when no individual value is an outlier."""
    return property_space.score_multivariate_outliers(compounds(spark, data_dir))


def property_space_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group validated compounds into eight clusters by their physical properties."""
    return cluster_property_space(
        registry(spark, data_dir), create_scratch_folder(spark, "clusters")
    )


def high_potency_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict high-potency probability where no validated potency exists, to prioritize testing."""
    return potency_model.score_high_potency(compounds(spark, data_dir))
