"""Multivariate analysis of the properties of validated compounds."""

from functools import partial
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    try_divide,
)

from assaymill.functions.druglikeness import is_validated
from assaymill.functions.numeric import sum_columns, all_not_null, round_to
from assaymill.operators.clustering import k_means
from assaymill.operators.columns import aggregate_to_rows, double_literal
from assaymill.operators.moments import Moments, standard_scores
from assaymill.operators.numbering import sort_and_number
from assaymill.operators.ranking import with_mean_ranks
from assaymill.schemas import MEASURES, SCREENED_MEASURES
from assaymill.session import run_concurrently

PHYSICAL_PROPERTIES = ("logp", "logs", "mw", "tpsa", "hba", "hbd")
SOLUBILITY_FEATURES = ("logp", "mw", "tpsa", "hba", "hbd")
# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
IMPLAUSIBLE_SQUARED_DISTANCE = 18.467
N_CLUSTERS = 8


def compute_correlations(compounds: DataFrame) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations between measures over complete records."""
    complete = compounds.filter(is_validated() & all_not_null(MEASURES)).select(
        "record_id", *(col(measure).cast("double") for measure in MEASURES)
    )
    ranked, (n_records, z_scores) = run_concurrently(
        compounds.sparkSession,
        lambda: with_mean_ranks(complete, MEASURES, "record_id"),
        lambda: standard_scores(complete, MEASURES),
    )
    mean_rank = (n_records + 1) / 2
    centred_ranks = {
        f"{measure}_rank": col(f"{measure}_rank") - mean_rank for measure in MEASURES
    }

    def correlation(x: str, y: str) -> Column:
        """Correlate two centred columns; centring keeps the sums of products numerically stable."""
        denominator = expr(f"sqrt(sum({x} * {x}) * sum({y} * {y}))")
        return round_to(try_divide(expr(f"sum({x} * {y})"), denominator), 6)

    return aggregate_to_rows(
        ranked.withColumns(z_scores | centred_ranks),
        ("measure_a", "measure_b", "n_compounds", "pearson", "spearman"),
        [
            (a, b, count("*"), correlation(a, b), correlation(f"{a}_rank", f"{b}_rank"))
            for a, b in combinations(MEASURES, 2)
        ],
    )


def predict_solubility(compounds: DataFrame) -> DataFrame:
    """Predict each record's solubility by least squares and use it to impute missing values.

    Predictions are null if the least-squares fit has no unique solution.
    """
    columns = (*SOLUBILITY_FEATURES, "logs")
    is_training = coalesce(is_validated() & all_not_null(columns), lit(False))
    moments = Moments.of(
        compounds.filter(is_validated() & all_not_null(columns)), columns
    )
    feature_moments = moments.leading(len(SOLUBILITY_FEATURES))

    predicted = double_literal(None)
    whitening = feature_moments.whitening()
    if whitening is not None:
        coefficients = whitening.T @ (whitening @ moments.covariance[:-1, -1])
        predicted = feature_moments.weighted_deviation(coefficients) + float(
            moments.mean[-1]
        )
    return compounds.select(
        "record_id",
        is_training.alias("is_training"),
        predicted.alias("predicted_logs"),
        coalesce("logs", predicted).alias("filled_logs"),
    )


def score_multivariate_outliers(compounds: DataFrame) -> DataFrame:
    """Compute each complete record's squared Mahalanobis distance from the validated records."""
    complete = compounds.filter(all_not_null(SCREENED_MEASURES))
    moments = Moments.of(complete.filter(is_validated()), SCREENED_MEASURES)

    squared_distance = double_literal(None)
    whitening = moments.whitening()
    if whitening is not None:
        squared_distance = sum_columns(
            moments.weighted_deviation(axis) ** 2 for axis in whitening
        )
    return complete.select(
        "record_id", squared_distance.alias("squared_distance")
    ).withColumn("is_outlier", col("squared_distance") > IMPLAUSIBLE_SQUARED_DISTANCE)


class PropertyClusters(NamedTuple):
    """Cluster assignments per record, and each cluster's size and centroid in original units."""

    members: DataFrame
    centres: DataFrame


def cluster_by_properties(
    compounds: DataFrame, k: int = N_CLUSTERS
) -> PropertyClusters:
    """Group complete validated records into ``k`` clusters by physical properties using k-means.

    Clusters are initialized from the conventional equal-frequency molecular weight bins, and the
    result is never worse than that baseline.
    """
    complete = compounds.filter(is_validated() & all_not_null(PHYSICAL_PROPERTIES))
    records = complete.select("record_id", *PHYSICAL_PROPERTIES)
    (records, _), (n_records, z_scores) = run_concurrently(
        compounds.sparkSession,
        partial(sort_and_number, records, ["mw", "record_id"], "place"),
        partial(standard_scores, records, PHYSICAL_PROPERTIES),
    )
    scaled = {f"{name}_scaled": z_score for name, z_score in z_scores.items()}
    points = records.withColumns(scaled)

    model = k_means(points, list(scaled), _ntile_index(col("place"), n_records, k), k)
    assigned = model.assign(points)
    centroids = assigned.groupBy("cluster").agg(
        count("*").alias("n_compounds"),
        *(avg(name).alias(name) for name in PHYSICAL_PROPERTIES),
    )
    return PropertyClusters(
        assigned.select("record_id", "cluster", "squared_distance"), centroids
    )


def _ntile_index(row_number: Column, n_rows: int, n_buckets: int) -> Column:
    """Return the 0-based NTILE bucket for a 1-based ``row_number``. Larger buckets come first."""
    bucket_size, n_large_buckets = divmod(n_rows, n_buckets)
    large_bucket_index = floor((row_number - 1) / (bucket_size + 1))
    small_bucket_index = floor((row_number - 1 - n_large_buckets) / max(bucket_size, 1))
    return greatest(large_bucket_index, small_bucket_index).cast("int")
