"""Predict which untested compounds are likely to be highly potent.

Fits a logistic regression on the physical properties and a target encoding of the ``target``
column. This replaces one-hot encoding, so the model stays small however many targets there are.
The regression's cross-validated AUC must clearly exceed that of every individual property;
otherwise the model falls back to the best single property.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    isnotnull,
    lit,
    log,
    pmod,
    signum,
    when,
    xxhash64,
)

from assaymill.functions.druglikeness import is_highly_potent, is_validated
from assaymill.functions.numeric import sum_columns
from assaymill.operators.joins import Lookup
from assaymill.operators.quantiles import QUARTILES, column_quantiles
from assaymill.plans.property_space import PHYSICAL_PROPERTIES
from assaymill.session import run_concurrently

# Pseudo-count that smooths each target's high-potency rate towards the overall rate.
_PRIOR_WEIGHT = 5.0
_N_FOLDS = 5
_NO_FOLD = -1
# Minimum ROC AUC gain required to use the full regression; a smaller gain may be noise.
_MIN_GAIN = 0.01
_L2_PENALTY = 1.0
_NEWTON_STEPS = 25
# Compress log odds beyond roughly this magnitude so that no probability rounds to exactly 0 or 1.
_CONFIDENT_LOG_ODDS = 5.0


def score_high_potency(
    compounds: DataFrame, max_training_rows: int = 50_000
) -> DataFrame:
    """Train on validated records with a measured potency and predict ``probability`` for the rest.

    Medians and target encodings use all training records. The few model weights are fitted on at
    most ``max_training_rows`` of them, sampled by a hash of their id.
    """
    is_training = coalesce(is_validated() & isnotnull("pic50"), lit(False))
    fold = when(is_training, pmod(F.hash("record_id"), lit(_N_FOLDS))).otherwise(
        _NO_FOLD
    )
    records = compounds.withColumns({"is_high": is_highly_potent(), "fold": fold})

    base_rate = (
        records.filter(is_training).agg(avg(col("is_high").cast("int"))).first()[0]
    )
    if base_rate in (None, 0.0, 1.0):
        probability = lit(0.5 if base_rate is None else base_rate)
    else:
        properties, records = run_concurrently(
            compounds.sparkSession,
            lambda: _property_features(records.filter(is_training)),
            lambda: _with_target_encoding(records, base_rate),
        )
        hash_ordered = records.filter(is_training).orderBy(
            xxhash64("record_id"), "record_id"
        )
        log_odds = _fit_best_model(hash_ordered.limit(max_training_rows), properties)
        probability = 1 / (
            1 + exp(-_CONFIDENT_LOG_ODDS * asinh(log_odds / _CONFIDENT_LOG_ODDS))
        )
    return records.filter(~is_training).select(
        "record_id", "is_high", probability.alias("probability")
    )


def _property_features(training: DataFrame) -> list[Column]:
    """Build features as signed, log-scaled deviations from the median; missing values map to 0.

    Properties with no training values are skipped. The log transform limits the influence of
    sentinel values and wrong units on the fit while preserving their order.
    """
    quantiles = column_quantiles(
        training, PHYSICAL_PROPERTIES, (0.01, *QUARTILES, 0.99)
    )
    features = []
    for name, (p01, q1, median, q3, p99) in quantiles.items():
        if median is not None:
            scale = (q3 - q1) or (p99 - p01) or 1.0
            deviation = coalesce(col(name) - median, lit(0.0))
            log_magnitude = log(F.abs(deviation) + scale) - log(lit(scale))
            features.append(signum(deviation) * log_magnitude)
    return features


def _with_target_encoding(records: DataFrame, base_rate: float) -> DataFrame:
    """Add the smoothed log odds of high potency among training records with the same target.

    Training records are encoded out-of-fold to prevent label leakage.
    """

    def sum_out_of_fold(count: Column) -> Column:
        return F.sum(count).over(Window.partitionBy("target")) - count

    is_training = col("fold") != _NO_FOLD
    fold_counts = records.groupBy("target", "fold").agg(
        count_if(is_training & col("is_high")).alias("n_high"),
        count_if(is_training & ~col("is_high")).alias("n_other"),
    )
    positives = sum_out_of_fold(col("n_high")) + _PRIOR_WEIGHT * base_rate
    negatives = sum_out_of_fold(col("n_other")) + _PRIOR_WEIGHT * (1 - base_rate)
    encodings = fold_counts.select(
        "target", "fold", log(positives / negatives).alias("track_record")
    )
    return Lookup.of(encodings).attach(records, ["target", "fold"], "record_id")


def _fit_best_model(sample: DataFrame, properties: Sequence[Column]) -> Column:
    """Select a model by AUC on the bounded ``sample`` and return its log odds as an expression."""
    features = [lit(1.0), col("track_record"), *properties]
    examples = sample.select(array(col("is_high").cast("double"), "fold", *features))
    data = np.array([values for (values,) in examples.collect()])
    labels = data[:, 0]
    folds = data[:, 1]
    design = data[:, 2:]

    cv_scores = np.zeros(len(labels))
    for is_holdout in (folds == fold for fold in range(_N_FOLDS)):
        cv_scores[is_holdout] = design[is_holdout] @ _fit_logistic_regression(
            design[~is_holdout], labels[~is_holdout]
        )
    centred_aucs = {
        column: _auc(design[:, column], labels) - 0.5
        for column in range(2, len(features))
    }
    best = max(centred_aucs, key=lambda column: abs(centred_aucs[column]), default=None)
    if (
        best is None
        or _auc(cv_scores, labels) - 0.5 > abs(centred_aucs[best]) + _MIN_GAIN
    ):
        weights = _fit_logistic_regression(design, labels).tolist()
        return sum_columns(
            feature * weight for feature, weight in zip(features, weights)
        )

    intercept, slope = _fit_logistic_regression(design[:, [0, best]], labels).tolist()
    return intercept + features[best] * (
        abs(slope) if centred_aucs[best] > 0 else -abs(slope)
    )


def _fit_logistic_regression(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression with Newton's method and return its weights."""
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (probs - labels) + _L2_PENALTY * weights
        hessian = (design.T * probs * (1 - probs)) @ design + _L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.allclose(step, 0):
            break
    return weights


def _auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative; ties count as half."""
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_ranks = negatives.searchsorted(positives, "left") + negatives.searchsorted(
        positives, "right"
    )
    return (
        doubled_ranks.mean() / 2 / len(negatives)
        if len(negatives) and len(positives)
        else 0.5
    )
