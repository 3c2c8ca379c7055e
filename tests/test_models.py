"""Validate statistical tests and models against NumPy or by their accuracy on held-out data."""

import math

import numpy as np
import pandas as pd
import pytest

from assaymill.jobs.analyse import cluster_property_space
from assaymill.plans.property_space import PHYSICAL_PROPERTIES, SOLUBILITY_FEATURES
from assaymill.queries import statistics
from assaymill.queries.inputs import registry
from assaymill.schemas import SCREENED_MEASURES
from tests.tables import (
    record,
    read_registry_with_pandas,
    read_validated_with_pandas,
    write_tables,
)


@pytest.fixture
def run(spark):
    """Provide a query runner that returns a pandas DataFrame indexed by its first column."""

    def run_query(query, data_dir) -> pd.DataFrame:
        pdf = query(spark, data_dir).toArrow().to_pandas()
        return pdf.set_index(pdf.columns[0]).sort_index()

    return run_query


@pytest.fixture
def registered(tmp_path_factory):
    """Provide a data directory factory that writes one registry record per dict of overrides."""

    def make_data_dir(overrides) -> str:
        records = [record(number, **fields) for number, fields in enumerate(overrides)]
        return write_tables(
            tmp_path_factory.mktemp("tables"), compound_registry=records
        )

    return make_data_dir


def welch_t_test(group: np.ndarray, rest: np.ndarray) -> list[float]:
    """Return the mean difference, t, degrees of freedom and numerically integrated p-value."""
    mean_diff = group.mean() - rest.mean() if len(rest) else math.nan
    if min(len(group), len(rest)) < 2 or np.ptp(group) == np.ptp(rest) == 0:
        return [mean_diff, *[math.nan] * 3]
    a = group.var(ddof=1) / len(group)
    b = rest.var(ddof=1) / len(rest)
    t = mean_diff / math.sqrt(a + b)
    dof = (a + b) ** 2 / (a * a / (len(group) - 1) + b * b / (len(rest) - 1))
    angles = np.linspace(0, math.atan(abs(t) / math.sqrt(dof)), 20_001)
    gamma_ratio = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
    central_prob = (
        2
        * gamma_ratio
        / math.sqrt(math.pi)
        * np.trapezoid(np.cos(angles) ** (dof - 1), angles)
    )
    return [mean_diff, t, dof, 1 - central_prob]


def assert_potency_tests(run, data_dir):
    records = read_validated_with_pandas(data_dir).dropna(subset="pic50")
    actual = run(statistics.target_potency_tests, data_dir)
    assert len(actual) == records.target.nunique(dropna=False)
    for target, row in actual.iterrows():
        in_group = (
            records.target.isna() if pd.isna(target) else records.target == target
        )
        expected = welch_t_test(
            records.pic50[in_group].to_numpy(), records.pic50[~in_group].to_numpy()
        )
        assert row.n_compounds == in_group.sum()
        assert list(row)[1:] == pytest.approx(expected, abs=1e-6, rel=1e-9, nan_ok=True)


def test_potency_tests_match_reference_welch_t_test(run, any_data):
    assert_potency_tests(run, any_data)


@pytest.mark.parametrize(
    "potencies",
    [
        {"only": [7.0, 8.0]},
        {"constant": [7.1] * 3, "other constant": [7.3] * 7},
        {
            "spread": [1.0, 9.0, 1e9],
            "constant": [7.1] * 3,
            None: [7.1] * 3,
            "single": [7.1],
        },
    ],
)
def test_potency_tests_on_degenerate_targets(run, registered, potencies):
    overrides = [
        {"target": key, "pic50": value} for key in potencies for value in potencies[key]
    ]
    assert_potency_tests(run, registered(overrides))


def test_solubility_model_matches_least_squares_fit(run, any_data):
    records = read_registry_with_pandas(any_data)
    features = records[list(SOLUBILITY_FEATURES)].assign(intercept=1.0)
    is_complete = records.logs.notna() & features.notna().all(axis=1)
    is_training = records.data_quality.eq("validated") & is_complete
    scaled = features / features[is_training].abs().max()
    predicted = (
        scaled @ np.linalg.lstsq(scaled[is_training], records.logs[is_training])[0]
    )

    actual = run(statistics.solubility_model, any_data)

    assert actual.is_training.equals(is_training)
    np.testing.assert_allclose(actual.predicted_logs, predicted, rtol=1e-8, atol=1e-9)
    imputed = records.logs.fillna(predicted)
    np.testing.assert_allclose(actual.filled_logs, imputed, rtol=1e-8, atol=1e-9)


def test_multivariate_outliers_use_mahalanobis_distance(run, any_data):
    points = read_registry_with_pandas(any_data)[list(SCREENED_MEASURES)].dropna()
    training = read_validated_with_pandas(any_data)[list(SCREENED_MEASURES)].dropna()
    z_scores = ((points - training.mean()) / training.std()).to_numpy()
    distances = (z_scores @ np.linalg.inv(training.corr()) * z_scores).sum(axis=1)

    actual = run(statistics.multivariate_outliers, any_data)

    assert actual.index.equals(points.index)
    np.testing.assert_allclose(actual.squared_distance, distances, rtol=1e-9)
    assert list(actual.is_outlier) == list(distances > 18.467)


@pytest.mark.parametrize("fault", ["too few", "constant", "collinear"])
def test_rank_deficient_models_return_null_predictions(run, registered, fault):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        rng.integers(1, 99, (40, 7)), columns=["pic50", *PHYSICAL_PROPERTIES]
    )
    degenerate_inputs = {
        "too few": pdf[:4],
        "constant": pdf.assign(mw=0.1),
        "collinear": pdf.assign(mw=pdf.logp * 0.7 + 3),
    }
    data_dir = registered(degenerate_inputs[fault].to_dict("records"))

    predictions = run(statistics.solubility_model, data_dir)
    assert predictions.predicted_logs.isna().all()
    assert list(predictions.filled_logs) == list(degenerate_inputs[fault].logs)
    distances = run(statistics.multivariate_outliers, data_dir)
    assert len(distances) == len(predictions) and distances.isna().all(axis=None)


def assert_good_clusters(run, data_dir):
    records = read_validated_with_pandas(data_dir)[list(PHYSICAL_PROPERTIES)].dropna()
    stddevs = records.std(ddof=0).where(records.nunique() > 1)
    points = ((records - records.mean()) / stddevs).fillna(0.0)

    actual = run(statistics.property_space_clusters, data_dir)

    centroids = points.groupby(actual.cluster).mean()
    assert actual.index.equals(points.index)
    assert list(centroids.index) == list(range(min(8, len(points.drop_duplicates()))))
    assert len(points.join(actual.cluster).drop_duplicates()) == len(
        points.drop_duplicates()
    )
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), actual.cluster]
    np.testing.assert_allclose(
        actual.squared_distance, assigned_distances, rtol=1e-9, atol=1e-12
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    sorted_by_mw = points.loc[records.sort_values(["mw", "record_id"]).index].to_numpy()
    mw_bins = [b for b in np.array_split(sorted_by_mw, 8) if len(b)]
    assert (
        assigned_distances.sum()
        <= sum(((b - b.mean(axis=0)) ** 2).sum() for b in mw_bins) + 1e-9
    )


def test_clustering_is_no_worse_than_molecular_weight_binning(run, any_data):
    assert_good_clusters(run, any_data)


@pytest.mark.parametrize(
    "logps", [[1.0], [1.0, 2.0, 3.0] * 9, [0.0] * 90 + list(range(1, 10))]
)
def test_no_empty_clusters_with_few_distinct_points(run, registered, logps):
    assert_good_clusters(run, registered({"logp": float(logp)} for logp in logps))


def test_models_handle_values_that_overflow_when_squared(run, registered):
    mol_weights = [300.0, 400.0, 450.0, 500.0, 1e308] * 4
    overrides = [{"mw": mw, "pic50": 7.0 + n % 3} for n, mw in enumerate(mol_weights)]
    data_dir = registered([*overrides, {"mw": -1e308, "pic50": None}])

    clusters = run(statistics.property_space_clusters, data_dir)
    assert sorted(clusters.cluster.value_counts()) == [1, 4, 16]
    assert (
        run(statistics.high_potency_classifier, data_dir)
        .probability.between(0, 1)
        .all()
    )


def test_cluster_centres_are_written_in_original_units(spark, registered, tmp_path):
    data_dir = registered([{"mw": 300.0}] * 2 + [{"mw": 450.0}])
    cluster_property_space(registry(spark, data_dir), str(tmp_path))
    centres = pd.read_parquet(tmp_path / "cluster_centres")
    assert sorted(zip(centres.mw, centres.n_compounds)) == [(300.0, 2), (450.0, 1)]


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (~labels).sum()
    )


def test_classifier_holdout_auc_is_no_worse_than_single_feature_baselines(
    run, medium_data
):
    records = read_registry_with_pandas(medium_data)
    is_training = records.data_quality.eq("validated") & records.pic50.notna()
    holdout = records[~is_training].dropna(subset="pic50")
    labels = holdout.pic50 > 8

    predictions = run(statistics.high_potency_classifier, medium_data)

    assert predictions.index.equals(records.index[~is_training])
    assert list(predictions.is_high.dropna()) == list(labels)
    model_auc = area_under_curve(predictions.probability[holdout.index], labels)
    for feature in PHYSICAL_PROPERTIES:
        scores = holdout[feature].fillna(records[feature][is_training].median())
        baseline_auc = area_under_curve(scores, labels)
        assert model_auc >= max(baseline_auc, 1 - baseline_auc), feature


@pytest.mark.parametrize(("heavy_share", "limit"), [(0.15, 1000), (0.0, 450)])
def test_classifier_has_perfect_auc_on_single_feature_split(
    run, registered, heavy_share, limit
):
    rng = np.random.default_rng(3)
    is_heavy = rng.random(6000) < heavy_share
    mol_weights = np.where(
        is_heavy, rng.uniform(800, 1200, 6000), rng.normal(400, 50, 6000)
    )
    overrides = [
        {"mw": mw, "pic50": 9.0 if mw > limit else 6.0}
        | ({} if n % 3 else {"data_quality": None})
        for n, mw in enumerate(mol_weights.tolist())
    ]
    predictions = run(statistics.high_potency_classifier, registered(overrides))
    assert area_under_curve(predictions.probability, predictions.is_high) == 1


def test_classifier_scores_edge_case_rows(run, odd_data):
    assert (
        run(statistics.high_potency_classifier, odd_data)
        .probability.between(0, 1)
        .all()
    )


def test_scored_rows_do_not_leak_into_classifier_training(run, registered):
    def predict_proba(overrides):
        return run(
            statistics.high_potency_classifier, registered(overrides)
        ).probability

    training = [
        {"pic50": 6.0 + n % 4, "logp": n % 4 + n % 3, "target": f"K{n % 2}"}
        for n in range(60)
    ]
    unknown = {"pic50": None, "logp": None, "target": "unseen"}
    unlabelled = [unknown, unknown, {"pic50": None, "logp": 5.0}]
    pending = [{"data_quality": "pending", "pic50": 9.0, "logp": -50.0}] * 30

    baseline = predict_proba(training + unlabelled)
    with_pending = predict_proba(training + unlabelled + pending)

    assert baseline.iloc[0] == baseline.iloc[1] < baseline.iloc[2]
    assert list(with_pending[baseline.index]) == pytest.approx(list(baseline))


@pytest.mark.parametrize(
    ("potencies", "share"), [([], 0.5), ([9.0, 8.5], 1.0), ([8.0], 0.0)]
)
def test_classifier_returns_prior_with_fewer_than_two_classes(
    run, registered, potencies, share
):
    data_dir = registered({"pic50": potency} for potency in [*potencies, None])
    assert list(run(statistics.high_potency_classifier, data_dir).probability) == [
        share
    ]


@pytest.mark.parametrize(
    "query",
    [
        statistics.target_potency_tests,
        statistics.solubility_model,
        statistics.multivariate_outliers,
        statistics.property_space_clusters,
        statistics.high_potency_classifier,
    ],
)
def test_empty_registry_returns_no_rows(run, empty_data, query):
    assert run(query, empty_data).empty
