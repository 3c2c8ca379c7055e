"""Test column and group quantiles against a sort-based NumPy reference implementation."""

import numpy as np
import pytest

from assaymill.operators.group_quantiles import group_quantiles
from assaymill.operators.histogram import query_histograms
from assaymill.operators.impute import plan_filling
from assaymill.operators.outliers import trim_until_stable
from assaymill.operators.quantiles import QUARTILES, column_quantiles
from tests.brute_force import assert_quantile_estimates, quantile, trim_outliers
from tests.compare import assert_same_rows
from tests.tables import INF, NAN, make_df

SIZE = 12_000
rng = np.random.default_rng(3)
COLUMNS = {
    "continuous": rng.normal(400, 80, SIZE),
    "crowded": np.append(1 + rng.random(SIZE - 2) * 1e-11, [1.000001, 1.005]),
    "every_magnitude": rng.choice([-1, 1], SIZE) * 10 ** rng.uniform(-300, 300, SIZE),
    "heavy_tailed": rng.standard_cauchy(SIZE).round(2),
    "tied": rng.choice([-0.0, 0.0, 1.0, 2.0, NAN], SIZE),
    "gappy": np.where(
        rng.random(SIZE) < 0.4,
        rng.choice([NAN, NAN, -INF, INF], SIZE),
        rng.random(SIZE),
    ),
    "mostly_infinite": rng.choice([INF, INF, 1.0], SIZE),
    "missing": np.full(SIZE, NAN),
}


@pytest.fixture(scope="module")
def rows(spark):
    schema = ", ".join(f"{name} double" for name in COLUMNS)
    return make_df(spark, schema, zip(*COLUMNS.values())).repartition(3)


def test_column_quantiles_are_exact(rows):
    probs = (0, 0.01, *QUARTILES, 1)
    actual = column_quantiles(rows, list(COLUMNS), probs)
    for name, values in COLUMNS.items():
        expected = [quantile(values, prob) for prob in probs]
        assert_same_rows([(name, *actual[name])], [(name, *expected)], tolerance=1e-15)


def test_approximate_quantiles_are_within_rank_error(rows):
    names = ["continuous", "crowded", "every_magnitude", "heavy_tailed"]
    for name, estimates in column_quantiles(
        rows, names, QUARTILES, rank_error=0.03
    ).items():
        assert_quantile_estimates(estimates, COLUMNS[name], QUARTILES, 0.03)


def test_imputation_plan_predicts_post_imputation_quartiles(rows):
    for name, plan in query_histograms(rows, list(COLUMNS), plan_filling).items():
        values = COLUMNS[name]
        median = quantile(values, 0.5)
        imputed = (
            values if median is None else np.where(np.isnan(values), median, values)
        )
        expected = [median, quantile(imputed, 0.25), quantile(imputed, 0.75)]
        expected += [
            quantile(imputed[np.isfinite(imputed)], prob) for prob in QUARTILES
        ]
        actual = [plan.median, plan.fences.q1, plan.fences.q3, *plan.finite_quartiles]
        assert_same_rows([(name, *actual)], [(name, *expected)], tolerance=1e-15)


def test_trimming_matches_iterative_outlier_removal(rows):
    names = ["continuous", "heavy_tailed", "tied", "missing"]
    for name, actual in trim_until_stable(rows, names).items():
        iterations, remaining, lower, upper = trim_outliers(COLUMNS[name])
        n_inliers = (
            (actual.kept[0] <= COLUMNS[name]) & (COLUMNS[name] <= actual.kept[1])
        ).sum()
        assert (actual.repetitions, n_inliers) == (iterations, len(remaining)), name
        assert (actual.fences.lower, actual.fences.upper) == pytest.approx(
            (lower, upper)
        ), name


@pytest.mark.parametrize("n_parts", [64, 2**16])
def test_group_quantiles_are_exact_for_groups_of_any_size(any_scale, n_parts):
    names = ["continuous", "crowded", "tied", "gappy", "mostly_infinite"]
    groups = np.array(
        [None if i % 3 == 0 else f"g{int(np.log2(i))}" for i in range(SIZE)]
    )
    schema = ", ".join(["id long", "grp string", *(f"{name} double" for name in names)])
    df = make_df(
        any_scale, schema, zip(range(SIZE), groups, *(COLUMNS[name] for name in names))
    )
    probs = {"q1": 0.25, "median": 0.5}

    actual_df = group_quantiles(df, ["grp"], names, probs, "id", n_parts)

    stats = [(name, label) for name in names for label in probs]
    expected = [
        (
            group,
            *(
                quantile(COLUMNS[name][groups == group], probs[key])
                for name, key in stats
            ),
        )
        for group in set(groups)
    ]
    columns = [f"{name}_{label}" for name, label in stats]
    assert_same_rows(actual_df.select("grp", *columns), expected, tolerance=1e-15)
