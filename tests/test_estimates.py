"""Test approximate, sampling and iterative queries against brute-force results on the same rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from assaymill.jobs.clean import clean_table_with_estimates, read_cleaned
from assaymill.operators.quantiles import QUARTILES
from assaymill.queries import cleaning, reports, statistics, submissions
from assaymill.queries.inputs import raw_compounds
from assaymill.schemas import CONTINUOUS_MEASURES, SCREENED_MEASURES
from tests.brute_force import assert_quantile_estimates, is_outlier, trim_outliers
from tests.compare import assert_same_rows, collect_tuples
from tests.tables import read_with_pandas, read_validated_with_pandas


def has_structure(pdf: pd.DataFrame) -> pd.Series:
    return pdf.smiles.fillna("").str.strip() != ""


def test_approx_cleaning_report_matches_written_data(spark, any_data, tmp_path):
    raw_pdf = read_with_pandas(any_data, "raw_compounds")
    deduplicated_pdf = raw_pdf.sort_values("row_id").drop_duplicates("name")
    valid_pdf = deduplicated_pdf[has_structure(deduplicated_pdf)]

    report = collect_tuples(
        clean_table_with_estimates(raw_compounds(spark, any_data), str(tmp_path))
    )

    written_pdf = read_cleaned(spark, str(tmp_path), "parquet").toArrow().to_pandas()
    assert [row[0] for row in report] == list(SCREENED_MEASURES)
    for measure, n_rows, n_missing, fill_value, q1, q3, n_outliers in report:
        values = valid_pdf[measure].fillna(fill_value).to_numpy()
        assert (n_rows, n_missing) == (len(valid_pdf), valid_pdf[measure].isna().sum())
        assert_quantile_estimates(
            [fill_value], valid_pdf[measure].to_numpy(), [0.5], 0.001
        )
        assert_quantile_estimates([q1, q3], values, [0.25, 0.75], 0.001)
        assert (
            n_outliers
            == is_outlier(values, q1, q3).sum()
            == written_pdf[f"{measure}_outlier"].sum()
        )
        assert sorted(written_pdf[measure]) == sorted(values)


def test_iterative_outlier_trim_matches_brute_force(spark, any_data):
    raw_pdf = read_with_pandas(any_data, "raw_compounds")
    expected = []
    for measure in SCREENED_MEASURES:
        n_iterations, inliers, lower, upper = trim_outliers(raw_pdf[measure].to_numpy())
        n_removed = int(np.isfinite(raw_pdf[measure]).sum()) - len(inliers)
        fences = round(lower, 6), round(upper, 6)
        expected.append((measure, n_iterations, len(inliers), n_removed, *fences))
    assert_same_rows(cleaning.iterative_outlier_trim(spark, any_data), expected)


def test_approx_target_quartiles_are_within_tolerance(spark, any_data):
    records_pdf = read_with_pandas(any_data, "compound_registry").fillna(
        {"target": "(none)"}
    )
    melted_pdf = records_pdf.melt("target", CONTINUOUS_MEASURES, "measure")
    groups = dict(
        list(
            melted_pdf[np.isfinite(melted_pdf.value)]
            .groupby(["target", "measure"])
            .value
        )
    )

    summaries = collect_tuples(
        statistics.approx_target_quartiles(spark, any_data).fillna("(none)")
    )

    assert len(summaries) == len(groups)
    for target, measure, n_values, low, *quartiles, high in summaries:
        group = groups[target, measure].to_numpy()
        assert (n_values, low, high) == (len(group), group.min(), group.max())
        assert_quantile_estimates(quartiles, group, QUARTILES, 0.001)


def test_approx_distinct_counts_are_within_tolerance(spark, any_data):
    raw_pdf = read_with_pandas(any_data, "raw_compounds")
    raw_pdf["smiles"] = raw_pdf.smiles.where(has_structure(raw_pdf))
    periods = {"all": raw_pdf} | dict(
        list(raw_pdf.groupby(raw_pdf.received_at.dt.strftime("%Y-%m")))
    )

    rows = collect_tuples(submissions.approx_distinct_counts(spark, any_data))

    assert sorted(row[0] for row in rows) == sorted(periods)
    for period, n_rows, *estimates in rows:
        exact_counts = periods[period][["name", "smiles", "target"]].nunique().tolist()
        assert n_rows == len(periods[period]) >= max(estimates)
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_scatter_sample_preserves_distribution_per_category(spark, any_data):
    axes = ["pic50", "logp", "mw"]
    records_pdf = read_validated_with_pandas(any_data).dropna(subset=axes)
    violates_lipinski = (
        records_pdf[["mw", "logp", "hba", "hbd"]] > [500, 5, 10, 5]
    ).any(axis=1)

    sample_pdf = (
        reports.scatter_sample(spark, any_data)
        .toArrow()
        .to_pandas()
        .set_index("record_id")
    )

    categories = {
        "compliant": records_pdf[~violates_lipinski],
        "violation": records_pdf[violates_lipinski],
    }
    for category, population in categories.items():
        category_sample = sample_pdf[sample_pdf.category == category]
        assert category_sample.index.is_unique and len(category_sample) == min(
            1000, len(population)
        )
        assert category_sample[axes].equals(population.loc[category_sample.index, axes])
        assert set(category_sample.weight) == {len(population) / len(category_sample)}
        for axis in axes:
            ecdfs = [
                np.searchsorted(np.sort(pdf[axis]), population[axis], "right")
                / len(pdf)
                for pdf in (category_sample, population)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.09


def test_queries_handle_empty_tables(spark, empty_data):
    def collect_without_measure(query):
        return collect_tuples(query(spark, empty_data).drop(col("measure")))

    assert (
        collect_without_measure(cleaning.approx_clean_compounds)
        == [(0, 0, None, None, None, 0)] * 4
    )
    assert (
        collect_without_measure(cleaning.iterative_outlier_trim)
        == [(0, 0, 0, None, None)] * 4
    )
    assert collect_tuples(submissions.approx_distinct_counts(spark, empty_data)) == [
        ("all", 0, 0, 0, 0)
    ]
    assert statistics.approx_target_quartiles(spark, empty_data).isEmpty()
    assert reports.scatter_sample(spark, empty_data).isEmpty()
