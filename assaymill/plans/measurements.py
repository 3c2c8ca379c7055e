"""Standalone cleaning steps and data profiles for raw measurements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, isnull

from assaymill.functions.numeric import sum_columns, indicator, percentage, round_to
from assaymill.operators.columns import (
    aggregate_to_rows,
    double_literal,
    alias_columns,
    nan_as_null,
    non_finite_as_null,
)
from assaymill.operators.group_quantiles import group_quantiles
from assaymill.operators.impute import filled, imputation_flags
from assaymill.operators.joins import Lookup
from assaymill.operators.outliers import (
    column_fences,
    is_high_outlier,
    is_low_outlier,
    trim_until_stable,
)
from assaymill.operators.quantiles import column_medians
from assaymill.schemas import FIELDS, MEASURES, SCREENED_MEASURES
from assaymill.session import run_concurrently


def missing_profile(raw: DataFrame) -> DataFrame:
    """Count null and NaN values per field and in total across all ten fields."""
    n_rows = count("*")
    counts = {field: (n_rows, n_rows - count(field)) for field in FIELDS}
    counts["total"] = (
        n_rows * len(FIELDS),
        sum_columns(missing for _, missing in counts.values()),
    )
    return aggregate_to_rows(
        nan_as_null(raw),
        ("field", "n_cells", "n_missing", "pct_missing"),
        [
            (field, n, missing, percentage(missing, n))
            for field, (n, missing) in counts.items()
        ],
    )


def fill_with_medians(raw: DataFrame) -> DataFrame:
    """Impute each measure with its overall median; ``n_filled`` counts imputed values per row."""
    rows = nan_as_null(raw)
    medians = column_medians(rows, MEASURES)
    n_filled = sum_columns(
        indicator(is_filled) for is_filled in imputation_flags(medians).values()
    )
    return rows.withColumns({**filled(medians), "n_filled": n_filled})


def fill_with_target_medians(raw: DataFrame) -> DataFrame:
    """Impute each measure with its per-target median, falling back to the overall median."""
    rows = non_finite_as_null(raw.select("row_id", "target", *MEASURES))
    target_medians, overall_medians = run_concurrently(
        rows.sparkSession,
        lambda: Lookup.of(
            group_quantiles(rows, ["target"], MEASURES, {"median": 0.5}, "row_id")
        ),
        lambda: column_medians(rows, MEASURES),
    )
    joined = target_medians.attach(rows, ["target"], "row_id", "left")
    n_from_target = sum_columns(
        indicator(isnull(measure) & isnotnull(f"{measure}_median"))
        for measure in MEASURES
    )
    n_from_table = sum_columns(
        indicator(is_filled) for is_filled in imputation_flags(overall_medians).values()
    )
    target_imputed = {
        measure: coalesce(measure, f"{measure}_median") for measure in MEASURES
    }
    return joined.select(
        "row_id",
        "target",
        *alias_columns(target_imputed),
        n_from_target.alias("n_from_target"),
    ).withColumns({**filled(overall_medians), "n_from_table": n_from_table})


def build_fence_report(raw: DataFrame) -> DataFrame:
    """Report quartiles, IQR fences and low and high outlier counts for each screened measure."""
    rows = nan_as_null(raw)
    return aggregate_to_rows(
        rows,
        (
            "measure",
            "n_values",
            "q1",
            "q3",
            "lower_fence",
            "upper_fence",
            "n_below",
            "n_above",
        ),
        [
            (
                measure,
                count(measure),
                *map(
                    double_literal, (fences.q1, fences.q3, fences.lower, fences.upper)
                ),
                count_if(is_low_outlier(col(measure), fences.lower)),
                count_if(is_high_outlier(col(measure), fences.upper)),
            )
            for measure, fences in column_fences(rows, SCREENED_MEASURES).items()
        ],
    )


def compute_converged_fences(raw: DataFrame) -> DataFrame:
    """Return the fences at which iterative outlier removal converges for each screened measure."""
    rows = non_finite_as_null(raw)
    report_rows = []
    for measure, trim in trim_until_stable(rows, SCREENED_MEASURES).items():
        is_inlier = col(measure).between(*trim.kept)
        bounds = [
            round_to(double_literal(bound), 6)
            for bound in (trim.fences.lower, trim.fences.upper)
        ]
        report_rows.append(
            (
                measure,
                trim.repetitions,
                count_if(is_inlier),
                count_if(~is_inlier),
                *bounds,
            )
        )
    columns = (
        "measure",
        "n_rounds",
        "n_kept",
        "n_removed",
        "lower_fence",
        "upper_fence",
    )
    return aggregate_to_rows(rows, columns, report_rows)
