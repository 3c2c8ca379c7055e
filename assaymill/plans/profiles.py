"""Summary statistics and class distributions for a set of compounds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    stddev_samp,
)

from assaymill.functions.druglikeness import (
    CLASSIFICATIONS,
    POTENCY,
    SOLUBILITY,
    is_validated,
)
from assaymill.functions.numeric import (
    sum_columns,
    all_not_null,
    finite_or_null,
    round_to,
)
from assaymill.operators.columns import aggregate_to_rows, double_literal, struct_array
from assaymill.operators.outliers import get_outlier_flag_columns
from assaymill.operators.quantiles import QUARTILES, column_quantiles
from assaymill.schemas import CONTINUOUS_MEASURES, QUALITY_REPORT

Quartiles = Mapping[str, Sequence[float | None]]

# Maps each statistic's item name in the quality report to its column name in the numeric summary.
_STATISTICS = {
    "count": "n_values",
    "mean": "mean_value",
    "std": "std_value",
    "min": "min_value",
    "25%": "q1",
    "50%": "median_value",
    "75%": "q3",
    "max": "max_value",
}


def class_distribution(compounds: DataFrame) -> DataFrame:
    """Count compounds in each solubility and potency class, including empty ones, largest first."""
    counts = aggregate_to_rows(
        compounds, ("property", "label", "n_compounds"), _class_count_aggs()
    )
    return counts.orderBy(desc("property"), desc("n_compounds"), "label")


def numeric_summary(compounds: DataFrame) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of each continuous measure."""
    aggs = _summary_stat_aggs(
        column_quantiles(compounds, CONTINUOUS_MEASURES, QUARTILES)
    )
    summary_rows = [(measure, *values) for measure, values in aggs.items()]
    return aggregate_to_rows(
        compounds, ("measure", *_STATISTICS.values()), summary_rows
    )


def quality_metrics_agg(cleaned: DataFrame, quartiles: Quartiles) -> Column:
    """Build an aggregate of totals, class counts and summary statistics as (section, item, value).

    Reuses the finite-value ``quartiles`` computed during cleaning, so only one scan is needed.
    """
    n_rows = count("*")
    n_columns = len(cleaned.columns)
    totals = {
        "records": n_rows,
        "features": lit(n_columns),
        "missing_values": n_rows * n_columns - sum_columns(map(count, cleaned.columns)),
        "lipinski_compliant": count_if(col("lipinski_compliant") == 1),
        "outliers_flagged": coalesce(
            F.sum(sum_columns(get_outlier_flag_columns(cleaned))), lit(0)
        ),
    }
    report_rows = [
        ("totals", item, value) for item, value in totals.items()
    ] + _class_count_aggs()
    for measure, values in _summary_stat_aggs(quartiles).items():
        report_rows += [
            (measure, item, value) for item, value in zip(_STATISTICS, values)
        ]
    return struct_array(QUALITY_REPORT.names, report_rows)


def class_matrix(compounds: DataFrame) -> DataFrame:
    """Cross-tabulate validated compounds by potency and solubility, with totals and empty cells."""
    classes = [POTENCY.column, SOLUBILITY.column]
    count_columns = ["n_compounds", "n_lipinski_compliant"]
    observed = (
        compounds.filter(is_validated() & all_not_null(classes))
        .groupBy(classes)
        .agg(
            count("*").alias(count_columns[0]),
            F.sum("lipinski_compliant").alias(count_columns[1]),
        )
    )
    cells = [
        (row, column, 0, 0) for row in POTENCY.labels for column in SOLUBILITY.labels
    ]
    zero_counts = compounds.sparkSession.tvf.inline(
        struct_array(classes + count_columns, cells)
    )
    return (
        observed.unionByName(zero_counts)
        .cube(classes)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .fillna("All", classes)
    )


def _class_count_aggs() -> list[tuple[str, str, Column]]:
    return [
        (classification.name, label, count_if(col(classification.column) == label))
        for classification in CLASSIFICATIONS
        for label in classification.labels
    ]


def _summary_stat_aggs(quartiles: Quartiles) -> dict[str, list[Column]]:
    """Build summary statistic aggregates over the finite values of each continuous measure."""
    aggs = {}
    for measure in CONTINUOUS_MEASURES:
        value = finite_or_null(col(measure))
        quartile_literals = map(double_literal, quartiles[measure])
        stats = [
            avg(value),
            stddev_samp(value),
            F.min(value),
            *quartile_literals,
            F.max(value),
        ]
        aggs[measure] = [count(value), *(round_to(stat, 3) for stat in stats)]
    return aggs
