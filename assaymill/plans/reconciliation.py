"""Reconcile compound counts between the cleaning quality report and the warehouse reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from assaymill.functions.druglikeness import POTENCY, SOLUBILITY
from assaymill.functions.numeric import sum_columns, finite_or_null, indicator
from assaymill.operators.columns import aggregate_to_rows, union_tables
from assaymill.schemas import OUTLIER_FLAGS

_HIGH_POTENCY = POTENCY.labels[-1]
# Maps quality report items to the corresponding metric names in the quality_metrics report.
_METRICS = {
    "records": "Total Compounds",
    "lipinski_compliant": "Lipinski Compliant",
    "outliers_flagged": "Outliers Flagged",
    _HIGH_POTENCY: "High Potency (>8.0)",
}
_CLASSES = {_HIGH_POTENCY: POTENCY} | dict.fromkeys(SOLUBILITY.labels, SOLUBILITY)
_COUNT_COLUMNS = ("n_cleaned", "n_quarantined", "n_infinite", "n_reported")


def reconciliation(
    quality_report: DataFrame,
    quarantine: DataFrame,
    table: DataFrame,
    quality_metrics: DataFrame,
    solubility_profile: DataFrame,
) -> DataFrame:
    """Return the cleaned, quarantined, infinite and reported counts for each shared metric.

    A cleaned row is excluded from a report if it was quarantined during the load, and from a class
    count if the corresponding measure is infinite.
    """
    total_exprs = {
        "records": lit(1),
        "lipinski_compliant": col("lipinski_compliant"),
        "outliers_flagged": sum_columns(map(col, OUTLIER_FLAGS)),
    }
    in_class = {
        label: indicator(col(spec.column) == label) for label, spec in _CLASSES.items()
    }
    is_infinite = {
        label: in_class[label] * indicator(finite_or_null(col(spec.measure)).isNull())
        for label, spec in _CLASSES.items()
    }

    def sum_metrics(df: DataFrame, exprs: dict, output_col: str) -> DataFrame:
        aggregates = [(metric, F.sum(expr)) for metric, expr in exprs.items()]
        return aggregate_to_rows(df, ("figure", output_col), aggregates)

    def select_metrics(
        report: DataFrame, metric_col: str, value_col: str, alias: str
    ) -> DataFrame:
        return report.select(
            col(metric_col).alias("figure"),
            col(value_col).try_cast("long").alias(alias),
        )

    metrics = quality_metrics.replace(
        {label: item for item, label in _METRICS.items()}, subset="metric"
    )
    df = union_tables(
        select_metrics(quality_report, "item", "value", "n_cleaned"),
        sum_metrics(quarantine, total_exprs | in_class, "n_quarantined"),
        sum_metrics(table, is_infinite, "n_infinite"),
        select_metrics(metrics, "metric", "value", "n_reported"),
        select_metrics(
            solubility_profile, "solubility_class", "n_compounds", "n_reported"
        ),
    )
    counts = [coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS]
    return (
        df.filter(col("figure").isin(*total_exprs, *in_class))
        .groupBy("figure")
        .agg(*counts)
    )


def find_unreconciled_metrics(metrics: DataFrame) -> DataFrame:
    """Return the rows of a :func:`reconciliation` result whose counts do not reconcile."""
    return metrics.filter("n_cleaned != n_quarantined + n_infinite + n_reported")
