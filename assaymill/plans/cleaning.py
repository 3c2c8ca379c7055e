"""Data cleaning rules, which must be applied in this order:

1. Deduplicate by name, keeping the first row.
2. Drop rows without a structure. A name whose first row has none is dropped entirely.
3. Impute missing values with the medians of the remaining rows.
4. Derive the drug-likeness fields and flag outliers on the imputed data.
5. Number the records in input order.

``raw`` has the ten fields plus the integer ``order_cols``, giving each row's unique input position.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, to_json

from assaymill.functions.druglikeness import VALIDATED, derived_fields
from assaymill.functions.numeric import sum_columns
from assaymill.functions.text import has_content, record_id
from assaymill.operators.columns import (
    aggregate_and_explode,
    aggregate_to_rows,
    double_literal,
    nan_as_null,
    struct_array,
    standardize_columns,
)
from assaymill.operators.dedupe import first_per_key
from assaymill.operators.histogram import query_histograms
from assaymill.operators.impute import filled, imputation_flags, plan_filling
from assaymill.operators.numbering import RowNumbers
from assaymill.operators.outliers import Fences, outlier_flags
from assaymill.operators.quantiles import column_medians
from assaymill.plans.profiles import Quartiles, quality_metrics_agg
from assaymill.schemas import (
    CLEANED_COMPOUNDS,
    CLEANING_LOG,
    FIELDS,
    MEASURES,
    SCREENED_MEASURES,
)
from assaymill.sources.scratch import materialize

Medians = Mapping[str, float | None]


def has_structure() -> Column:
    """Return whether ``smiles`` is non-blank. Chemical validity is not checked."""
    return has_content(col("smiles"))


def first_row_per_name(raw: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by name, keeping the first row and counting its duplicates in ``n_removed``."""
    df = nan_as_null(raw.select(*order_cols, *FIELDS))
    return first_per_key(df, ["name"], order_cols, n_removed=F.count("*") - 1)


def number_retained_rows(raw: DataFrame, order_cols: Sequence[str]) -> RowNumbers:
    """Number the rows retained by rules 1 and 2, shuffling only names, positions and a flag."""
    row_keys = raw.select(*order_cols, "name", has_structure().alias("has_structure"))
    return RowNumbers(
        first_per_key(row_keys, ["name"], order_cols), order_cols, col("has_structure")
    )


@dataclass(frozen=True)
class Survivors:
    """The rows retained by rules 1 and 2, with subqueries counting raw rows and distinct names."""

    rows: DataFrame
    n_raw: Column
    n_names: Column

    @classmethod
    def among(
        cls, raw: DataFrame, order_cols: Sequence[str], fields: Sequence[str]
    ) -> "Survivors":
        """Select ``fields`` from the retained rows and assign each row a ``record_no``.

        The fields are shuffled once if the input is too large for the row numbering to be
        broadcast, and otherwise not at all.
        """
        row_numbers = number_retained_rows(raw, order_cols)
        df = row_numbers.attach(
            nan_as_null(raw.select(*order_cols, *fields)), "record_no"
        ).drop(*order_cols)
        if row_numbers.needs_shuffle:
            df = materialize(df, "survivors")
        return cls(df, raw.agg(F.count("*")).scalar(), row_numbers.n_rows())

    def log_lines(self, medians: Medians, **extra_counts: Column) -> Column:
        """Build an aggregate with one (step, n, fill_value) per row count and imputed measure."""
        n_raw, n_names = (
            self.rows.sparkSession.range(1).select(self.n_raw, self.n_names).first()
        )
        n_retained = F.count("*")
        counts = {
            "raw_rows": n_raw,
            "duplicates_removed": n_raw - n_names,
            "blank_smiles_dropped": n_names - n_retained,
            "cleaned_rows": n_retained,
            **extra_counts,
        }
        steps = [(step, count, double_literal(None)) for step, count in counts.items()]
        for measure, is_imputed in imputation_flags(medians).items():
            median = double_literal(medians[measure])
            steps.append((f"filled_{measure}", count_if(is_imputed), median))
        return struct_array(CLEANING_LOG.names, steps)


@dataclass(frozen=True)
class CleaningResult:
    """Result of :func:`clean`: the retained rows and the statistics for the remaining steps."""

    survivors: Survivors
    medians: Medians
    fences: Mapping[str, Fences]
    quartiles: Quartiles

    def rows(self) -> DataFrame:
        """Return the cleaned dataset as a projection of the retained rows."""
        return (
            self.survivors.rows.withColumns(filled(self.medians))
            .withColumns(
                {
                    **derived_fields(),
                    **outlier_flags(self.fences),
                    "record_id": record_id(col("record_no")),
                    "data_quality": lit(VALIDATED),
                }
            )
            .select(CLEANED_COMPOUNDS.names)
        )

    def observed_rows(self, log: Observation, report: Observation) -> DataFrame:
        """Return :meth:`rows` with ``log`` and ``report`` collecting JSON ``lines`` on evaluation.

        The log contains the steps of :func:`cleaning_log` and the number of outliers flagged.
        """
        n_flagged = sum_columns(self._n_outliers().values())
        steps = self.survivors.log_lines(self.medians, outliers_flagged=n_flagged)
        observed = self.survivors.rows.observe(log, to_json(steps).alias("lines"))
        df = replace(self, survivors=replace(self.survivors, rows=observed)).rows()
        return df.observe(
            report, to_json(quality_metrics_agg(df, self.quartiles)).alias("lines")
        )

    def quality_report(self) -> DataFrame:
        """Build the quality report for :meth:`rows`, reusing the precomputed quartiles."""
        df = self.rows()
        return aggregate_and_explode(df, quality_metrics_agg(df, self.quartiles))

    def statistics(self) -> DataFrame:
        """Report each screened measure's null count, fill value, quartiles and outlier count."""
        n_outliers = self._n_outliers()
        return aggregate_to_rows(
            self.survivors.rows,
            ("measure", "n_rows", "n_missing", "fill_value", "q1", "q3", "n_outliers"),
            [
                (
                    measure,
                    F.count("*"),
                    count_if(isnull(measure)),
                    *map(double_literal, (self.medians[measure], fences.q1, fences.q3)),
                    n_outliers[measure],
                )
                for measure, fences in self.fences.items()
            ],
        )

    def _n_outliers(self) -> dict[str, Column]:
        imputed = filled(self.medians)
        return {
            measure: count_if(fences.flag(imputed[measure]) == 1)
            for measure, fences in self.fences.items()
        }


def clean(
    raw: DataFrame, order_cols: Sequence[str], rank_error: float = 0.0
) -> CleaningResult:
    """Apply the cleaning rules to ``raw``. Column names are case-insensitive.

    Medians and quartiles are exact by default. ``rank_error`` sets the allowed error in their rank,
    as a fraction of the row count.
    """
    retained = Survivors.among(standardize_columns(raw), order_cols, FIELDS)
    imputation_plans = query_histograms(
        retained.rows, MEASURES, plan_filling, rank_error
    )
    return CleaningResult(
        retained,
        medians={measure: plan.median for measure, plan in imputation_plans.items()},
        fences={
            measure: imputation_plans[measure].fences for measure in SCREENED_MEASURES
        },
        quartiles={
            measure: plan.finite_quartiles for measure, plan in imputation_plans.items()
        },
    )


def cleaning_log(raw: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Report what :func:`clean` would drop and impute, without shuffling the ``smiles`` column."""
    retained = Survivors.among(raw, order_cols, MEASURES)
    medians = column_medians(retained.rows, MEASURES)
    return aggregate_and_explode(retained.rows, retained.log_lines(medians))
