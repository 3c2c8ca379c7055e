"""Per-target statistics. Rows are aggregated by target before any join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    percentile_approx,
    split,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from assaymill.functions.druglikeness import is_candidate, is_validated
from assaymill.functions.numeric import round_to, student_t_p_value
from assaymill.functions.text import spelling
from assaymill.operators.columns import (
    double_literal,
    melt,
    alias_columns,
    struct_array,
)
from assaymill.operators.joins import Lookup
from assaymill.operators.moments import correlation, slope, is_non_constant
from assaymill.operators.outliers import group_fences, is_high_outlier, is_low_outlier
from assaymill.operators.quantiles import QUARTILES
from assaymill.schemas import CONTINUOUS_MEASURES, SCREENED_MEASURES
from assaymill.sources.scratch import materialize

# Delimiter between the kinase symbols of a multi-target compound.
TARGET_SEPARATOR = "/"
TREND_PREDICTORS = ("logp", "mw")
# The relative rank error of an approximate quantile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 2000


def class_summary(compounds: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Summarize validated compounds by target class, counting each once per class it acts on."""
    per_target = (
        compounds.filter(is_validated())
        .groupBy("target")
        .agg(
            count("*").alias("n"),
            count("pic50").alias("n_measured"),
            F.sum("pic50").alias("total_pic50"),
            count_if(is_candidate()).alias("n_candidates"),
        )
    )
    is_multi_target = col("target").contains(TARGET_SEPARATOR)
    return (
        per_target.withColumn(
            "symbol", explode_outer(split("target", TARGET_SEPARATOR))
        )
        .join(catalogue, "symbol", "left")
        .dropDuplicates(["target", "target_class"])
        .groupBy("target_class")
        .agg(
            F.sum("n").alias("n_compounds"),
            F.sum(when(is_multi_target, col("n")).otherwise(0)).alias("n_multi_target"),
            round_to(try_divide(F.sum("total_pic50"), F.sum("n_measured")), 3).alias(
                "avg_pic50"
            ),
            F.sum("n_candidates").alias("n_candidates"),
        )
    )


def find_unlisted_symbols(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count compounds for each kinase symbol in ``records`` that is missing from the catalogue.

    ``suggestion`` is a catalogue symbol that differs only in case or surrounding spaces.
    """
    normalized_symbol = spelling(col("symbol")).alias("spelling")
    suggestions = catalogue.groupBy(normalized_symbol).agg(
        F.min("symbol").alias("suggestion")
    )
    return (
        records.groupBy("target")
        .count()
        .withColumn(
            "symbol", explode(array_distinct(split("target", TARGET_SEPARATOR)))
        )
        .groupBy("symbol", normalized_symbol)
        .agg(F.sum("count").alias("n_compounds"))
        .join(catalogue, "symbol", "left_anti")
        .join(suggestions, "spelling", "left")
        .select("symbol", "n_compounds", "suggestion")
    )


def find_outliers_within_target(compounds: DataFrame) -> DataFrame:
    """Return the values of validated records that fall outside their target's IQR fences."""
    records = compounds.filter(is_validated())
    fences = Lookup.of(
        group_fences(records, ["target"], SCREENED_MEASURES, "record_id")
    )
    checks = struct_array(
        ("measure", "value", "lower_fence", "upper_fence"),
        [(m, col(m), col(f"{m}_lower"), col(f"{m}_upper")) for m in SCREENED_MEASURES],
    )
    value = col("value")
    lower = col("lower_fence")
    upper = col("upper_fence")
    return (
        fences.attach(records, ["target"], "record_id")
        .select("record_id", "target", inline(checks))
        .filter(is_low_outlier(value, lower) | is_high_outlier(value, upper))
        .select("record_id", "measure", "target", value, lower, upper)
        .withColumns(
            {"lower_fence": round_to(lower, 6), "upper_fence": round_to(upper, 6)}
        )
    )


def box_plot_stats(compounds: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and the approximate quartiles per target and measure."""
    stats = []
    for measure in CONTINUOUS_MEASURES:
        quartiles = percentile_approx(measure, list(QUARTILES), _SKETCH_ACCURACY)
        quartile_cols = [quartiles[index] for index in range(len(QUARTILES))]
        stats.append(
            (measure, count(measure), F.min(measure), *quartile_cols, F.max(measure))
        )
    fields = (
        "measure",
        "n_values",
        "min_value",
        "q1",
        "median_value",
        "q3",
        "max_value",
    )
    return (
        compounds.groupBy("target")
        .agg(struct_array(fields, stats).alias("boxes"))
        .select("target", inline("boxes"))
        .filter(col("n_values") > 0)
    )


def fit_potency_trends(compounds: DataFrame) -> DataFrame:
    """Fit separate linear regressions of potency on logP and molecular weight for each target."""
    measured = compounds.filter(is_validated() & isnotnull("pic50"))
    slope_expr = slope("value", "pic50")
    fit_stats = {
        "slope": slope_expr,
        "intercept": F.avg("pic50") - slope_expr * F.avg("value"),
        "r_squared": correlation("value", "pic50") ** 2,
    }
    return (
        melt(measured, ["target", "pic50"], TREND_PREDICTORS)
        .groupBy("target", col("measure").alias("predictor"))
        .agg(count("*").alias("n_compounds"), *_round_to_six_decimals(fit_stats))
    )


def run_potency_t_tests(compounds: DataFrame) -> DataFrame:
    """Run Welch's t-test on each target's potencies against all other validated compounds."""
    has_spread = is_non_constant("pic50")
    samples = (
        compounds.filter(is_validated() & isnotnull("pic50"))
        .groupBy("target")
        .agg(
            count("*").alias("n"),
            F.min("pic50").alias("low"),
            F.max("pic50").alias("high"),
            when(has_spread, F.avg("pic50")).otherwise(F.min("pic50")).alias("mean"),
            when(has_spread, var_pop("pic50") * count("*"))
            .otherwise(0.0)
            .alias("squares"),
        )
    )
    n, n_rest = col("n"), col("rest.n")
    # Squared standard errors of the two means; null for a sample with fewer than two rows.
    se2 = try_divide(col("squares") / n, n - 1)
    se2_rest = try_divide(try_divide("rest.squares", n_rest), n_rest - 1)
    mean_diff = col("mean") - col("rest.mean")
    t_statistic = try_divide(mean_diff, sqrt(se2 + se2_rest))
    dof = try_divide(
        (se2 + se2_rest) ** 2,
        try_divide(se2**2, n - 1) + try_divide(se2_rest**2, n_rest - 1),
    )
    results = _with_complement_stats(materialize(samples, "target-samples")).select(
        "target",
        "n",
        mean_diff.alias("difference"),
        t_statistic.alias("t"),
        dof.alias("df"),
    )
    metrics = {
        "mean_difference": col("difference"),
        "t_statistic": col("t"),
        "degrees_of_freedom": col("df"),
        "p_value": student_t_p_value(col("t"), col("df")),
    }
    return results.select(
        "target", n.alias("n_compounds"), *_round_to_six_decimals(metrics)
    )


def _with_complement_stats(samples: DataFrame) -> DataFrame:
    """Add a ``rest`` struct: the count, mean and sum of squared deviations of all other targets.

    These are computed by subtracting the target from the overall statistics. That would cause
    catastrophic cancellation if the target accounted for nearly all the variance, which is only
    possible for the targets containing the global minimum or maximum. For those two, the other
    targets are pooled directly.
    """
    n = col("n")
    mean = col("mean")
    sum_sq = col("squares")
    extreme_targets = samples.agg(
        min_by("target", "low"), max_by("target", "high")
    ).first()
    is_extreme = [col("target").eqNullSafe(target) for target in extreme_targets]
    total, *complements = _pool_samples(
        samples, [lit(True), *(~cond for cond in is_extreme)]
    )

    n_rest = total["n"] - n
    shift = try_divide((total["mean"] - mean) * n, n_rest)
    between_ss = shift * (total["mean"] - mean) * total["n"]
    rest = _sample_stats_struct(
        n_rest, total["mean"] + shift, total["squares"] - sum_sq - between_ss
    )
    overrides = [when(cond, pooled) for cond, pooled in zip(is_extreme, complements)]
    return samples.withColumn("rest", coalesce(*overrides, rest))


def _pool_samples(samples: DataFrame, conditions: list[Column]) -> list[Column]:
    """Pool the statistics of the targets matching each condition into a literal struct."""
    n, mean = col("n"), col("mean")

    def aggregate_size_and_mean(cond: Column) -> Column:
        size = coalesce(F.sum(when(cond, n)), lit(0))
        low = F.min(when(cond, col("low")))
        high = F.max(when(cond, col("high")))
        weighted_mean = try_divide(F.sum(when(cond, n * mean)), size)
        return struct(size, when(low < high, weighted_mean).otherwise(low))

    pooled_stats = samples.agg(*map(aggregate_size_and_mean, conditions)).first()
    sum_sq_exprs = [
        F.sum(when(cond, col("squares") + n * (mean - double_literal(avg)) ** 2))
        for cond, (_, avg) in zip(conditions, pooled_stats)
    ]
    return [
        _sample_stats_struct(
            lit(size).cast("long"), double_literal(avg), double_literal(sum_sq)
        )
        for (size, avg), sum_sq in zip(pooled_stats, samples.agg(*sum_sq_exprs).first())
    ]


def _sample_stats_struct(n: Column, mean: Column, sum_sq: Column) -> Column:
    return struct(alias_columns({"n": n, "mean": mean, "squares": sum_sq}))


def _round_to_six_decimals(metrics: dict[str, Column]) -> list[Column]:
    return alias_columns({name: round_to(expr, 6) for name, expr in metrics.items()})
