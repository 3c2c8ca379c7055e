"""Compound screening: rule violations, efficiency rankings, candidate selection and alerts."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    row_number,
    split,
    transform,
    trim,
    upper,
    when,
)

from assaymill.functions.druglikeness import (
    rule_of_five_violations,
    is_candidate,
    is_highly_potent,
    is_validated,
)
from assaymill.functions.numeric import (
    sum_columns,
    all_not_null,
    indicator,
    percentage,
    round_to,
)
from assaymill.functions.text import has_content, spelling
from assaymill.operators.columns import alias_columns, non_finite_as_null
from assaymill.operators.histogram import Histogram, query_histograms
from assaymill.operators.key_set import KeySet
from assaymill.operators.moments import standard_scores
from assaymill.operators.neighbours import find_nearest_neighbours
from assaymill.operators.outliers import Fences, outlier_flags
from assaymill.operators.ranking import pareto_front, with_ranks
from assaymill.plans.cleaning import has_structure
from assaymill.plans.property_space import PHYSICAL_PROPERTIES
from assaymill.schemas import MEASURES
from assaymill.sources.scratch import materialize

_EFFICIENCY_DECIMALS = 6
_DISTANCE_DECIMALS = 6


def rule_breakdown(compounds: DataFrame) -> DataFrame:
    """Count validated compounds by target and combination of Rule of Five violations."""
    flags = {
        measure: indicator(expr) for measure, expr in rule_of_five_violations().items()
    }
    combinations = (
        compounds.filter(is_validated())
        .groupBy("target", *alias_columns(flags))
        .agg(
            count("*").alias("n_compounds"),
            count_if(is_highly_potent()).alias("n_high_potency"),
        )
    )
    rule_names = concat_ws(
        "+", *(when(col(measure) == 1, measure) for measure in flags)
    )
    # Window partitions are small: each target has at most 16 combinations.
    n_in_target = F.sum("n_compounds").over(Window.partitionBy("target"))
    return combinations.select(
        "target",
        when(rule_names == "", "none").otherwise(rule_names).alias("rules_broken"),
        sum_columns(map(col, flags)).alias("lipinski_violations"),
        "n_compounds",
        "n_high_potency",
        percentage(col("n_compounds"), n_in_target).alias("pct_of_target"),
    )


def find_efficiency_leaders(compounds: DataFrame, n_quantiles: int = 100) -> DataFrame:
    """Rank the top ``1 / n_quantiles`` of validated compounds by ligand efficiency, including ties.

    The threshold is computed without sorting. Any compound that outranks a selected one is also
    selected, so ranks within the selection equal the ranks across all compounds.
    """
    column = "ligand_efficiency"
    eligible = compounds.filter(is_validated() & (col("mw") > 0))

    def find_threshold(histogram: Histogram) -> float:
        n_top = -(-histogram.n_values // n_quantiles)
        return histogram.value_at(histogram.n_values - n_top) if n_top else math.inf

    threshold = query_histograms(eligible, [column], find_threshold)[column]
    rounded = round_to(col(column), _EFFICIENCY_DECIMALS)
    # Filter before rounding, which is expensive and only matters very close to the threshold.
    prefilter = col(column) >= threshold - 2 * 10**-_EFFICIENCY_DECIMALS
    top = eligible.filter(
        prefilter & (rounded >= round_to(lit(threshold), _EFFICIENCY_DECIMALS))
    )
    top = materialize(
        top.select("record_id", "name", "target", rounded.alias(column)), "leaders"
    )
    return with_ranks(
        top, column, {"overall_rank": [], "target_rank": ["target"]}, "record_id"
    )


def candidate_tradeoffs(compounds: DataFrame) -> DataFrame:
    """Return each target's potency/solubility Pareto front of validated, compliant compounds."""
    eligible = compounds.filter(
        is_validated()
        & (col("lipinski_compliant") == 1)
        & all_not_null(["pic50", "logs"])
    )
    points = eligible.select("record_id", "name", "target", "pic50", "logs")
    return pareto_front(points, ["target"], "pic50", "logs", "record_id")


def find_compliant_alternatives(compounds: DataFrame, n: int = 3) -> DataFrame:
    """Find the ``n`` nearest drug-like candidates for each highly potent, non-compliant compound.

    Candidates must share the compound's target. Only validated records with a target and all
    measures are considered. Distance is Euclidean over the z-scores of the six physical properties.
    """
    eligible = compounds.filter(is_validated() & all_not_null(["target", *MEASURES]))
    _, z_scores = standard_scores(eligible, PHYSICAL_PROPERTIES)
    potent = eligible.filter(is_highly_potent()).withColumns(z_scores)
    is_compliant = col("lipinski_compliant") == 1
    neighbours = find_nearest_neighbours(
        potent,
        "target",
        "record_id",
        PHYSICAL_PROPERTIES,
        is_compliant,
        n,
        _DISTANCE_DECIMALS,
    )
    return neighbours.withColumnsRenamed(
        {"rank": "alternative_no", "neighbour": "alternative_id"}
    )


def selectivity(panel: DataFrame) -> DataFrame:
    """Return the top two kinases and their mean potency gap for compounds tested on several.

    A result for ``A/B`` counts once for each kinase. Names and kinases are compared ignoring case
    and surrounding spaces, and blanks are dropped, so a kinase is never compared with itself. Spark
    keeps only each compound's top two kinases in every task before the window shuffle.
    """
    measured = non_finite_as_null(panel).filter(
        has_content(col("name")) & isnotnull("pic50")
    )
    symbols = transform(split(upper("target"), "/"), lambda symbol: trim(symbol))
    potency_window = Window.partitionBy("spelling").orderBy(desc("potency"), "kinase")
    return (
        measured.withColumn("kinase", explode(array_distinct(symbols)))
        .filter(has_content(col("kinase")))
        .groupBy(spelling(col("name")).alias("spelling"), "kinase")
        .agg(
            F.min(trim("name")).alias("name"),
            round_to(avg("pic50"), 3).alias("potency"),
        )
        .withColumn("place", row_number().over(potency_window))
        .filter(col("place") <= 2)
        .groupBy("spelling")
        .agg(
            min_by("name", "place").alias("name"),
            min_by("kinase", "place").alias("best_target"),
            F.max("potency").alias("best_pic50"),
            max_by("kinase", "place").alias("next_target"),
            round_to(F.max("potency") - F.min("potency"), 3).alias("selectivity"),
        )
        .filter(col("best_target") != col("next_target"))
        .drop("spelling")
    )


def build_arrival_alerts(
    arrivals: DataFrame, registered_names: KeySet, fences: Mapping[str, Fences]
) -> DataFrame:
    """Build an alert for each incoming row that is outside ``fences`` or is a new candidate."""
    is_outlier = col("n_outliers") > 0
    df = non_finite_as_null(arrivals.filter(has_structure())).withColumn(
        "n_outliers", sum_columns(outlier_flags(fences).values())
    )
    flagged = df.filter(is_outlier | (is_candidate() & isnotnull("name")))
    flagged = materialize(
        flagged.select("row_id", "name", "target", "n_outliers"), "notable"
    )
    candidates = flagged.filter(~is_outlier)
    new_candidates = registered_names.among(candidates).attach(
        candidates, ["name"], "row_id", "left_anti"
    )

    alert_type = when(is_outlier, "outlier").otherwise("new_candidate").alias("alert")
    alerts = flagged.filter(is_outlier).unionByName(new_candidates)
    return alerts.select("row_id", "name", "target", alert_type, "n_outliers")
