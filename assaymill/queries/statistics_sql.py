"""DuckDB reference SQL for the :mod:`assaymill.queries.statistics` queries that SQL can express."""

from itertools import combinations

from assaymill.queries.shared_sql import (
    COMPOUNDS_CTE,
    MEASURES,
    SCREENED,
    expand_template,
    is_outlier,
    unpivot_sql,
    round_sql,
)


def _correlation(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


_MEAN_RANK = (
    "rank() OVER (ORDER BY @) + (count(*) OVER (PARTITION BY @) - 1) / 2 AS @_rank"
)
_PAIRWISE_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS n_compounds,
        {round_sql(_correlation(a, b), 6)} AS pearson,
        {round_sql(_correlation(a + "_rank", b + "_rank"), 6)} AS spearman
    FROM ranked""" for a, b in combinations(MEASURES, 2)
)
PROPERTY_CORRELATIONS = f"""WITH {COMPOUNDS_CTE},
ranked AS (
    SELECT *, {expand_template(_MEAN_RANK, MEASURES)}
    FROM validated WHERE {expand_template("@ IS NOT NULL", MEASURES, " AND ")})
{_PAIRWISE_CORRELATIONS}"""

TARGET_POTENCY_TRENDS = f"""WITH {COMPOUNDS_CTE}
SELECT target, measure AS predictor, count(*) AS n_compounds,
    {round_sql("CASE WHEN min(value) < max(value) THEN regr_slope(pic50, value) END", 6)} AS slope,
    {round_sql("CASE WHEN min(value) < max(value) THEN regr_intercept(pic50, value) END", 6)}
        AS intercept,
    {round_sql(f"pow({_correlation('value', 'pic50')}, 2)", 6)} AS r_squared
FROM ({unpivot_sql("validated", "target, pic50", ("logp", "mw"))})
WHERE value IS NOT NULL AND pic50 IS NOT NULL
GROUP BY target, measure"""

TARGET_OUTLIERS = f"""WITH {COMPOUNDS_CTE}
SELECT record_id, measure, target, value, {round_sql("q1 - 1.5 * (q3 - q1)", 6)} AS lower_fence,
    {round_sql("q3 + 1.5 * (q3 - q1)", 6)} AS upper_fence
FROM (
    SELECT *, quantile_cont(value, 0.25) OVER peers AS q1,
        quantile_cont(value, 0.75) OVER peers AS q3
    FROM ({unpivot_sql("validated", "record_id, target", SCREENED)})
    WINDOW peers AS (PARTITION BY target, measure))
WHERE {is_outlier("value", "q1", "q3")}"""
