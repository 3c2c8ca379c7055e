"""DuckDB expressions and common table expressions (CTEs) shared by the ``*_sql`` modules.

They deliberately share no constants with the Spark code, so that a bug in either implementation
shows up as a mismatch with the other.
"""

from collections.abc import Iterable

MEASURES = ("pic50", "logp", "logs", "mw", "tpsa", "hba", "hbd")
CONTINUOUS = MEASURES[:5]
SCREENED = MEASURES[:4]
FIELDS = ("name", "smiles", *MEASURES, "target")


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render ``template`` once per name, replacing every ``@``, and join with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def round_sql(expr: str, scale: int) -> str:
    """Build SQL to round ``expr`` half away from zero, to 10 decimal places and then ``scale``."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 10)), {scale}) AS DOUBLE)"


def finite_or_null(expr: str) -> str:
    """Build SQL that returns ``expr``, or null if it is NaN or infinite."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def is_outlier(expr: str, q1: str, q3: str) -> str:
    """Build a predicate testing whether ``expr`` is outside the 1.5 * IQR fences; never null."""
    margin = f"1.5 * ({q3} - {q1})"
    return f"coalesce({expr} < {q1} - {margin} - 1e-9 OR {expr} > {q3} + {margin} + 1e-9, false)"


def quartiles(source: str) -> str:
    """Build a one-row query with ``<measure>_q1`` and ``<measure>_q3`` per screened measure."""
    q1 = finite_or_null("quantile_cont(@, 0.25)")
    q3 = finite_or_null("quantile_cont(@, 0.75)")
    return f"SELECT {expand_template(f'{q1} AS @_q1, {q3} AS @_q3', SCREENED)} FROM {source}"


def unpivot_sql(source: str, keys: str, measures: Iterable[str]) -> str:
    """Build a query that unpivots ``measures`` into (keys, measure, value) rows, keeping nulls."""
    select_template = (
        f"SELECT {keys}, '@' AS measure, CAST(@ AS DOUBLE) AS value FROM {source}"
    )
    return expand_template(select_template, measures, " UNION ALL ")


def is_blank(expr: str) -> str:
    """Build a predicate testing whether ``expr`` is null, empty or only whitespace."""
    return rf"regexp_full_match(coalesce({expr}, ''), '[\pZ\t-\r\x1c-\x1f\x85]*')"


IS_BLANK = is_blank("smiles")
VIOLATIONS = expand_template(
    "CAST(coalesce(@, false) AS INTEGER)",
    ("mw > 500", "logp > 5", "hba > 10", "hbd > 5"),
    " + ",
)
EFFICIENCY = finite_or_null("pic50 * 1.37 / nullif(mw, 0) * 1000")
SOLUBILITY_CLASS = """CASE WHEN logs = '-inf'::DOUBLE THEN NULL WHEN logs <= -6 THEN 'Insoluble'
    WHEN logs <= -4 THEN 'Poorly Soluble' WHEN logs <= -2 THEN 'Moderately Soluble'
    WHEN logs > -2 THEN 'Soluble' END"""
POTENCY_CLASS = """CASE WHEN pic50 = '-inf'::DOUBLE THEN NULL WHEN pic50 <= 7 THEN 'Low'
    WHEN pic50 <= 8 THEN 'Moderate' WHEN pic50 > 8 THEN 'High' END"""
DERIVED_FIELDS = f"""{VIOLATIONS} AS lipinski_violations,
    CAST({VIOLATIONS} = 0 AS INTEGER) AS lipinski_compliant, {EFFICIENCY} AS ligand_efficiency,
    {SOLUBILITY_CLASS} AS solubility_class, {POTENCY_CLASS} AS potency_class"""
OUTLIER_FLAGS = expand_template(
    f"CAST({is_outlier('@', '@_q1', '@_q3')} AS INTEGER) AS @_outlier", SCREENED
)
MEETS_CONSTRAINTS = """(name IS NOT NULL AND length(name) <= 100 AND length(smiles) <= 500
    AND coalesce(length(target), 0) <= 50)"""
NAN_AS_NULL = f"* REPLACE ({expand_template('CASE WHEN NOT isnan(@) THEN @ END AS @', CONTINUOUS)})"
NON_FINITE_AS_NULL = (
    f"* REPLACE ({expand_template(finite_or_null('@') + ' AS @', CONTINUOUS)})"
)
POTENCY_RANK = (
    "rank() OVER (PARTITION BY target ORDER BY pic50 DESC NULLS FIRST) AS potency_rank"
)

CLASS_LABELS_CTE = """labels(property, label) AS (VALUES
    ('solubility', 'Insoluble'), ('solubility', 'Poorly Soluble'),
    ('solubility', 'Moderately Soluble'), ('solubility', 'Soluble'),
    ('potency', 'Low'), ('potency', 'Moderate'), ('potency', 'High'))"""

RAW_CTE = f"""raw AS (
    SELECT {NAN_AS_NULL}, {IS_BLANK} AS is_blank,
        min(row_id) OVER (PARTITION BY name) AS first_row_id,
        count(*) OVER (PARTITION BY name) - 1 AS n_removed
    FROM raw_compounds)"""

COMPOUNDS_CTE = f"""compounds AS (
    SELECT *, {DERIVED_FIELDS} FROM (SELECT {NON_FINITE_AS_NULL} FROM compound_registry)),
validated AS (SELECT * FROM compounds WHERE data_quality = 'validated')"""


def cleaned(source: str, order_by: str) -> str:
    """Build the CTEs that deduplicate, filter, impute and enrich ``source`` into ``cleaned``."""
    return f"""survivors AS (
    SELECT * FROM (
        SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY name ORDER BY {order_by}) = 1)
    WHERE NOT {IS_BLANK}),
medians AS (
    SELECT {expand_template(finite_or_null("median(CAST(@ AS DOUBLE))") + " AS @_median", MEASURES)} FROM survivors),
filled AS (
    SELECT {order_by}, name, smiles, {expand_template("coalesce(@, @_median) AS @", MEASURES)}, target
    FROM survivors, medians),
cleaned AS (
    SELECT {expand_template("@", FIELDS)}, {DERIVED_FIELDS}, {OUTLIER_FLAGS},
        printf('MOL_%04d', row_number() OVER (ORDER BY {order_by})) AS record_id,
        'validated' AS data_quality
    FROM filled, ({quartiles("filled")}))"""


def summary(source: str) -> str:
    """Build the per-target summary query for ``source``."""
    avg_template = f"avg({finite_or_null('@')})"
    return f"""SELECT target, count(*) AS n_compounds,
    {expand_template(round_sql(avg_template, 3) + " AS avg_@", ("pic50", "logp", "logs"))},
    {expand_template(round_sql(avg_template, 1) + " AS avg_@", ("mw",))},
    CAST(sum(lipinski_compliant) AS BIGINT) AS n_lipinski_compliant,
    {round_sql("100 * sum(lipinski_compliant) / count(*)", 1)} AS pct_lipinski
FROM {source} GROUP BY target"""


def summary_stats_sql(source: str) -> str:
    """Build a summary statistics query over the finite values of each continuous measure."""
    agg_exprs = {
        "mean_value": "avg(x)",
        "std_value": "stddev_samp(x)",
        "min_value": "min(x)",
        "q1": "quantile_cont(x, 0.25)",
        "median_value": "median(x)",
        "q3": "quantile_cont(x, 0.75)",
        "max_value": "max(x)",
    }
    columns = ", ".join(
        f"{round_sql(expr, 3)} AS {name}" for name, expr in agg_exprs.items()
    )
    finite_values = f"(SELECT @ AS x FROM {source} WHERE isfinite(@))"
    select_template = (
        f"SELECT '@' AS measure, count(x) AS n_values, {columns} FROM {finite_values}"
    )
    return expand_template(select_template, CONTINUOUS, " UNION ALL ")
