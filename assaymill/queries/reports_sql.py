"""DuckDB reference SQL for the queries in :mod:`assaymill.queries.reports`."""

from assaymill.queries.shared_sql import (
    CLASS_LABELS_CTE,
    COMPOUNDS_CTE,
    MEASURES,
    OUTLIER_FLAGS,
    POTENCY_RANK,
    SCREENED,
    summary_stats_sql,
    expand_template,
    quartiles,
    round_sql,
    summary,
)

_FLAGGED = f"""flagged AS (
    SELECT compounds.*, {OUTLIER_FLAGS}, {expand_template("@_outlier", SCREENED, " + ")} AS n_outliers
    FROM compounds, ({quartiles("compounds")}))"""

COMPOUND_SUMMARY = f"WITH {COMPOUNDS_CTE} {summary('compounds')}"

POTENCY_RANKING = f"""WITH {COMPOUNDS_CTE}
SELECT record_id, name, target, pic50, logp, logs, lipinski_compliant, {POTENCY_RANK}
FROM validated"""

TOP_THREE_PER_TARGET = f"""
SELECT name, target, pic50, potency_rank FROM ({POTENCY_RANKING}) WHERE potency_rank <= 3"""

TARGET_STATISTICS = f"""WITH {COMPOUNDS_CTE}
SELECT target, count(*) AS n_compounds, {round_sql("avg(pic50)", 3)} AS avg_potency,
    {round_sql("stddev_samp(pic50)", 3)} AS std_potency, {round_sql("min(pic50)", 3)} AS min_potency,
    {round_sql("max(pic50)", 3)} AS max_potency, {round_sql("avg(logp)", 3)} AS avg_lipophilicity,
    {round_sql("avg(mw)", 1)} AS avg_mol_weight
FROM validated GROUP BY target"""

DRUGLIKE_CANDIDATES = f"""WITH {COMPOUNDS_CTE}
SELECT name, target, pic50, logp, logs, mw, tpsa, lipinski_violations, solubility_class,
    potency_class
FROM validated WHERE pic50 > 8 AND lipinski_violations = 0"""

TOP_CANDIDATES = f"""WITH {COMPOUNDS_CTE}
SELECT name, target, pic50, logp, logs, mw, solubility_class
FROM compounds WHERE pic50 > 8 AND lipinski_violations = 0"""

CROSS_TARGET_COMPARISON = f"""WITH {COMPOUNDS_CTE}
SELECT name, target, pic50, logp, {round_sql("mean", 3)} AS target_avg_potency,
    {round_sql("pic50 - mean", 3)} AS potency_vs_target_avg, {POTENCY_RANK}
FROM (SELECT *, avg(pic50) OVER (PARTITION BY target) AS mean FROM validated)"""

SOLUBILITY_PROFILE = f"""WITH {COMPOUNDS_CTE}
SELECT solubility_class, count(*) AS n_compounds, {round_sql("avg(logp)", 3)} AS avg_logp,
    {round_sql("avg(pic50)", 3)} AS avg_potency, {round_sql("avg(mw)", 1)} AS avg_mw,
    count(*) FILTER (lipinski_violations = 0) AS n_lipinski_pass
FROM compounds GROUP BY solubility_class"""

OUTLIER_REPORT = f"""WITH {COMPOUNDS_CTE}, {_FLAGGED}
SELECT name, target, {expand_template("@", SCREENED)},
    {expand_template("if(@_outlier = 1, 'YES', '') AS @_flag", SCREENED)}
FROM flagged WHERE n_outliers > 0"""

QUALITY_METRICS = f"""WITH {COMPOUNDS_CTE}, {_FLAGGED}
SELECT unnest([
        'Total Compounds', 'Validated Records', 'Lipinski Compliant', 'High Potency (>8.0)',
        'Outliers Flagged', 'Unique Targets']) AS metric,
    CAST(unnest([
        count(*), sum(if(data_quality = 'validated', 1, 0)), sum(lipinski_compliant),
        sum(if(pic50 > 8, 1, 0)), sum(n_outliers), count(DISTINCT target)]) AS VARCHAR) AS value
FROM flagged"""

RUN_ANALYSIS = f"""
SELECT * FROM ({QUALITY_METRICS}) WHERE metric NOT IN ('Validated Records', 'Outliers Flagged')"""

_STANDING_REPORTS = {
    "target_statistics": TARGET_STATISTICS,
    "druglike_candidates": DRUGLIKE_CANDIDATES,
    "cross_target_comparison": CROSS_TARGET_COMPARISON,
    "solubility_profile": SOLUBILITY_PROFILE,
    "outlier_report": OUTLIER_REPORT,
    "quality_metrics": QUALITY_METRICS,
}
RUN_SQL_REPORTS = " UNION ALL ".join(
    f"""SELECT {statement_no} AS statement_no, '{name}' AS report,
        (SELECT count(*) FROM ({sql})) AS n_rows,
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE {sql})) AS column_names"""
    for statement_no, (name, sql) in enumerate(_STANDING_REPORTS.items(), start=1)
)

CLASS_DISTRIBUTION = f"""WITH {COMPOUNDS_CTE}, {CLASS_LABELS_CTE}
SELECT property, label,
    (SELECT count(*) FROM compounds WHERE label IN (solubility_class, potency_class)) AS n_compounds
FROM labels"""

NUMERIC_SUMMARY = summary_stats_sql("compound_registry")

POTENCY_SOLUBILITY_MATRIX = f"""WITH {COMPOUNDS_CTE}, {CLASS_LABELS_CTE},
margins AS (SELECT * FROM labels UNION SELECT property, 'All' FROM labels)
SELECT p.label AS potency_class, s.label AS solubility_class, count(record_id) AS n_compounds,
    count(*) FILTER (lipinski_compliant = 1) AS n_lipinski_compliant
FROM margins AS p JOIN margins AS s ON p.property = 'potency' AND s.property = 'solubility'
LEFT JOIN validated ON pic50 IS NOT NULL AND logs IS NOT NULL
    AND p.label IN (validated.potency_class, 'All')
    AND s.label IN (validated.solubility_class, 'All')
GROUP BY p.label, s.label"""

LIPINSKI_RULE_BREAKDOWN = f"""WITH {COMPOUNDS_CTE}
SELECT target,
    if(lipinski_violations = 0, 'none', concat_ws('+', if(mw > 500, 'mw', NULL),
        if(logp > 5, 'logp', NULL), if(hba > 10, 'hba', NULL), if(hbd > 5, 'hbd', NULL)))
        AS rules_broken,
    lipinski_violations, count(*) AS n_compounds, count(*) FILTER (pic50 > 8) AS n_high_potency,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY target) AS pct_of_target
FROM validated GROUP BY target, rules_broken, lipinski_violations"""

LIGAND_EFFICIENCY_LEADERS = f"""WITH {COMPOUNDS_CTE},
rated AS (
    SELECT record_id, name, target, {round_sql("ligand_efficiency", 6)} AS ligand_efficiency
    FROM validated WHERE mw > 0 AND ligand_efficiency IS NOT NULL)
SELECT *, rank() OVER (ORDER BY ligand_efficiency DESC) AS overall_rank,
    rank() OVER (PARTITION BY target ORDER BY ligand_efficiency DESC) AS target_rank
FROM rated QUALIFY overall_rank <= ceil(count(*) OVER () / 100)"""

CANDIDATE_TRADEOFFS = f"""WITH {COMPOUNDS_CTE},
eligible AS (
    SELECT record_id, name, target, pic50, logs FROM validated
    WHERE lipinski_compliant = 1 AND pic50 IS NOT NULL AND logs IS NOT NULL)
SELECT * FROM eligible AS own
WHERE NOT EXISTS (
    SELECT 1 FROM eligible AS rival
    WHERE rival.target IS NOT DISTINCT FROM own.target
        AND rival.pic50 >= own.pic50 AND rival.logs >= own.logs
        AND (rival.pic50 > own.pic50 OR rival.logs > own.logs))"""

TARGET_CLASS_SUMMARY = f"""WITH {COMPOUNDS_CTE},
pieces AS (SELECT *, unnest(coalesce(string_split(target, '/'), [NULL])) AS symbol FROM validated),
hits AS (
    SELECT DISTINCT record_id, target, pic50, lipinski_compliant, target_class
    FROM pieces LEFT JOIN kinase_targets USING (symbol))
SELECT target_class, count(*) AS n_compounds,
    count(*) FILTER (contains(target, '/')) AS n_multi_target,
    {round_sql("avg(pic50)", 3)} AS avg_pic50,
    count(*) FILTER (lipinski_compliant = 1 AND pic50 > 8) AS n_candidates
FROM hits GROUP BY target_class"""

UNLISTED_TARGETS = """
SELECT piece AS symbol, count(DISTINCT record_id) AS n_compounds,
    (SELECT min(listed.symbol) FROM kinase_targets AS listed
        WHERE lower(trim(listed.symbol, ' ')) = lower(trim(piece, ' '))) AS suggestion
FROM (SELECT record_id, unnest(string_split(target, '/')) AS piece FROM compound_registry)
WHERE piece NOT IN (SELECT symbol FROM kinase_targets)
GROUP BY piece"""

TARGET_POTENCY_CHART = f"""
SELECT target, avg_pic50, CAST(round(CAST(avg_pic50 AS DECIMAL(38, 10)), 2) AS VARCHAR) AS bar_label
FROM ({COMPOUND_SUMMARY})"""

SOLUBILITY_CHART = f"""WITH {COMPOUNDS_CTE}
SELECT solubility_class, count(*) AS n_compounds, CAST(count(*) AS VARCHAR) AS bar_label
FROM validated WHERE logs IS NOT NULL GROUP BY solubility_class"""

PROPERTY_SCATTER_POINTS = f"""WITH {COMPOUNDS_CTE}
SELECT * FROM (
    SELECT record_id, unnest(['logp', 'mw']) AS panel, unnest([logp, mw]) AS x, pic50,
        if(lipinski_compliant = 1, 'compliant', 'violation') AS category,
        CAST(unnest([5, 500]) AS DOUBLE) AS cutoff
    FROM validated)
WHERE x IS NOT NULL AND pic50 IS NOT NULL"""

PROPERTY_SCATTER_GRID = f"""
SELECT panel, if(panel = 'mw', ceil(x / 25) * 25, ceil(x * 4) / 4) + 0 AS x_upper,
    ceil(pic50 * 4) / 4 + 0 AS pic50_upper, category, count(*) AS n_compounds
FROM ({PROPERTY_SCATTER_POINTS}) GROUP BY ALL"""

_SQUARED_DISTANCE = expand_template(
    "pow(violator.scaled_@ - candidate.scaled_@, 2)", MEASURES[1:], " + "
)

COMPLIANT_ALTERNATIVES = f"""WITH {COMPOUNDS_CTE}, potent AS (
    SELECT *, {expand_template("coalesce(@ / nullif(stddev_pop(@) OVER (), 0), 0) AS scaled_@", MEASURES[1:])}
    FROM validated WHERE {expand_template("@ IS NOT NULL", ("target", *MEASURES), " AND ")} QUALIFY pic50 > 8),
pairs AS (
    SELECT violator.record_id, target, candidate.record_id AS alternative_id,
        {round_sql(f"sqrt({_SQUARED_DISTANCE})", 6)} AS distance
    FROM potent AS violator JOIN potent AS candidate USING (target)
    WHERE violator.lipinski_compliant = 0 AND candidate.lipinski_compliant = 1)
SELECT record_id, target, CAST(row_number() OVER nearest_first AS INTEGER) AS alternative_no,
    alternative_id, distance
FROM pairs
WINDOW nearest_first AS (PARTITION BY record_id ORDER BY distance, alternative_id)
QUALIFY alternative_no <= 3"""
