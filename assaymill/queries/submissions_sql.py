"""DuckDB reference SQL for the queries in :mod:`assaymill.queries.submissions`."""

from assaymill.queries.shared_sql import (
    FIELDS,
    IS_BLANK,
    MEASURES,
    NON_FINITE_AS_NULL,
    OUTLIER_FLAGS,
    RAW_CTE,
    SCREENED,
    expand_template,
    is_blank,
    quartiles,
    round_sql,
)

_MISSING_COUNTS = "SELECT '@' AS field, count(*) AS n_cells, count(*) - count(@) AS n_missing FROM raw"
MISSING_PROFILE = f"""WITH {RAW_CTE}, fields AS ({expand_template(_MISSING_COUNTS, FIELDS, " UNION ALL ")})
SELECT *, 100 * n_missing / nullif(n_cells, 0) AS pct_missing
FROM (
    SELECT * FROM fields
    UNION ALL
    SELECT 'total', CAST(sum(n_cells) AS BIGINT), CAST(sum(n_missing) AS BIGINT) FROM fields)"""

DROPPED_ROWS = f"""WITH {RAW_CTE}
SELECT raw.row_id, raw.batch_id, raw.name, raw.first_row_id,
    if(raw.row_id != opener.row_id, 'duplicate', 'blank_smiles') AS reason,
    opener.is_blank AS name_lost, opener.is_blank AND NOT raw.is_blank AS could_replace
FROM raw JOIN raw AS opener ON opener.row_id = raw.first_row_id
WHERE raw.row_id != opener.row_id OR raw.is_blank"""

BATCH_QUALITY = f"""WITH {RAW_CTE},
judged AS (
    SELECT raw.*, raw.row_id != opener.row_id AS is_duplicate,
        raw.batch_id != opener.batch_id AS is_elsewhere,
        NOT is_duplicate AND NOT raw.is_blank AS is_kept
    FROM raw JOIN raw AS opener ON opener.row_id = raw.first_row_id)
SELECT batch_id, count(*) AS n_rows, count(*) FILTER (is_duplicate) AS n_duplicates,
    count(*) FILTER (is_elsewhere) AS n_seen_elsewhere,
    count(*) FILTER (is_blank AND NOT is_duplicate) AS n_blank,
    count(*) FILTER (is_kept) AS n_kept,
    {expand_template("count(*) FILTER (is_kept AND @ IS NULL)", MEASURES, " + ")} AS n_gaps,
    100 * n_kept / n_rows AS pct_kept
FROM judged GROUP BY batch_id"""

_OUTLIERS_BY_BATCH = """SELECT batch_id, '@' AS measure, count(@) AS n_values,
    count(*) FILTER (@_outlier = 1) AS n_outliers FROM flagged GROUP BY batch_id"""
_OUTLIER_Z_SCORE = (
    "(n_outliers - n_values * rate) / nullif(sqrt(n_values * rate * (1 - rate)), 0)"
)
DELIVERY_DRIFT = f"""WITH {RAW_CTE},
flagged AS (SELECT *, {OUTLIER_FLAGS} FROM raw, ({quartiles("raw")})),
rated AS (
    SELECT *, sum(n_outliers) OVER peers / sum(n_values) OVER peers AS rate
    FROM ({expand_template(_OUTLIERS_BY_BATCH, SCREENED, " UNION ALL ")})
    WHERE n_values > 0
    WINDOW peers AS (PARTITION BY measure))
SELECT batch_id, measure, n_values, n_outliers, {round_sql(_OUTLIER_Z_SCORE, 3)} AS z_score FROM rated"""

RESUBMITTED_FILES = """
SELECT file_id, file_name, min(file_id) OVER copies AS first_file_id,
    count(*) OVER copies AS n_copies
FROM raw_files
WINDOW copies AS (PARTITION BY body)
QUALIFY file_id != first_file_id"""

DUPLICATE_CONFLICTS = f"""
SELECT name, count(*) AS n_rows, count(DISTINCT smiles) FILTER (NOT {IS_BLANK}) AS n_structures,
    count(DISTINCT target) AS n_targets, first(pic50 ORDER BY row_id) AS first_pic50,
    min(pic50) AS min_pic50, median(pic50) AS median_pic50, max(pic50) AS max_pic50
FROM (SELECT {NON_FINITE_AS_NULL} FROM raw_compounds)
WHERE name IS NOT NULL
GROUP BY name
HAVING n_structures > 1 OR n_targets > 1 OR max_pic50 > min_pic50"""

SHARED_STRUCTURES = f"""
SELECT smiles, count(*) AS n_rows, count(DISTINCT name) AS n_names,
    count(DISTINCT target) AS n_targets, min(row_id) AS first_row_id,
    first(name ORDER BY row_id) AS first_name
FROM raw_compounds
WHERE name IS NOT NULL AND NOT {IS_BLANK}
GROUP BY smiles
HAVING n_names > 1"""

COMPOUND_IDENTITY_GROUPS = f"""WITH RECURSIVE
pairs AS (
    SELECT name, smiles, min(row_id) AS row_id
    FROM raw_compounds WHERE name IS NOT NULL AND NOT {IS_BLANK} GROUP BY name, smiles),
links AS (SELECT DISTINCT a.name, b.name AS other FROM pairs AS a JOIN pairs AS b USING (smiles)),
reach AS (
    SELECT name, other FROM links
    UNION
    SELECT reach.name, links.other FROM reach JOIN links ON links.name = reach.other)
SELECT reach.name, min(row_id) AS group_id, arg_min(other, row_id) AS group_name,
    count(DISTINCT other) AS n_names, count(DISTINCT smiles) AS n_structures
FROM reach JOIN pairs ON pairs.name = reach.other
GROUP BY reach.name"""

TARGET_SELECTIVITY = f"""WITH results AS (
    SELECT DISTINCT result_id, trim(name, ' ') AS name, pic50,
        trim(unnest(string_split(upper(target), '/')), ' ') AS kinase
    FROM kinase_panel WHERE isfinite(pic50) AND NOT {is_blank("name")}),
means AS (
    SELECT lower(name) AS compound, kinase, min(name) AS label, {round_sql("avg(pic50)", 3)} AS mean
    FROM results WHERE NOT {is_blank("kinase")} GROUP BY ALL)
SELECT label AS name, kinase AS best_target, mean AS best_pic50,
    lead(kinase) OVER own AS next_target, {round_sql("mean - lead(mean) OVER own", 3)} AS selectivity
FROM means
WINDOW own AS (PARTITION BY compound ORDER BY mean DESC, kinase)
QUALIFY row_number() OVER own = 1 AND next_target IS NOT NULL"""

CONSOLIDATE_COMPOUNDS = f"""WITH named AS (
    SELECT {NON_FINITE_AS_NULL}, min(row_id) OVER (
        PARTITION BY nfc_normalize(lower(replace(trim(name, ' '), chr(8209), '-')))) AS first_row_id
    FROM raw_compounds WHERE NOT {is_blank("name")}),
structures AS (
    SELECT DISTINCT ON (first_row_id) first_row_id, smiles AS usual_smiles FROM named
    WHERE NOT {IS_BLANK} GROUP BY 1, 2 ORDER BY count(*) DESC, min(row_id)),
targets AS (
    SELECT DISTINCT ON (first_row_id) first_row_id, target AS usual_target FROM named
    WHERE target IS NOT NULL GROUP BY 1, 2 ORDER BY count(*) DESC, min(row_id))
SELECT first_row_id, min_by(name, row_id) AS name, usual_smiles AS smiles,
    median(pic50) FILTER (named.target IS NULL OR named.target = usual_target) AS pic50,
    {expand_template("median(CAST(@ AS DOUBLE)) AS @", MEASURES[1:])},
    usual_target AS target, count(*) AS n_rows, count(DISTINCT name) AS n_spellings
FROM named JOIN structures USING (first_row_id) LEFT JOIN targets USING (first_row_id)
GROUP BY first_row_id, usual_smiles, usual_target"""
