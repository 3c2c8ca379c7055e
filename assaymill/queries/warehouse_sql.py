"""DuckDB SQL equivalents of the queries in :mod:`assaymill.queries.warehouse`."""

from assaymill.queries.cleaning_sql import CLEANED_ROWS_CTE
from assaymill.queries.files_sql import CLEANED_FILES_CTE
from assaymill.queries.shared_sql import (
    CONTINUOUS,
    DERIVED_FIELDS,
    MEETS_CONSTRAINTS,
    MEASURES,
    NON_FINITE_AS_NULL,
    RAW_CTE,
    SCREENED,
    NAN_AS_NULL,
    expand_template,
    summary,
)

_RECORD_COLUMNS = (
    f"record_id, name, smiles, target, {expand_template('@', MEASURES)}, data_quality"
)
_LOADED_CTE = f"loaded AS (SELECT * FROM cleaned WHERE {MEETS_CONSTRAINTS})"
_FEED_AND_REGISTRY_CTES = f"""{RAW_CTE},
feed AS (
    SELECT {NON_FINITE_AS_NULL} FROM raw
    WHERE row_id = first_row_id AND name IS NOT NULL AND NOT is_blank),
registry AS (SELECT {NON_FINITE_AS_NULL} FROM compound_registry)"""

LOADED_ROWS_WITHOUT_TIMESTAMP = f"""WITH {CLEANED_ROWS_CTE}, {_LOADED_CTE}
SELECT record_id, name, smiles, target, {expand_template("@", CONTINUOUS)},
    {expand_template("TRY_CAST(round(@) AS INTEGER) AS @", ("hba", "hbd"))},
    lipinski_violations, lipinski_compliant, ligand_efficiency, solubility_class, potency_class,
    {expand_template("@_outlier", SCREENED)}, data_quality
FROM loaded"""

VERIFY_LOAD = f"""WITH {RAW_CTE}
SELECT target, count(*) AS n_raw, count(*) FILTER (row_id != first_row_id) AS n_duplicates,
    count(*) FILTER (row_id = first_row_id AND is_blank) AS n_blank,
    count(*) FILTER (row_id = first_row_id AND NOT is_blank AND NOT {MEETS_CONSTRAINTS})
        AS n_quarantined,
    count(*) FILTER (row_id = first_row_id AND NOT is_blank AND {MEETS_CONSTRAINTS}) AS n_loaded,
    n_loaded AS n_in_summary
FROM raw GROUP BY target"""

FULL_REFRESH = f"WITH {CLEANED_FILES_CTE}, {_LOADED_CTE} {summary('loaded')}"

RESUME_REFRESH = f"""WITH {CLEANED_FILES_CTE}, {_LOADED_CTE}
SELECT 'land' AS stage, true AS reused, count(*) AS n_rows FROM raw_files
UNION ALL SELECT 'clean', true, count(*) FROM cleaned
UNION ALL SELECT 'load', false, count(*) FROM loaded
UNION ALL SELECT 'analyse', false, count(*) FROM (SELECT DISTINCT target FROM loaded)"""

CONSTRAINT_VIOLATIONS = """WITH batch AS (SELECT DISTINCT * FROM compound_revisions),
cells AS (
    SELECT revision_id, record_id,
        unnest(['record_id', 'name', 'smiles', 'target', 'data_quality']) AS column_name,
        unnest([record_id, name, smiles, target, data_quality]) AS text,
        unnest([10, 100, 500, 50, 20]) AS width,
        unnest([true, true, true, false, false]) AS is_required
    FROM batch)
SELECT revision_id, column_name, if(text IS NULL, 'not_null', 'too_long') AS rule, record_id,
    length(text) AS observed
FROM cells WHERE (is_required AND text IS NULL) OR length(text) > width
UNION ALL
SELECT revision_id, 'record_id', 'duplicate_key', record_id,
    count(*) OVER (PARTITION BY record_id) AS observed
FROM batch WHERE record_id IS NOT NULL QUALIFY observed > 1"""

_FEED_DIFF_EXPRS = expand_template(
    "CASE WHEN feed.@ IS DISTINCT FROM registry.@ THEN '@' END",
    ("smiles", "target", *MEASURES),
)
FEED_REGISTRY_DIFF = f"""WITH {_FEED_AND_REGISTRY_CTES}
SELECT name, record_id, row_id,
    CASE WHEN record_id IS NULL THEN 'new' WHEN row_id IS NULL THEN 'absent'
        WHEN differences = '' THEN 'same' ELSE 'changed' END AS status,
    CASE WHEN status = 'changed' THEN differences END AS changed_fields
FROM (
    SELECT name, record_id, row_id, concat_ws(',', {_FEED_DIFF_EXPRS}) AS differences
    FROM feed FULL JOIN registry USING (name))"""

APPEND_NEW_COMPOUNDS = f"""WITH {_FEED_AND_REGISTRY_CTES},
known AS (
    SELECT {expand_template("median(CAST(@ AS DOUBLE)) AS @_median", MEASURES)},
        coalesce(max(TRY_CAST(record_id[5:] AS BIGINT))
            FILTER (regexp_full_match(record_id, 'MOL_[0-9]{{1,18}}')), 0) AS highest
    FROM registry)
SELECT printf('MOL_%04d', highest + row_number() OVER (ORDER BY row_id)) AS record_id,
    name, smiles, target, {expand_template("coalesce(@, @_median) AS @", CONTINUOUS)},
    {expand_template("coalesce(@, CAST(round(@_median) AS INTEGER)) AS @", ("hba", "hbd"))},
    'validated' AS data_quality
FROM feed, known
WHERE {MEETS_CONSTRAINTS} AND name NOT IN (SELECT name FROM registry)"""

UPSERT_REVISIONS = f"""WITH winners AS (
    SELECT * FROM compound_revisions
    WHERE record_id IS NOT NULL AND {MEETS_CONSTRAINTS} AND coalesce(length(data_quality), 0) <= 20
    QUALIFY
        row_number() OVER (PARTITION BY record_id ORDER BY revised_at DESC, revision_id DESC) = 1)
SELECT {NAN_AS_NULL} FROM (
    SELECT {_RECORD_COLUMNS}, revision_id FROM winners
    UNION ALL
    SELECT {_RECORD_COLUMNS}, NULL FROM compound_registry ANTI JOIN winners USING (record_id))"""

_REVISION_DIFF_EXPRS = expand_template(
    "CASE WHEN merged.@ IS DISTINCT FROM stored.@ THEN '@' END",
    ("name", "smiles", "target", *MEASURES, "data_quality"),
)
REVISION_REGISTRY_DIFF = f"""
SELECT merged.record_id, revision_id,
    CASE WHEN stored.record_id IS NULL THEN 'new'
        WHEN coalesce({_REVISION_DIFF_EXPRS}) IS NULL THEN 'same' ELSE 'changed' END AS status,
    CASE WHEN status = 'changed' THEN concat_ws(',', {_REVISION_DIFF_EXPRS}) END AS changed_fields
FROM ({UPSERT_REVISIONS}) AS merged
LEFT JOIN (SELECT {NAN_AS_NULL} FROM compound_registry) AS stored USING (record_id)
WHERE revision_id IS NOT NULL"""

MAINTAIN_COMPOUND_SUMMARY = summary(
    f"(SELECT *, {DERIVED_FIELDS} FROM (SELECT {NON_FINITE_AS_NULL} FROM ({UPSERT_REVISIONS})))"
)

RECONCILE_REPORTS = f"""WITH {CLEANED_ROWS_CTE}, figures(figure) AS (VALUES
    ('records'), ('lipinski_compliant'), ('outliers_flagged'), ('High'),
    ('Insoluble'), ('Poorly Soluble'), ('Moderately Soluble'), ('Soluble')),
parts AS (
    SELECT {MEETS_CONSTRAINTS} AS is_loaded,
        unnest(['records', 'lipinski_compliant', 'outliers_flagged', potency_class,
            solubility_class]) AS figure,
        unnest([1, lipinski_compliant, {expand_template("@_outlier", SCREENED, " + ")}, 1, 1]) AS n,
        unnest([false, false, false, isinf(pic50), isinf(logs)]) AS is_infinite
    FROM cleaned)
SELECT figure, CAST(coalesce(COLUMNS('n_.*'), 0) AS BIGINT) AS '\\0' FROM figures LEFT JOIN (
    SELECT figure, sum(n) AS n_cleaned, sum(n) FILTER (NOT is_loaded) AS n_quarantined,
        sum(n) FILTER (is_loaded AND is_infinite) AS n_infinite,
        sum(n) FILTER (is_loaded AND NOT is_infinite) AS n_reported
    FROM parts GROUP BY figure) USING (figure)"""

_CONTENT_COLUMNS = ("name", "smiles", "target", *MEASURES, "data_quality")
_VERSION_DIFF_EXPRS = expand_template(
    "CASE WHEN @ IS DISTINCT FROM lag(@) OVER in_order THEN '@' END", _CONTENT_COLUMNS
)
_VERSION_WINDOW = (
    "in_order AS (PARTITION BY record_id ORDER BY revised_at NULLS FIRST, revision_id)"
)

REGISTRY_HISTORY = f"""WITH entries AS (
    SELECT {NAN_AS_NULL}, load_timestamp AS valid_from FROM compound_registry
    UNION ALL BY NAME
    SELECT DISTINCT {NAN_AS_NULL}, revised_at AS valid_from FROM compound_revisions
    WHERE record_id IS NOT NULL AND {MEETS_CONSTRAINTS} AND coalesce(length(data_quality), 0) <= 20),
versions AS (
    SELECT *, if(row_number() OVER in_order > 1, concat_ws(',', {_VERSION_DIFF_EXPRS}), NULL) AS changed_fields
    FROM entries WINDOW {_VERSION_WINDOW} QUALIFY changed_fields IS DISTINCT FROM '')
SELECT record_id, row_number() OVER in_order AS version_no, revision_id, valid_from,
    lead(valid_from) OVER in_order AS valid_to, lead(record_id) OVER in_order IS NULL AS is_current,
    changed_fields, {expand_template("@", _CONTENT_COLUMNS)}
FROM versions WINDOW {_VERSION_WINDOW}"""
