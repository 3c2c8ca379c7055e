"""DuckDB reference SQL for the queries in :mod:`assaymill.queries.cleaning`."""

from assaymill.queries.shared_sql import (
    CLASS_LABELS_CTE,
    DERIVED_FIELDS,
    FIELDS,
    MEASURES,
    NON_FINITE_AS_NULL,
    OUTLIER_FLAGS,
    RAW_CTE,
    SCREENED,
    cleaned,
    summary_stats_sql,
    expand_template,
    finite_or_null,
    quartiles,
)

CLEANED_ROWS_CTE = f"{RAW_CTE}, {cleaned('raw', 'row_id')}"
_DERIVED_ROWS = (
    f"WITH {RAW_CTE}, derived AS (SELECT row_id, name, {DERIVED_FIELDS} FROM raw)"
)
_NULLABLE_COLUMNS = (*FIELDS, "ligand_efficiency", "solubility_class", "potency_class")

CLEAN_COMPOUNDS = f"WITH {CLEANED_ROWS_CTE} SELECT * FROM cleaned"

QUALITY_REPORT = f"""WITH {CLEANED_ROWS_CTE}, {CLASS_LABELS_CTE}
SELECT 'totals' AS section,
    unnest(['records', 'features', 'missing_values', 'lipinski_compliant', 'outliers_flagged'])
        AS item,
    CAST(unnest([
        count(*), 21, {expand_template("count(*) - count(@)", _NULLABLE_COLUMNS, " + ")},
        count(*) FILTER (lipinski_compliant = 1),
        {expand_template("count(*) FILTER (@_outlier = 1)", SCREENED, " + ")}]) AS DOUBLE) AS value
FROM cleaned
UNION ALL
SELECT property, label,
    (SELECT count(*) FROM cleaned WHERE label IN (solubility_class, potency_class))
FROM labels
UNION ALL
SELECT measure, unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']),
    unnest([n_values, mean_value, std_value, min_value, q1, median_value, q3, max_value])
FROM ({summary_stats_sql("cleaned")})"""

_FILLED_STEP = """SELECT 'filled_@',
    (SELECT count(@) FROM filled) - (SELECT count(@) FROM survivors), @_median FROM medians"""
CLEANING_LOG = f"""WITH {CLEANED_ROWS_CTE}
SELECT unnest(['raw_rows', 'duplicates_removed', 'blank_smiles_dropped', 'cleaned_rows']) AS step,
    unnest([
        count(*), count(*) FILTER (row_id != first_row_id),
        count(*) FILTER (row_id = first_row_id AND is_blank),
        (SELECT count(*) FROM survivors)]) AS n,
    CAST(NULL AS DOUBLE) AS fill_value
FROM raw
UNION ALL {expand_template(_FILLED_STEP, MEASURES, " UNION ALL ")}"""

FIRST_ROW_PER_NAME = f"""WITH {RAW_CTE}
SELECT row_id, {expand_template("@", FIELDS)}, n_removed FROM raw WHERE row_id = first_row_id"""

DROP_BLANK_SMILES = (
    f"WITH {RAW_CTE} SELECT row_id, name, smiles, target FROM raw WHERE NOT is_blank"
)

_MEDIANS = expand_template(
    finite_or_null("median(CAST(@ AS DOUBLE))") + " AS @", MEASURES
)
MEDIAN_IMPUTE = f"""WITH {RAW_CTE}, medians AS (SELECT {_MEDIANS} FROM raw)
SELECT row_id, {expand_template("coalesce(raw.@, medians.@) AS @", MEASURES)},
    {expand_template("CAST(raw.@ IS NULL AND medians.@ IS NOT NULL AS INTEGER)", MEASURES, " + ")} AS n_filled
FROM raw, medians"""

TARGET_MEDIAN_IMPUTE = f"""WITH raw AS (SELECT {NON_FINITE_AS_NULL} FROM raw_compounds),
own AS (SELECT target, {_MEDIANS} FROM raw GROUP BY target),
whole AS (SELECT {_MEDIANS} FROM raw)
SELECT row_id, raw.target, {expand_template("coalesce(raw.@, own.@, whole.@) AS @", MEASURES)},
    {expand_template("CAST(raw.@ IS NULL AND own.@ IS NOT NULL AS INT)", MEASURES, " + ")} AS n_from_target,
    {expand_template("CAST(own.@ IS NULL AND whole.@ IS NOT NULL AS INT)", MEASURES, " + ")} AS n_from_table
FROM raw JOIN own ON raw.target IS NOT DISTINCT FROM own.target, whole"""

LIPINSKI_FLAGS = f"""{_DERIVED_ROWS}
SELECT row_id, name, lipinski_violations, lipinski_compliant FROM derived"""

LIGAND_EFFICIENCY = (
    f"{_DERIVED_ROWS} SELECT row_id, name, ligand_efficiency FROM derived"
)

PROPERTY_CLASSES = f"""{_DERIVED_ROWS}
SELECT row_id, name, solubility_class, potency_class FROM derived"""

_FENCE_ROW = """SELECT '@' AS measure, (SELECT count(@) FROM raw) AS n_values, fences.*,
    (SELECT count(*) FROM raw WHERE @ < lower_fence - 1e-9) AS n_below,
    (SELECT count(*) FROM raw WHERE @ > upper_fence + 1e-9) AS n_above
FROM (
    SELECT @_q1 AS q1, @_q3 AS q3, q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM quartiles) AS fences"""
IQR_FENCES = f"""WITH {RAW_CTE}, quartiles AS ({quartiles("raw")})
{expand_template(_FENCE_ROW, SCREENED, " UNION ALL ")}"""

IQR_OUTLIER_FLAGS = f"""WITH {RAW_CTE}
SELECT row_id, {OUTLIER_FLAGS}, {expand_template("@_outlier", SCREENED, " + ")} AS n_outliers
FROM raw, ({quartiles("raw")})"""

ASSIGN_RECORD_IDS = """
SELECT row_id, name, row_number() OVER (ORDER BY row_id) AS record_no,
    printf('MOL_%04d', record_no) AS record_id
FROM raw_compounds"""
