"""DuckDB reference SQL for the final results of the queries in :mod:`assaymill.queries.streams`.

Streaming queries with a batch equivalent are checked against that batch query's SQL.
"""

from assaymill.queries.cleaning_sql import FIRST_ROW_PER_NAME
from assaymill.queries.files_sql import INGEST_RAW_FILES
from assaymill.queries.reports_sql import COMPOUND_SUMMARY, POTENCY_RANKING
from assaymill.queries.shared_sql import (
    COMPOUNDS_CTE,
    IS_BLANK,
    MEASURES,
    NON_FINITE_AS_NULL,
    OUTLIER_FLAGS,
    RAW_CTE,
    SCREENED,
    VIOLATIONS,
    expand_template,
    quartiles,
)
from assaymill.queries.warehouse_sql import UPSERT_REVISIONS

STREAM_INGEST_FILES = INGEST_RAW_FILES

STREAM_COMPOUND_SUMMARY = COMPOUND_SUMMARY

STREAM_UPSERT_REVISIONS = UPSERT_REVISIONS

STREAM_FIRST_ROW_PER_NAME = f"SELECT * FROM ({FIRST_ROW_PER_NAME}) WHERE NOT {IS_BLANK}"

STREAM_TOP_THREE_PER_TARGET = f"""
SELECT record_id, name, target, pic50, potency_rank
FROM ({POTENCY_RANKING}) WHERE potency_rank <= 3"""

STREAM_DAILY_QUALITY = f"""WITH {RAW_CTE}
SELECT CAST(make_timestamp(epoch_us(measured_at)) AS DATE) AS measured_day, count(*) AS n_rows,
    count(*) FILTER (epoch_us(received_at) - epoch_us(measured_at) > 172800000000) AS n_late,
    count(*) FILTER (is_blank) AS n_blank_smiles,
    {expand_template("count(*) - count(@)", MEASURES, " + ")} AS n_missing_values,
    count(*) FILTER (pic50 > 8 AND {VIOLATIONS} = 0) AS n_candidates
FROM raw GROUP BY measured_day"""

STREAM_SCREEN_ARRIVALS = f"""WITH {COMPOUNDS_CTE},
screened AS (
    SELECT *, {OUTLIER_FLAGS}, {expand_template("@_outlier", SCREENED, " + ")} AS n_outliers
    FROM (SELECT {NON_FINITE_AS_NULL} FROM raw_compounds WHERE NOT {IS_BLANK}), ({quartiles("compounds")}))
SELECT row_id, name, target, if(n_outliers > 0, 'outlier', 'new_candidate') AS alert, n_outliers
FROM screened
WHERE n_outliers > 0 OR (
    pic50 > 8 AND {VIOLATIONS} = 0 AND name IS NOT NULL
    AND name NOT IN (SELECT name FROM compounds))"""
