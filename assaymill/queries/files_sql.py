"""DuckDB reference SQL for the queries in :mod:`assaymill.queries.files`."""

from assaymill.queries.shared_sql import (
    FIELDS,
    MEASURES,
    NAN_AS_NULL,
    cleaned,
    expand_template,
)

_NULL_MARKERS = """('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'None', 'NaN',
    'nan', '-NaN', '-nan', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""
_FIELD_NAMES = "[" + expand_template("'@'", FIELDS) + "]"
_CELL_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'
_IS_NUMBER = r"""regexp_full_match(@,
    ' *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?) *')"""
_IS_BAD_NUMBER = f"coalesce(NOT {_IS_NUMBER}, false)"
_CELL_BY_NAME = "cells[list_position(names, '@')]"

_PARSED_FILES_CTE = rf"""bodies AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(body, '^\x{{FEFF}}', ''), '\r?\n') AS lines
    FROM raw_files),
lines AS (
    SELECT file_id, line_no, line,
        CASE WHEN regexp_full_match(line || ',', '(?:{_CELL_PATTERN})+') THEN list_transform(
            regexp_extract_all(line || ',', '{_CELL_PATTERN}', 1),
            lambda cell: if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)) END AS cells
    FROM (
        SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM bodies)
    WHERE line != ''),
headers AS (
    SELECT file_id, cells AS raw_names,
        list_transform(cells, lambda cell: replace(lower(cell), ' ', '_')) AS names
    FROM lines WHERE line_no = 1),
files AS (
    SELECT file_id, file_name, names,
        CASE WHEN names IS NULL THEN 'no_header'
            WHEN list_unique(names) < len(names) THEN 'names_collide'
            WHEN NOT list_has_all(names, {_FIELD_NAMES}) THEN 'columns_missing'
            ELSE 'ok' END AS status
    FROM raw_files LEFT JOIN headers USING (file_id)),
data_lines AS (
    SELECT file_id, line_no, line,
        CASE WHEN cells IS NULL THEN 'broken_quoting'
            WHEN len(cells) > len(names) THEN 'too_many_cells' END AS fault,
        {expand_template(f"CASE WHEN {_CELL_BY_NAME} NOT IN {_NULL_MARKERS} THEN {_CELL_BY_NAME} END AS @", FIELDS)}
    FROM lines JOIN files USING (file_id) WHERE line_no > 1 AND status = 'ok'),
accepted AS (SELECT * FROM data_lines WHERE fault IS NULL),
ingested AS (
    SELECT file_id, line_no, name, smiles,
        {expand_template(f"CASE WHEN {_IS_NUMBER} THEN TRY_CAST(trim(@) AS DOUBLE) END AS @", MEASURES)},
        target
    FROM accepted)"""

CLEANED_FILES_CTE = f"{_PARSED_FILES_CTE}, {cleaned('ingested', 'file_id, line_no')}"

LAND_RAW_FILES = """
SELECT file_id, 'raw/' || file_id || '/' || file_name AS object_key, strlen(body) AS size_bytes
FROM raw_files"""

INGEST_RAW_FILES = f"WITH {_PARSED_FILES_CTE} SELECT * FROM ingested"

CLEAN_RAW_FILES = f"WITH {CLEANED_FILES_CTE} SELECT * FROM cleaned"

_BAD_NUMBERS = f"SELECT file_id, line_no, '@', 'bad_number', @ FROM accepted WHERE {_IS_BAD_NUMBER}"
CSV_REJECTS = f"""WITH {_PARSED_FILES_CTE}
SELECT file_id, line_no, 'line' AS field, fault AS reason, line AS raw_text
FROM data_lines WHERE fault IS NOT NULL
UNION ALL {expand_template(_BAD_NUMBERS, MEASURES, " UNION ALL ")}"""

STANDARDIZE_HEADERS = f"""WITH {_PARSED_FILES_CTE}
SELECT *, count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides,
    list_contains({_FIELD_NAMES}, column_name) AS is_known
FROM (
    SELECT file_id, CAST(generate_subscripts(names, 1) AS INTEGER) AS column_no,
        unnest(raw_names) AS raw_name, unnest(names) AS column_name
    FROM headers)"""

FILE_INTAKE_REPORT = f"""WITH {_PARSED_FILES_CTE},
sizes AS (SELECT file_id, count(*) AS n FROM lines WHERE line_no > 1 GROUP BY file_id),
readable AS (
    SELECT file_id, count(*) AS n,
        {expand_template("count(*) - count(@)", FIELDS, " + ")} AS missing,
        {expand_template(f"count(*) FILTER ({_IS_BAD_NUMBER})", MEASURES, " + ")} AS bad
    FROM accepted GROUP BY file_id)
SELECT file_id, file_name, status, coalesce(sizes.n, 0) AS n_lines,
    coalesce(readable.n, 0) AS n_accepted, n_lines - n_accepted AS n_rejected,
    coalesce(missing, 0) AS n_missing_cells, coalesce(bad, 0) AS n_bad_numbers
FROM files LEFT JOIN sizes USING (file_id) LEFT JOIN readable USING (file_id)"""

_TEXTS = ("name", "smiles", "target", "data_quality")
EXPORT_REGISTRY_CSV = f"""
SELECT * REPLACE ({expand_template(f"CASE WHEN @ NOT IN {_NULL_MARKERS} THEN @ END AS @", _TEXTS)})
FROM (SELECT {NAN_AS_NULL} FROM compound_registry)"""
