"""Parse submitted CSV files into typed rows and quarantine anything that cannot be parsed.

``files`` has the columns file_id, file_name and body. Each header is parsed once per file. Its
status and the positions of the ten fields are attached to each line as a small ``layout`` struct,
so every line can be parsed independently in any partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from assaymill.functions.cells import (
    missing_as_null,
    parse_number,
    split_cells,
    unquote,
)
from assaymill.functions.numeric import sum_columns, any_of, indicator
from assaymill.functions.text import standard_name
from assaymill.operators.columns import alias_columns
from assaymill.schemas import FIELDS, INGESTED_ROWS, MEASURES

STATUS_OK = "ok"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"
FILE_SCOPE = "file"
LINE_SCOPE = "line"

# Files above this size are repartitioned across tasks in chunks of _LINES_PER_CHUNK lines.
_LARGE_FILE_BYTES = 2**20
_LINES_PER_CHUNK = 1000


def parse_headers(files: DataFrame) -> DataFrame:
    """Return one row per header cell: its normalized name and whether it collides or is known."""

    def build_cell_struct(name: Column, index: Column) -> Column:
        cell = {
            "column_name": standard_name(name),
            "column_no": index + 1,
            "raw_name": name,
        }
        return struct(alias_columns(cell))

    # Sort by normalized name so that colliding cells are adjacent.
    cells = sort_array(
        transform(_parse_header_names(_first_line(col("body"))), build_cell_struct)
    )
    name = col("cell.column_name")
    collides = any_of(
        name.eqNullSafe(get("cells", col("place") + offset)["column_name"])
        for offset in (-1, 1)
    )
    return (
        files.select("file_id", cells.alias("cells"))
        .select("file_id", "cells", posexplode_outer("cells").alias("place", "cell"))
        .filter(isnotnull("place"))
        .select(
            "file_id",
            "cell.column_no",
            "cell.raw_name",
            name,
            collides.alias("collides"),
            name.isin(*FIELDS).alias("is_known"),
        )
    )


def with_layout(files: DataFrame, header: Column) -> DataFrame:
    """Add a ``layout`` struct with the file's status, column count and field positions."""
    names = col("_names")
    required = array([lit(field) for field in FIELDS])
    status = (
        when(names.isNull(), "no_header")
        .when(size(array_distinct(names)) < size(names), "names_collide")
        .when(size(array_except(required, names)) > 0, "columns_missing")
        .otherwise(STATUS_OK)
    )
    positions = transform(
        required, lambda field: (array_position(names, field) - 1).cast("int")
    )
    layout = struct(
        status.alias("status"),
        size(names).alias("n_columns"),
        positions.alias("places"),
    )
    return (
        files.withColumn(
            "_names", transform(_parse_header_names(header), standard_name)
        )
        .withColumn("layout", layout)
        .drop("_names")
    )


def split_into_lines(files: DataFrame) -> DataFrame:
    """Explode ``files`` into (file_id, file_name, layout, line_no, line); the header is line 1.

    Bodies are read once, and large files are repartitioned to avoid skew. If ``files`` has a
    ``size_bytes`` column, as in the raw zone, Parquet predicate pushdown separates large files from
    small ones, which are parsed without a shuffle. Otherwise separating them would require a second
    scan, so all lines are repartitioned.
    """

    def explode_lines(df: DataFrame) -> DataFrame:
        text = replace("body", lit("\r\n"), lit("\n"))
        lines = posexplode(split(text, "\n")).alias("line_no", "line")
        return (
            with_layout(df, _first_line(col("body")))
            .select("file_id", "file_name", "layout", lines)
            .withColumn("line_no", col("line_no").cast("long") + 1)
        )

    chunk_id = floor(col("line_no") / _LINES_PER_CHUNK)
    if "size_bytes" not in files.columns:
        return explode_lines(files).repartition("file_id", chunk_id)
    is_large = col("size_bytes") > _LARGE_FILE_BYTES
    repartitioned = explode_lines(files.filter(is_large)).repartition(
        "file_id", chunk_id
    )
    return explode_lines(files.filter(~is_large)).unionByName(repartitioned)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate ``lines`` in one pass, tagging each result with an ``outcome``.

    An accepted line produces a typed row. An unusable file, an unparseable line and a malformed
    number each produce a quarantine entry (field, reason, raw_text). A row with a malformed number
    is still accepted.
    """
    field, fault = col("field"), col("fault")
    bad_numbers = {measure: _is_bad_number(measure) for measure in MEASURES}
    scope = when(col("line_no") == 1, FILE_SCOPE).otherwise(LINE_SCOPE)
    entries = (
        when(fault.isNotNull(), array(scope))
        .when(
            any_of(bad_numbers.values()),
            array(
                lit(ACCEPTED), *(when(bad, name) for name, bad in bad_numbers.items())
            ),
        )
        .otherwise(array(lit(ACCEPTED)))
    )
    cell_text = coalesce(
        *(when(field == name, col(f"{name}_text")) for name in MEASURES)
    )
    is_quarantined = field != ACCEPTED
    # Keep the data lines of usable files and only the header of unusable ones.
    is_relevant = when(_is_usable_file(), _is_data_line()).otherwise(
        col("line_no") == 1
    )
    return (
        _parse_lines(lines.filter(is_relevant))
        .withColumn("field", explode(entries))
        .filter(field.isNotNull())
        .select(
            *INGESTED_ROWS.names,
            when(is_quarantined, field).alias("field"),
            when(is_quarantined, coalesce(fault, lit("bad_number"))).alias("reason"),
            when(is_quarantined, coalesce(cell_text, "line")).alias("raw_text"),
            when(is_quarantined, QUARANTINED).otherwise(ACCEPTED).alias("outcome"),
        )
    )


def select_accepted_rows(outcomes: DataFrame) -> DataFrame:
    """Select the accepted, typed rows from the output of :func:`validate_lines`."""
    return outcomes.filter(col("outcome") == ACCEPTED).select(INGESTED_ROWS.names)


def select_quarantine_entries(outcomes: DataFrame) -> DataFrame:
    """Select the quarantine entries from :func:`validate_lines`, with location and raw text."""
    quarantined = outcomes.filter(col("outcome") == QUARANTINED)
    return quarantined.select("file_id", "line_no", "field", "reason", "raw_text")


def intake_report(lines: DataFrame) -> DataFrame:
    """Report each file's status, line counts, and missing or malformed cells in accepted lines."""
    is_accepted = _is_data_line() & isnull("fault")
    text_columns = [f"{field}_text" if field in MEASURES else field for field in FIELDS]
    n_missing = sum_columns(indicator(isnull(name)) for name in text_columns)
    n_bad = sum_columns(indicator(_is_bad_number(measure)) for measure in MEASURES)
    return (
        _parse_lines(lines)
        .groupBy("file_id", "file_name", col("layout.status").alias("status"))
        .agg(
            count_if(_is_data_line()).alias("n_lines"),
            count_if(is_accepted).alias("n_accepted"),
            count_if(_is_data_line() & ~is_accepted).alias("n_rejected"),
            F.sum(when(is_accepted, n_missing).otherwise(0)).alias("n_missing_cells"),
            F.sum(when(is_accepted, n_bad).otherwise(0)).alias("n_bad_numbers"),
        )
    )


def _first_line(body: Column) -> Column:
    line = substring_index(body, "\n", 1)
    return when(body.contains("\n"), regexp_replace(line, r"\r\z", "")).otherwise(line)


def _parse_header_names(header: Column) -> Column:
    """Split a header into unquoted names; return null if it is empty or has malformed quoting."""
    content = regexp_replace(header, r"\A\x{FEFF}", "")
    return when(content != "", transform(split_cells(content), unquote))


def _is_usable_file() -> Column:
    return col("layout.status") == STATUS_OK


def _is_data_line() -> Column:
    return (col("line_no") > 1) & (col("line") != "")


def _is_bad_number(measure: str) -> Column:
    return isnotnull(f"{measure}_text") & isnull(measure)


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Add the ten parsed fields, the source text of each measure and the line-level ``fault``."""
    cells = col("cells")
    positions = col("layout.places")
    fault = (
        when(~_is_usable_file(), col("layout.status"))
        .when(cells.isNull(), "broken_quoting")
        .when(size(cells) > col("layout.n_columns"), "too_many_cells")
    )
    raw_fields = {
        field: get(cells, positions[index]) for index, field in enumerate(FIELDS)
    }
    return (
        lines.withColumn("cells", when(_is_usable_file(), split_cells(col("line"))))
        .select(*lines.columns, fault.alias("fault"), *alias_columns(raw_fields))
        .withColumns({field: unquote(col(field)) for field in FIELDS})
        .withColumns({field: missing_as_null(col(field)) for field in FIELDS})
        .withColumnsRenamed({measure: f"{measure}_text" for measure in MEASURES})
        .withColumns(
            {measure: parse_number(col(f"{measure}_text")) for measure in MEASURES}
        )
    )
