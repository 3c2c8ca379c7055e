"""Column expressions for parsing submitted CSV lines into cells.

Spark's CSV reader silently repairs malformed quoting, supports only one null marker and parses
``5d`` as a number. These errors must be reported to the laboratories, so lines are parsed with
regexes instead. Possessive quantifiers keep matching linear-time and avoid stack overflows on long
lines.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Null markers written by spreadsheets and DataFrame libraries.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_CELL_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_CELL_PATTERN})(?:,(?:{_CELL_PATTERN}))*+\z"
_NUMBER_PATTERN = (
    r"\A *+[+-]?+"
    r"(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|(?i:infinity|inf))"
    r" *+\z"
)


def split_cells(line: Column) -> Column:
    """Split ``line`` into cells, preserving quotes. Return null if the quoting is malformed."""
    quoted_cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CELL_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), quoted_cells
    )


def unquote(cell: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a cell from :func:`split_cells`."""
    inner = substring(cell, 2, length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def missing_as_null(text: Column) -> Column:
    """Replace values that exactly match one of ``MISSING_MARKERS`` with null."""
    return when(~text.isin(*MISSING_MARKERS), text)


def parse_number(text: Column) -> Column:
    """Parse a decimal number or infinity as a double. Return null for any other input."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
