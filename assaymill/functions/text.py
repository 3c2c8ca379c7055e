"""String expressions for blank values, name normalization and record IDs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    reflect,
    regexp_extract,
    replace,
    translate,
    trim,
    when,
)

# Matches any character except Unicode whitespace and the four ASCII separator control characters.
_VISIBLE_CHARACTER = r"[^\p{IsWhite_Space}\x1c-\x1f]"

# Record ID format: the prefix and the minimum number of digits that follow it.
RECORD_ID_PREFIX = "MOL_"
RECORD_ID_DIGITS = 4


def has_content(text: Column) -> Column:
    """Return false for null, empty or whitespace-only text and true otherwise, never null."""
    # Fast path: most values start with a printable ASCII character and skip the regex.
    return text.isNotNull() & (text.between("!", "~") | text.rlike(_VISIBLE_CHARACTER))


def blank_as_null(text: Column) -> Column:
    """Replace empty and whitespace-only strings with null."""
    return when(has_content(text), text)


def lower_case(text: Column) -> Column:
    """Lowercase ``text`` using locale-independent Unicode rules."""
    # Avoid lower() for ASCII: its first call builds Unicode tables, taking seconds per executor.
    is_ascii = octet_length(text) == length(text)
    ascii_lowered = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, ascii_lowered).otherwise(lower(text))


def spelling(text: Column) -> Column:
    """Normalize ``text`` for comparison by trimming spaces and lowercasing."""
    return lower_case(trim(text))


def compound_key(name: Column) -> Column:
    """Build a match key: trim, lowercase, replace non-breaking hyphens and apply Unicode NFC."""
    normalized = replace(spelling(name), lit("\u2011"), lit("-"))
    # Spark has no built-in NFC normalization, so call its bundled ICU library.
    composed = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), normalized, lit(False)
    )
    return when(octet_length(name) != length(name), composed).otherwise(normalized)


def standard_name(name: Column) -> Column:
    """Lowercase a column name and replace each space with an underscore, without trimming."""
    return replace(lower_case(name), lit(" "), lit("_"))


def record_id(number: Column) -> Column:
    """Format ``number`` as a zero-padded record ID. Longer numbers are not truncated."""
    digits = number.cast("string")
    padded = when(number < 10**RECORD_ID_DIGITS, lpad(digits, RECORD_ID_DIGITS, "0"))
    return concat(lit(RECORD_ID_PREFIX), padded.otherwise(digits))


def record_number(identifier: Column) -> Column:
    """Extract the number from a record ID, or return null if the format does not match."""
    pattern = rf"\A{RECORD_ID_PREFIX}([0-9]{{1,18}})\z"
    return nullif(regexp_extract(identifier, pattern, 1), lit("")).cast("long")
