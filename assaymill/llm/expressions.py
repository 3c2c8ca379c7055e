"""Column expressions for text, arrays and spans. All scale linearly with input size."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    collect_list,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    when,
)

# Matches a run of characters other than ASCII whitespace.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches a run of Unicode letters, including combining marks.
LETTER_TOKEN_PATTERN = r"\p{L}[\p{L}\p{M}]*"

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An expression referenced directly inside a lambda is re-evaluated for every array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def find_all(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern`` in ``text``, treating null text as empty."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, which is empty unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def map_sliding_windows(
    values: Column, window_size: int, func: Callable[..., Column]
) -> Column:
    """Apply ``func`` to each sliding window of ``window_size`` consecutive ``values``."""
    if window_size == 1:
        return values
    return bind(
        values,
        lambda items: transform(
            indices(size(items) - (window_size - 1)),
            lambda start: func(
                *(items[start + offset] for offset in range(window_size))
            ),
        ),
    )


def merge_spans(start_col: str = "start", stop_col: str = "stop") -> Column:
    """Aggregate half-open intervals into a sorted array, merging overlapping and adjacent ones.

    With starts and stops sorted independently, a merged span ends wherever
    ``stops[i] < starts[i + 1]``.
    """

    def merge(starts: Column, stops: Column) -> Column:
        true_lit = lit(True)
        merged_starts = F.filter(
            starts, lambda pos, i: coalesce(pos > get(stops, i - 1), true_lit)
        )
        merged_stops = F.filter(
            stops, lambda pos, i: coalesce(pos < get(starts, i + 1), true_lit)
        )
        return arrays_zip(merged_starts, merged_stops).cast(SPANS_TYPE)

    all_starts, all_stops = (
        sort_array(collect_list(name)) for name in (start_col, stop_col)
    )
    return bind(
        all_starts, lambda starts: bind(all_stops, lambda stops: merge(starts, stops))
    )


def spans_or_empty(spans: Column | str) -> Column:
    """Return ``spans``, or an empty array if it is null."""
    return coalesce(spans, array().cast(SPANS_TYPE))


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of ``spans``, which must be disjoint."""
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, span: acc + span["stop"] - span["start"])
