"""Edge case tests for column expressions."""

import math
import random
import sys
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, transform

from assaymill.functions import druglikeness
from assaymill.functions.cells import (
    missing_as_null,
    parse_number,
    split_cells,
    unquote,
)
from assaymill.functions.numeric import (
    cut,
    log_bucket,
    ceil_to_multiple,
    round_to,
    student_t_p_value,
)
from assaymill.functions.text import (
    has_content,
    record_id,
    record_number,
    standard_name,
)
from assaymill.functions.time import utc_date
from tests.compare import collect_tuples
from tests.tables import INF, NAN, BASE_TIMESTAMP, make_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to ``values`` of type ``sql_type``."""

    def apply_function(function, sql_type, values):
        df = make_df(spark, f"x {sql_type}", [(value,) for value in values])
        return [result for (result,) in collect_tuples(df.select(function(col("x"))))]

    return apply_function


@pytest.fixture
def check(evaluate):
    """Return a helper asserting that a function maps each key of ``cases`` to its value."""

    def assert_cases(function, sql_type, cases):
        assert evaluate(function, sql_type, cases) == list(cases.values())

    return assert_cases


def test_rounds_half_away_from_zero_despite_floating_point_error(check):
    cases = {0.285: 0.29, 1.005: 1.01, -2.675: -2.68}
    cases |= {0.1 + 0.2 - 0.295: 0.01, 0.00499999999999: 0.01}
    check(
        lambda x: round_to(x, 2), "double", cases | {1e300: 1e300, INF: INF, None: None}
    )


def test_cut_assigns_boundary_values_to_lower_bin(check):
    cases = {
        -INF: None,
        -1e300: "a",
        7.0: "a",
        7.0000001: "b",
        8.0: "b",
        INF: "c",
        NAN: None,
    }
    check(lambda x: cut(x, [7.0, 8.0], "abc"), "double", cases)


def test_cut_requires_ascending_edges_and_matching_labels(spark):
    for edges, labels in [([2, 1], "abc"), ([1, 1], "abc"), ([1, 2], "ab")]:
        with pytest.raises(ValueError):
            cut(col("x"), edges, labels)


def test_ceil_to_multiple_rounds_up_and_preserves_exact_multiples(check):
    cases = {
        500.0: 500.0,
        500.01: 525.0,
        -0.1: 0.0,
        -25.0: -25.0,
        1e-320: 25.0,
        2.5e30: 2.5e30,
    }
    check(lambda x: ceil_to_multiple(x, 25.0), "double", cases)


def test_log_bucket_is_monotonic(evaluate):
    positive = [5e-324, 1e-300, 0.5, 1.0, 1.001, 7.0, 1e300, sys.float_info.max, INF]
    values = [*(-value for value in reversed(positive)), -0.0, 0.0, *positive]
    buckets = evaluate(lambda x: log_bucket(x, 100), "double", values)
    assert buckets == sorted(buckets)
    assert (
        buckets.count(0) == 2
        and buckets.count(buckets[0]) == buckets.count(buckets[-1]) == 1
    )


def test_p_values_match_closed_form_solutions(evaluate):
    t_stats = [0.0, 0.3, -1.96, 12.0]
    for dof, p_value in [
        (1.0, lambda t: 1 - 2 / math.pi * math.atan(t)),
        (2.0, lambda t: 1 - t / math.sqrt(2 + t * t)),
        (1e13, lambda t: math.erfc(t / math.sqrt(2))),
    ]:
        actual = evaluate(lambda x: student_t_p_value(x, lit(dof)), "double", t_stats)
        assert actual == pytest.approx([p_value(abs(t)) for t in t_stats], abs=2e-7)


def test_has_content_matches_python_strip(evaluate):
    texts = ["", " a", "~ ", "\t\n \xa0", *map(chr, range(0x3100)), "\ufeff"]
    expected = [bool(text.strip()) for text in texts]
    assert evaluate(has_content, "string", [*texts, None]) == [*expected, False]


def test_standard_names_are_lower_case_and_untrimmed(check):
    cases = {"pIC50": "pic50", " Lot No ": "_lot_no_", "": ""}
    cases |= {"Ä\tB (%)": "ä\tb_(%)", "ΟΔΟΣ": "οδος"}
    check(standard_name, "string", cases)


def test_record_ids_are_zero_padded_without_truncation(check):
    check(
        record_id,
        "long",
        {1: "MOL_0001", 9999: "MOL_9999", 10**12: "MOL_1000000000000"},
    )
    malformed = dict.fromkeys(
        ["mol_1", "MOL_", "MOL_1\n", "MOL_\u0665", "MOL_" + "1" * 19]
    )
    check(record_number, "string", {"MOL_0042": 42, **malformed})


def test_dates_are_extracted_in_utc(check):
    before_midnight = BASE_TIMESTAMP - timedelta(microseconds=1)
    check(
        utc_date,
        "timestamp",
        {BASE_TIMESTAMP: date(2024, 1, 1), before_midnight: date(2023, 12, 31)},
    )


def test_parse_number_accepts_only_decimals_and_infinities(check):
    valid = {
        "7": 7.0,
        " 7. ": 7.0,
        ".5": 0.5,
        "4.1E+02": 410.0,
        "-1e-3": -0.001,
        "+iNf": INF,
    }
    invalid = dict.fromkeys(
        [">10", "7,25", "5d", "0x1p3", "NAN", "1e", ".", "\t7", "7\n", "- 1", "٥"]
    )
    check(parse_number, "string", valid | invalid | {" -Infinity ": -INF})


def test_null_markers_require_exact_match(check):
    markers = dict.fromkeys(["", "NA", "#N/A N/A", "<NA>", "-1.#QNAN", "None"])
    check(
        missing_as_null,
        "string",
        markers | {text: text for text in (" NA", "Na", "none", " ")},
    )


def reference_parse_csv_line(line):
    """Parse a CSV line into cells with a state machine. Return None for malformed quoting."""
    cells, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            cells[-1] += character.strip('"')
        elif character == ",":
            cells, state = [*cells, ""], "start"
        elif state == "start" and character == '"':
            state = "quoted"
        elif state == "closed" and character != '"':
            return None
        else:
            cells[-1] += character
            state = "quoted" if state == "closed" else "plain"
    return None if state == "quoted" else cells


def test_split_cells_matches_reference_parser(evaluate):
    # Generate random lines, many of them intentionally malformed.
    rng = random.Random(1)
    lines = [
        "".join(rng.choices('"",,a \\é\r', k=rng.randrange(9))) for _ in range(3000)
    ]
    lines += ['"' + 'a""' * 20_000 + '",b', '"a",' * 5_000]
    actual = evaluate(lambda x: transform(split_cells(x), unquote), "string", lines)
    assert actual == [reference_parse_csv_line(line) for line in lines]


def test_druglikeness_fields_match_hand_computed_results(spark):
    cases = {
        (8.0, 5.0, -4.0, 500.0, 10, 5): (
            0,
            1,
            8 * 1.37 / 500 * 1000,
            "Poorly Soluble",
            "Moderate",
        ),
        (9.0, 5.01, -6.0, 685.0, 11, 6): (
            4,
            0,
            9.0 * 1.37 / 685 * 1000,
            "Insoluble",
            "High",
        ),
        (7.0, INF, -1.99, 0.0, 0, 0): (1, 0, None, "Soluble", "Low"),
        (INF, 0.0, -2.0, 1.0, 0, 0): (0, 1, None, "Moderately Soluble", "High"),
        (None,) * 6: (0, 1, None, None, None),
    }
    schema = "pic50 double, logp double, logs double, mw double, hba int, hbd int"
    df = make_df(spark, schema, cases)
    assert collect_tuples(df.select(*druglikeness.derived_fields().values())) == list(
        cases.values()
    )
