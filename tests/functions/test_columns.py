"""Tests for column expressions, using (input, expected) pairs.

The malformed strings are synthetic.
"""

import datetime as dt

import pytest
from pyspark.sql.functions import lit, transform

from tablecraft.functions import csv_fields, dates, numbers, text

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def check(spark):
    def assert_cases(expression, cases, data_type="string"):
        df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"value {data_type}"
        )
        actual = [row[0] for row in df.select(expression).collect()]
        assert actual == [expected for _, expected in cases]

    return assert_cases


def test_parse_whole_truncates_toward_zero(check):
    cases = [
        ("12", 12),
        ("12.0", 12),
        ("12.75", 12),
        (" 12 ", 12),
        ("-3.9", -3),
        ("+007", 7),
    ]
    check(numbers.parse_whole("value"), cases)


def test_parse_whole_accepts_bigint_range_and_returns_null_on_overflow(check):
    max_bigint = 2**63 - 1
    cases = [
        (f"{max_bigint}.9", max_bigint),
        (str(max_bigint + 1), None),
        (str(-max_bigint - 1), -max_bigint - 1),
        ("0" * 50 + "1", 1),
    ]
    check(numbers.parse_whole("value"), cases)


@pytest.mark.parametrize("parse", [numbers.parse_whole, numbers.parse_decimal])
def test_parsers_accept_only_plain_decimal_notation(check, parse):
    invalid = [
        None,
        "",
        "n/a",
        "1,012",
        "$9",
        "1e3",
        "NaN",
        "2d",
        "12.",
        ".5",
        "7\n",
        "\t7",
        "١٢",
        "- 1",
    ]
    check(parse("value"), [(value, None) for value in invalid])


def test_truncate_to_bigint_returns_null_for_unrepresentable_values(check):
    cases = [
        (7.9, 7),
        (-7.9, -7),
        (NAN, None),
        (INF, None),
        (2.0**63, None),
        (-(2.0**63), -(2**63)),
    ]
    check(numbers.truncate_to_bigint("value"), cases, "double")


def test_nan_and_infinity_become_null(check):
    check(numbers.nan_to_null("value"), [(NAN, None), (INF, INF), (1.5, 1.5)], "double")
    check(
        numbers.finite_or_null("value"),
        [(NAN, None), (-INF, None), (1.5, 1.5)],
        "double",
    )


def test_division_is_floating_point_and_handles_zero_and_null(check):
    check(
        numbers.safe_divide(lit(1), "value"),
        [(4, 0.25), (0, None), (None, None)],
        "bigint",
    )
    check(
        numbers.percentage(lit(2**62), "value"), [(2**62, 100.0), (0, None)], "bigint"
    )


def test_array_quantiles_interpolate(check):
    cases = [([1.0], 1.0), ([0.0, 8.0], 2.0), ([0.0, 1.0, 2.0, 3.0, 40.0], 1.0)]
    check(numbers.sorted_array_quantile("value", 0.25), cases, "array<double>")


def test_substring_before_and_after_use_first_separator(check):
    check(
        text.substring_before("value", ","),
        [("a,b,c", "a"), ("abc", "abc"), (",", ""), (None, None)],
    )
    check(
        text.substring_after("value", ","),
        [("a,b,c", "b,c"), ("abc", None), ("a,", ""), ("", None)],
    )


def test_separators_are_literal(check):
    check(
        text.split_literal("value", "."), [("a.b", ["a", "b"]), ("a..", ["a", "", ""])]
    )
    check(text.split_literal("value", " ", max_cuts=2), [("a  b c", ["a", "", "b c"])])


def test_split_part_from_end_indexes_from_right(check):
    check(
        text.split_part_from_end("value", ",", 2),
        [("a,b,c,d,e", "d"), ("a", None), (",", "")],
    )


def test_recode_preserves_unmapped_values(check):
    check(
        text.recode("value", {"Y": "Yes"}),
        [("Y", "Yes"), ("y", "y"), ("Y ", "Y "), (None, None)],
    )


def test_short_timestamp_parsing_is_strict_and_ignores_session_time_zone(check):
    dst_gap_timestamp = dt.datetime(2019, 3, 10, 2, 30)
    invalid = [
        "02/29/19 10:00",
        "01/01/19 24:00",
        "1/1/19 10:00",
        "01/01/19 10:00 ",
        "01/01/2019 10:00",
    ]
    cases = [
        ("03/10/19 02:30", dst_gap_timestamp),
        ("12/31/99 23:59", dt.datetime(2099, 12, 31, 23, 59)),
    ]
    check(
        dates.parse_short_timestamp("value"),
        cases + [(value, None) for value in invalid],
    )
    truncation_cases = [(dst_gap_timestamp, dt.datetime(2019, 3, 10, 2))]
    check(dates.truncate_to_hour("value"), truncation_cases, "timestamp_ntz")


def test_cutoff_date_is_labelled_after(check):
    cutoff = dt.date(1847, 6, 1)
    cases = [(dt.date(1847, 5, 31), "before"), (cutoff, "after"), (None, None)]
    check(dates.label_period("value", cutoff), cases, "date")


def test_csv_fields_are_unquoted_and_null_tokens_are_null(check):
    many_quotes = '"' * 20_000
    cases = [
        ('a,"b,c","d ""e""", f ', ["a", "b,c", 'd "e"', " f "]),
        (',"",NA,"N/A", NA', [None, None, None, None, " NA"]),
        (f'"{many_quotes}"', [many_quotes[:10_000]]),
    ]
    check(
        transform(csv_fields.extract_raw_fields("value"), csv_fields.field_value), cases
    )


def test_detects_malformed_csv_quoting(check):
    valid = ["", ",", '"a","b"', '""""', '27" Monitor,b', ' "a"']
    malformed = ['"open', '"a"b', '"a" ', 'a,"b""']
    cases = [(line, line in valid) for line in valid + malformed]
    check(
        csv_fields.is_fully_parsed(csv_fields.extract_raw_fields("value"), "value"),
        cases,
    )
