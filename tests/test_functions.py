"""Tests for column expressions using hand-picked values. All phone numbers are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException

from martwright.functions.dates import date_key, to_date_key, first_on_or_after
from martwright.functions.money import line_totals
from martwright.functions.numbers import parse_count, percent, truncated_average
from martwright.functions.phones import (
    clean_phone,
    format_phone,
    phone_validation_status,
)
from martwright.functions.text import (
    ascii_lower,
    contains_ignoring_case,
    equals_ignoring_case,
)

LINE_SCHEMA = "quantity int, unit_price decimal(18,2), tax_rate decimal(18,3)"


@pytest.fixture
def check(spark):
    """Return an assertion helper; each case lists input values followed by expected outputs."""

    def check_cases(schema, expressions, cases):
        input_df = spark.createDataFrame(
            [case[: -len(expressions)] for case in cases], schema
        )
        assert [
            tuple(row) for row in input_df.select("*", *expressions).collect()
        ] == cases

    return check_cases


def test_parse_count_parses_integers_with_blank_as_zero_and_invalid_as_null(check):
    cases = [
        (" 12 ", 12),
        ("+4", 4),
        ("-3", -3),
        ("0" * 20 + "7", 7),
        ("", 0),
        ("  ", 0),
    ]
    cases += [
        (text, None)
        for text in (None, "12.0", "1,250", "1e3", "\t5", "5\n", "2147483648")
    ]
    check("text string", [parse_count("text")], cases)


def test_percent_is_null_for_zero_denominator_or_null_input(check):
    cases = [(50, 200.0, 25.0), (1, 0.0, None), (None, 2.0, None)]
    check("part int, whole double", [percent("part", "whole")], cases)


@pytest.mark.parametrize(
    ("values", "average"),
    [
        ([30, 31], 30),
        ([-3, 0], -1),
        ([2**31 - 1] * 3, 2**31 - 1),
        ([None], None),
        ([5, None], 5),
    ],
)
def test_averages_truncate_toward_zero(spark, values, average):
    df = spark.createDataFrame([(value,) for value in values], "value int")
    assert df.agg(truncated_average("value")).first()[0] == average


def test_totals_round_to_six_places_and_then_to_cents(check):
    cases = [
        (3, "1.15", "15", "3.45", "3.97"),
        (1, "0.10", "5", "0.10", "0.11"),
        (-1, "0.10", "5", "-0.10", "-0.11"),
        (1, "499.96", "0.001", "499.96", "499.97"),
        (1, "9999999999999999.99", "0", "9999999999999999.99", "9999999999999999.99"),
    ]
    decimal_cases = [(quantity, *map(Decimal, amounts)) for quantity, *amounts in cases]
    check(LINE_SCHEMA, list(line_totals().values()), decimal_cases)


def test_line_totals_raise_on_overflow(spark):
    line_df = spark.createDataFrame(
        [(2, Decimal("9999999999999999.99"), Decimal(0))], LINE_SCHEMA
    )
    with pytest.raises(ArithmeticException):
        line_df.withColumns(line_totals()).collect()


def test_date_keys(check):
    leap_day = date(2024, 2, 29)
    check("day date", [date_key("day")], [(leap_day, 20240229), (None, None)])
    assert to_date_key(leap_day) == 20240229


def test_date_maps_to_first_candidate_on_or_after_it(check):
    first = date(2024, 1, 10)
    second = date(2024, 2, 1)
    cases = [(date(1999, 1, 1), first), (first, first), (date(2024, 1, 11), second)]
    cases += [(second, second), (date(2024, 2, 2), None), (None, None)]
    check("day date", [first_on_or_after("day", [first, second])], cases)


def test_matching_ignores_only_ascii_case_and_has_no_wildcards(check):
    expressions = [
        contains_ignoring_case("text", "k%'."),
        equals_ignoring_case("text", "é", "a_"),
    ]
    cases = [
        ("OK%'.", True, False),
        ("\N{KELVIN SIGN}%'.", False, False),
        ("kx'y", False, False),
        ("A_", False, True),
        ("A_\n", False, False),
        ("ab", False, False),
        ("É", False, False),
    ]
    check("text string", expressions, cases)
    check("text string", [ascii_lower("text")], [("ÉLAN", "Élan")])


def test_phone_validation_checks_for_letters_before_cleaning(check):
    cases = [
        ("(202) 555-0101", "CELL", "2025550101", "usable"),
        ("202/555*0104", "home", "2025550104", "usable"),
        ("202.555.01", "CELL", "202.555.01", "usable"),
        ("2025550103x", "CELL", "2025550103", "letter"),
        ("2025550103 CA-lls", "CELL", "2025550103", "letter"),
        ("1-202-555-0106", "CELL", "12025550106", "length"),
        ("\t", "CELL", "\t", "length"),
        ("  ", "CELL", "", "blank"),
        (None, "HOME", None, "blank"),
        ("2025550105", "CELL ", "2025550105", "type"),
        (None, None, None, "type"),
    ]
    expressions = [clean_phone("phone"), phone_validation_status("phone", "kind")]
    check("phone string, kind string", expressions, cases)
    check(
        "phone string",
        [format_phone("phone")],
        [("2025550101", "202-555-0101"), (None, None)],
    )
