"""Tests for row-level expressions on typical values and edge cases."""

from decimal import Decimal

import pytest

from channelbook.functions import dates, labels, numbers, sql, text
from channelbook.settings.verticals import LABELS
from tests.support import day, table


def check(spark, data_type, expression, cases):
    rows = (
        table(spark, f"x {data_type}", zip(cases)).selectExpr("x", expression).collect()
    )
    assert dict(rows) == cases


def test_only_exact_null_markers_become_null(spark):
    unchanged = {value: value for value in (" ", "Null", "none", "NA ", "0")}
    check(
        spark,
        "string",
        text.missing_as_null("x"),
        {**dict.fromkeys(text.NULL_MARKERS), **unchanged},
    )


def test_numeric_campaign_accepts_only_unicode_digits(spark):
    non_numeric = dict.fromkeys(
        ["1.0", "-1", "", " 1", "12\n", "²", "12a", None], False
    )
    check(
        spark,
        "string",
        text.is_numeric_campaign("x"),
        {"123": True, "۱۲۳": True, **non_numeric},
    )


def test_normalize_phone_keeps_last_ten_characters(spark):
    # These phone numbers are synthetic.
    cases = {
        "+9991234567890": "1234567890",
        "01234567890 ": "234567890 ",
        "12": "12",
        None: None,
    }
    check(spark, "string", text.normalize_phone("x"), cases)


def test_tag_and_prefix_matching_is_case_insensitive_and_false_for_null(spark):
    cases = {"SLIH-Affiliates": True, "other": False, None: False}
    check(spark, "string", text.tag_contains("lower(x)", "Affiliate"), cases)
    check(
        spark, "string", text.code_starts_with(text.normalize_code("x"), "Slih"), cases
    )


def test_parse_amount(spark):
    invalid = dict.fromkeys(
        ["", "abc", "1.234", "1e3", "+5", "(5)", "5.", "1" * 13, "۵", None]
    )
    valid = {
        "1,200": 1200,
        " -640.50 ": Decimal("-640.5"),
        ", 7": 7,
        "9" * 12: int("9" * 12),
    }
    check(spark, "string", numbers.parse_amount("x"), {**valid, **invalid})


def test_parse_iso_date_returns_null_for_invalid_or_malformed_dates(spark):
    invalid = [
        "2023-02-29",
        "2023-8-5",
        " 2023-08-05",
        "2023-08-05\n",
        "0000-01-01",
        "2023",
        None,
    ]
    cases = {"2024-02-29": day("2024-02-29"), **dict.fromkeys(invalid)}
    check(spark, "string", dates.parse_iso_date("x"), cases)


def test_parse_timestamp_preserves_wall_clock_time(spark):
    iso = {
        "2023-03-12T02:30:00+03:00": "2023-03-12 02:30:00",
        "2023-07-01": "2023-07-01 00:00:00",
    }
    check(spark, "string", f"string({dates.parse_timestamp('x')})", iso)
    day_first = dates.parse_timestamp("x", "dd/MM/yyyy HH:mm")
    check(
        spark,
        "string",
        f"string({day_first})",
        {"02/07/2023 09:05": "2023-07-02 09:05:00"},
    )


def test_has_discount_is_true_for_null(spark):
    check(spark, "int", numbers.has_discount("x"), {0: False, -1: True, None: True})


def test_ratios_handle_zero_denominators_and_nulls(spark):
    check(spark, "int", numbers.safe_ratio("6", "x"), {4: 1.5, 0: 0, None: None})
    check(spark, "int", numbers.safe_ratio("x", "0"), {4: 0, None: None})
    check(spark, "int", numbers.ratio("6", "x"), {4: 1.5, 0: None})


def test_truncate_units_rounds_toward_zero_with_float_tolerance(spark):
    cases = {10.9: 10, -10.9: -10, 41.9999999: 42, 41.99999: 41, 1e30: 1e30, None: None}
    check(spark, "double", numbers.truncate_units("x"), cases)


def test_format_plain_number_preserves_precision(spark):
    cases = {
        6.2e7: "62000000",
        -12345678.123456789: "-12345678.12345679",
        0.5: "0.5",
        None: None,
    }
    check(spark, "double", numbers.format_plain_number("x"), {**cases, 1e40: "1.0E40"})


@pytest.mark.parametrize(
    "value",
    ["it's", "back\\slash\\", "') OR true --", "${env:HOME}", "a\nb", 1e-9, True, None],
)
def test_sql_literal_round_trip(spark, value):
    assert spark.sql(f"SELECT {sql.literal(value)}").first()[0] == value


def test_label_bitmask_round_trip(spark):
    decode_expr = labels.decode_label_mask(
        f"({labels.label_bit('x')} | {labels.LABEL_BITS['crm']})"
    )
    check(
        spark,
        "string",
        decode_expr,
        {label: sorted({label, "crm"}) for label in LABELS},
    )
