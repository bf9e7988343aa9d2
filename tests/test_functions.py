from datetime import date

import pytest
from pyspark.sql.functions import col, format_string, parse_json, struct, variant_get

from flowledger.functions.instants import (
    date_time_to_epoch_ms,
    month_label,
    to_epoch_ms,
    to_utc_date,
)
from flowledger.functions.json_values import json_type, json_to_text, tag_wide_numbers
from flowledger.functions.money import format_flow_label, totals_match, format_pounds
from flowledger.functions.parsing import (
    normalize_id,
    parse_amount,
    parse_date,
    parse_rate,
)
from flowledger.settings import Period, first_of_month
from tests.drops import parse_timestamp, ms


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, frame, configured):
    """Assert that an expression over column `x` maps each input to its expected result in a non-UTC session time zone."""

    def assert_results(expression, cases: dict, data_type: str = "string"):
        spark_conf = {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ansi.enabled": request.param,
        }
        with configured(spark_conf):
            df = frame([(value,) for value in cases], f"x {data_type}").repartition(1)
            assert dict(df.select("x", expression).collect()) == cases

    return assert_results


def test_to_epoch_ms_assumes_utc_and_rounds_down(check):
    cases = {
        parse_timestamp("2025-07-01 00:00:00.999999"): ms("2025-07-01") + 999,
        parse_timestamp("2025-03-09 02:30:00"): ms("2025-03-09 02:30:00"),
        parse_timestamp("2025-11-02 01:30:00"): ms("2025-11-02 01:30:00"),
        parse_timestamp("1969-12-31 23:59:59.999500"): -1,
        None: None,
    }
    check(to_epoch_ms("x"), cases, "timestamp_ntz")


def test_date_time_to_epoch_ms_adds_time_to_start_of_day(check):
    midnight = ms("2025-07-01")
    valid = {
        "00:00:00": 0,
        "23:59:59": 86_399_000,
        "08:09:10.5": 29_350_500,
        "00:00:01.123999": 1_123,
    }
    valid["00:00:01.1239999999999"] = 1_123
    invalid = [
        "24:00:00",
        "10:60:00",
        "10:00:60",
        "9:00:00",
        "10:00",
        "10:00:00.",
        "10:00:00\n",
        " 10:00:00",
        "",
    ]
    cases = {time: midnight + offset for time, offset in valid.items()} | dict.fromkeys(
        [*invalid, None]
    )
    check(date_time_to_epoch_ms("timestamp_ntz'2025-07-01 17:00:00'", "x"), cases)


def test_dates_and_months_ignore_session_time_zone(check):
    check(
        to_utc_date("x"),
        {
            0: date(1970, 1, 1),
            -1: date(1969, 12, 31),
            ms("2025-07-01"): date(2025, 7, 1),
        },
        "bigint",
    )
    check(
        month_label("x"),
        {
            parse_timestamp("2025-07-01"): "2025-07",
            parse_timestamp("2025-12-31 23:59:59"): "2025-12",
        },
        "timestamp_ntz",
    )


def test_period_contains_whole_months(check):
    cases = {
        parse_timestamp("2025-06-30 23:59:59.999999"): False,
        parse_timestamp("2025-07-01"): True,
        parse_timestamp("2025-12-31 23:59:59.999999"): True,
        parse_timestamp("2026-01-01"): False,
        None: None,
    }
    check(Period.of_months("2025-07", "2025-12").contains("x"), cases, "timestamp_ntz")


def test_parse_amount_accepts_only_plain_decimal_numbers(check):
    valid = {"12": 12.0, "-0.5": -0.5, "+1.25E2": 125.0, ".5": 0.5, "5.": 5.0}
    invalid = [
        "1,250.00",
        " 5",
        "5d",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "#VALUE!",
        "",
        None,
    ]
    check(parse_amount(col("x")), valid | dict.fromkeys(invalid))


def test_parse_rate_accepts_padded_and_quoted_values(check):
    valid = dict.fromkeys(["0.5", " 0.5\t", '"0.5"', ' "0.5" ', "5e-1"], 0.5)
    check(
        parse_rate(col("x")),
        valid | dict.fromkeys(["n/a", "", '""', "inf", "0,5", None]),
    )


def test_parse_date_returns_null_for_invalid_dates(check):
    valid = dict.fromkeys(["2024-02-29", "2024-02-29 23:59:59"], date(2024, 2, 29))
    invalid = [
        "2025-02-29",
        "2025-7-1",
        "01/07/2025",
        "2025-07-01T00:00:00",
        "2025-07-01 25:00:00",
        "0000-01-01",
    ]
    check(parse_date(col("x")), valid | dict.fromkeys(invalid))


def test_normalize_id_converts_whole_numbers_to_digit_strings(check):
    normalized = {
        "120.0": "120",
        "1.2E2": "120",
        "1200e-1": "120",
        "0.0": "0",
        "0e-5": "0",
        "0E1000000": "0",
        "0.0e" + "9" * 400: "0",
        "1E1000000": "1" + "0" * 1_000_000,
        "00.012E3": "12",
        "1E40": "1" + "0" * 40,
        "1.5E400": "15" + "0" * 399,
        "1.1000000018E10": "11000000018",
        "9007199254740993123.00": "9007199254740993123",
    }
    unchanged = [
        "007",
        "120.5",
        "1.25E1",
        "120.00000000000000000001",
        "CP12",
        "1E",
        "1e-99999999999",
        " 120.0",
        None,
    ]
    check(normalize_id(col("x")), normalized | {text: text for text in unchanged})


def test_number_too_large_to_expand_raises_error_with_its_value(check):
    variant_col = variant_get(
        parse_json(tag_wide_numbers(format_string("[%s]", "x"))), "$[0]", "variant"
    )
    for expression in (normalize_id(col("x")), json_to_text(variant_col)):
        with pytest.raises(Exception, match="the number 1e99999999999 would take over"):
            check(expression, {"1e99999999999": None})


def test_json_values_serialize_to_canonical_text(check):
    cases = {
        '"12"': ("string", "12"),
        '"1.0 \\u00e9"': ("string", "1.0 é"),
        "12": ("number", "12"),
        "12.50": ("number", "12.5"),
        "3.0": ("number", "3"),
        "1e3": ("number", "1000"),
        "-1.5e-7": ("number", "-0.00000015"),
        "1.25e21": ("number", "1250000000000000000000"),
        "true": ("boolean", "true"),
        "null": ("null", None),
        None: ("null", None),
        '[1, "a b", null]': ("array", '[1,"a b",null]'),
        '{"b": 2e1, "a": {"z": "1E5 \\"2.0\\"", "y": 0.05}}': (
            "object",
            '{"a":{"y":0.05,"z":"1E5 \\"2.0\\""},"b":20}',
        ),
    }
    check(struct(json_type(parse_json("x")), json_to_text(parse_json("x"))), cases)


def test_format_pounds_rounds_half_to_even(check):
    cases = {
        1234567.4: "£1,234,567",
        2.5: "£2",
        3.5: "£4",
        2.5000000001: "£2",
        2.500001: "£3",
        -5.0: "£-5",
        -0.2: "£0",
    }
    check(format_pounds("x"), cases, "double")
    check(
        format_flow_label("x * 1000", "x", "x / 2"),
        {1415: "£1,415,000 · 1415 txns · £708 fee"},
        "bigint",
    )


def test_totals_match_compares_counts_exactly_and_amounts_within_tolerance():
    assert totals_match(26e9 + 1, 26e9) and totals_match(0.0005, 0.0)
    assert not totals_match(100.01, 100.0)
    assert not totals_match(10**12 + 1, 10**12)


def test_month_arguments_accept_three_formats_and_reject_invalid_values():
    assert {
        first_of_month(month) for month in (date(2025, 9, 17), "2025-09", "2025-09-01")
    } == {date(2025, 9, 1)}
    for month in ("2025-9", "2025-09-17", "2025-13"):
        with pytest.raises(ValueError):
            first_of_month(month)
    with pytest.raises(ValueError, match="before it starts"):
        Period.of_months("2025-08", "2025-07")
