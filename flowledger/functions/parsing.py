"""Strict parsers for string columns. Unparseable values become null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    length,
    lit,
    ltrim,
    raise_error,
    regexp_extract,
    regexp_substr,
    replace,
    rpad,
    rtrim,
    substring_index,
    upper,
    when,
)

from flowledger.functions.instants import TIME_PATTERN

NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
# A number that would expand to more digits than this fails the job.
MAX_DIGITS = 2**27


def _parse_finite_number(text: Column, pattern: str) -> Column:
    number = regexp_extract(text, pattern, 1).try_cast("double")
    return when(F.abs(number) < math.inf, number)


def parse_amount(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent; '1,250.00' and ' 5' are invalid."""
    return _parse_finite_number(text, rf"^({NUMBER_PATTERN})\z")


def parse_rate(text: Column) -> Column:
    """Parse an exchange rate, which providers may pad with whitespace and wrap in double quotes."""
    return _parse_finite_number(
        text,
        rf'^\p{{IsWhite_Space}}*+"*+\s*+({NUMBER_PATTERN})\s*+"*+\p{{IsWhite_Space}}*+\z',
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format, optionally followed by a time of day."""
    is_valid_format = text.rlike(rf"^(?!0000)\d{{4}}-\d\d-\d\d(?: {TIME_PATTERN})?\z")
    return when(is_valid_format, text.substr(1, 10).try_cast("date"))


def extract_exponent(number: Column) -> Column:
    """Extract a numeric string's exponent, or 0 if it has none. Returns a double to avoid integer overflow."""
    return coalesce(
        regexp_substr(number, lit("(?<=[eE]).+")).try_cast("double"), lit(0.0)
    )


def raise_too_many_digits(number: Column) -> Column:
    return raise_error(
        format_string(f"the number %.60s would take over {MAX_DIGITS:,} digits", number)
    )


def normalize_id(text: Column) -> Column:
    """Normalize ids that a spreadsheet coerced to numbers: '120.0' and '1.2E2' become '120'.

    Ids such as '007', '120.5' and 'CP12' are unchanged. Only string operations are applied to the digits,
    so long ids lose no precision. An id that would expand to more than `MAX_DIGITS` digits fails the job.
    """
    is_float_literal = text.rlike(
        r"^(?=\d*[.eE])(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
    )
    mantissa = substring_index(upper(text), "E", 1)
    significant_digits = rtrim(replace(mantissa, lit(".")), lit("0"))
    integer_length = length(substring_index(mantissa, ".", 1)) + extract_exponent(text)
    return (
        when(~is_float_literal, text)
        .when(significant_digits == "", "0")
        .when(length(significant_digits) > integer_length, text)
        .when(integer_length > MAX_DIGITS, raise_too_many_digits(text))
        .otherwise(
            ltrim(
                rpad(significant_digits, integer_length.try_cast("int"), "0"), lit("0")
            )
        )
    )
