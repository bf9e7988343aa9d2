"""Epoch-millisecond conversions for UTC `timestamp_ntz` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

MS_PER_DAY = 86_400_000
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def to_epoch_ms(timestamp: str) -> Column:
    """Convert a `timestamp_ntz` to UTC epoch milliseconds, rounding down."""
    # Counting from year 1 keeps the dividend positive, so that `div` rounds down.
    ms_since_year_one = (
        f"({timestamp} - timestamp_ntz'0001-01-01') div interval '0.001' second"
    )
    return expr(f"{ms_since_year_one} + unix_date(date'0001-01-01') * {MS_PER_DAY}L")


def date_time_to_epoch_ms(day: str, time: str) -> Column:
    """Combine a date and an HH:MM:SS[.fraction] time into epoch milliseconds; null for any other time format."""
    is_valid_time = col(time).rlike(rf"^{TIME_PATTERN}(?:\.\d+)?\z")
    midnight_ms = expr(f"unix_date(date({day})) * {MS_PER_DAY}L")
    ms_since_midnight = to_epoch_ms(
        f"try_cast('1970-01-01 ' || {time} as timestamp_ntz)"
    )
    return when(is_valid_time, midnight_ms + ms_since_midnight)


def to_utc_date(epoch_ms: str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return expr(
        f"date_from_unix_date(try_cast(floor({epoch_ms} / {MS_PER_DAY}) as int))"
    )


def month_label(day: str) -> Column:
    """Format a date or `timestamp_ntz` as 'YYYY-MM'."""
    return expr(f"substring_index(string(date({day})), '-', 2)")
