"""Run settings: the reporting period and how invalid rows are handled."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from flowledger.errors import DataQualityError, UsageError

BASE_CURRENCY = "GBP"


def first_of_month(month: date | str) -> date:
    """Return the first day of a month given as a date, 'YYYY-MM' or 'YYYY-MM-01'."""
    if isinstance(month, date):
        return date(month.year, month.month, 1)
    match = re.fullmatch(r"(\d{4})-(0[1-9]|1[0-2])(?:-01)?", month)
    if not match:
        raise UsageError(f"a month is a date, 'YYYY-MM' or 'YYYY-MM-01', not {month!r}")
    return date(int(match[1]), int(match[2]), 1)


@dataclass(frozen=True)
class Period:
    """A range of whole calendar months, from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    @classmethod
    def of_months(cls, first: date | str, last: date | str) -> Period:
        """Build the period from the start of month `first` to the end of month `last`."""
        start = first_of_month(first)
        last_month = first_of_month(last)
        if last_month < start:
            raise UsageError(
                f"the period ends ({last_month:%Y-%m}) before it starts ({start:%Y-%m})"
            )
        return cls(
            start,
            date(
                last_month.year + last_month.month // 12, last_month.month % 12 + 1, 1
            ),
        )

    @property
    def last_month(self) -> date:
        return first_of_month(self.end - date.resolution)

    def contains(self, column: str) -> Column:
        """Return whether a date or TIMESTAMP_NTZ column falls within the period, or null for null input."""
        return expr(f"{column} >= date'{self.start}' and {column} < date'{self.end}'")


DEFAULT_PERIOD = Period.of_months("2025-07", "2025-12")


@dataclass(frozen=True)
class Settings:
    """Run configuration. Lenient mode quarantines invalid rows with a reason; strict mode fails on them."""

    period: Period = DEFAULT_PERIOD
    strict: bool = False

    def stop_if_strict(self, invalid_df: DataFrame, description: str) -> None:
        """Raise `DataQualityError` in strict mode if there are invalid rows. Lenient mode skips the count."""
        if self.strict and (count := invalid_df.count()):
            raise DataQualityError(f"{count} {description}")
