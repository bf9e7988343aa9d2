"""Helpers for comparing, sorting and formatting monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_string

# Floating-point sums depend on summation order, so totals are compared within a tolerance.
ABSOLUTE_TOLERANCE = 0.001
RELATIVE_TOLERANCE = 1e-9
# Terms that cancel, such as a mistyped amount and its reversal, leave rounding error proportional to their magnitude.
GROSS_TOLERANCE = 1e-12


def totals_match(actual: float, expected: float, gross: float = 0.0) -> bool:
    """Compare counts exactly and monetary totals within tolerance. `gross` is the sum of the terms' absolute values."""
    if isinstance(expected, int):
        return actual == expected
    tolerance = max(
        ABSOLUTE_TOLERANCE, RELATIVE_TOLERANCE * abs(expected), GROSS_TOLERANCE * gross
    )
    return abs(actual - expected) <= tolerance


def sum_columns_match(
    actual: str, expected: str, tolerance: float = ABSOLUTE_TOLERANCE
) -> Column:
    """Check that two columns match within tolerance; the column counterpart of `totals_match`."""
    return expr(
        f"abs({actual} - {expected}) <= greatest({tolerance}, {RELATIVE_TOLERANCE} * abs({expected}))"
    )


def desc_by_rounded_amount(amount: str) -> Column:
    """Sort descending by the amount rounded to pence, so that floating-point error does not affect ranking."""
    return F.round(amount, 2).desc()


def format_pounds(amount: str) -> Column:
    """Format as '£1,234,567', rounding half to even after removing floating-point error beyond six decimals."""
    return expr(f"concat('£', format_number(bround(round({amount}, 6)), 0))")


def format_flow_label(volume: str, count: str, fee: str) -> Column:
    """Format a flow label, such as '£1,234,567 · 1415 txns · £89 fee'."""
    return format_string(
        "%s · %s txns · %s fee", format_pounds(volume), count, format_pounds(fee)
    )
