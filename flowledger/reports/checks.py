"""Data quality checks, each reported as a row with the number of items checked and the number of violations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, concat_ws, lit, struct, when

from flowledger.errors import DataQualityError
from flowledger.operators.joins import union_by_name
from flowledger.settings import Settings
from flowledger.sources.scratch import checkpoint


def count_violations(
    df: DataFrame, weight: str = "1L", **violation_exprs: str | Column
) -> DataFrame:
    """Return one row of counts per check. Each condition is true for a violation, and null for a row to skip.

    Each input row counts as `weight` items.
    """

    def weighted_count(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, F.expr(weight))), lit(0))

    conditions = {
        name: F.expr(expr) if isinstance(expr, str) else expr
        for name, expr in violation_exprs.items()
    }
    results = (
        struct(lit(name), weighted_count(expr.isNotNull()), weighted_count(expr))
        for name, expr in conditions.items()
    )
    counts_df = df.agg(array(*results).alias("results"))
    return counts_df.selectExpr("inline(results) as (check_name, checked, violations)")


def evaluate_checks(checks: Iterable[DataFrame], settings: Settings) -> DataFrame:
    """Union the checks and add a `passed` column. Strict mode raises `DataQualityError` naming any failed checks."""
    results = union_by_name(checks).selectExpr("*", "violations = 0 as passed")
    if not settings.strict:
        return results
    results = checkpoint(results)
    check_label = concat_ws(
        " ", *results.drop("checked", "violations", "passed").columns
    )
    if (
        failures := results.filter("not passed")
        .select("violations", check_label)
        .collect()
    ):
        raise DataQualityError(
            ", ".join(
                f"{violations} violations of {name}" for violations, name in failures
            )
        )
    return results
