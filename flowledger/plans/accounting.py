"""Reconcile row counts and monetary totals across each stage to detect silent data loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from flowledger.errors import ReconciliationError
from flowledger.functions.money import totals_match
from flowledger.operators.flows import MEASURES
from flowledger.sources.scratch import Metrics, create_small_dataframe
from flowledger.sources.warehouse import Warehouse

# Equivalent control totals: FLOW_TOTALS aggregates flows or edges, and FACT_TOTALS aggregates facts.
FLOW_TOTALS = {
    "gbp_volume": "coalesce(sum(gbp_volume), 0)",
    "txn_count": "coalesce(sum(txn_count), 0)",
    "gbp_fee_revenue": "coalesce(sum(gbp_fee_revenue), 0)",
    "gross": "coalesce(sum(abs(gbp_volume) + abs(gbp_fee_revenue)), 0)",
}
FACT_TOTALS = {
    "gbp_volume": "coalesce(sum(if(stream != 'fee', gbp_amount, null)), 0)",
    "txn_count": "count_if(stream != 'fee')",
    "gbp_fee_revenue": "coalesce(sum(if(stream = 'fee', gbp_amount, null)), 0)",
    "gross": "coalesce(sum(abs(gbp_amount)), 0)",
}

AUDIT_TABLE = "audit.stage_report"
_AUDIT_SCHEMA = (
    "run_id string, stage string, rows_in bigint, rows_out bigint, quarantined bigint, dropped bigint,"
    " conserved boolean"
)


@dataclass(frozen=True)
class StageReport:
    """Row counts for one stage: input, output, quarantined with a reason, and dropped as duplicates."""

    stage: str
    rows_in: int
    rows_out: int
    quarantined: int = 0
    dropped: int = 0

    @property
    def conserved(self) -> bool:
        return self.rows_in == self.rows_out + self.quarantined + self.dropped

    def verified(self) -> StageReport:
        """Return this report, or raise `ReconciliationError` if the row counts do not balance."""
        if not self.conserved:
            raise ReconciliationError(f"rows do not add up: {self}")
        return self


def reconcile(
    label: str, actual: Metrics, expected: Metrics, gross: float = 0.0
) -> None:
    """Raise `ReconciliationError` unless every expected metric matches: counts exactly, amounts within tolerance."""
    for name, expected_value in expected.items():
        if not totals_match(actual[name], expected_value, gross):
            raise ReconciliationError(
                f"{label}: {name} is {actual[name]}, but should be {expected_value}"
            )


def reconcile_measures(
    label: str, subtotals: Sequence[Metrics], total: Metrics
) -> None:
    """Raise unless the count, volume and fee subtotals sum to `total`. Inputs are `FLOW_TOTALS` or `FACT_TOTALS`."""
    actual = {name: sum(subtotal[name] for subtotal in subtotals) for name in MEASURES}
    gross = max(metrics["gross"] for metrics in (*subtotals, total))
    reconcile(label, actual, {name: total[name] for name in MEASURES}, gross)


def append_audit_reports(warehouse: Warehouse, reports: Iterable[StageReport]) -> str:
    """Append a run's reports to the audit table, which retains all earlier runs, and return the new run id."""
    run_id = uuid.uuid4().hex
    rows = [(run_id, *astuple(report), report.conserved) for report in reports]
    audit_df = create_small_dataframe(warehouse.spark, rows, _AUDIT_SCHEMA).withColumn(
        "recorded_at", current_timestamp()
    )
    warehouse.append(AUDIT_TABLE, audit_df.coalesce(1))
    return run_id


def read_audit_reports(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Read one run's reports from the audit table."""
    return (
        warehouse.read(AUDIT_TABLE)
        .filter(col("run_id") == run_id)
        .drop("run_id", "recorded_at")
    )
