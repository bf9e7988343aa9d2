"""Incrementally update the stored flows and the published network. Flows are additive, so only deltas are applied.

Deltas for new facts come from their postings. Facts that a late rate releases, reprices or withdraws are combined with
their related stored facts and attributed twice using the batch rules: once before the change and once after it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowledger.operators import flows
from flowledger.operators.flows import FACT_COLUMNS
from flowledger.operators.joins import (
    footprint,
    semi_join,
    anti_join,
    split_by_bloom_filter,
    union_by_name,
)
from flowledger.plans import gold, month_totals
from flowledger.plans.accounting import FACT_TOTALS, FLOW_TOTALS, reconcile_measures
from flowledger.plans.change_log import record_changes
from flowledger.plans.publishing import publish_network
from flowledger.session import map_concurrently, run_concurrently
from flowledger.settings import Settings
from flowledger.sources.scratch import compute_metrics, measured_checkpoint
from flowledger.sources.warehouse import Warehouse
from flowledger.streaming.link_index import (
    LINK_KEY,
    lookup_candidate_facts,
    with_link_key,
)

FACT_KEY = ("stream", "fact_id")
# Splitting off the unaffected flows is only worthwhile above this many stored flows per delta row.
FLOWS_PER_DELTA = 2


@dataclass(frozen=True)
class FlowDeltas:
    """Signed measures to add to flows, the start dates of the affected months, and whether a flow may become empty."""

    rows: DataFrame
    months: list[str]
    may_end_flows: bool


def _with_old_and_new_amounts(
    facts: DataFrame, gbp_before: str = "gbp_before"
) -> DataFrame:
    """Select conformed facts with their GBP amounts before and after the batch. A null amount means not promoted."""
    columns = (
        name if name in facts.columns else f"string(null) as {name}"
        for name in FACT_COLUMNS
    )
    return facts.selectExpr(*columns, f"{gbp_before} as gbp_before")


def to_signed_change_rows(facts: DataFrame) -> DataFrame:
    """Unpivot each fact into its before (`sign` -1) and after (`sign` 1) rows, keeping only promoted versions."""
    unpivot_expr = "stack(2, -1, gbp_before, 1, gbp_amount) as (sign, gbp_amount)"
    return facts.selectExpr("* except (gbp_before, gbp_amount)", unpivot_expr).filter(
        "gbp_amount is not null"
    )


@dataclass(frozen=True)
class FactChanges:
    """Facts whose GBP amount changed from `gbp_before` in a batch, and an upper bound on the size of their keys."""

    facts: DataFrame
    size: int

    @classmethod
    def of(cls, facts: DataFrame, size: int, gbp_before: str = "null") -> FactChanges:
        """Build from conformed facts: either new ones, or stored ones whose previous amount was `gbp_before`."""
        with_previous_amount = facts.selectExpr(
            "*", f"double({gbp_before}) as gbp_before"
        )
        return cls(with_previous_amount.filter("not gbp_amount <=> gbp_before"), size)


def get_partner_link_keys(changes: Sequence[FactChanges]) -> DataFrame:
    """Return the link keys of the facts related to the changed facts."""
    return with_link_key(
        union_by_name(_with_old_and_new_amounts(change.facts) for change in changes),
        of_partners=True,
    ).select(*LINK_KEY)


def get_related_facts(
    changes: Sequence[FactChanges], stored: Sequence[DataFrame]
) -> DataFrame:
    """Return the changed facts, each changed fee's stored transaction, and each changed transaction's stored fees.

    Adding a fee to a bulk payment therefore does not reprocess its other fees.
    """
    changed = union_by_name(
        _with_old_and_new_amounts(change.facts) for change in changes
    )
    size = sum(change.size for change in changes)
    history = union_by_name(
        _with_old_and_new_amounts(facts, gbp_before="gbp_amount") for facts in stored
    )
    linked_facts = semi_join(
        with_link_key(history), get_partner_link_keys(changes), size
    )
    return union_by_name(
        [
            changed,
            anti_join(linked_facts.drop(*LINK_KEY), changed.select(*FACT_KEY), size),
        ]
    )


def propagate_revisions(
    warehouse: Warehouse, revisions: Sequence[FactChanges]
) -> list[FlowDeltas]:
    """Apply repriced facts to the change log, the monthly totals and the unmatched table, where those exist.

    Returns the resulting flow deltas if the warehouse has a flow table.
    """
    if not revisions:
        return []
    signed_changes = [to_signed_change_rows(revision.facts) for revision in revisions]
    deltas, *_ = run_concurrently(
        warehouse.spark,
        lambda: (
            [_reattribute_facts(warehouse, revisions)]
            if warehouse.has(gold.FLOW_TABLE)
            else []
        ),
        lambda: record_changes(warehouse, promoted=signed_changes),
        lambda: month_totals.update_month_totals(warehouse, signed_changes),
    )
    return deltas


def _reattribute_facts(
    warehouse: Warehouse, revisions: Sequence[FactChanges]
) -> FlowDeltas:
    """Compute the revisions' flow deltas. Raises unless each related fact still promoted is in a flow or unmatched."""
    month_expr = "string(trunc(fact_date, 'month'))"
    with lookup_candidate_facts(
        warehouse, get_partner_link_keys(revisions)
    ) as candidate_facts:
        related_facts, metrics = measured_checkpoint(
            get_related_facts(revisions, [candidate_facts]).hint("rebalance"),
            size=footprint("fact_id"),
            fact_months=f"collect_set({month_expr})",
            flow_months=f"collect_set(if(stream = 'fee', null, {month_expr}))",
            withdrawn="count_if(stream != 'fee' and gbp_amount is null)",
            **FACT_TOTALS,
        )
    signed_changes = to_signed_change_rows(related_facts)
    transactions = signed_changes.filter("stream != 'fee'")
    fees = signed_changes.filter("stream = 'fee'")
    attribution, _ = run_concurrently(
        warehouse.spark,
        lambda: flows.attribute_facts(
            transactions, fees, gold.read_entities(warehouse), within=["sign"]
        ),
        lambda: gold.apply_resolved_links(warehouse),
    )
    months = metrics["fact_months"]
    unmatched = attribution.unmatched.filter("sign = 1").drop("sign")
    unaffected = anti_join(
        warehouse.read(gold.UNMATCHED_TABLE, months),
        related_facts.select(*FACT_KEY),
        metrics["size"],
    )
    *output_totals, _ = run_concurrently(
        warehouse.spark,
        lambda: compute_metrics(attribution.flows.filter("sign = 1"), **FLOW_TOTALS),
        lambda: compute_metrics(unmatched, **FACT_TOTALS),
        lambda: warehouse.write(
            gold.UNMATCHED_TABLE,
            union_by_name([unmatched, unaffected]),
            gold.BY_MONTH,
            months,
        ),
    )
    reconcile_measures(
        "repriced facts",
        output_totals,
        metrics | {"txn_count": metrics["txn_count"] - metrics["withdrawn"]},
    )
    delta_rows = attribution.flows.withColumns(
        {name: col("sign") * col(name) for name in flows.MEASURES}
    )
    return FlowDeltas(
        delta_rows, metrics["flow_months"], may_end_flows=metrics["withdrawn"] > 0
    )


def update_network(warehouse: Warehouse, deltas: Sequence[FlowDeltas]) -> None:
    """Merge deltas into the stored flows and publish the network, rewriting only the affected months.

    Unaffected flows are copied without re-aggregation, unless there are too few to be worth splitting off. Flows left
    with no transactions are dropped. Raises unless the rewritten totals equal the previous totals plus the deltas.
    """
    if not deltas:
        return
    months = sorted({month for delta in deltas for month in delta.months})
    delta_rows = union_by_name(
        delta.rows.select(*flows.FLOW_GRAIN, *flows.MEASURES) for delta in deltas
    )
    stored = (
        warehouse.read(gold.FLOW_TABLE, months).drop("source")
        if warehouse.has(gold.FLOW_TABLE)
        else delta_rows.limit(0)
    )
    delta_totals, stored_totals = map_concurrently(
        warehouse.spark,
        lambda df: compute_metrics(df, **FLOW_TOTALS),
        (delta_rows, stored),
    )
    affected, unaffected = stored, []
    if stored_totals["rows"] > FLOWS_PER_DELTA * delta_totals["rows"]:
        affected, *unaffected = split_by_bloom_filter(
            stored, delta_rows.select(*flows.FLOW_GRAIN), delta_totals["rows"]
        )
    merged = union_by_name(
        [
            flows.sum_measures(union_by_name([delta_rows, affected]), flows.FLOW_GRAIN),
            *unaffected,
        ]
    ).filter("txn_count > 0")
    written_totals = warehouse.write(
        gold.FLOW_TABLE,
        flows.with_provenance(merged),
        gold.BY_MONTH,
        months,
        **FLOW_TOTALS,
    )
    reconcile_measures(
        gold.FLOW_TABLE,
        [written_totals],
        {name: delta_totals[name] + stored_totals[name] for name in FLOW_TOTALS},
    )
    publish_network(
        warehouse,
        Settings(),
        months,
        None if any(delta.may_end_flows for delta in deltas) else delta_rows,
    )
