"""Apply newer company and group exports to an existing warehouse without repricing any facts.

The entity dimension is small relative to the facts, so it is fully rewritten. Diffing it against the previous version
identifies the companies and counterparties whose position in the network changed. Only their transactions, and the fees
on those, are reattributed. All other flows are carried over unchanged. Selecting too many transactions to broadcast
shuffles all fees and unmatched facts, so if they are also a large fraction of the total, all flows are rebuilt instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from flowledger.operators import flows
from flowledger.operators.entities import EntityDimension
from flowledger.operators.hot_keys import HotKeys
from flowledger.operators.joins import (
    fits_broadcast,
    footprint,
    semi_join,
    union_by_name,
)
from flowledger.plans import gold, silver
from flowledger.plans.accounting import StageReport, append_audit_reports
from flowledger.plans.build import DerivedSteps, update_transaction
from flowledger.plans.publishing import publish_network
from flowledger.session import map_concurrently, run_concurrently
from flowledger.settings import Settings
from flowledger.sources.documents import EntityExportSpec
from flowledger.sources.scratch import compute_metrics, measured_checkpoint, spool
from flowledger.sources.warehouse import Warehouse

SizedKeys = tuple[DataFrame, int]

# Above roughly this fraction of affected transactions, selecting them with shuffle joins costs more than a full rebuild.
LARGE_FRACTION_THRESHOLD = 0.25


def refresh_hierarchy(
    warehouse: Warehouse,
    documents_by_export: Mapping[EntityExportSpec, DataFrame],
    settings: Settings = Settings(),
) -> str | None:
    """Upsert companies and groups from newer documents, replacing whole records, and update the network for all months.

    Documents are applied in id order, and those up to the last processed id are skipped. Returns the run id, or None
    without changing anything if no document is new. Transactions and their fees, including feed facts, enter or leave
    the network as links resolve or break, and the feed resumes where it left off. Nothing is published unless the
    flows and the unmatched facts reconcile with the promoted facts.
    """
    with update_transaction(warehouse) as txn:
        before = gold.read_entities(txn)
        derived_steps = DerivedSteps(txn, settings)

        def upsert_dimension(export: EntityExportSpec) -> StageReport | None:
            return silver.write_dimension(
                txn, export, documents_by_export[export], settings, update=True
            )

        reports = dict(
            zip(
                documents_by_export,
                map_concurrently(txn.spark, upsert_dimension, documents_by_export),
            )
        )
        if not (
            changed_exports := [
                export for export in documents_by_export if reports[export]
            ]
        ):
            return None
        entity_report, _ = run_concurrently(
            txn.spark,
            derived_steps.entities,
            lambda: map_concurrently(txn.spark, derived_steps.widen, changed_exports),
        )
        flow_report = _reassign_affected_flows(
            txn, before, gold.read_entities(txn), settings
        )
        publish_network(txn, settings)
        return append_audit_reports(
            txn, filter(None, [*reports.values(), entity_report, flow_report])
        )


def _to_sized_keys(keys: DataFrame) -> SizedKeys:
    keys, metrics = measured_checkpoint(keys.distinct(), size=footprint(*keys.columns))
    return keys, metrics["size"]


def _flag_affected_rows(
    rows: DataFrame, spread_by: list[str], **keys_by_column: SizedKeys
) -> DataFrame:
    """Add an `is_affected` column that is true when any of the named columns matches one of its given keys."""
    hot_keys = HotKeys(
        rows, *([column] for column in keys_by_column), spread_by=spread_by
    )
    flagged_df = rows
    for column, (keys, size) in keys_by_column.items():
        flagged_df = hot_keys.lookup(
            flagged_df,
            keys.toDF(column).selectExpr("*", f"true as _has_{column}"),
            [column],
            size,
        )
    return flagged_df.select(
        *rows.columns,
        coalesce(*(f"_has_{name}" for name in keys_by_column), lit(False)).alias(
            "is_affected"
        ),
    )


def _reassign_affected_flows(
    warehouse: Warehouse,
    before: EntityDimension,
    after: EntityDimension,
    settings: Settings,
) -> StageReport | None:
    """Reattribute affected facts. Counterparties with the same counterpart share flows, so if one changes, all are reprocessed."""

    def get_changed_keys(
        build_lookup: Callable[[EntityDimension], DataFrame], column: str
    ) -> SizedKeys:
        combined_df = union_by_name(map(build_lookup, (before, after)))
        return _to_sized_keys(
            combined_df.groupBy(combined_df.columns)
            .count()
            .filter("count = 1")
            .select(column)
        )

    changed_companies, changed_counterparts = run_concurrently(
        warehouse.spark,
        lambda: get_changed_keys(flows.build_company_lookup, "dc_id"),
        lambda: get_changed_keys(flows.build_counterparty_lookup, "counterpart_id"),
    )
    if not changed_companies[1] and not changed_counterparts[1]:
        return None
    affected_counterparties = semi_join(
        union_by_name(map(flows.build_counterparty_lookup, (before, after))),
        *changed_counterparts,
    )
    facts = silver.read_promoted(
        warehouse, silver.get_priced_streams(warehouse)
    ).select(*flows.FACT_COLUMNS)
    transactions, fees = (
        flows.with_transaction_key(facts.filter(f"stream {op} 'fee'"))
        for op in ("!=", "=")
    )
    flagged_df = _flag_affected_rows(
        transactions,
        ["fact_id"],
        dc_id=changed_companies,
        counterparty_id=_to_sized_keys(
            affected_counterparties.select("counterparty_id")
        ),
    )
    metrics = compute_metrics(
        flagged_df,
        moved="count_if(is_affected)",
        size=footprint("fact_id", where="is_affected"),
    )
    if (
        not fits_broadcast(metrics["size"])
        and metrics["moved"] > LARGE_FRACTION_THRESHOLD * metrics["rows"]
    ):
        return gold.rebuild_flows(warehouse, settings)
    affected_transactions = spool(flagged_df.filter("is_affected"))

    def join_affected_transactions(rows: DataFrame, how: str) -> DataFrame:
        hot_keys = HotKeys(rows, flows.TRANSACTION_KEY, spread_by=["fact_id"])
        affected_keys = affected_transactions.select(*flows.TRANSACTION_KEY)
        return hot_keys.lookup(
            rows, affected_keys, flows.TRANSACTION_KEY, metrics["size"], how
        )

    affected_fees = spool(
        join_affected_transactions(fees, "left_semi").select(*flows.FACT_COLUMNS)
    )
    reattributed = flows.attribute_facts(
        affected_transactions.select(*flows.FACT_COLUMNS), affected_fees, after
    )
    existing_flows = warehouse.read(gold.FLOW_TABLE).drop("source")
    existing_flows = _flag_affected_rows(
        existing_flows,
        list(flows.FLOW_GRAIN),
        focal_company_id=changed_companies,
        counterpart_id=changed_counterparts,
    )
    merged_attribution = flows.AttributionResult(
        flows=union_by_name(
            [
                reattributed.flows,
                existing_flows.filter("not is_affected").drop("is_affected"),
            ]
        ),
        unmatched=union_by_name(
            [
                reattributed.unmatched,
                join_affected_transactions(gold.read_unmatched(warehouse), "left_anti"),
            ]
        ),
    )
    return gold.write_attributed_flows(
        warehouse, lambda: merged_attribution, facts, settings
    )
