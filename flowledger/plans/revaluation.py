"""Reprice all facts after the supplier revises its exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowledger.operators.facts import FEED, STREAMS, price_facts
from flowledger.operators.rates import RateLookup, parse_rate_messages
from flowledger.plans import lots, month_totals, silver
from flowledger.plans.accounting import StageReport, append_audit_reports
from flowledger.plans.build import (
    DerivedSteps,
    update_transaction,
    run_steps,
    select_downstream_steps,
)
from flowledger.plans.change_log import record_changes, with_change_sign
from flowledger.plans.current_rates import CURRENT_RATE_TABLE, upsert_rates
from flowledger.session import run_concurrently
from flowledger.settings import Settings
from flowledger.sources.warehouse import Warehouse


def revalue(
    warehouse: Warehouse, rate_messages: DataFrame, settings: Settings = Settings()
) -> str:
    """Upsert a supplier's rate revisions, reprice every live fact, and republish the network.

    The raw and live layers are not modified. Feed facts are also repriced, and the feed keeps its position.
    The update is atomic, so a failed run can safely be retried. Returns the run ID.
    """
    with update_transaction(warehouse) as staging:
        streams = silver.get_priced_streams(staging)
        derived_steps = DerivedSteps(staging, settings, same_facts=True)
        changes = [
            with_change_sign(silver.read_promoted(staging, [stream]), -1)
            for stream in streams
        ]
        silver.apply_rate_updates(staging, rate_messages)
        if staging.has(CURRENT_RATE_TABLE):
            upsert_rates(
                staging, parse_rate_messages(rate_messages).filter("reason is null")
            )
        reports = (
            [_reprice_feed(staging, derived_steps.rate_book)] if FEED in streams else []
        )
        reports += run_steps(
            staging,
            select_downstream_steps(
                derived_steps.in_order(), {stream.promoted_table for stream in STREAMS}
            ),
        )
        changes += [
            with_change_sign(silver.read_promoted(staging, [stream]), 1)
            for stream in streams
        ]
        record_changes(staging, promoted=changes)
        month_totals.update_month_totals(staging, changes)
        return append_audit_reports(staging, reports)


def _reprice_feed(warehouse: Warehouse, rate_lookup: RateLookup) -> StageReport:
    live = warehouse.read(FEED.live_table)
    priced = lots.assign_partition(
        price_facts(live, FEED.layout, rate_lookup), col("lot")
    )
    row_counts = run_concurrently(
        warehouse.spark,
        live.count,
        lambda: warehouse.write(
            FEED.promoted_table,
            silver.select_promoted_rows(priced, FEED),
            lots.BY_PARTITION,
        )["rows"],
        lambda: warehouse.write(
            FEED.quarantine_table,
            silver.select_quarantined_rows(priced, FEED),
            lots.BY_PARTITION,
        )["rows"],
    )
    return StageReport(f"silver.{FEED.promoted_table}", *row_counts).verified()
