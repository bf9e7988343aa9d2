"""The data_mart layer: the entity dimension, the money flows and the unmatched facts."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowledger.operators import flows
from flowledger.operators.entities import (
    ENTITY_KINDS,
    ENTITY_SIZE_EXPRS,
    EntityDimension,
    resolve_entities,
    split_group_id_collisions,
)
from flowledger.operators.facts import FEED, FEES, TRANSACTION_STREAMS
from flowledger.operators.hot_keys import HotKeys
from flowledger.operators.joins import footprint, union_by_name
from flowledger.operators.keys import split_by_key_validity
from flowledger.operators.network import Network
from flowledger.plans import silver
from flowledger.plans.accounting import (
    FACT_TOTALS,
    FLOW_TOTALS,
    StageReport,
    reconcile,
    reconcile_measures,
)
from flowledger.session import run_concurrently
from flowledger.settings import Settings
from flowledger.sources.scratch import compute_metrics
from flowledger.sources.stored import StorageLayout
from flowledger.sources.warehouse import Warehouse, transactional

ENTITY_TABLE = "data_mart.entity"
INVALID_COUNTERPARTY_TABLE = "data_mart.unusable_counterparty"
FLOW_TABLE = "data_mart.money_flow"
UNMATCHED_TABLE = "data_mart.unmatched_fact"
# Late-arriving feed transactions whose fees are still in the unmatched table.
RESOLVED_LINK_TABLE = "data_mart.settled_link"
NODE_TABLE = "curated.node"
EDGE_TABLE = "curated.edge"
BY_MONTH = StorageLayout(["month"])


@transactional
def write_entities(
    warehouse: Warehouse,
    groups: DataFrame,
    companies: DataFrame,
    counterparties: DataFrame,
    settings: Settings,
) -> StageReport:
    """Write the entity dimension, and a separate table of the counterparty rows with invalid ids.

    Raises unless the entity count of each kind equals its number of valid source rows.
    """
    key_split = split_by_key_validity(counterparties, ["cp_id"])
    valid_df, group_id_collisions = split_group_id_collisions(key_split.sound, groups)
    invalid_by_reason = {
        "bad_key": key_split.unsound,
        "id_of_a_group": group_id_collisions,
    }
    invalid_df = union_by_name(
        df.selectExpr("*", f"'{reason}' as reason")
        for reason, df in invalid_by_reason.items()
    )
    settings.stop_if_strict(
        invalid_df, "counterparty rows have a missing or repeated id, or a group's"
    )

    sources = zip(ENTITY_KINDS, (groups, companies, counterparties))
    source_df = union_by_name(
        df.selectExpr(f"'{kind}' as entity_kind") for kind, df in sources
    )
    count_exprs = {kind: f"count_if(entity_kind = '{kind}')" for kind in ENTITY_KINDS}
    source_metrics, entity_metrics, invalid_metrics = run_concurrently(
        warehouse.spark,
        lambda: compute_metrics(source_df, **count_exprs),
        lambda: warehouse.write(
            ENTITY_TABLE,
            resolve_entities(groups, companies, valid_df),
            **count_exprs,
            **ENTITY_SIZE_EXPRS,
        ),
        lambda: warehouse.write(INVALID_COUNTERPARTY_TABLE, invalid_df),
    )
    expected_counts = {kind: source_metrics[kind] for kind in ENTITY_KINDS}
    expected_counts["counterparty"] -= (
        invalid_metrics["rows"] + key_split.surplus_copies
    )
    reconcile(ENTITY_TABLE, entity_metrics, expected_counts)
    return StageReport(
        f"gold.{ENTITY_TABLE}",
        source_metrics["rows"],
        entity_metrics["rows"],
        invalid_metrics["rows"],
        key_split.surplus_copies,
    ).verified()


def read_entities(warehouse: Warehouse) -> EntityDimension:
    """Read the entity dimension, with the size metrics that determine its join strategy."""
    return EntityDimension(
        warehouse.read(ENTITY_TABLE), warehouse.figures(ENTITY_TABLE)
    )


@transactional
def write_attributed_flows(
    warehouse: Warehouse,
    attribute: Callable[[], flows.AttributionResult],
    facts: DataFrame,
    settings: Settings,
) -> StageReport:
    """Write the money flows and the unmatched facts. Their combined totals must reconcile with the promoted `facts`."""
    attribution, promoted_totals = run_concurrently(
        warehouse.spark, attribute, lambda: compute_metrics(facts, **FACT_TOTALS)
    )
    settings.stop_if_strict(
        attribution.unmatched, "promoted facts have no place in the network"
    )
    flow_totals, unmatched_totals = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(
            FLOW_TABLE,
            flows.with_provenance(attribution.flows),
            BY_MONTH,
            **FLOW_TOTALS,
        ),
        lambda: warehouse.write(
            UNMATCHED_TABLE, attribution.unmatched, BY_MONTH, **FACT_TOTALS
        ),
    )
    warehouse.enter({RESOLVED_LINK_TABLE: {}})
    reconcile_measures(
        f"{FLOW_TABLE} and {UNMATCHED_TABLE}",
        [flow_totals, unmatched_totals],
        promoted_totals,
    )
    return StageReport(
        f"gold.{FLOW_TABLE}",
        promoted_totals["txn_count"],
        flow_totals["txn_count"],
        unmatched_totals["txn_count"],
    )


def write_flows(
    warehouse: Warehouse,
    transactions: DataFrame,
    fees: DataFrame,
    entities: EntityDimension,
    settings: Settings,
    transactions_with_fees: DataFrame | None = None,
) -> StageReport:
    """Attribute the facts with `flows.attribute_facts` and write the result with `write_attributed_flows`."""
    facts = union_by_name([transactions, fees])
    return write_attributed_flows(
        warehouse,
        lambda: flows.attribute_facts(
            transactions, fees, entities, (), transactions_with_fees
        ),
        facts,
        settings,
    )


def rebuild_flows(warehouse: Warehouse, settings: Settings) -> StageReport:
    """Run `write_flows` on all stored facts. Bucketed transactions are joined to their fees without being shuffled."""
    feed_streams = [FEED] if warehouse.has(FEED.promoted_table) else []
    transactions = silver.read_promoted(
        warehouse, [*TRANSACTION_STREAMS, *feed_streams]
    ).filter("stream != 'fee'")
    fees = silver.read_promoted(warehouse, [FEES, *feed_streams]).filter(
        "stream = 'fee'"
    )
    transactions_with_fees = None
    stored_tables = {
        stream: warehouse.stored(stream.promoted_table)
        for stream in TRANSACTION_STREAMS
    }
    with ExitStack() as stack:
        if not feed_streams and any(table.buckets for table in stored_tables.values()):
            transactions_by_stream = {
                stream.name: stream.conform(
                    stack.enter_context(
                        table.read_in_buckets(warehouse.spark, warehouse.root)
                    )
                )
                for stream, table in stored_tables.items()
            }
            transactions_with_fees = flows.with_fee_revenue_by_stream(
                transactions_by_stream, fees
            )
        return write_flows(
            warehouse,
            transactions,
            fees,
            read_entities(warehouse),
            settings,
            transactions_with_fees,
        )


def _join_resolved_links(warehouse: Warehouse, unmatched_df: DataFrame) -> DataFrame:
    resolved_links = warehouse.read(RESOLVED_LINK_TABLE).select(
        *flows.TRANSACTION_KEY, "released"
    )
    hot_keys = HotKeys(unmatched_df, flows.TRANSACTION_KEY, spread_by=["fact_id"])
    return hot_keys.lookup(
        unmatched_df,
        resolved_links,
        flows.TRANSACTION_KEY,
        compute_metrics(resolved_links, size=footprint("txn_id"))["size"],
    )


def read_unmatched(warehouse: Warehouse, months: list[str] | None = None) -> DataFrame:
    """Return the promoted facts that are currently unmatched, after applying links resolved by later transactions."""
    unmatched_df = warehouse.read(UNMATCHED_TABLE, months)
    if not warehouse.has(RESOLVED_LINK_TABLE):
        return unmatched_df
    reason = expr(
        "if(stream = 'fee' and not released, 'transaction_unmatched', reason)"
    )
    still_unmatched_df = _join_resolved_links(warehouse, unmatched_df).filter(
        "released is not true"
    )
    return still_unmatched_df.withColumn("reason", reason).select(unmatched_df.columns)


@transactional
def apply_resolved_links(warehouse: Warehouse) -> None:
    """Persist the result of `read_unmatched` to the unmatched table, rewriting only the months with resolved fees."""
    if warehouse.has(RESOLVED_LINK_TABLE):
        resolved_df = _join_resolved_links(
            warehouse, warehouse.read(UNMATCHED_TABLE)
        ).filter("released is not null")
        if months := compute_metrics(resolved_df, months="collect_set(string(month))")[
            "months"
        ]:
            warehouse.write(
                UNMATCHED_TABLE,
                read_unmatched(warehouse, months).hint("rebalance", "month"),
                BY_MONTH,
                months,
            )
        warehouse.enter({RESOLVED_LINK_TABLE: {}})


def read_network(warehouse: Warehouse) -> Network:
    """Read the published nodes and edges from the same snapshot."""
    snapshot = warehouse.snapshot()
    return Network(snapshot.read(NODE_TABLE), snapshot.read(EDGE_TABLE))
