"""Build a subset of the warehouse tables, deriving their inputs directly from the drop.

For example, a feed job needs the rates and the entities but no ingested months. Strict mode
applies only to the tables that are written, not to the skipped upstream layers.
"""

from __future__ import annotations

from flowledger.operators.entities import ENTITY_SIZE_EXPRS
from flowledger.operators.facts import STREAMS, FactStream
from flowledger.operators.flows import aggregate_money_flows
from flowledger.plans import bronze, gold, silver
from flowledger.plans.drop import Drop
from flowledger.plans.publishing import publish_network
from flowledger.session import map_concurrently, run_concurrently
from flowledger.sources.documents import RATES
from flowledger.sources.warehouse import Warehouse


def build_rate_table(drop: Drop, warehouse: Warehouse) -> Warehouse:
    """Write the exported rate points and their coverage."""
    silver.write_rates(warehouse, drop.table(RATES.table), drop.settings)
    return warehouse


def build_entity_table(drop: Drop, warehouse: Warehouse) -> Warehouse:
    """Write the entity dimension."""
    warehouse.write(gold.ENTITY_TABLE, drop.entity_rows(), **ENTITY_SIZE_EXPRS)
    return warehouse


def build_match_tables(drop: Drop, warehouse: Warehouse) -> Warehouse:
    """Write the live facts of all three streams, the rate table, and the matches between them."""
    rate_lookup = silver.load_rate_lookup(build_rate_table(drop, warehouse))

    def match_stream(stream: FactStream) -> None:
        bronze.write_live(
            warehouse, stream.live_table, stream.source, drop.live(stream)
        )
        silver.write_matches(
            warehouse, stream, warehouse.read(stream.live_table), rate_lookup
        )

    map_concurrently(drop.spark, match_stream, STREAMS)
    return warehouse


def build_shape_layer(
    drop: Drop, warehouse: Warehouse, with_matches: bool = False
) -> Warehouse:
    """Write the promoted and quarantined facts of all three streams, and optionally their rate matches."""

    def price_stream(stream: FactStream) -> None:
        silver.write_priced_facts(
            warehouse,
            stream,
            drop.live(stream),
            lambda: drop.rate_book,
            drop.settings,
            with_matches=with_matches,
        )

    map_concurrently(drop.spark, price_stream, STREAMS)
    return warehouse


def shape_and_rates(
    drop: Drop, warehouse: Warehouse, with_matches: bool = False
) -> Warehouse:
    """Write the shape layer and the rates used to price it, running `build_shape_layer` and `build_rate_table` concurrently."""
    run_concurrently(
        drop.spark,
        lambda: build_shape_layer(drop, warehouse, with_matches),
        lambda: build_rate_table(drop, warehouse),
    )
    return warehouse


def build_flow_tables(drop: Drop, warehouse: Warehouse) -> Warehouse:
    """Write only the two data_mart tables needed to publish the network: entities and money flows."""
    (transactions, fees), _ = run_concurrently(
        drop.spark, drop.promoted, lambda: build_entity_table(drop, warehouse)
    )
    warehouse.write(
        gold.FLOW_TABLE,
        aggregate_money_flows(transactions, fees, gold.read_entities(warehouse)),
        gold.BY_MONTH,
    )
    return warehouse


def build_curated_layer(drop: Drop, warehouse: Warehouse) -> Warehouse:
    """Run `build_flow_tables` and publish the nodes and edges derived from its output."""
    publish_network(build_flow_tables(drop, warehouse), drop.settings)
    return warehouse
