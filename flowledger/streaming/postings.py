"""Compute the money flow deltas for a batch of new facts, using only the batch and the job's keyed state.

A transaction attributed to a flow posts its amount, a count of one, and any fees that arrived before it. A fee whose
transaction arrived earlier posts to that transaction's flow. Any other fee is recorded as unmatched, and its amount
stays in the state until the transaction arrives. This module reads no stored facts and only appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from flowledger.operators import flows
from flowledger.operators.flows import FLOW_GRAIN, MEASURES, TRANSACTION_KEY
from flowledger.operators.hot_keys import HotKeys
from flowledger.operators.joins import footprint, union_by_name
from flowledger.plans import gold
from flowledger.plans.accounting import FACT_TOTALS, FLOW_TOTALS, reconcile_measures
from flowledger.session import run_concurrently
from flowledger.sources.scratch import compute_metrics, measured_checkpoint
from flowledger.sources.warehouse import Warehouse
from flowledger.streaming import memory
from flowledger.streaming.batches import MicroBatch
from flowledger.streaming.tables import JOURNAL_TABLE
from flowledger.streaming.upsert import FlowDeltas

JOURNAL_MEASURES = dict(
    zip(MEASURES, ("volume_added", "txns_added", "fee_revenue_added"))
)


def post_to_journal(
    batch: MicroBatch, promoted: DataFrame, remembered: DataFrame
) -> FlowDeltas:
    """Append the postings of new, conformed facts to the journal by arrival date, and record unmatched facts.

    Raises unless the postings plus unmatched facts equal the promoted facts plus released fees.
    """
    warehouse = batch.warehouse
    facts = flows.with_transaction_key(promoted).selectExpr(
        "*", "date(received_at) as received_on"
    )
    accounts, metrics = measured_checkpoint(
        flows.place(
            _accounts(facts, remembered),
            gold.read_entities(warehouse),
            _find_hot_party_keys(facts, remembered),
        ),
        size=footprint(
            "txn_id",
            "dc_id",
            "counterparty_id",
            "focal_group_id",
            "focal_company_id",
            "counterpart_id",
        ),
        months="collect_set(if(reason is null, string(month), null))",
    )
    new_transactions = accounts.filter("arrival is not null").selectExpr(
        "*", "arrival.received_on"
    )
    outcomes = union_by_name(
        [
            new_transactions,
            _fee_outcomes(facts.filter("stream = 'fee'"), accounts, metrics["size"]),
        ]
    )
    postings = flows.sum_measures(
        outcomes.filter("reason is null"), ["received_on", *FLOW_GRAIN]
    )
    unmatched = outcomes.filter("reason is not null").selectExpr(
        "stream",
        "fact_id",
        "gbp_amount",
        "reason",
        *TRANSACTION_KEY,
        "trunc(fact_date, 'month') as month",
    )
    resolved_links = new_transactions.filter("fee_count > 0").selectExpr(
        *TRANSACTION_KEY, "reason is null as released", "fee_total"
    )
    posted_totals, unmatched_totals, released_totals, expected_totals = (
        run_concurrently(
            warehouse.spark,
            lambda: batch.append(JOURNAL_TABLE, postings, **FLOW_TOTALS),
            lambda: warehouse.append(
                gold.UNMATCHED_TABLE,
                unmatched.hint("rebalance", "month"),
                gold.BY_MONTH,
                **FACT_TOTALS,
            ),
            lambda: warehouse.append(
                gold.RESOLVED_LINK_TABLE,
                resolved_links,
                fees="coalesce(sum(if(released, fee_total, 0)), 0)",
            ),
            lambda: compute_metrics(promoted, **FACT_TOTALS),
        )
    )
    expected_totals["gbp_fee_revenue"] += released_totals["fees"]
    reconcile_measures(
        f"the postings of batch {batch.lot}",
        [posted_totals, unmatched_totals],
        expected_totals,
    )
    return FlowDeltas(
        warehouse.read(JOURNAL_TABLE, [batch.lot]),
        metrics["months"],
        may_end_flows=False,
    )


def _find_hot_party_keys(facts: DataFrame, remembered: DataFrame) -> HotKeys:
    """Find hot party keys directly from the new transactions and the state, so `_accounts` is evaluated only once."""
    stored_transactions = remembered.filter("transaction.is_promoted").select(
        "transaction.*"
    )
    return flows.find_party_hot_keys(
        union_by_name([facts.filter("stream != 'fee'"), stored_transactions])
    )


def _accounts(facts: DataFrame, remembered: DataFrame) -> DataFrame:
    """Return one row per promoted transaction in or referenced by `facts`. New ones include `arrival` and earlier fees."""
    arrival_struct = (
        "struct(message_id, received_on, gbp_amount, dc_id, counterparty_id, fact_date)"
    )
    transaction_refs = facts.selectExpr(
        f"if(stream = 'fee', null, {arrival_struct}) as arrival",
        "txn_stream as stream",
        "txn_id as fact_id",
        "true as named",
    )
    aggregates = (
        expr("any(named) as named"),
        expr("max(arrival) as arrival"),
        *memory.build_partner_aggregates(),
    )
    # These use sort-based aggregation, which is much cheaper with the key's hash as the first grouping column.
    accounts = (
        union_by_name([transaction_refs, remembered])
        .groupBy(xxhash64(*memory.STATE_KEY), *memory.STATE_KEY)
        .agg(*aggregates)
    )
    transaction_columns = ("dc_id", "counterparty_id", "fact_date")
    return accounts.filter(
        "named and (arrival is not null or transaction.is_promoted)"
    ).selectExpr(
        *memory.STATE_KEY,
        "fact_id as txn_id",
        "stream as txn_stream",
        *(
            f"if(arrival is null, transaction.{name}, arrival.{name}) as {name}"
            for name in transaction_columns
        ),
        "arrival",
        "arrival.gbp_amount",
        "fee_count",
        "fee_total",
        "if(fee_count > 0, fee_total, 0) as gbp_fee_revenue",
    )


def _fee_outcomes(fees: DataFrame, accounts: DataFrame, size: int) -> DataFrame:
    """Return each new fee with its transaction's flow and its posting date, or the `reason` it is unmatched."""
    transactions = accounts.selectExpr(
        *TRANSACTION_KEY, *FLOW_GRAIN, "arrival", "reason is null as is_placed"
    )
    joined = HotKeys(fees, TRANSACTION_KEY, spread_by=["fact_id"]).lookup(
        fees, transactions, TRANSACTION_KEY, size
    )
    return joined.selectExpr(
        "stream",
        "fact_id",
        "fact_date",
        "gbp_amount",
        *TRANSACTION_KEY,
        *FLOW_GRAIN,
        "if(message_id < arrival.message_id, arrival.received_on, received_on) as received_on",
        "case when is_placed is null then 'no_transaction' when not is_placed then 'transaction_unmatched' end as reason",
        "0D as gbp_volume",
        "0L as txn_count",
        "gbp_amount as gbp_fee_revenue",
    )


def read_journal(warehouse: Warehouse) -> DataFrame:
    """Return the measures added to each flow per arrival date, across all batches. Excludes later repricing and repairs."""
    group_columns = [
        "received_on",
        *(column for column in FLOW_GRAIN if column != "counterpart_is_group"),
    ]
    return flows.sum_measures(
        warehouse.read(JOURNAL_TABLE), group_columns
    ).withColumnsRenamed(JOURNAL_MEASURES)
