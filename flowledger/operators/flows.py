"""Aggregate priced facts into directed monthly money flows.

Input facts are conformed and tagged with their `stream`. Deposits and withdrawals may share an
id, so transactions always use the composite key of stream and id. A deposit is an inflow to
the company's group and a withdrawal is an outflow. A fee is attributed to the flow and month
of its transaction, regardless of its own date.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from flowledger.operators.entities import EntityDimension
from flowledger.operators.hot_keys import HotKeys
from flowledger.operators.joins import footprint, union_by_name
from flowledger.sources.scratch import measured_checkpoint

TRANSACTION_KEY = ("txn_id", "txn_stream")
# The columns needed to attribute a promoted fact to a flow.
FACT_COLUMNS = (
    "stream",
    "fact_id",
    "fact_date",
    "dc_id",
    "counterparty_id",
    "fee_type",
    "link_id",
    "gbp_amount",
)
FLOW_GRAIN = (
    "focal_group_id",
    "focal_company_id",
    "counterpart_id",
    "counterpart_is_group",
    "direction",
    "month",
)
MEASURES = ("gbp_volume", "txn_count", "gbp_fee_revenue")

_LINKED_STREAM_EXPR = "case fee_type when 'Deposit' then 'deposit' when 'Withdrawal' then 'withdrawal' end"


def sum_measures(
    rows: DataFrame, group_by: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    """Sum volume, count and fee revenue per group, and compute any extra aggregates."""
    return rows.groupBy(*group_by).agg(
        *(F.sum(measure).alias(measure) for measure in MEASURES), *extra_aggs
    )


def with_transaction_key(facts: DataFrame) -> DataFrame:
    """Add the transaction key: the fact's own key or, for a fee, that of the transaction it was charged on."""
    return facts.selectExpr(
        "*",
        "if(stream = 'fee', link_id, fact_id) as txn_id",
        f"if(stream = 'fee', {_LINKED_STREAM_EXPR}, stream) as txn_stream",
    )


def with_fee_revenue(
    transactions: DataFrame,
    fees: DataFrame,
    how: str = "left",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `gbp_fee_revenue`. Fees are pre-aggregated, so a bulk payment joins to a single row.

    A 'full' join also returns a row with a null amount for each fee link that matches no transaction.
    """
    # Ids share long prefixes, so sorting is much cheaper with their hash as the leading join key.
    join_keys = ["_id_hash", "fact_id", "stream", *within]
    id_hash = xxhash64("fact_id")
    keyed_fees = fees.selectExpr(
        "link_id as fact_id", f"{_LINKED_STREAM_EXPR} as stream", *within, "gbp_amount"
    )
    fee_totals = (
        keyed_fees.withColumn("_id_hash", id_hash)
        .groupBy(*join_keys)
        .agg(expr("sum(gbp_amount) as _fees"))
    )
    joined = transactions.withColumn("_id_hash", id_hash).join(
        fee_totals.hint("merge"), join_keys, how
    )
    return joined.selectExpr(
        "* except (_id_hash, _fees)", "coalesce(_fees, 0.0D) as gbp_fee_revenue"
    )


def with_fee_revenue_by_stream(
    transactions_by_stream: Mapping[str, DataFrame], fees: DataFrame
) -> DataFrame:
    """Compute a 'full' `with_fee_revenue` for deposits and withdrawals, joining each stream separately on id alone.

    If the transactions are bucketed by id, only the fee totals are shuffled.
    """
    keyed_fees = fees.selectExpr(
        "link_id as fact_id", f"{_LINKED_STREAM_EXPR} as stream", "gbp_amount"
    )

    def sum_fees(stream: str | None) -> DataFrame:
        return (
            keyed_fees.filter(keyed_fees.stream.eqNullSafe(stream))
            .groupBy("fact_id")
            .agg(expr("sum(gbp_amount) as _fees"))
        )

    joined_dfs = (
        df.join(sum_fees(name).hint("merge"), "fact_id", "full").withColumn(
            "stream", lit(name)
        )
        for name, df in transactions_by_stream.items()
    )
    return union_by_name([*joined_dfs, sum_fees(None)]).selectExpr(
        "* except (_fees)", "coalesce(_fees, 0.0D) as gbp_fee_revenue"
    )


def _with_group_exists_flag(entities: EntityDimension, kind: str) -> DataFrame:
    groups = entities.of_kind("group").selectExpr("group_id", "true as group_known")
    members = entities.of_kind(kind)
    hot_keys = HotKeys(members, ["group_id"], spread_by=["entity_id"])
    return hot_keys.lookup(members, groups, ["group_id"], entities.size("group"))


def build_company_lookup(entities: EntityDimension) -> DataFrame:
    """Map each company to its focal group, with a flag for whether that group exists."""
    return _with_group_exists_flag(entities, "company").selectExpr(
        "entity_id as dc_id",
        "group_id as focal_group_id",
        "group_known is not null as _focal_placed",
    )


def build_counterparty_lookup(entities: EntityDimension) -> DataFrame:
    """Map each counterparty to its counterpart (its group, or itself if standalone), with a flag for whether it exists."""
    return _with_group_exists_flag(entities, "counterparty").selectExpr(
        "entity_id as counterparty_id",
        "coalesce(group_id, entity_id) as counterpart_id",
        "not is_standalone as counterpart_is_group",
        "is_standalone or group_known is not null as _counterpart_placed",
    )


def find_party_hot_keys(transactions: DataFrame) -> HotKeys:
    """Return the company and counterparty keys that account for a large share of the transactions."""
    return HotKeys(transactions, ["dc_id"], ["counterparty_id"], spread_by=["fact_id"])


def place(
    transactions: DataFrame, entities: EntityDimension, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add the flow grain columns, `gbp_volume` and `txn_count` to each transaction.

    `reason` identifies the first unresolved foreign key, and is null if all of them resolve.
    Pass `hot_keys` built from the transactions before an expensive step to avoid running that step twice.
    """
    hot_keys = hot_keys or find_party_hot_keys(transactions)
    companies = build_company_lookup(entities)
    counterparties = build_counterparty_lookup(entities)
    with_company = hot_keys.lookup(
        transactions, companies, ["dc_id"], entities.size("company")
    )
    return hot_keys.lookup(
        with_company, counterparties, ["counterparty_id"], entities.size("counterparty")
    ).selectExpr(
        "* except (_focal_placed, _counterpart_placed)",
        "dc_id as focal_company_id",
        "if(stream = 'deposit', 'inflow', 'outflow') as direction",
        "trunc(fact_date, 'month') as month",
        "gbp_amount as gbp_volume",
        "1L as txn_count",
        """case when _focal_placed is null then 'unknown_company'
                when not _focal_placed then 'unknown_focal_group'
                when _counterpart_placed is null then 'unknown_counterparty'
                when not _counterpart_placed then 'unknown_counterpart_group' end as reason""",
    )


def with_provenance(flows: DataFrame) -> DataFrame:
    """Add `source`, the sorted list of sources that each flow is derived from."""
    return flows.selectExpr(
        "*",
        """concat(array('companies.json'),
                  if(counterpart_is_group, array(), array('counterparty')),
                  if(direction = 'inflow', array('deposits'), array()),
                  if(gbp_fee_revenue > 0, array('fees'), array()),
                  array('groups.json'),
                  if(direction = 'outflow', array('withdrawals'), array())) as source""",
    )


def aggregate_money_flows(
    transactions: DataFrame, fees: DataFrame, entities: EntityDimension
) -> DataFrame:
    """Aggregate to one row per company, counterpart, direction and month. Unmatched facts are dropped."""
    matched = place(
        with_fee_revenue(transactions, fees),
        entities,
        find_party_hot_keys(transactions),
    ).filter("reason is null")
    return with_provenance(sum_measures(matched, FLOW_GRAIN))


@dataclass(frozen=True)
class AttributionResult:
    """Promoted facts, either aggregated into `flows` or listed in `unmatched` with a `reason` and transaction key."""

    flows: DataFrame
    unmatched: DataFrame


def attribute_facts(
    transactions: DataFrame,
    fees: DataFrame,
    entities: EntityDimension,
    within: Sequence[str] = (),
    charged: DataFrame | None = None,
) -> AttributionResult:
    """Compute the flows of `aggregate_money_flows`, without provenance, and the unmatched facts in one pass.

    Each transaction link is validated once, however many fees reference it, and only unresolved links
    are joined back to the fees. The `within` columns are extra join and grouping keys, which lets one
    pass process several versions of the same facts. `charged` is an optional precomputed full join of
    the transactions with their fee totals.
    """
    charged = (
        with_fee_revenue(transactions, fees, "full", within)
        if charged is None
        else charged
    )
    enriched = place(charged, entities, find_party_hot_keys(transactions))
    # Null for matched transactions, so they aggregate into flows while each unresolved link keeps its own row.
    link = when(isnotnull("reason"), struct("stream", "fact_id")).alias("link")
    # Unresolved links only need the month, so null out their other flow columns to reduce shuffle size.
    flow_only_columns = [
        name for name in (*FLOW_GRAIN, "gbp_fee_revenue") if name != "month"
    ]
    enriched = enriched.withColumns(
        {name: when(isnull("reason"), col(name)) for name in flow_only_columns}
    )
    totals, unresolved_metrics = measured_checkpoint(
        sum_measures(enriched, [*FLOW_GRAIN, *within, "reason", link]),
        size=footprint("link.fact_id", "reason", where="reason is not null"),
    )

    unmatched_transactions = totals.filter(
        "reason is not null and gbp_volume is not null"
    ).selectExpr(
        "link.*", "gbp_volume as gbp_amount", "reason", "link", "month", *within
    )
    unresolved_links = totals.filter("reason is not null").selectExpr(
        "link",
        *within,
        "if(gbp_volume is null, 'no_transaction', 'transaction_unmatched') as reason",
    )
    keyed_fees = fees.selectExpr(
        "*",
        f"struct({_LINKED_STREAM_EXPR} as stream, link_id as fact_id) as link",
        "trunc(fact_date, 'month') as month",
    )
    hot_keys = HotKeys(keyed_fees, ["link", *within], spread_by=["fact_id"])
    unmatched_fees = hot_keys.lookup(
        keyed_fees,
        unresolved_links,
        ["link", *within],
        unresolved_metrics["size"],
        "inner",
    )
    txn_key_exprs = "link.fact_id as txn_id", "link.stream as txn_stream"
    unmatched = union_by_name(
        [unmatched_transactions, unmatched_fees.select(*unmatched_transactions.columns)]
    )
    return AttributionResult(
        flows=totals.filter("reason is null").select(*FLOW_GRAIN, *MEASURES, *within),
        unmatched=unmatched.selectExpr(
            "stream",
            "fact_id",
            "gbp_amount",
            "reason",
            *txn_key_exprs,
            "month",
            *within,
        ),
    )
