"""Reports on priced facts: outcomes, quarantine, fee totals, rate lineage, amount quantiles and fee models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from flowledger.operators.entities import EntityDimension
from flowledger.operators.facts import PRICE_COLUMNS
from flowledger.operators.flows import (
    TRANSACTION_KEY,
    place,
    with_fee_revenue,
    with_transaction_key,
)
from flowledger.operators.joins import (
    broadcast_if_small,
    footprint,
    lookup,
    salted_lookup,
    union_by_name,
)
from flowledger.operators.keys import latest_per_key
from flowledger.operators.rates import EXPORT_ORDER, POINT_KEY
from flowledger.plans.accounting import reconcile
from flowledger.settings import BASE_CURRENCY
from flowledger.sources.scratch import measured_checkpoint, spool

QUANTILES = {"p50_gbp": 0.5, "p90_gbp": 0.9, "p99_gbp": 0.99}
# The relative rank error of percentile_approx is at most 1 / accuracy.
QUANTILE_ACCURACY = 2000


def count_outcomes(classified: DataFrame) -> DataFrame:
    """Count live rows per stream and outcome: promoted, dropped as a duplicate, or a quarantine reason."""
    outcome_stack_expr = "stack(2, coalesce(quarantine_reason, 'promoted'), 1L, 'dropped_copy', copies - 1)"
    return (
        classified.selectExpr("stream", f"{outcome_stack_expr} as (outcome, live_rows)")
        .groupBy("stream", "outcome")
        .agg(expr("sum(live_rows) as row_count"))
        .filter("row_count > 0")
        .selectExpr(
            "*", "row_count / sum(row_count) over (partition by stream) as share"
        )
    )


def summarise_quarantined_amounts(quarantined: DataFrame) -> DataFrame:
    """Count quarantined facts and sum their amounts per stream, month, reason and currency.

    Amounts stay in their original currency because quarantined facts have no GBP value.
    """
    month = expr("trunc(fact_date, 'month') as month")
    return quarantined.groupBy("stream", month, "quarantine_reason", "currency").agg(
        expr("count(*) as fact_count"), expr("sum(amount_ccy) as amount_ccy")
    )


def aggregate_fees(fees: DataFrame) -> DataFrame:
    """Aggregate GBP fees by link id and fee type, whether or not the linked transaction exists."""
    return (
        fees.filter("link_id is not null and fee_type is not null")
        .groupBy("link_id", "fee_type")
        .agg(
            expr("count(*) as fee_count"),
            expr("sum(gbp_amount) as fee_gbp"),
            expr("min(fact_date) as first_fee_date"),
            expr("max(fact_date) as last_fee_date"),
        )
    )


def build_rate_lineage(promoted: DataFrame, points: DataFrame) -> DataFrame:
    """Return the fact count, GBP total and violation count for each rate point used in pricing.

    Raises if a fact's stored rate id and start time match no point in the rate table.
    """
    point_key = ["currency", "rate_id", "valid_from_ms"]
    latest_points = latest_per_key(points, point_key, EXPORT_ORDER).select(
        *point_key, "valid_till_ms", "rate"
    )
    latest_points, point_metrics = measured_checkpoint(
        latest_points, size=footprint("currency")
    )
    fx_facts = promoted.filter(f"currency != '{BASE_CURRENCY}'").withColumnRenamed(
        "currency", "fx_currency"
    )
    join_condition = expr(
        " and ".join(f"fx_{column} <=> {column}" for column in point_key)
    )
    violation_condition = "fx_rate != rate or fx_instant_ms < valid_from_ms or fx_instant_ms >= valid_till_ms"
    lineage, lineage_metrics = measured_checkpoint(
        fx_facts.join(
            broadcast_if_small(latest_points, point_metrics["size"]),
            join_condition,
            "left",
        )
        .groupBy(*point_key, "valid_till_ms", "rate")
        .agg(
            expr("count(*) as fact_count"),
            expr("sum(gbp_amount) as gbp_amount"),
            expr("min(fx_instant_ms) as first_instant_ms"),
            expr("max(fx_instant_ms) as last_instant_ms"),
            expr(f"count_if({violation_condition}) as violations"),
        ),
        facts_naming_no_point="coalesce(sum(if(rate is null, fact_count, 0)), 0)",
    )
    reconcile("rate lineage", lineage_metrics, {"facts_naming_no_point": 0})
    return lineage


def build_edge_lineage(
    transactions: DataFrame,
    fees: DataFrame,
    entities: EntityDimension,
    points: DataFrame,
) -> DataFrame:
    """Return each promoted fact that maps to an edge, with that edge, its original amount and its rate point.

    A fee inherits the edge of its transaction. The join is salted to avoid skew from bulk payments with many fees.
    """
    fact_cols = [
        "stream",
        "fact_id",
        "fact_date",
        "currency",
        "amount_ccy",
        *PRICE_COLUMNS,
    ]
    edge_cols = [
        "counterparty_id",
        "focal_group_id",
        "focal_company_id",
        "counterpart_id",
        "direction",
        "month",
    ]
    mapped_txns = place(transactions, entities).filter("reason is null")
    mapped_txns = spool(
        mapped_txns.selectExpr(
            *fact_cols, *edge_cols, "fact_id as txn_id", "stream as txn_stream"
        )
    )
    txn_edges = mapped_txns.drop(*fact_cols)
    keyed_fees = with_transaction_key(fees).select(*fact_cols, *TRANSACTION_KEY)
    mapped_fees = salted_lookup(
        keyed_fees,
        TRANSACTION_KEY,
        "fact_id",
        lambda df: df.join(txn_edges, [*TRANSACTION_KEY]),
    )
    point_end_times = latest_per_key(points, POINT_KEY, EXPORT_ORDER).select(
        *POINT_KEY, "valid_till_ms"
    )
    point_end_times, point_metrics = measured_checkpoint(
        point_end_times, size=footprint("currency")
    )
    facts = union_by_name([mapped_txns, mapped_fees]).withColumnRenamed(
        "fx_valid_from_ms", "valid_from_ms"
    )
    return lookup(facts, point_end_times, POINT_KEY, point_metrics["size"]).selectExpr(
        "stream",
        "fact_id",
        "txn_id as transaction_id",
        *edge_cols,
        "fact_date",
        "currency",
        "amount_ccy",
        "fx_rate_id",
        "fx_rate",
        "valid_from_ms",
        "valid_till_ms",
        "gbp_amount",
    )


def compute_amount_quantiles(promoted: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum of GBP amounts per stream and month."""
    return (
        promoted.groupBy("stream", expr("trunc(fact_date, 'month') as month"))
        .agg(
            expr("count(*) as fact_count"),
            percentile_approx(
                "gbp_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
            expr("max(gbp_amount) as max_gbp"),
        )
        .selectExpr(
            "stream",
            "month",
            "fact_count",
            *(f"quantiles[{index}] as {name}" for index, name in enumerate(QUANTILES)),
            "max_gbp",
        )
    )


def fit_fee_models(
    transactions: DataFrame, fees: DataFrame, test_from: date
) -> DataFrame:
    """Fit fee = flat fee + rate * amount by least squares, for each stream and payment scheme.

    Transactions dated `test_from` or later are held out as the test set. Mean absolute error
    is reported for both the model and a baseline that always predicts the mean fee.
    """
    model_key = ["stream", "scheme"]
    examples = spool(
        with_fee_revenue(
            transactions.filter("gbp_amount > 0 and scheme is not null"), fees
        ).selectExpr(
            *model_key,
            "gbp_amount as amount",
            "gbp_fee_revenue as fee",
            f"fact_date >= date'{test_from}' as held_out",
        )
    )
    slope_expr = (
        "if(min(amount) = max(amount), 0, coalesce(regr_slope(fee, amount), 0))"
    )
    models, model_metrics = measured_checkpoint(
        examples.filter("not held_out")
        .groupBy(*model_key)
        .agg(
            expr("count(*) as train_count"),
            expr(f"avg(fee) - {slope_expr} * avg(amount) as flat_fee_gbp"),
            expr(f"{slope_expr} as fee_rate"),
            expr("avg(fee) as mean_fee"),
        ),
        size=footprint(*model_key),
    )
    test_errors = (
        lookup(
            examples.filter("held_out"),
            models,
            model_key,
            model_metrics["size"],
            "inner",
        )
        .groupBy(*model_key)
        .agg(
            expr("count(*) as test_count"),
            expr("avg(abs(fee - flat_fee_gbp - fee_rate * amount)) as test_mae"),
            expr("avg(abs(fee - mean_fee)) as baseline_mae"),
        )
    )
    return models.join(test_errors, model_key, "left").selectExpr(
        *model_key,
        "train_count",
        "coalesce(test_count, 0) as test_count",
        "flat_fee_gbp",
        "fee_rate",
        "test_mae",
        "baseline_mae",
    )
