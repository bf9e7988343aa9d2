"""Audit the stored rate matches against the live facts and the rate table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from flowledger.operators.facts import STREAMS, FactStream
from flowledger.operators.joins import broadcast_if_small, footprint, union_by_name
from flowledger.plans import silver
from flowledger.plans.current_rates import resolve_rate_table
from flowledger.reports.checks import count_violations, evaluate_checks
from flowledger.settings import BASE_CURRENCY, Settings
from flowledger.sources.scratch import compute_metrics
from flowledger.sources.warehouse import Warehouse


def _check_matches_against_facts(warehouse: Warehouse, stream: FactStream) -> DataFrame:
    """Count the violations found by comparing a stream's rate matches with its live facts.

    The tables are unioned and aggregated by id rather than joined, so null or heavily
    duplicated ids need no special handling.
    """
    layout = stream.layout
    matches = warehouse.read(stream.match_table)
    live_facts = warehouse.read(stream.live_table).withColumn(
        "fx_instant_ms", layout.instant()
    )
    count_deltas = union_by_name(
        [
            live_facts.selectExpr(layout.key, "1 as surplus"),
            matches.selectExpr(layout.key, "-1 as surplus"),
        ]
    )
    key_cols = layout.key, "fx_instant_ms"
    base_currency_facts = live_facts.filter(
        f"{layout.currency} = '{BASE_CURRENCY}' and fx_instant_ms is not null"
    )
    identity_matches = matches.filter("fx_rate = 1 and fx_rate_id is null")
    identity_coverage = union_by_name(
        [
            base_currency_facts.selectExpr(*key_cols, "1 as facts"),
            identity_matches.selectExpr(*key_cols, "0 as facts"),
        ]
    ).groupBy(*key_cols)
    identity_coverage = identity_coverage.agg(
        expr("sum(facts) as facts"), expr("any(facts = 0) as is_matched")
    )
    checks = [
        count_violations(
            count_deltas.groupBy(layout.key).agg(F.sum("surplus").alias("net")),
            one_match_per_fact="net != 0",
        ),
        count_violations(
            matches, rate_or_reason="(fx_rate is null) = (fx_quarantine_reason is null)"
        ),
        count_violations(
            identity_coverage, weight="facts", base_identity="not is_matched"
        ),
    ]
    return stream.tag(union_by_name(checks))


def _check_matches_against_rates(warehouse: Warehouse) -> list[DataFrame]:
    """Count the matches that reference an unknown rate id or disagree with the referenced rate point.

    Rate ids are not necessarily unique, so a match passes if any point with its id satisfies the check.
    """
    rate_tables = {silver.RATE_TABLE, resolve_rate_table(warehouse)}
    points = union_by_name(
        warehouse.read(table).select(
            "rate_id", "rate", "valid_from_ms", "valid_till_ms"
        )
        for table in rate_tables
    )
    points = broadcast_if_small(
        points, compute_metrics(points, size=footprint())["size"]
    )
    join_conditions = {
        "rate_id_known": "fx_rate_id = rate_id",
        "point_agrees": """fx_rate_id = rate_id and fx_rate = rate
                           and fx_instant_ms >= valid_from_ms and fx_instant_ms < valid_till_ms""",
    }

    def build_check(stream: FactStream, check_name: str) -> DataFrame:
        matches = warehouse.read(stream.match_table).filter("fx_rate_id is not null")
        matches = matches.groupBy("fx_rate_id", "fx_rate", "fx_instant_ms").count()
        flagged_matches = union_by_name(
            matches.join(points, expr(join_conditions[check_name]), how).withColumn(
                "unsupported", lit(how == "left_anti")
            )
            for how in ("left_semi", "left_anti")
        )
        return stream.tag(
            count_violations(flagged_matches, "count", **{check_name: "unsupported"})
        )

    return [
        build_check(stream, check_name)
        for stream in STREAMS
        for check_name in join_conditions
    ]


def audit_matches(warehouse: Warehouse, settings: Settings = Settings()) -> DataFrame:
    """Run five checks per stream for missing, duplicate or corrupt matches. Strict mode raises on any violation."""
    return evaluate_checks(
        [
            *(_check_matches_against_facts(warehouse, stream) for stream in STREAMS),
            *_check_matches_against_rates(warehouse),
        ],
        settings,
    )


def validate_matched_rates(warehouse: Warehouse) -> None:
    """Raise if a stored match references a rate point that is missing from the rate table or disagrees with it."""
    evaluate_checks(_check_matches_against_rates(warehouse), Settings(strict=True))
