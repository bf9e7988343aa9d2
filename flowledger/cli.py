"""Command-line interface. See `python -m flowledger --help`."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from flowledger.errors import JobError
from flowledger.operators.facts import FEES, TRANSACTION_STREAMS, FactStream
from flowledger.operators.joins import union_by_name
from flowledger.operators.network import Network
from flowledger.operators.rates import POINT_KEY
from flowledger.plans import gold, silver
from flowledger.plans.accounting import read_audit_reports
from flowledger.plans.build import build_warehouse
from flowledger.plans.current_rates import read_current_points
from flowledger.plans.drop import Drop
from flowledger.plans.extract_load import build_source_tables
from flowledger.plans.hierarchy import refresh_hierarchy
from flowledger.plans.restatement import restate_month
from flowledger.plans.revaluation import revalue
from flowledger.plans.silver import get_priced_streams
from flowledger.queries import landing, profiling
from flowledger.reports import (
    audits,
    connections,
    drill,
    matches,
    pricing,
    rate_series,
    rollups,
    star_map,
)
from flowledger.reports.reconciliation import reconcile_by_month
from flowledger.session import build_session
from flowledger.settings import DEFAULT_PERIOD, Period, Settings
from flowledger.sources.documents import ENTITY_EXPORTS
from flowledger.sources.scratch import create_small_dataframe
from flowledger.sources.tables import SCHEMAS, schema_to_ddl
from flowledger.sources.warehouse import Warehouse
from flowledger.streaming import live
from flowledger.streaming.compaction import compact
from flowledger.streaming.inbox import read_inbox
from flowledger.streaming.postings import read_journal

PROFILES = {
    "findings": profiling.profile_findings,
    "columns": profiling.column_profile,
    "columns-approx": profiling.column_profile_approx,
    "values": profiling.value_counts,
    "amounts": profiling.amount_sanity,
    "medians": profiling.amount_median_by_currency,
    "dates": profiling.date_range_profile,
    "keys": profiling.key_uniqueness,
    "shared-ids": profiling.ids_in_both_streams,
    "fee-fanout": profiling.fee_fanout_histogram,
    "counterparty-keys": profiling.counterparty_key_presence,
    "groups": profiling.companies_per_group,
    "links": profiling.link_integrity,
    "attributes": profiling.attribute_shape_tally,
    "rates": profiling.rate_series_summary,
    "rate-gaps": profiling.rate_gaps_and_overlaps,
    "rate-documents": landing.rate_metadata_check,
    "currencies": profiling.unpriced_currencies,
    "coverage": profiling.fx_coverage_check,
}


class CommandContext:
    """The parsed options of one CLI invocation, with accessors for the data they point to."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.settings = Settings(Period.of_months(*options.period), options.strict)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def drop(self) -> Drop:
        return Drop(self.spark, self.options.sources, self.settings)

    @property
    def network(self) -> Network:
        """The published network, with edges filtered by `--month` or `--year` if either is given."""
        published = gold.read_network(self.warehouse)
        return Network(
            published.nodes,
            star_map.filter_by_period(
                published.edges, self.options.month, self.options.year
            ),
        )

    def promoted(self, streams: Sequence[FactStream]) -> DataFrame:
        return silver.read_promoted(self.warehouse, streams)

    def quarantined(self) -> DataFrame:
        return silver.read_quarantined(
            self.warehouse, get_priced_streams(self.warehouse)
        )


def _lineage_report(run: CommandContext) -> DataFrame:
    """Trace facts to their rate points, from either the build or the feed. The feed takes precedence on a shared id."""
    warehouse = run.warehouse
    matches.validate_matched_rates(warehouse)
    current_df = read_current_points(warehouse)
    superseded_df = warehouse.read(silver.RATE_TABLE).join(
        current_df, [*POINT_KEY, "rate_id"], "left_anti"
    )
    return pricing.build_rate_lineage(
        run.promoted(get_priced_streams(warehouse)),
        union_by_name([current_df, superseded_df]),
    )


REPORTS: dict[str, Callable[[CommandContext], DataFrame]] = {
    "inventory": lambda run: audits.list_table_row_counts(
        run.warehouse, side_tables=True
    ),
    "integrity": lambda run: audits.check_network_integrity(run.network, run.settings),
    "reconciliation": lambda run: reconcile_by_month(run.warehouse),
    "matches": lambda run: matches.audit_matches(run.warehouse, run.settings),
    "census": lambda run: rollups.count_network_elements(
        run.warehouse.read(gold.ENTITY_TABLE), run.network
    ),
    "nodes": lambda run: rollups.node_totals(run.network),
    "groups": lambda run: drill.rank_groups(run.network),
    "companies": lambda run: drill.rank_companies_in_groups(run.network.edges),
    "hierarchy": lambda run: rollups.rollup_hierarchy_by_period(run.network.edges),
    "years": lambda run: rollups.aggregate_edges_by_year(run.network.edges),
    "top-flows": lambda run: rollups.get_top_flows(run.network.edges),
    "between-groups": lambda run: rollups.compare_intergroup_payments(run.network),
    "revenue": lambda run: rollups.compute_relationship_revenue(run.network),
    "changes": lambda run: rollups.classify_relationship_changes(
        run.network.edges, run.settings.period
    ),
    "segments": lambda run: rollups.aggregate_by_segment(
        run.network.edges, run.warehouse.read("shape.corporate_group")
    ),
    "counterparts": lambda run: rollups.estimate_distinct_counterparts(
        run.network.edges
    ),
    "clusters": lambda run: connections.find_group_clusters(run.network),
    "reach": lambda run: connections.find_downstream_nodes(run.network),
    "flow-rank": lambda run: connections.compute_pagerank(run.network),
    "quarantine": lambda run: pricing.summarise_quarantined_amounts(run.quarantined()),
    "rate-gaps": lambda run: rate_series.summarise_facts_in_rate_gaps(
        read_current_points(run.warehouse), run.quarantined()
    ),
    "sizes": lambda run: pricing.compute_amount_quantiles(
        run.promoted(get_priced_streams(run.warehouse))
    ),
    "lineage": _lineage_report,
    "unmatched": lambda run: gold.read_unmatched(run.warehouse),
    "journal": lambda run: read_journal(run.warehouse),
    "tariffs": lambda run: pricing.fit_fee_models(
        run.promoted(TRANSACTION_STREAMS),
        run.promoted([FEES]),
        run.settings.period.last_month,
    ),
}


def _run_assemble(run: CommandContext) -> None:
    """Build source tables from a directory of CSV files and JSON exports."""
    build_source_tables(run.spark, run.options.files, run.options.sources, run.settings)


def _run_profile(run: CommandContext) -> DataFrame:
    """Profile source tables before building from them."""
    kwargs = {"period": run.settings.period} if run.options.name == "dates" else {}
    return PROFILES[run.options.name](run.spark, run.options.sources, **kwargs)


def _run_build(run: CommandContext) -> DataFrame:
    """Build all six layers and show each stage's input and output row counts."""
    return read_audit_reports(
        run.warehouse, build_warehouse(run.drop, run.warehouse, run.options.resume)
    )


def _run_restate(run: CommandContext) -> DataFrame:
    """Overwrite one month of deposits or withdrawals with a corrected Parquet delivery."""
    stream = next(
        stream for stream in TRANSACTION_STREAMS if stream.name == run.options.stream
    )
    delivery_df = run.spark.read.parquet(run.options.delivery)
    return read_audit_reports(
        run.warehouse,
        restate_month(
            run.warehouse, stream, run.options.month, delivery_df, run.settings
        ),
    )


def _run_revalue(run: CommandContext) -> DataFrame:
    """Merge a Parquet log of revised rates into the rate table and reprice every fact."""
    messages_df = run.spark.read.schema(schema_to_ddl(SCHEMAS["rate_feed"])).parquet(
        run.options.rates
    )
    return read_audit_reports(
        run.warehouse, revalue(run.warehouse, messages_df, run.settings)
    )


def _run_refresh(run: CommandContext) -> DataFrame | None:
    """Ingest newer company or group exports from Parquet and regroup the network."""
    paths = {export: getattr(run.options, export.source) for export in ENTITY_EXPORTS}
    deliveries = {
        export: run.spark.read.parquet(path) for export, path in paths.items() if path
    }
    run_id = refresh_hierarchy(run.warehouse, deliveries, run.settings)
    return read_audit_reports(run.warehouse, run_id) if run_id else None


def _run_audit(run: CommandContext) -> DataFrame:
    """Reconcile the warehouse's transaction counts and GBP totals against the sources."""
    return audits.reconcile_layers(run.drop, run.warehouse)


def _run_report(run: CommandContext) -> DataFrame:
    """Run a report on a built warehouse."""
    return REPORTS[run.options.name](run)


def _run_star_map(run: CommandContext) -> DataFrame:
    """Export one focal group's nodes and edges for a visualization tool."""
    graph = star_map.StarMap.of(
        run.network, run.options.group, cap=run.options.cap or None
    )
    graph.export(run.options.folder)
    return graph.elements()


def _run_drill(run: CommandContext) -> DataFrame:
    """Drill down from a group to its largest company's counterparts, then roll back up."""
    return drill.drill_down_group(run.network, run.options.group)


def _run_sql(run: CommandContext) -> DataFrame:
    """Run Spark SQL on the warehouse's tables, such as curated.edge."""
    run.warehouse.register_tables()
    return run.spark.sql(run.options.statement)


def _merge(run: CommandContext) -> None:
    """Merge a payment log's new messages into the warehouse. Intended to run on a schedule."""
    log_df = run.spark.read.schema(schema_to_ddl(SCHEMAS["payment_feed"])).parquet(
        run.options.log
    )
    live.FlowUpsertJob(run.warehouse).catch_up(log_df)


def _run_live(run: CommandContext) -> None:
    """Stream the payment and rate feeds from their inbox directories into the warehouse."""
    payments_df = read_inbox(
        run.spark, run.options.payments, "payment_feed", run.options.batch_bytes
    )
    rates_df = read_inbox(run.spark, run.options.rates, "rate_feed")
    job = live.LiveWarehouseJob(run.warehouse)
    feeds = live.combine_feeds(payments_df, rates_df)
    if run.options.every:
        job.wait_for(job.start(feeds, run.options.every))
    else:
        job.drain(feeds)


def _run_compact(run: CommandContext) -> DataFrame:
    """Partition new feed batches by month and compact small directories, as a running feed job does automatically."""
    return compact(run.warehouse)


def _run_unused(run: CommandContext) -> DataFrame:
    """List the directories of superseded and rejected writes, which a retention job may delete."""
    return create_small_dataframe(
        run.spark,
        ([f"{run.warehouse.root}/{name}"] for name in run.warehouse.unused()),
        "folder string",
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    default_months = DEFAULT_PERIOD.start, DEFAULT_PERIOD.last_month
    common_parser.add_argument(
        "--period",
        nargs=2,
        metavar="YYYY-MM",
        default=default_months,
        help="the first and the last month",
    )
    common_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop on faulty rows instead of setting them aside",
    )
    common_parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    common_parser.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="how many rows to show"
    )
    parser = argparse.ArgumentParser(
        prog="flowledger", description="Build and query a GBP money-flow network."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=action.__doc__,
            description=action.__doc__,
        )
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    def add_network_command(
        name: str, action: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, action, "warehouse", *positionals)
        period_filter = subparser.add_mutually_exclusive_group()
        period_filter.add_argument(
            "--month", metavar="YYYY-MM", help="read only the edges of this month"
        )
        period_filter.add_argument(
            "--year", type=int, help="read only the edges of this year"
        )
        return subparser

    add_command("assemble", _run_assemble, "files", "sources")
    add_command("profile", _run_profile, "sources").add_argument(
        "name", choices=PROFILES, nargs="?", default="findings"
    )
    build_parser = add_command("build", _run_build, "sources", "warehouse")
    build_parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the steps that an earlier run finished",
    )
    restate_parser = add_command(
        "restate", _run_restate, "warehouse", "month", "delivery"
    )
    restate_parser.add_argument(
        "--stream",
        choices=[stream.name for stream in TRANSACTION_STREAMS],
        default="deposit",
    )
    add_command("revalue", _run_revalue, "warehouse", "rates")
    refresh_parser = add_command("refresh", _run_refresh, "warehouse")
    for export in ENTITY_EXPORTS:
        refresh_parser.add_argument(
            f"--{export.source}", metavar="TABLE", help=f"later rows of {export.table}"
        )
    add_command("audit", _run_audit, "sources", "warehouse")
    add_network_command("report", _run_report).add_argument("name", choices=REPORTS)
    star_map_parser = add_network_command("star-map", _run_star_map, "folder")
    star_map_parser.add_argument(
        "--group", help="by default, the group that shows most other groups"
    )
    star_map_parser.add_argument(
        "--cap",
        type=int,
        default=star_map.COUNTERPART_CAP,
        help="counterparts to keep; 0 for all",
    )
    add_network_command("drill", _run_drill).add_argument(
        "--group", help="by default, the group with most companies"
    )
    add_command("sql", _run_sql, "warehouse", "statement")
    add_command("merge", _merge, "warehouse", "log")
    live_parser = add_command("live", _run_live, "warehouse", "payments", "rates")
    live_parser.add_argument(
        "--every",
        help="such as '5 minutes'; by default, stop at the present end of the feeds",
    )
    live_parser.add_argument(
        "--batch-bytes",
        type=int,
        help="work off a backlog of payments in batches of this size",
    )
    add_command("compact", _run_compact, "warehouse")
    add_command("unused", _run_unused, "warehouse")
    return parser


def _sort_for_display(df: DataFrame) -> DataFrame:
    """Sort by size metrics descending, then by the leading columns, so that the rows shown are not arbitrary."""
    metric_order = [
        desc(column)
        for column in ("gbp_volume", "score", "fact_count")
        if column in df.columns
    ]
    section_cols = [column for column in ("step", "element") if column in df.columns]
    return df.orderBy(*section_cols, *metric_order, *df.columns[:2])


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On a `JobError`, print the message and return exit code 1."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flowledger").setLevel(logging.INFO)
    try:
        result_df = options.action(
            CommandContext(SparkSession.getActiveSession() or build_session(), options)
        )
    except JobError as error:
        print(f"stopped: {error}", file=sys.stderr)
        return 1
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        _sort_for_display(result_df).show(options.show, truncate=False)
    return 0
