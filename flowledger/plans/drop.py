"""Derive the network directly from a drop, which is one delivery of the source tables.

This applies the same operators as a warehouse build without persisting the layers. Rates, entities and key
checks are computed once, and the facts stay in a single plan that Spark prunes to what a query uses.
Use it for one-off queries. For repeated queries, build a warehouse and report from that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowledger.operators import facts, flows, network, rates
from flowledger.operators.entities import (
    ENTITY_SIZE_EXPRS,
    EntityDimension,
    get_current_records,
    resolve_entities,
    split_group_id_collisions,
)
from flowledger.operators.facts import FEES, TRANSACTION_STREAMS, FactStream
from flowledger.operators.joins import union_by_name
from flowledger.operators.keys import split_by_key_validity
from flowledger.session import (
    map_concurrently,
    locked_cached_property,
    run_concurrently,
)
from flowledger.settings import Settings
from flowledger.sources import documents
from flowledger.sources.documents import (
    COMPANIES,
    ENTITY_EXPORTS,
    EXPORTS,
    GROUPS,
    RATES,
    EntityExportSpec,
)
from flowledger.sources.files import HadoopPath
from flowledger.sources.scratch import (
    checkpoint,
    measured_checkpoint,
    observe_metrics,
    create_small_dataframe,
    spool,
)
from flowledger.sources.tables import (
    SCHEMAS,
    conform_to_schema,
    schema_to_ddl,
    read_with_schema,
    read_raw_table,
    require_columns,
    table_path,
)

SHEETS = ("deposits", "withdrawals", "fees", "counterparties")
EXPORTS_BY_TABLE = {export.table: export for export in EXPORTS}


class Drop:
    """The Parquet source tables in `source_dir`. DataFrames in `overrides` replace the tables of the same name."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        settings: Settings = Settings(),
        **overrides: DataFrame,
    ):
        self.spark = spark
        self.source_dir = str(source_dir)
        self.settings = settings
        self._is_amended = bool(overrides)
        self._opened = {
            name: require_columns(df, SCHEMAS[name], name)
            for name, df in overrides.items()
        }

    def _open(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_raw_table(self.spark, self.source_dir, name)
        return self._opened[name]

    def delivered(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Return the raw tables by name. Raises if one is missing a declared column."""
        return dict(zip(names, map_concurrently(self.spark, self._open, names)))

    def table(self, name: str) -> DataFrame:
        """Return a table's declared columns. Raises if a sheet is missing one, which would otherwise be read as null."""
        if name in SHEETS or name in self._opened:
            return conform_to_schema(self._open(name), name)
        if name in EXPORTS_BY_TABLE:
            return documents.read_documents(
                self.spark, self.source_dir, EXPORTS_BY_TABLE[name]
            )
        return read_with_schema(self.spark, self.source_dir, name)

    def fingerprint(self) -> dict | None:
        """Return a fingerprint of the source files and settings, or None if any table is overridden."""
        if self._is_amended:
            return None
        paths = (
            table_path(self.source_dir, name)
            for name in (*SHEETS, *(export.table for export in EXPORTS))
        )
        return {"settings": repr(self.settings)} | {
            path: HadoopPath(self.spark, path).version() for path in paths
        }

    def without_fees(self) -> Drop:
        """Return a copy with the fees table (the largest) emptied, for reports that do not use fee revenue."""
        empty_fees = create_small_dataframe(
            self.spark, [], schema_to_ddl(SCHEMAS[FEES.source])
        )
        return Drop(
            self.spark,
            self.source_dir,
            self.settings,
            **self._opened | {FEES.source: empty_fees},
        )

    def live(self, stream: FactStream) -> DataFrame:
        """Return a stream's live facts: the transactions dated in the configured period, or all fees."""
        df = self.table(stream.source)
        return (
            df
            if stream is FEES
            else df.filter(self.settings.period.contains(stream.layout.date))
        )

    def _unread_records(self, export: EntityExportSpec) -> DataFrame:
        return documents.get_accepted_records(
            documents.flatten_pages(self.table(export.table), export)
        )

    @locked_cached_property
    def _records(self) -> list[DataFrame]:
        with documents.allow_duplicate_json_keys(self.spark):
            return map_concurrently(
                self.spark,
                lambda export: checkpoint(self._unread_records(export)),
                ENTITY_EXPORTS,
            )

    def records(self, export: EntityExportSpec) -> DataFrame:
        """Return all company or group records from accepted pages, including superseded ones and those without an id."""
        return self._records[ENTITY_EXPORTS.index(export)]

    def dimension(self, export: EntityExportSpec) -> DataFrame:
        """Return one flattened row per company or group."""
        return get_current_records(self.records(export), export)

    def rate_points(self) -> DataFrame:
        """Return the valid rate points from the accepted rate documents."""
        return rates.filter_valid_points(
            rates.parse_exported_points(self.table(RATES.table))
        )

    def rate_coverage(self) -> rates.RateCoverage:
        return rates.get_declared_coverage(self.table(RATES.table))

    @locked_cached_property
    def rate_book(self) -> rates.RateLookup:
        flattened_df, coverage_metrics = measured_checkpoint(
            rates.flatten_rate_documents(self.table(RATES.table)),
            **rates.COVERAGE_EXPRS,
        )
        return rates.RateLookup.load(
            rates.filter_valid_points(rates.select_rate_points(flattened_df)),
            rates.RateCoverage.of(coverage_metrics),
        )

    def _promoted(self, streams: Sequence[FactStream]) -> DataFrame:
        layout = streams[0].layout

        def get_valid_rows() -> DataFrame:
            live_df = union_by_name(stream.tag(self.live(stream)) for stream in streams)
            return split_by_key_validity(live_df, [layout.key, "stream"]).sound

        valid_df, rate_lookup = run_concurrently(
            self.spark, get_valid_rows, lambda: self.rate_book
        )
        return layout.conform(facts.get_promoted_facts(valid_df, layout, rate_lookup))

    @locked_cached_property
    def transactions(self) -> DataFrame:
        """The promoted deposits and withdrawals."""
        return self._promoted(TRANSACTION_STREAMS)

    @locked_cached_property
    def fees(self) -> DataFrame:
        """The promoted fees."""
        return self._promoted([FEES])

    def promoted(self) -> list[DataFrame]:
        """Return the promoted transactions and the promoted fees."""
        return run_concurrently(
            self.spark, lambda: self.transactions, lambda: self.fees
        )

    def groups_and_companies(self) -> list[DataFrame]:
        """Return the keys and names of the groups and companies, materialized so they are parsed only once."""

        def select_key_and_name(
            export: EntityExportSpec, *extra_columns: str
        ) -> DataFrame:
            return spool(
                get_current_records(self._unread_records(export), export).select(
                    export.key, export.name, *extra_columns
                )
            )

        with documents.allow_duplicate_json_keys(self.spark):
            return run_concurrently(
                self.spark,
                lambda: select_key_and_name(GROUPS),
                lambda: select_key_and_name(COMPANIES, "parent_group_id"),
            )

    def entity_rows(self) -> DataFrame:
        """Return the rows of the entity dimension without persisting them."""
        (groups, companies), key_split = run_concurrently(
            self.spark,
            self.groups_and_companies,
            lambda: split_by_key_validity(self.table("counterparties"), ["cp_id"]),
        )
        valid_counterparties, _ = split_group_id_collisions(key_split.sound, groups)
        return resolve_entities(groups, companies, valid_counterparties)

    @locked_cached_property
    def entities(self) -> EntityDimension:
        entity_df, get_sizes = observe_metrics(self.entity_rows(), **ENTITY_SIZE_EXPRS)
        return EntityDimension(spool(entity_df), get_sizes())

    def network_inputs(self) -> list:
        """Return the promoted transactions, the promoted fees and the entity dimension."""
        return run_concurrently(
            self.spark,
            lambda: self.transactions,
            lambda: self.fees,
            lambda: self.entities,
        )

    def flows(self) -> DataFrame:
        """Return the rows of the money-flow table."""
        return flows.aggregate_money_flows(*self.network_inputs())

    def edges(self) -> DataFrame:
        """Return the rows of the edge table without company names, which require an extra join."""
        return network.with_edge_endpoints(self.flows())

    def network_view(self) -> network.Network:
        """Return a network for reports that scan edges once and only look up nodes. `nodes` includes entities with no edges."""
        return network.Network(
            edges=self.edges(), nodes=network.get_candidate_nodes(self.entities)
        )

    def spooled_network(self, *edge_columns: str) -> network.Network:
        """Return a network for reports that read it repeatedly, with exact nodes and the given edge columns materialized."""
        edges = spool(
            self.edges().select("focal_group_id", "counterpart_id", *edge_columns)
        )
        return network.Network(network.build_nodes(edges, self.entities), edges)
