"""Build the six layers from a data drop, or resume an interrupted build. Each build is published atomically."""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from functools import partial

from flowledger.errors import UnpublishedTableError
from flowledger.operators.facts import FEES, STREAMS, TRANSACTION_STREAMS, FactStream
from flowledger.operators.rates import RateLookup
from flowledger.plans import bronze, gold, silver
from flowledger.plans.accounting import StageReport, append_audit_reports
from flowledger.plans.current_rates import load_current_rate_lookup
from flowledger.plans.drop import SHEETS, Drop
from flowledger.plans.publishing import publish_network
from flowledger.session import inherit_job_group, locked_cached_property
from flowledger.settings import Settings
from flowledger.sources.documents import (
    COMPANIES,
    ENTITY_EXPORTS,
    EXPORTS,
    GROUPS,
    RATES,
    EntityExportSpec,
)
from flowledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BUILD_METADATA_KEY = "build"
PROGRESS_FILE = "build.json"
# Manifest entries with this prefix belong to feed jobs, and may list the `tables` those jobs have written.
FEED_METADATA_PREFIX = "feed:"


@dataclass(frozen=True)
class BuildStep:
    """A DAG step that writes `table`, its `companions` and its side tables from the upstream tables in `needs`."""

    table: str
    needs: tuple[str, ...]
    write: Callable[[], list[StageReport] | StageReport | None]
    companions: tuple[str, ...] = ()

    @property
    def tables(self) -> tuple[str, ...]:
        return self.table, *self.companions


class DerivedSteps:
    """Steps that read only warehouse tables. `same_facts` means that no live fact has changed since it was priced."""

    def __init__(
        self, warehouse: Warehouse, settings: Settings, same_facts: bool = False
    ):
        self.warehouse = warehouse
        self.settings = settings
        self.same_facts = same_facts

    def in_order(self) -> list[BuildStep]:
        """Return the steps in topological order."""
        warehouse = self.warehouse
        dimension_tables = tuple(export.core_table for export in ENTITY_EXPORTS)
        priced_tables = tuple(stream.promoted_table for stream in STREAMS)
        mart_tables = (gold.ENTITY_TABLE, gold.FLOW_TABLE)
        steps = [
            BuildStep(
                stream.live_table,
                (stream.raw_table,),
                partial(bronze.consolidate_months, warehouse, stream),
            )
            for stream in TRANSACTION_STREAMS
        ]
        for stream in STREAMS:
            upstream = (stream.live_table, silver.RATE_TABLE)
            extra_outputs = (stream.match_table, stream.quarantine_table)
            steps.append(
                BuildStep(
                    stream.promoted_table,
                    upstream,
                    partial(self.price, stream),
                    extra_outputs,
                )
            )
        for export, dimension_table in zip(ENTITY_EXPORTS, dimension_tables):
            steps.append(
                BuildStep(
                    export.wide_table, (dimension_table,), partial(self.widen, export)
                )
            )
        return [
            *steps,
            BuildStep(
                gold.ENTITY_TABLE,
                (*dimension_tables, bronze.COUNTERPARTY_TABLE),
                self.entities,
            ),
            BuildStep(
                gold.FLOW_TABLE,
                (gold.ENTITY_TABLE, *priced_tables),
                self.flows,
                (gold.UNMATCHED_TABLE,),
            ),
            BuildStep(
                gold.EDGE_TABLE,
                mart_tables,
                partial(publish_network, warehouse, self.settings),
                (gold.NODE_TABLE,),
            ),
        ]

    @locked_cached_property
    def rate_book(self) -> RateLookup:
        return load_current_rate_lookup(self.warehouse)

    def price(self, stream: FactStream) -> list[StageReport]:
        live_df = self.warehouse.read(stream.live_table)
        keys_validated = self.same_facts and all(
            map(self.warehouse.has, (stream.quarantine_table, stream.dropped_table))
        )
        suspects = (
            silver.read_suspect_keys(self.warehouse, stream) if keys_validated else None
        )
        return silver.write_priced_facts(
            self.warehouse,
            stream,
            live_df,
            lambda: self.rate_book,
            self.settings,
            suspects=suspects,
        )

    def widen(self, export: EntityExportSpec) -> None:
        silver.write_wide_dimension(
            self.warehouse, export, self.warehouse.read(export.core_table)
        )

    def entities(self) -> StageReport:
        input_tables = (
            GROUPS.core_table,
            COMPANIES.core_table,
            bronze.COUNTERPARTY_TABLE,
        )
        return gold.write_entities(
            self.warehouse, *map(self.warehouse.read, input_tables), self.settings
        )

    def flows(self) -> StageReport:
        return gold.rebuild_flows(self.warehouse, self.settings)


def _get_ingestion_steps(drop: Drop, warehouse: Warehouse) -> list[BuildStep]:
    """Return the steps that read the drop. Its columns and documents are validated before any step runs."""
    settings = drop.settings
    sheets = drop.delivered(SHEETS)
    documents = {export.table: drop.table(export.table) for export in EXPORTS}
    for export in EXPORTS:
        silver.fail_on_rejected_documents(documents[export.table], export, settings)

    writers = {
        silver.RATE_TABLE: partial(
            silver.write_rates, warehouse, documents[RATES.table], settings
        )
    }
    for stream in TRANSACTION_STREAMS:
        writers[stream.raw_table] = partial(
            bronze.ingest_monthly_partitions,
            warehouse,
            stream,
            sheets[stream.source],
            settings,
        )
    for table, source in (
        (FEES.live_table, FEES.source),
        (bronze.COUNTERPARTY_TABLE, "counterparties"),
    ):
        writers[table] = partial(
            bronze.write_live, warehouse, table, source, sheets[source]
        )
    for export in ENTITY_EXPORTS:
        writers[export.core_table] = partial(
            silver.write_dimension, warehouse, export, documents[export.table], settings
        )
    return [BuildStep(table, (), writer) for table, writer in writers.items()]


def select_downstream_steps(
    steps: list[BuildStep], tables: set[str]
) -> list[BuildStep]:
    """Return the steps that write `tables`, and all steps that transitively depend on them."""
    stale_tables = set(tables)
    for step in steps:
        if stale_tables.intersection(step.needs):
            stale_tables.add(step.table)
    return [step for step in steps if step.table in stale_tables]


def run_steps(
    warehouse: Warehouse,
    steps: list[BuildStep],
    on_success: Callable[[BuildStep, list[StageReport]], None] = lambda *_: None,
) -> list[StageReport]:
    """Run the steps concurrently, each as soon as its dependencies finish, and return all their reports."""

    def run_step(dependencies: list[Future], step: BuildStep) -> list[StageReport]:
        for dependency in dependencies:
            dependency.result()
        result = step.write()
        reports = [result] if isinstance(result, StageReport) else result or []
        on_success(step, reports)
        log.info("wrote %s %s", step.table, " ".join(map(str, reports)))
        return reports

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        for step in steps:
            dependencies = [futures[table] for table in step.needs if table in futures]
            futures[step.table] = pool.submit(
                inherit_job_group(warehouse.spark, run_step), dependencies, step
            )
    return [report for future in futures.values() for report in future.result()]


class _BuildCheckpoint:
    """Progress of an unpublished build, saved after every step so that a later run can resume it."""

    def __init__(self, txn: Warehouse, inputs: dict | None, resume: bool):
        self._draft, self._inputs = txn, inputs
        self._file = txn.progress(PROGRESS_FILE)
        self._lock = threading.Lock()
        saved_state = self._file.read_json() or {}
        if resume and inputs and saved_state.get("inputs") == inputs:
            reset_feed_state(txn)
            txn.enter(saved_state["entries"])
        elif not (
            resume and inputs and txn.entry(BUILD_METADATA_KEY).get("inputs") == inputs
        ):
            reset_feed_state(txn)
            txn.enter(
                {
                    BUILD_METADATA_KEY: {
                        "generation": uuid.uuid4().hex,
                        "inputs": inputs,
                        "finished": {},
                    }
                }
            )
        else:
            # Already published, so this run at most restores missing tables. That must never count as a rebuild.
            self._inputs = None

    def is_finished(self, step: BuildStep) -> bool:
        return step.table in self._draft.entry(BUILD_METADATA_KEY)["finished"] and all(
            map(self._draft.has, step.tables)
        )

    def finish(self, step: BuildStep, reports: list[StageReport]) -> None:
        with self._lock:
            metadata = self._draft.entry(BUILD_METADATA_KEY)
            finished = metadata["finished"] | {
                step.table: [astuple(report) for report in reports]
            }
            self._draft.enter({BUILD_METADATA_KEY: metadata | {"finished": finished}})
            self._file.write_json(
                {"inputs": self._inputs, "entries": dict(self._draft.draft.changed)}
            )

    def reports(self) -> list[StageReport]:
        """Return the reports of all finished steps, including those finished by earlier runs."""
        return [
            StageReport(*report)
            for step in self._draft.entry(BUILD_METADATA_KEY)["finished"].values()
            for report in step
        ]

    def close(self) -> None:
        self._file.write_json({})


def reset_feed_state(warehouse: Warehouse) -> None:
    """Unpublish the feed jobs' tables and clear their offsets, so that they replay their feeds from the start."""
    feed_entries = {
        name: entry
        for name, entry in warehouse.manifest().items()
        if name.startswith(FEED_METADATA_PREFIX)
    }
    warehouse.enter(
        {
            key: {}
            for name, entry in feed_entries.items()
            for key in (name, *entry.get("tables", ()))
        }
    )


def get_build_generation(warehouse: Warehouse) -> str:
    """Return the generation id, which changes with every build."""
    return warehouse.entry(BUILD_METADATA_KEY).get("generation", "unbuilt")


def build_warehouse(drop: Drop, warehouse: Warehouse, resume: bool = False) -> str:
    """Write all six layers and publish them atomically, replacing the previous tables and all feed facts.

    With `resume`, steps finished by an earlier run are reused, provided that the source files and settings are
    unchanged. Returns the run id recorded in the audit table.
    """
    with warehouse.transaction() as txn:
        steps = (
            _get_ingestion_steps(drop, txn)
            + DerivedSteps(txn, drop.settings).in_order()
        )
        txn.create_layers()
        checkpoint = _BuildCheckpoint(txn, drop.fingerprint(), resume)
        pending_tables = {
            step.table for step in steps if not checkpoint.is_finished(step)
        }
        run_steps(
            txn, select_downstream_steps(steps, pending_tables), checkpoint.finish
        )
        run_id = append_audit_reports(txn, checkpoint.reports())
    checkpoint.close()
    return run_id


@contextmanager
def update_transaction(warehouse: Warehouse) -> Iterator[Warehouse]:
    """Open a transaction on a built warehouse. Any change prevents later builds from resuming from these tables."""
    with warehouse.transaction() as txn:
        if not (metadata := txn.entry(BUILD_METADATA_KEY)):
            raise UnpublishedTableError(
                f"no build has been published in {warehouse.root}"
            )
        yield txn
        if txn.draft.changed:
            txn.enter({BUILD_METADATA_KEY: metadata | {"inputs": None}})
