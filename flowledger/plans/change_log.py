"""The change log that keeps a feed job's keyed state in sync with the warehouse.

The first page is a snapshot of what was stored when the job started. Every later change to the facts (a batch, a
late rate or a repair) appends a page of signed entries in the same transaction. Pages are written to a staging path.
Only the feed job moves them into its stream's input directory, between batches and after they are committed. The state
therefore never sees a partial page, or a page from a failed job, even if that job ran concurrently with the stream.

Entries are keyed by stream and fact id. An entry changes the number of live facts `stored` under that key, or the count
and total of the promoted fees charged on that transaction, or records whether that `transaction` is promoted and who
its parties are. Parties are identified by their own ids, so hierarchy changes do not invalidate the log.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flowledger.operators.facts import FEED, STREAMS
from flowledger.operators.flows import with_transaction_key
from flowledger.operators.joins import union_by_name
from flowledger.plans import silver
from flowledger.sources.files import HadoopPath
from flowledger.sources.scratch import get_parquet_write_options, create_small_dataframe
from flowledger.sources.warehouse import Warehouse, transactional

METADATA_KEY = "feed:change_log"
# Spark cannot resume from keyed state with a different schema, so bump this whenever the state schema changes.
STATE_FORMAT_VERSION = 2
ENTRY_SCHEMA = (
    "stream string, fact_id string, page bigint, stored bigint, fee_count bigint, fee_total double,"
    " transaction struct<page bigint, is_promoted boolean, dc_id string, counterparty_id string, fact_date date>"
)


@dataclass(frozen=True)
class ChangeLog:
    """Metadata for one `reader`'s log, where `pages` is the page count. Without `partners`, it only tracks stored ids."""

    name: str
    reader: str
    partners: bool
    pages: int = 0
    # Staging paths of the latest pages, starting from the first one that may not have been delivered.
    drafts: list[str] = field(default_factory=list)
    state_format: int = 1

    @classmethod
    def of(cls, warehouse: Warehouse) -> ChangeLog | None:
        metadata = warehouse.entry(METADATA_KEY)
        return cls(**metadata) if metadata else None

    def folder(self, warehouse: Warehouse) -> HadoopPath:
        return warehouse.progress(f"{self.name}/changes")

    def _undelivered(self, warehouse: Warehouse) -> dict[int, HadoopPath]:
        """Return the paths of the pages that are still staged, keyed by page number."""
        staging_paths = (warehouse.progress(path) for path in self.drafts)
        return {
            page: path
            for page, path in enumerate(staging_paths, self.pages - len(self.drafts))
            if path.files()
        }

    def deliver(self, warehouse: Warehouse) -> None:
        """Move a committed log's staged pages into the stream's input directory, in order. Resumes an interrupted delivery."""
        for page, staging_path in self._undelivered(warehouse).items():
            staging_path.move_to(f"{self.folder(warehouse).path}/{page}")

    def pages_from(self, warehouse: Warehouse, start_page: int) -> list[DataFrame]:
        """Return the entries from `start_page` onward as a one-element list, or an empty list if that page does not exist yet."""
        log_dir = self.folder(warehouse).path
        staged = self._undelivered(warehouse)
        paths = [
            staged[page].path if page in staged else f"{log_dir}/{page}"
            for page in range(start_page, self.pages)
        ]
        return (
            [warehouse.spark.read.schema(ENTRY_SCHEMA).parquet(*paths)] if paths else []
        )

    def with_page(self, warehouse: Warehouse, entries: DataFrame) -> ChangeLog:
        """Write a new page to a staging path and return the updated log."""
        staging_path = f"{self.name}/drafts/{uuid.uuid4().hex}"
        entries.write.options(**get_parquet_write_options(warehouse.spark)).parquet(
            warehouse.progress(staging_path).path
        )
        pending_paths = self.drafts[
            len(self.drafts) - len(self._undelivered(warehouse)) :
        ]
        return replace(
            self, pages=self.pages + 1, drafts=[*pending_paths, staging_path]
        )


@transactional
def open_change_log(warehouse: Warehouse, reader: str, partners: bool) -> ChangeLog:
    """Return the reader's log. If it is missing or incompatible, start a new one from a snapshot of the stored facts."""
    log = ChangeLog.of(warehouse)
    if log and (log.reader, log.partners, log.state_format) == (
        reader,
        partners,
        STATE_FORMAT_VERSION,
    ):
        return log
    log = ChangeLog(
        f"memory-{uuid.uuid4().hex}",
        reader,
        partners,
        state_format=STATE_FORMAT_VERSION,
    )
    log.folder(warehouse).make_folder()
    warehouse.enter({METADATA_KEY: asdict(log)})
    record_changes(
        warehouse,
        read_signed_live_facts(warehouse),
        _read_signed_promoted_facts(warehouse),
    )
    return ChangeLog.of(warehouse)


def read_signed_live_facts(warehouse: Warehouse) -> list[DataFrame]:
    """Return the conformed facts of each live table, marked as inserts by `with_change_sign`."""
    streams = [
        stream for stream in (*STREAMS, FEED) if warehouse.has(stream.live_table)
    ]
    return [
        with_change_sign(stream.conform(warehouse.read(stream.live_table)), 1)
        for stream in streams
    ]


def _read_signed_promoted_facts(warehouse: Warehouse) -> list[DataFrame]:
    return [
        with_change_sign(silver.read_promoted(warehouse, [stream]), 1)
        for stream in silver.get_priced_streams(warehouse)
    ]


def build_snapshot_entries(warehouse: Warehouse, partners: bool) -> DataFrame:
    """Return the entries that the first page of a newly opened log would contain."""
    entries = _build_log_page(
        read_signed_live_facts(warehouse),
        _read_signed_promoted_facts(warehouse) if partners else (),
        0,
    )
    return union_by_name(
        [create_small_dataframe(warehouse.spark, [], ENTRY_SCHEMA), *entries]
    )


def with_change_sign(facts: DataFrame, sign: int) -> DataFrame:
    """Add a `sign` column: 1 for inserts, -1 for deletes."""
    return facts.withColumn("sign", lit(sign))


def record_changes(
    warehouse: Warehouse,
    live: Sequence[DataFrame] = (),
    promoted: Sequence[DataFrame] = (),
) -> None:
    """Append a page for signed, conformed facts that are inserted into or deleted from the live and promoted tables.

    An update is represented as a delete plus an insert. Nothing is written unless a feed job has opened a log.
    """
    if not (log := ChangeLog.of(warehouse)):
        return
    for entries in _build_log_page(live, promoted if log.partners else (), log.pages):
        warehouse.enter({METADATA_KEY: asdict(log.with_page(warehouse, entries))})


def _build_log_page(
    live: Sequence[DataFrame], promoted: Sequence[DataFrame], page: int
) -> list[DataFrame]:
    """Return the entries for signed facts as a one-element list, or an empty list if no facts are given."""
    entries = [
        facts.selectExpr("stream", "fact_id", "bigint(sign) as stored")
        for facts in live
    ]
    entries += [_build_fee_link_entries(facts, page) for facts in promoted]
    if not entries:
        return []
    return [
        union_by_name(entries)
        .filter("stream is not null and fact_id is not null")
        .selectExpr("*", f"{page}L as page")
    ]


def _build_fee_link_entries(facts: DataFrame, page: int) -> DataFrame:
    missing_columns = {"dc_id", "counterparty_id", "fee_type", "link_id"} - set(
        facts.columns
    )
    transaction_expr = f"struct({page}L as page, sign > 0 as is_promoted, dc_id, counterparty_id, fact_date)"
    return with_transaction_key(
        facts.selectExpr("*", *(f"string(null) as {name}" for name in missing_columns))
    ).selectExpr(
        "bigint(if(stream = 'fee', sign, 0)) as fee_count",
        "if(stream = 'fee', sign * gbp_amount, 0) as fee_total",
        f"if(stream = 'fee', null, {transaction_expr}) as transaction",
        "txn_stream as stream",
        "txn_id as fact_id",
    )
