"""Restate one ingested month in a batch-built warehouse or one kept up to date by the streaming feed."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr, lit

from flowledger.errors import UsageError
from flowledger.operators import flows
from flowledger.operators.facts import (
    FEED,
    FEES,
    TRANSACTION_STREAMS,
    FactStream,
    price_facts,
)
from flowledger.operators.hot_keys import HotKeys
from flowledger.operators.joins import (
    footprint,
    semi_join,
    anti_join,
    lookup,
    union_by_name,
)
from flowledger.operators.keys import latest_per_key
from flowledger.plans import bronze, gold, lots, month_totals, silver
from flowledger.plans.accounting import (
    FACT_TOTALS,
    FLOW_TOTALS,
    StageReport,
    append_audit_reports,
    reconcile_measures,
)
from flowledger.plans.build import update_transaction
from flowledger.plans.change_log import record_changes, with_change_sign
from flowledger.plans.current_rates import load_current_rate_lookup
from flowledger.plans.publishing import publish_network
from flowledger.session import (
    map_concurrently,
    locked_cached_property,
    run_concurrently,
)
from flowledger.settings import Settings, first_of_month
from flowledger.sources.scratch import (
    checkpoint,
    compute_metrics,
    measured_checkpoint,
    spool,
)
from flowledger.sources.warehouse import Warehouse
from flowledger.streaming.tables import JOURNAL_TABLE

# The columns that determine which flow a promoted transaction belongs to and how much it contributes.
_ATTRIBUTION_COLUMNS = (
    "stream",
    "fact_id",
    "fact_date",
    "dc_id",
    "counterparty_id",
    "gbp_amount",
)
# An account is a (company, month, direction) key, so each flow has exactly one. Colliding hashes are recomputed together.
_FLOW_ACCOUNT_HASH_EXPR = (
    "xxhash64(focal_company_id, month, direction = 'inflow') as account"
)
_TRANSACTION_ACCOUNT_HASH_EXPR = (
    "xxhash64(dc_id, trunc(fact_date, 'month'), stream = 'deposit') as account"
)


def restate_month(
    warehouse: Warehouse,
    stream: FactStream,
    month: date | str,
    delivery: DataFrame,
    settings: Settings = Settings(),
) -> str:
    """Overwrite one ingested month of a transaction stream, update the downstream layers, and return the run ID.

    Only that month and any months sharing a fact ID with it are rewritten and counted in the audit reports.
    Rewritten facts are priced at the current rates.

    The feed keeps its position and its facts, with two exceptions: a restated row replaces a feed fact with the
    same ID, and a feed fact rejected as a duplicate is reinstated if the conflicting ID no longer exists.

    The update is atomic, so a failed run can safely be retried.
    """
    month = first_of_month(month)
    if not settings.period.start <= month < settings.period.end:
        raise UsageError(f"{month:%Y-%m} lies outside the period")
    with update_transaction(warehouse) as staging:
        ingest_report = bronze.overwrite_month_partition(
            staging, stream, month, delivery, settings
        )
        return append_audit_reports(
            staging,
            [ingest_report, *_MonthUpdate(staging, stream, month, settings).run()],
        )


def _to_sized_keys(keys: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate and checkpoint the keys, and return them with their estimated size for join planning."""
    keys, metrics = measured_checkpoint(keys.distinct(), size=footprint(*keys.columns))
    return keys, metrics["size"]


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    """Sum the signs of identical rows, dropping those whose deletes and inserts cancel out."""
    return (
        changes.groupBy(changes.drop("sign").columns)
        .agg(expr("sum(sign) as sign"))
        .filter("sign != 0")
    )


def _links(*transactions: DataFrame) -> DataFrame:
    return union_by_name(df.select("fact_id", "stream") for df in transactions).toDF(
        *flows.TRANSACTION_KEY
    )


def _filter_by_keys(
    df: DataFrame,
    sized_keys: tuple[DataFrame, int],
    how: str,
    spread_by: str = "fact_id",
) -> DataFrame:
    """Run a skew-aware semi or anti join against keys from `_to_sized_keys`, any of which may match many rows."""
    keys, size = sized_keys
    return HotKeys(df, keys.columns, spread_by=[spread_by]).lookup(
        df, keys, keys.columns, size, how
    )


class _MonthUpdate:
    """Incrementally update the layers downstream of raw, limited to the affected months.

    The affected months are the restated month and any other containing one of its old or new IDs, because a key
    conflict may have been introduced or resolved there. Within those months, only accounts with a changed
    transaction are reattributed. All other flows are retained unchanged.
    """

    def __init__(
        self, warehouse: Warehouse, stream: FactStream, month: date, settings: Settings
    ):
        self.warehouse = warehouse
        self.before = warehouse.snapshot()
        self.stream = stream
        self.settings = settings
        self.months = [f"{month:%Y-%m}"]
        # Signed change rows (negative for deletes, positive for inserts) for the live and promoted tables.
        self.live_changes: list[DataFrame] = []
        self.promoted_changes: list[DataFrame] = []

    @locked_cached_property
    def book(self):
        return load_current_rate_lookup(self.warehouse)

    def run(self) -> list[StageReport]:
        warehouse, stream = self.warehouse, self.stream
        bronze.consolidate_months(warehouse, stream, self.months)
        self.live_changes += self._before_and_after(
            stream.live_table, lambda _: self.months
        )
        restated_keys = _to_sized_keys(
            union_by_name(self.live_changes).select("stream", "fact_id")
        )
        live_matches = semi_join(
            stream.conform(warehouse.read(stream.live_table)), *restated_keys
        )
        live_matches, metrics = measured_checkpoint(
            live_matches.select("stream", "fact_id", "month_slice").distinct(),
            months="collect_set(month_slice)",
            size=footprint("fact_id"),
        )
        self.months = sorted({*self.months, *metrics["months"]})
        reports, feed_months, _ = run_concurrently(
            warehouse.spark,
            self._price,
            lambda: self._exchange_feed_facts(
                restated_keys, (live_matches.drop("month_slice"), metrics["size"])
            ),
            lambda: gold.apply_resolved_links(warehouse),
        )
        month_starts = sorted({*(f"{month}-01" for month in self.months), *feed_months})
        aggregation_report, *_ = run_concurrently(
            warehouse.spark,
            lambda: self._aggregate(month_starts, restated_keys[0]),
            lambda: record_changes(warehouse, self.live_changes, self.promoted_changes),
            lambda: month_totals.update_month_totals(warehouse, self.promoted_changes),
        )
        publish_network(warehouse, self.settings, month_starts)
        return [*reports, aggregation_report]

    def _before_and_after(self, table: str, select_partitions) -> list[DataFrame]:
        """Return the rows of the selected partitions before the update (sign -1) and after it (sign +1)."""
        return [
            with_change_sign(
                self.stream.conform(
                    version.read(table, select_partitions(version.stored(table).slices))
                ),
                sign,
            )
            for version, sign in ((self.before, -1), (self.warehouse, 1))
        ]

    def _price(self) -> list[StageReport]:
        warehouse, stream = self.warehouse, self.stream
        live = warehouse.read(stream.live_table)
        is_affected = col("month_slice").isin(self.months)
        # Few IDs occur both inside and outside these months. Finding them first avoids shuffling full rows.
        id_flags = live.groupBy(stream.layout.key).agg(
            (bool_or(is_affected) & bool_or(~is_affected)).alias("is_shared")
        )
        shared_id_rows = semi_join(
            live.filter(~is_affected),
            *_to_sized_keys(id_flags.filter("is_shared").drop("is_shared")),
        )
        facts = union_by_name([live.filter(is_affected), shared_id_rows])
        reports = silver.write_priced_facts(
            warehouse, stream, facts, lambda: self.book, self.settings, self.months
        )
        changes = self._before_and_after(
            stream.promoted_table, partial(lots.of_months, months=self.months)
        )
        self.promoted_changes.append(
            checkpoint(
                _compute_net_changes(
                    union_by_name(changes).select(*_ATTRIBUTION_COLUMNS, "sign")
                )
            )
        )
        return reports

    def _exchange_feed_facts(
        self, restated_keys: tuple[DataFrame, int], batch_keys: tuple[DataFrame, int]
    ) -> list[str]:
        """Resolve key conflicts between batch rows and feed facts for the restated IDs.

        IDs in `batch_keys` exist in the batch data, so their feed facts are rejected. For every other restated ID,
        the earliest rejected feed fact is reinstated. Returns the start dates of the months affected by either change.
        """
        warehouse = self.warehouse
        columns = FEED.layout.columns
        if not warehouse.has(FEED.live_table):
            return []
        rejected = FEED.tag(warehouse.read(silver.FEED_REJECTED_TABLE))
        rejected = anti_join(
            semi_join(rejected, *restated_keys), *batch_keys
        ).selectExpr("*", "~message_id as earliness")
        superseded = semi_join(FEED.tag(warehouse.read(FEED.live_table)), *batch_keys)
        signed_rows = union_by_name(
            [
                with_change_sign(superseded, -1),
                with_change_sign(
                    latest_per_key(rejected, ["fact_id"], ["earliness"]), 1
                ),
            ]
        )
        changes, metrics = measured_checkpoint(
            lots.assign_final_partition(
                signed_rows.selectExpr(*columns, "sign", "'' as lot"), FEED
            ).hint("rebalance"),
            size=footprint(),
            months=f"collect_set(string(trunc(date({FEED.layout.date}), 'month')))",
        )
        if not metrics["rows"]:
            return []
        message_keys = (changes.select("message_id"), metrics["size"])
        reinstated = changes.filter("sign > 0").drop("sign")
        inserts_by_table = {
            FEED.live_table: reinstated,
            silver.FEED_REJECTED_TABLE: changes.filter("sign < 0").withColumn(
                "outcome", lit("resent")
            ),
        }
        self.live_changes.append(FEED.conform(changes))
        if warehouse.has(FEED.promoted_table):
            priced = checkpoint(
                lots.assign_final_partition(
                    lots.assign_partition(
                        price_facts(reinstated, FEED.layout, self.book), col("lot")
                    ),
                    FEED,
                )
            )
            inserts_by_table[FEED.promoted_table] = promoted = (
                silver.select_promoted_rows(priced, FEED)
            )
            inserts_by_table[FEED.quarantine_table] = silver.select_quarantined_rows(
                priced, FEED
            )
            deleted = semi_join(warehouse.read(FEED.promoted_table), *message_keys)
            self.promoted_changes.extend(
                [
                    with_change_sign(FEED.conform(deleted), -1),
                    with_change_sign(FEED.conform(promoted), 1),
                ]
            )
            if warehouse.has(month_totals.TOO_LATE_TABLE):
                inserts_by_table[month_totals.TOO_LATE_TABLE] = month_totals.too_late(
                    warehouse, priced
                )
        map_concurrently(
            warehouse.spark,
            lambda table: _replace_feed_rows(
                warehouse, table, message_keys, inserts_by_table[table]
            ),
            inserts_by_table,
        )
        return metrics["months"]

    def _promoted(self, month_starts: list[str]) -> tuple[DataFrame, DataFrame]:
        """Return every stream's promoted transactions for the given months, and the promoted fees for all months."""
        warehouse = self.warehouse
        months = [day.removesuffix("-01") for day in month_starts]
        stream_partitions = (
            (stream, warehouse.stored(stream.promoted_table).slices)
            for stream in TRANSACTION_STREAMS
        )
        transaction_dfs = [
            stream.conform(
                warehouse.read(
                    stream.promoted_table, lots.of_months(partitions, months)
                )
            )
            for stream, partitions in stream_partitions
        ]
        fee_dfs = [silver.read_promoted(warehouse, [FEES])]
        if warehouse.has(FEED.promoted_table):
            feed_facts = warehouse.read(FEED.promoted_table)
            date_col = FEED.layout.date
            month_filters = (
                f"{date_col} >= date'{start}' and {date_col} < add_months(date'{start}', 1)"
                for start in month_starts
            )
            transaction_dfs.append(
                FEED.conform(
                    feed_facts.filter("fact_kind != 'fee'").filter(
                        " or ".join(month_filters)
                    )
                )
            )
            fee_dfs.append(FEED.conform(feed_facts.filter("fact_kind = 'fee'")))
        return union_by_name(transaction_dfs).select(
            *_ATTRIBUTION_COLUMNS
        ), flows.with_transaction_key(union_by_name(fee_dfs))

    def _aggregate(
        self, month_starts: list[str], restated_ids: DataFrame
    ) -> StageReport:
        """Reattribute the changed accounts' transactions, their fees, and the fees of deleted transactions.

        Fails unless the rewritten months reconcile with all their transactions, those fees, and the retained fees.
        """
        warehouse, (transactions, candidate_fees) = self.warehouse, self._promoted(
            month_starts
        )
        changed_txns = union_by_name(
            facts.select(*_ATTRIBUTION_COLUMNS) for facts in self.promoted_changes
        )
        if warehouse.has(FEED.promoted_table) and not warehouse.has(JOURNAL_TABLE):
            # Feed facts were priced but never posted to the journal, so any stored flow may be incomplete.
            changed_txns = union_by_name([changed_txns, transactions])
        else:
            candidate_fees = candidate_fees.filter(
                candidate_fees.txn_stream == self.stream.name
            )
        account_keys = _to_sized_keys(
            changed_txns.selectExpr(_TRANSACTION_ACCOUNT_HASH_EXPR)
        )
        affected_txns = spool(
            _filter_by_keys(
                transactions.selectExpr("*", _TRANSACTION_ACCOUNT_HASH_EXPR),
                account_keys,
                "semi",
            ).drop("account")
        )
        existing_flows = warehouse.read(gold.FLOW_TABLE, month_starts).selectExpr(
            "* except (source)", _FLOW_ACCOUNT_HASH_EXPR
        )
        retained_flows = _filter_by_keys(
            existing_flows, account_keys, "anti", spread_by="counterpart_id"
        ).drop("account")

        txn_keys = _to_sized_keys(_links(affected_txns, changed_txns))
        fees = _filter_by_keys(candidate_fees, txn_keys, "semi")
        fees = spool(
            fees.select(
                "stream", "fact_id", "fact_date", "fee_type", "link_id", "gbp_amount"
            )
        )
        attribution = flows.attribute_facts(
            affected_txns, fees, gold.read_entities(warehouse)
        )
        new_unmatched = checkpoint(attribution.unmatched)
        existing_unmatched = warehouse.read(gold.UNMATCHED_TABLE)
        stale_unmatched, retained_unmatched = (
            _filter_by_keys(existing_unmatched, txn_keys, how)
            for how in ("semi", "anti")
        )
        unmatched = union_by_name([new_unmatched, retained_unmatched])
        in_scope_unmatched = lookup(
            unmatched,
            _links(transactions, restated_ids),
            flows.TRANSACTION_KEY,
            how="semi",
        )
        self.settings.stop_if_strict(
            in_scope_unmatched.select(unmatched.columns),
            "promoted facts have no place in the network",
        )

        retained_unmatched_txns = retained_unmatched.filter(
            (retained_unmatched.stream != "fee")
            & retained_unmatched.month.cast("string").isin(month_starts)
        )
        money_flows = flows.with_provenance(
            union_by_name([attribution.flows, retained_flows])
        )
        flow_totals, unmatched_totals, input_totals, retained_totals, _ = (
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.write(
                    gold.FLOW_TABLE,
                    money_flows,
                    gold.BY_MONTH,
                    month_starts,
                    **FLOW_TOTALS,
                ),
                lambda: compute_metrics(
                    union_by_name([new_unmatched, retained_unmatched_txns]),
                    **FACT_TOTALS,
                ),
                lambda: compute_metrics(
                    union_by_name([transactions, fees]), **FACT_TOTALS
                ),
                lambda: compute_metrics(
                    retained_flows, fees=FLOW_TOTALS["gbp_fee_revenue"]
                ),
                lambda: _replace_unmatched(
                    warehouse,
                    unmatched,
                    union_by_name(
                        [
                            with_change_sign(stale_unmatched, -1),
                            with_change_sign(new_unmatched, 1),
                        ]
                    ),
                ),
            )
        )
        input_totals["gbp_fee_revenue"] += retained_totals["fees"]
        reconcile_measures(
            f"{gold.FLOW_TABLE} and {gold.UNMATCHED_TABLE}",
            [flow_totals, unmatched_totals],
            input_totals,
        )
        return StageReport(
            f"gold.{gold.FLOW_TABLE}",
            *(
                totals["txn_count"]
                for totals in (input_totals, flow_totals, unmatched_totals)
            ),
        )


def _replace_feed_rows(
    warehouse: Warehouse,
    table: str,
    delete_keys: tuple[DataFrame, int],
    inserts: DataFrame,
) -> None:
    """Delete the given messages from a feed table, rewriting only their partitions, and insert the new rows."""
    existing = warehouse.read(table)
    affected_partitions = compute_metrics(
        semi_join(existing, *delete_keys), lots="collect_set(lot)"
    )["lots"]
    merged = union_by_name(
        [anti_join(warehouse.read(table, affected_partitions), *delete_keys), inserts]
    ).select(existing.columns)
    warehouse.write(table, merged, lots.BY_PARTITION, affected_partitions)


def _replace_unmatched(
    warehouse: Warehouse, unmatched: DataFrame, changes: DataFrame
) -> None:
    """Overwrite the unmatched facts table, rewriting only the months in which the signed `changes` do not cancel out."""
    if months := compute_metrics(
        _compute_net_changes(changes), months="collect_set(string(month))"
    )["months"]:
        warehouse.write(
            gold.UNMATCHED_TABLE,
            unmatched.filter(unmatched.month.cast("string").isin(months)),
            gold.BY_MONTH,
            months,
        )
