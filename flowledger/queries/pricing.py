"""FX rate matching, pricing and quarantine of facts, and reports on the priced facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowledger.operators.facts import STREAMS, FactStream
from flowledger.operators.joins import union_by_name
from flowledger.operators.keys import KeyCheck
from flowledger.plans import partial_builds, silver
from flowledger.plans.accounting import reconcile
from flowledger.plans.drop import Drop
from flowledger.reports import matches, pricing, rate_series
from flowledger.session import map_concurrently, run_concurrently
from flowledger.settings import DEFAULT_PERIOD, Period, Settings
from flowledger.sources.scratch import measured_checkpoint
from flowledger.sources.warehouse import Warehouse

FACT_COLUMNS = ("stream", "fact_id", "fact_date", "currency", "amount_ccy")


def core_fx_match(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Match each live fact to the GBP rate valid at its timestamp, or record why no rate matched.

    One row per fact, including duplicates. Matches are stored separately from the facts, so that
    rate lookup errors can be distinguished from calculation errors.
    """
    drop = Drop(spark, source_dir, settings)
    warehouse = Warehouse(spark, warehouse_dir)

    def match_rates(stream: FactStream) -> DataFrame:
        silver.write_matches(warehouse, stream, drop.live(stream), drop.rate_book)
        return stream.tag(
            warehouse.read(stream.match_table).withColumnRenamed(
                stream.layout.key, "fact_id"
            )
        )

    return union_by_name(map_concurrently(spark, match_rates, STREAMS)).drop(
        "month_slice"
    )


def fx_match_audit(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the live fact, rate and match tables, and check them for consistency.

    One row per stream and check, with the number of items checked and violations found.
    Strict mode raises on any violation.
    """
    warehouse = partial_builds.build_match_tables(
        Drop(spark, source_dir, settings), Warehouse(spark, warehouse_dir)
    )
    return matches.audit_matches(warehouse, settings)


def shape_validate_keys(
    spark: SparkSession, source_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Find duplicate ids within each stream, which would inflate volume and fan out the fee join.

    One row per stream and duplicate id, including null. One distinct version means exact duplicates;
    more than one means conflicting records.
    """
    drop = Drop(spark, source_dir, settings)

    def find_duplicate_keys(stream: FactStream) -> DataFrame:
        key_check = silver.validate_keys(stream, drop.live(stream), settings)
        return stream.tag(
            key_check.repeated.withColumnRenamed(stream.layout.key, "fact_id")
        )

    return union_by_name(map_concurrently(spark, find_duplicate_keys, STREAMS))


def shape_gbp_facts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Convert each valid deposit, withdrawal and fee to GBP as of its timestamp, recording the rate used.

    Exact duplicates count once. A fact is promoted if its id is unique within its stream and it
    has a rate and an amount. All other facts are quarantined.
    """
    warehouse = partial_builds.build_shape_layer(
        Drop(spark, source_dir, settings), Warehouse(spark, warehouse_dir)
    )
    return silver.read_promoted(warehouse, STREAMS).select(
        *FACT_COLUMNS, "fx_rate_id", "fx_rate", "gbp_amount"
    )


def shape_quarantine(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Quarantine facts that fail validation or cannot be priced, rather than mispricing or dropping them.

    Each fact gets the first applicable reason: an invalid key, a missing rate, then a missing amount.
    """
    warehouse = partial_builds.build_shape_layer(
        Drop(spark, source_dir, settings), Warehouse(spark, warehouse_dir)
    )
    return silver.read_quarantined(warehouse, STREAMS).select(
        *FACT_COLUMNS, "quarantine_reason"
    )


def quarantine_ledger(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count live facts by outcome: promoted, dropped as a duplicate, or quarantined by reason.

    One row per stream and outcome, with its share of rows. Raises if the counts do not sum to the live row count.
    """
    drop = Drop(spark, source_dir, Settings(period))

    def build_ledger(stream: FactStream) -> DataFrame:
        live_df = drop.live(stream)
        live_count, key_check, rate_lookup = run_concurrently(
            spark,
            live_df.count,
            lambda: KeyCheck(live_df, [stream.layout.key]),
            lambda: drop.rate_book,
        )
        outcomes_df = pricing.count_outcomes(
            stream.tag(silver.classify_facts(live_df, key_check, stream, rate_lookup))
        )
        outcomes_df, metrics = measured_checkpoint(
            outcomes_df, live_rows="coalesce(sum(row_count), 0)"
        )
        reconcile(f"ledger of stream {stream.name}", metrics, {"live_rows": live_count})
        return outcomes_df

    return union_by_name(map_concurrently(spark, build_ledger, STREAMS))


def quarantine_exposure(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Summarise the quarantined amounts that are excluded from each month's totals.

    One row per stream, month, reason and currency, with the fact count and total amount in that currency.
    """
    warehouse = partial_builds.build_shape_layer(
        Drop(spark, source_dir, settings), Warehouse(spark, warehouse_dir)
    )
    return pricing.summarise_quarantined_amounts(
        silver.read_quarantined(warehouse, STREAMS)
    )


def rate_gap_impact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Report the rate gaps that cause facts to be quarantined, to prioritise backfill requests to the rate provider.

    One row per currency and gap that has quarantined facts, with the fact count and total amount in that currency.
    """
    warehouse = partial_builds.shape_and_rates(
        Drop(spark, source_dir, settings), Warehouse(spark, warehouse_dir)
    )
    return rate_series.summarise_facts_in_rate_gaps(
        warehouse.read(silver.RATE_TABLE), silver.read_quarantined(warehouse, STREAMS)
    )


def fee_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the promoted GBP fees by link id and fee type, so that ids shared by two streams are not merged."""
    return pricing.aggregate_fees(Drop(spark, source_dir).fees)


def fx_lineage(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Trace the stored GBP amounts back to the rate table.

    One row per rate point used to price a fact, with the total it priced and the number of facts
    inconsistent with its rate or validity interval. Raises if a stored match or priced fact
    does not reference an existing rate point.
    """
    drop = Drop(spark, source_dir, settings)
    warehouse = Warehouse(spark, warehouse_dir)
    partial_builds.shape_and_rates(drop, warehouse, with_matches=True)
    matches.validate_matched_rates(warehouse)
    return pricing.build_rate_lineage(
        silver.read_promoted(warehouse, STREAMS), warehouse.read(silver.RATE_TABLE)
    )


def edge_fact_lineage(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Trace every edge back to its source transactions and fees.

    One row per fact that contributes to an edge, with its original currency amount and the rate point used to price it.
    """
    drop = Drop(spark, source_dir, Settings(period))
    return pricing.build_edge_lineage(*drop.network_inputs(), drop.rate_points())


def gbp_quantiles_approx(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute approximate quantiles of the GBP amounts of promoted facts, per stream and month."""
    return pricing.compute_amount_quantiles(
        union_by_name(Drop(spark, source_dir, Settings(period)).promoted())
    )


def fee_tariff_fit(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Fit the effective flat fee and percentage rate for each stream and payment scheme.

    The period's last month is held out as a test set to evaluate how well each model predicts fees.
    """
    return pricing.fit_fee_models(
        *Drop(spark, source_dir, Settings(period)).promoted(),
        test_from=period.last_month,
    )
