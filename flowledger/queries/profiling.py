"""Profile a source data delivery before building from it.

These queries read the raw sources, including duplicates and out-of-period dates, and write no
tables. Comparisons are exact: case and whitespace matter, and an empty string is not null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    when,
)

from flowledger.functions.instants import month_label
from flowledger.functions.json_values import json_type
from flowledger.operators.attributes import parse_named_attributes
from flowledger.operators.facts import (
    DEPOSITS,
    FEES,
    STREAMS,
    TRANSACTION_STREAMS,
    WITHDRAWALS,
    FactStream,
)
from flowledger.operators.joins import union_by_name
from flowledger.operators.ranking import compute_exact_medians
from flowledger.plans.drop import SHEETS, Drop
from flowledger.reports import columns, rate_series
from flowledger.session import map_concurrently, run_concurrently
from flowledger.settings import BASE_CURRENCY, DEFAULT_PERIOD, Period
from flowledger.sources.documents import COMPANIES, ENTITY_EXPORTS, GROUPS
from flowledger.sources.scratch import (
    checkpoint,
    compute_metrics,
    create_small_dataframe,
)

TRANSACTION_CATEGORIES = ("tx_currency", "booking_entity", "scheme", "transaction_type")
FEE_CATEGORIES = ("fee_currency", "fee_type", "fee_detail")
COMPANY_CATEGORIES = ("status", "vertical")


def _read_raw_facts(drop: Drop, stream: FactStream) -> DataFrame:
    raw_df = drop.table(stream.source).withColumn("instant_ms", stream.layout.instant())
    return stream.layout.conform(raw_df)


def _profile_fact_tables(
    drop: Drop, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `profile_fn` to each of the three fact tables and union the results, tagged with `table_name`."""

    def profile_stream(stream: FactStream) -> DataFrame:
        return profile_fn(_read_raw_facts(drop, stream)).select(
            lit(stream.source).alias("table_name"), "*"
        )

    return union_by_name(map_concurrently(drop.spark, profile_stream, STREAMS))


def _union_transaction_column(drop: Drop, column: str) -> DataFrame:
    return union_by_name(
        drop.table(stream.source).select(column) for stream in TRANSACTION_STREAMS
    )


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the four sheets: type, non-null count, null rate, exact distinct count and samples."""
    return columns.profile_columns(Drop(spark, source_dir).delivered(SHEETS))


def column_profile_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile very large sheets cheaply: each column's exact non-null count and distinct count to about 1%."""
    return columns.profile_columns_approx(Drop(spark, source_dir).delivered(SHEETS))


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the values of each categorical column, to show the currencies, schemes and labels a build must handle."""
    drop = Drop(spark, source_dir)
    return columns.value_counts(
        {
            DEPOSITS.source: drop.table(DEPOSITS.source).select(
                *TRANSACTION_CATEGORIES
            ),
            WITHDRAWALS.source: drop.table(WITHDRAWALS.source).select(
                *TRANSACTION_CATEGORIES
            ),
            FEES.source: drop.table(FEES.source).select(*FEE_CATEGORIES),
            COMPANIES.source: drop.dimension(COMPANIES).select(*COMPANY_CATEGORIES),
        }
    )


def amount_sanity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each fact table's null, zero and negative amounts, and its min and max, before aggregation into edges."""

    def profile_amounts(facts: DataFrame) -> DataFrame:
        return facts.selectExpr(
            "count(*) as row_count",
            "count_if(amount_ccy is null) as null_count",
            "count_if(amount_ccy = 0) as zero_count",
            "count_if(amount_ccy < 0) as negative_count",
            "min(amount_ccy) as min_amount",
            "max(amount_ccy) as max_amount",
        )

    return _profile_fact_tables(Drop(spark, source_dir), profile_amounts)


def amount_median_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the count, exact median and maximum of unconverted amounts, per fact table and currency."""
    amounts = _profile_fact_tables(
        Drop(spark, source_dir), lambda facts: facts.select("currency", "amount_ccy")
    )
    return compute_exact_medians(
        amounts.filter("currency is not null"), ["table_name", "currency"], "amount_ccy"
    ).selectExpr(
        "table_name",
        "currency",
        "value_count as amount_count",
        "median as median_amount",
        "maximum as max_amount",
    )


def key_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check whether the natural key of each sheet, and of company and group records, is non-null and unique."""
    drop = Drop(spark, source_dir)
    key_dfs = {
        stream.source: drop.table(stream.source).select(stream.layout.key)
        for stream in STREAMS
    }
    key_dfs["counterparties"] = drop.table("counterparties").select("cp_id")
    key_dfs |= {
        export.source: drop.records(export).select(export.key)
        for export in ENTITY_EXPORTS
    }
    return columns.check_key_uniqueness(key_dfs)


def ids_in_both_streams(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the ids used by both deposits and withdrawals, which would collide in a plain union or fee join."""
    drop = Drop(spark, source_dir)
    id_dfs = {
        f"{stream.name}_rows": drop.table(stream.source).select("transaction_id")
        for stream in TRANSACTION_STREAMS
    }
    shared_ids = columns.count_keys_by_side(**id_dfs).filter(
        "key is not null and deposit_rows > 0 and withdrawal_rows > 0"
    )
    return shared_ids.withColumnRenamed("key", "transaction_id")


def fee_fanout_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the transaction ids with one fee, two fees, and so on, to measure the fan-out of the fee join."""
    drop = Drop(spark, source_dir)
    key_counts = columns.count_keys_by_side(
        fees_per_txn=drop.table(FEES.source).select("link_id"),
        transactions=_union_transaction_column(drop, "transaction_id"),
    )
    matched_keys = key_counts.filter(
        "key is not null and fees_per_txn > 0 and transactions > 0"
    )
    return matched_keys.groupBy("fees_per_txn").agg(
        expr("count(*) as num_transactions")
    )


def date_range_profile(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Check that each fact table spans the period, and that month labels agree with dates. Fees have no label."""

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    def profile_dates(facts: DataFrame) -> DataFrame:
        date_aggs = [
            F.min("fact_date").alias("first_date"),
            F.max("fact_date").alias("last_date"),
            count_rows_where(isnull("fact_date")).alias("null_dates"),
            count_rows_where(~period.contains("fact_date")).alias("out_of_period"),
        ]
        if "tx_month" not in facts.columns:
            return facts.groupBy("fact_date").count().agg(*date_aggs)
        label_aggs = [
            expr("array_join(sort_array(collect_set(tx_month)), '|') as month_labels"),
            count_rows_where(month_label("fact_date") != col("tx_month")).alias(
                "mislabelled"
            ),
        ]
        return (
            facts.groupBy("fact_date", "tx_month").count().agg(*date_aggs, *label_aggs)
        )

    return _profile_fact_tables(Drop(spark, source_dir), profile_dates)


def counterparty_key_presence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the counterparties that have a group key, a company key, both or neither, whether or not it resolves."""
    counterparties = Drop(spark, source_dir).table("counterparties")
    return counterparties.selectExpr(
        "count(*) as row_count",
        "count(group_id) as with_group",
        "count(dc_id) as with_company",
        "count(group_id, dc_id) as with_both",
        "count_if(group_id is null and dc_id is null) as with_neither",
        "count(distinct cp_vertical) as distinct_verticals",
    )


def link_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the referential integrity of each foreign key between sources.

    Returns one row per foreign key, with counts of null, matched and orphan rows and ids. The
    transaction-to-company row also counts the parent groups reachable from the facts.
    """
    drop = Drop(spark, source_dir)
    (groups, companies), sheets = run_concurrently(
        spark, drop.groups_and_companies, lambda: drop.delivered(SHEETS)
    )
    counterparties = sheets["counterparties"]
    fees = sheets[FEES.source]
    group_ids = groups.select("group_id")
    company_ids = companies.select("dc_id")
    relationships = {
        "transaction_company": (_union_transaction_column(drop, "dc_id"), company_ids),
        "transaction_counterparty": (
            _union_transaction_column(drop, "counterparty_id"),
            counterparties.select("cp_id"),
        ),
        "fee_transaction": (
            fees.select("link_id"),
            _union_transaction_column(drop, "transaction_id"),
        ),
        "counterparty_group": (counterparties.select("group_id"), group_ids),
        "counterparty_company": (counterparties.select("dc_id"), company_ids),
        "company_group": (companies.select("parent_group_id"), group_ids),
    }
    transacting_companies = companies.join(
        _union_transaction_column(drop, "dc_id").distinct(), "dc_id"
    )
    group_coverage = transacting_companies.selectExpr(
        "'transaction_company' as link_name",
        "count(distinct nullif(parent_group_id, '')) as groups_reached",
    )
    metrics_df = union_by_name(
        [columns.check_referential_integrity(relationships), group_coverage]
    )
    return metrics_df.groupBy("link_name").agg(
        *(F.max(name).alias(name) for name in metrics_df.columns[1:])
    )


def companies_per_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the companies under each parent group, and flag parents missing from the group export."""
    drop = Drop(spark, source_dir)
    company_counts = (
        drop.dimension(COMPANIES)
        .filter("parent_group_id is not null")
        .groupBy("parent_group_id")
        .agg(
            expr("count(*) as company_count"),
            expr("count(distinct legal_name) as distinct_names"),
        )
    )
    return company_counts.join(
        drop.dimension(GROUPS), expr("parent_group_id = group_id"), "left"
    ).selectExpr(
        "parent_group_id",
        "display_name",
        "group_id is not null as group_known",
        "company_count",
        "distinct_names",
    )


def attribute_shape_tally(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each attribute's observed JSON types against its declared type, over all exported records.

    `is_mixed` flags an attribute with several non-null JSON types, which will populate several columns.
    """
    drop = Drop(spark, source_dir)
    attributes = union_by_name(
        drop.records(export).select(
            lit(export.entity_kind).alias("entity_kind"),
            inline(parse_named_attributes()),
        )
        for export in ENTITY_EXPORTS
    )
    type_counts = attributes.groupBy(
        "entity_kind",
        expr("name as attr_name"),
        expr("coalesce(valueType, '(none)') as declared_type"),
        json_type(col("value")).alias("json_kind"),
    ).agg(expr("count(*) as attribute_count"))
    distinct_types_sql = "collect_set(nullif(json_kind, 'null')) over (partition by entity_kind, attr_name)"
    return type_counts.selectExpr("*", f"size({distinct_types_sql}) > 1 as is_mixed")


def rate_series_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each currency's valid rates: count, time span, range, gaps, overlaps and whether they arrived sorted."""
    return rate_series.summarise_rate_series(
        checkpoint(Drop(spark, source_dir).rate_points())
    )


def rate_gaps_and_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each gap and overlap between consecutive rate points, so that the supplier can be asked to fix it."""
    return rate_series.find_gaps_and_overlaps(
        checkpoint(Drop(spark, source_dir).rate_points())
    )


def unpriced_currencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the currency codes, exactly as written, that appear in facts but have no exchange rate series."""
    drop = Drop(spark, source_dir)
    currency_dfs = {
        f"{stream.name}_rows": drop.table(stream.source).select(stream.layout.currency)
        for stream in STREAMS
    }
    currency_counts = columns.count_keys_by_side(
        **currency_dfs, points=drop.rate_points().select("currency")
    )
    return currency_counts.filter(
        f"points = 0 and key != '{BASE_CURRENCY}'"
    ).selectExpr("key as currency", *currency_dfs)


def fx_coverage_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check whether each fact table's timestamps can be parsed and fall within the rate coverage window."""
    drop = Drop(spark, source_dir)
    coverage = drop.rate_coverage()

    def profile_coverage(facts: DataFrame) -> DataFrame:
        return facts.agg(
            count("*").alias("row_count"),
            count_if(isnull("instant_ms")).alias("no_instant"),
            count_if(coverage.too_early("instant_ms")).alias("before_coverage"),
            count_if(coverage.too_late("instant_ms")).alias("after_coverage"),
            F.min("instant_ms").alias("first_instant_ms"),
            F.max("instant_ms").alias("last_instant_ms"),
            lit(coverage.from_ms).cast("bigint").alias("coverage_from_ms"),
            lit(coverage.till_ms).cast("bigint").alias("coverage_till_ms"),
        )

    return _profile_fact_tables(drop, profile_coverage)


def _column_order_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    sheets = Drop(spark, source_dir).delivered([DEPOSITS.source, WITHDRAWALS.source])
    return columns.find_column_order_differences(*sheets.values())


# Finding name -> (profile query, SQL aggregate over its output giving the affected count, recommended action).
PROFILE_CHECKS = {
    "column_order": (_column_order_differences, "count(*)", "keep"),
    "ids_in_both_streams": (ids_in_both_streams, "count(*)", "keep"),
    "standalone_counterparties": (
        counterparty_key_presence,
        "sum(with_neither)",
        "keep",
    ),
    "unsorted_rate_series": (rate_series_summary, "count_if(not pre_sorted)", "keep"),
    "mixed_group_attributes": (
        attribute_shape_tally,
        "count(distinct attr_name) filter (where is_mixed and entity_kind = 'group')",
        "keep",
    ),
    "unlinked_fees": (
        link_integrity,
        "sum(null_rows + orphan_rows) filter (where link_name = 'fee_transaction')",
        "quarantine",
    ),
    "unknown_companies": (
        link_integrity,
        "sum(orphan_ids) filter (where link_name = 'transaction_company')",
        "quarantine",
    ),
    "unknown_counterparties": (
        link_integrity,
        "sum(orphan_ids) filter (where link_name = 'transaction_counterparty')",
        "quarantine",
    ),
    "unpriced_currencies": (unpriced_currencies, "count(*)", "quarantine"),
    "outside_rate_coverage": (
        fx_coverage_check,
        "sum(before_coverage + after_coverage) filter (where table_name != 'fees')",
        "quarantine",
    ),
    "rate_gaps": (rate_series_summary, "sum(gaps)", "quarantine"),
    "doubtful_amounts": (
        amount_sanity,
        "sum(null_count + zero_count + negative_count)",
        "review",
    ),
}


def profile_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the `PROFILE_CHECKS` on a new delivery, reporting affected counts and whether to keep, quarantine or review."""

    def compute_findings(
        profile_fn: Callable[[SparkSession, str], DataFrame],
    ) -> list[tuple]:
        agg_exprs = {
            finding: agg_expr
            for finding, (query, agg_expr, _) in PROFILE_CHECKS.items()
            if query is profile_fn
        }
        affected_counts = compute_metrics(profile_fn(spark, source_dir), **agg_exprs)
        return [
            (finding, affected_counts[finding] or 0, PROFILE_CHECKS[finding][-1])
            for finding in agg_exprs
        ]

    profile_fns = dict.fromkeys(
        profile_fn for profile_fn, _, _ in PROFILE_CHECKS.values()
    )
    rows = [
        row
        for findings in map_concurrently(spark, compute_findings, profile_fns)
        for row in findings
    ]
    return create_small_dataframe(
        spark, rows, "finding string, affected bigint, action string"
    )
