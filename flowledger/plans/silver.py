"""Core and shape layers: flatten the exports, match exchange rates, and price or quarantine each fact."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, lit, struct

from flowledger.errors import ContractError
from flowledger.operators import attributes, rates
from flowledger.operators.entities import get_current_records, get_discarded_records
from flowledger.operators.facts import (
    BAD_KEY,
    FEED,
    MATCH_COLUMNS,
    PRICE_COLUMNS,
    STREAMS,
    TRANSACTION_STREAMS,
    FactStream,
    apply_rates,
    match_rates,
)
from flowledger.operators.joins import union_by_name
from flowledger.operators.keys import KeyCheck, KeySplit, split_by_key_validity
from flowledger.operators.rates import RateCoverage, RateLookup
from flowledger.plans import lots
from flowledger.plans.accounting import StageReport, reconcile
from flowledger.plans.bronze import BY_MONTH_SLICE
from flowledger.session import run_concurrently
from flowledger.settings import Settings
from flowledger.sources.documents import (
    RATES,
    EntityExportSpec,
    ExportSpec,
    check_documents,
    allow_duplicate_json_keys,
    get_accepted_records,
    get_rejected_documents,
    flatten_pages,
)
from flowledger.sources.scratch import (
    checkpoint,
    get_parquet_write_options,
    measured_checkpoint,
)
from flowledger.sources.stored import StorageLayout
from flowledger.sources.warehouse import Warehouse, transactional

RATE_TABLE = "core.exchange_rate"
COVERAGE_TABLE = "core.rate_coverage"
FEED_REJECTED_TABLE = "live.feed_message_set_aside"


def fail_on_rejected_documents(
    documents: DataFrame, export: ExportSpec, settings: Settings
) -> None:
    """In strict mode, raise a `ContractError` identifying the first rejected document and the reason."""
    if not settings.strict:
        return
    if (
        rejected := check_documents(documents, export)
        .filter("status != 'accepted'")
        .orderBy("doc_id")
        .first()
    ):
        reason = (
            "is not one JSON object"
            if rejected.status == "not_json"
            else f"lacks {rejected.missing_keys}"
        )
        raise ContractError(f"document {rejected.doc_id} of {export.table} {reason}")


@transactional
def write_dimension(
    warehouse: Warehouse,
    export: EntityExportSpec,
    documents: DataFrame,
    settings: Settings,
    update: bool = False,
) -> StageReport | None:
    """Write one flattened row per company or group, plus side tables of rejected documents and discarded records.

    With `update`, read only the documents past the stored `doc_id` watermark and upsert their records into the
    existing table. Returns None if an update finds no new documents.
    """
    table = export.core_table
    watermark_key = f"read:{export.table}"
    if (
        update
        and (last_doc_id := warehouse.entry(watermark_key).get("doc_id")) is not None
    ):
        documents = documents.filter(f"doc_id > {last_doc_id}")
    fail_on_rejected_documents(documents, export, settings)
    with allow_duplicate_json_keys(warehouse.spark):
        pages = flatten_pages(documents, export)
        flattened, input_metrics = measured_checkpoint(
            pages, records="count(record_no)", last="max(doc_id)"
        )
    if update and not input_metrics["rows"]:
        return None
    records = get_accepted_records(flattened)
    rows_in = input_metrics["records"]
    settings.stop_if_strict(
        records.filter(isnull(export.key)), f"records of {export.table} have no id"
    )
    current, discarded, write_side_table = (
        get_current_records(records, export),
        get_discarded_records(records, export),
        warehouse.write,
    )
    if update:
        existing = warehouse.read(table)
        incoming_keys = records.select(export.key).distinct()
        superseded = existing.join(incoming_keys, export.key, "left_semi").withColumn(
            "reason", lit("superseded")
        )
        current, discarded = union_by_name(
            [current, existing.join(incoming_keys, export.key, "left_anti")]
        ), union_by_name([discarded, superseded])
        rows_in, write_side_table = (
            rows_in + warehouse.figures(table)["rows"],
            warehouse.append,
        )
    reason_count_exprs = {
        reason: f"count_if(reason = '{reason}')"
        for reason in ("missing_id", "superseded")
    }
    output_metrics, discarded_metrics, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(table, current),
        lambda: write_side_table(f"{table}_set_aside", discarded, **reason_count_exprs),
        lambda: write_side_table(
            f"{table}_rejected_document", get_rejected_documents(flattened)
        ),
    )
    warehouse.enter({watermark_key: {"doc_id": input_metrics["last"]}})
    report = StageReport(
        f"silver.{table}",
        rows_in,
        output_metrics["rows"],
        discarded_metrics["missing_id"],
        discarded_metrics["superseded"],
    )
    return report.verified()


@transactional
def write_wide_dimension(
    warehouse: Warehouse, export: EntityExportSpec, dimension: DataFrame
) -> None:
    """Write companies or groups pivoted to one column per distinct attribute name."""
    entities, input_metrics = measured_checkpoint(
        attributes.with_attribute_cells(dimension)
    )
    output_metrics = warehouse.write(
        export.wide_table,
        attributes.widen(entities, attributes.get_attribute_column_names(entities)),
    )
    reconcile(export.wide_table, output_metrics, input_metrics)


@transactional
def write_rates(
    warehouse: Warehouse, documents: DataFrame, settings: Settings
) -> StageReport:
    """Write the rate points and their declared coverage, plus side tables of rejected documents and invalid points."""
    fail_on_rejected_documents(documents, RATES, settings)
    coverage_exprs = {
        column: f"max({column})" for column in ("from_ms", "till_ms", "points")
    }
    flattened = checkpoint(rates.flatten_rate_documents(documents))
    points = rates.select_rate_points(flattened)
    invalid_points = points.filter("reason is not null")
    settings.stop_if_strict(invalid_points, "rate points are faulty")
    output_metrics, invalid_metrics, coverage_metrics, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(RATE_TABLE, rates.filter_valid_points(points)),
        lambda: warehouse.write(f"{RATE_TABLE}_set_aside", invalid_points),
        lambda: warehouse.write(
            COVERAGE_TABLE, rates.summarize_coverage(flattened), **coverage_exprs
        ),
        lambda: warehouse.write(
            f"{RATE_TABLE}_rejected_document", get_rejected_documents(flattened)
        ),
    )
    return StageReport(
        f"silver.{RATE_TABLE}",
        coverage_metrics["points"],
        output_metrics["rows"],
        invalid_metrics["rows"],
    ).verified()


@transactional
def apply_rate_updates(warehouse: Warehouse, messages: DataFrame) -> None:
    """Upsert valid rate messages into the rate table and write invalid ones to a side table."""
    parsed = rates.parse_rate_messages(messages)
    points = rates.upsert_points(
        warehouse.read(RATE_TABLE), parsed.filter("reason is null")
    )
    warehouse.write(
        RATE_TABLE, rates.filter_valid_points(points.withColumn("reason", lit(None)))
    )
    warehouse.write(
        f"{RATE_TABLE}_revision_set_aside",
        parsed.filter("reason is not null").drop("rate").distinct(),
    )


def load_rate_lookup(warehouse: Warehouse) -> RateLookup:
    """Build a rate lookup from the stored rate table and the coverage declared by the exports."""
    return RateLookup.load(
        warehouse.read(RATE_TABLE), RateCoverage.of(warehouse.figures(COVERAGE_TABLE))
    )


def _write_match_table(
    warehouse: Warehouse,
    stream: FactStream,
    matches: DataFrame,
    months: list[str] | None,
) -> int:
    match_rows = matches.select(
        stream.layout.key, *MATCH_COLUMNS, stream.month_slice().alias("month_slice")
    )
    inconsistent_count_expr = (
        "count_if((fx_rate is null) = (fx_quarantine_reason is null))"
    )
    metrics = warehouse.write(
        stream.match_table,
        match_rows,
        BY_MONTH_SLICE,
        months,
        undecided=inconsistent_count_expr,
    )
    reconcile(stream.match_table, metrics, {"undecided": 0})
    return metrics["rows"]


@transactional
def write_matches(
    warehouse: Warehouse, stream: FactStream, live: DataFrame, book: RateLookup
) -> StageReport:
    """Write the match table with each live fact's rate or the reason it has none. Fact tables are not modified."""
    matches = match_rates(live, stream.layout, book)
    row_counts = run_concurrently(
        warehouse.spark,
        live.count,
        lambda: _write_match_table(warehouse, stream, matches, None),
    )
    return StageReport(f"silver.{stream.match_table}", *row_counts).verified()


def validate_keys(stream: FactStream, live: DataFrame, settings: Settings) -> KeySplit:
    """Split a stream's live facts by key validity. In strict mode, fail on duplicate keys."""
    key_split = split_by_key_validity(live, [stream.layout.key])
    settings.stop_if_strict(
        key_split.repeated, f"duplicate keys in stream {stream.name}"
    )
    return key_split


def read_suspect_keys(warehouse: Warehouse, stream: FactStream) -> DataFrame:
    """Return the IDs that the last key check found duplicated, conflicting or null, at least once per live row."""
    key = stream.layout.key
    bad_key_rows = warehouse.read(stream.quarantine_table).filter(
        f"quarantine_reason = '{BAD_KEY}'"
    )
    duplicates = warehouse.read(stream.dropped_table).selectExpr(
        key, "explode(sequence(0L, dropped_copies))"
    )
    return union_by_name(df.select(key) for df in (bad_key_rows, duplicates))


def classify_facts(
    live: DataFrame, keys: KeyCheck, stream: FactStream, book: RateLookup
) -> DataFrame:
    """Deduplicate live rows, adding a `copies` count and either a price or a `quarantine_reason` and `unused_match`.

    If the key check requires a full shuffle it runs after rate matching, so the output stays partitioned by ID.
    """
    layout = stream.layout
    if keys.shuffles_all:
        matched = keys.judge(match_rates(live, layout, book))
    else:
        matched = match_rates(keys.judge(live), layout, book)
    priced = apply_rates(
        matched.withColumn("unused_match", struct(*MATCH_COLUMNS)),
        layout,
        trusted="is_sound",
    )
    return priced.withColumn(
        "unused_match", expr("if(quarantine_reason is null, null, unused_match)")
    ).drop("is_sound")


def select_promoted_rows(classified: DataFrame, stream: FactStream) -> DataFrame:
    """Select the priced facts in the promoted table's schema."""
    return classified.filter("quarantine_reason is null").select(
        *stream.layout.columns, *PRICE_COLUMNS, "lot"
    )


def select_quarantined_rows(classified: DataFrame, stream: FactStream) -> DataFrame:
    """Select the quarantined facts in the quarantine table's schema, which has a reason and no price columns."""
    return classified.filter("quarantine_reason is not null").select(
        *stream.layout.columns, "quarantine_reason", "lot"
    )


@transactional
def write_priced_facts(
    warehouse: Warehouse,
    stream: FactStream,
    live: DataFrame,
    load_book: Callable[[], RateLookup],
    settings: Settings,
    months: list[str] | None = None,
    with_matches: bool = True,
    suspects: DataFrame | None = None,
) -> list[StageReport]:
    """Write a stream's promoted facts, quarantined facts, rate matches, and dropped duplicate counts.

    Each fact is matched to a rate once and written once, to a partition of either the promoted or the quarantine
    table. If the key check shuffled transactions by ID, they are stored bucketed by ID for the fee join to reuse.
    Fails unless the output row counts reconcile with the live rows.

    With `months`, only those months are overwritten; `live` must then contain their rows and any other rows that
    share an ID with them. When repricing the same live facts, pass the result of `read_suspect_keys` as `suspects`.
    """
    layout, spark = stream.layout, warehouse.spark
    live, month_filter = live.select(*layout.columns), (
        lit(True) if months is None else stream.month_slice().isin(months)
    )
    if settings.strict:
        validate_keys(stream, live, settings)
    key_check, rate_lookup, rows_in = run_concurrently(
        spark,
        lambda: KeyCheck(live, [layout.key], suspects),
        load_book,
        live.filter(month_filter).count,
    )
    bucket_by = (
        layout.key if key_check.shuffles_all and stream in TRANSACTION_STREAMS else None
    )
    staged = warehouse.write_aside(
        stream.promoted_table,
        classify_facts(live, key_check, stream, rate_lookup)
        .filter(month_filter)
        .withColumn("lot", lots.get_build_partition(stream)),
        StorageLayout(
            lots.BY_PARTITION.slice_by,
            bucket_by,
            get_parquet_write_options(spark, rows_in),
        ),
        promoted="count(gbp_amount)",
        quarantined="count(quarantine_reason)",
        dropped="coalesce(sum(copies - 1), 0)",
    )
    quarantine_partitions = {
        partition
        for partition in staged.slices
        if partition.endswith((lots.GAP, lots.HELD))
    }
    for table, partitions, outcome_columns in (
        (stream.promoted_table, staged.slices - quarantine_partitions, PRICE_COLUMNS),
        (stream.quarantine_table, quarantine_partitions, ["quarantine_reason"]),
    ):
        to_replace = months and warehouse.stored(table).of_slices(
            lots.of_months(warehouse.stored(table).slices, months)
        )
        warehouse.adopt(
            table,
            staged.of_slices(partitions).of_columns(
                [*layout.columns, *outcome_columns, "lot"]
            ),
            to_replace,
        )

    classified = staged.read(spark, warehouse.root)
    duplicate_counts = classified.filter("copies > 1").select(
        layout.key,
        expr("copies - 1 as dropped_copies"),
        stream.month_slice().alias("month_slice"),
    )
    match_count, _ = run_concurrently(
        spark,
        lambda: (
            _write_match_table(
                warehouse, stream, _select_rate_matches(classified, stream), months
            )
            if with_matches
            else None
        ),
        lambda: warehouse.write(
            stream.dropped_table, duplicate_counts, BY_MONTH_SLICE, months
        ),
    )
    outcome_counts = (
        staged.figures[outcome] for outcome in ("promoted", "quarantined", "dropped")
    )
    reports = [StageReport(f"silver.{stream.promoted_table}", rows_in, *outcome_counts)]
    reports += (
        [StageReport(f"silver.{stream.match_table}", rows_in, match_count)]
        if with_matches
        else []
    )
    return [report.verified() for report in reports]


def _select_rate_matches(classified: DataFrame, stream: FactStream) -> DataFrame:
    """Return the rate match for every live row, including duplicates."""
    return classified.selectExpr(
        stream.layout.key,
        stream.layout.date,
        "fx_instant_ms",
        *(
            f"coalesce({column}, unused_match.{column}) as {column}"
            for column in ("fx_rate_id", "fx_rate")
        ),
        "unused_match.fx_quarantine_reason",
        "explode(sequence(1, copies))",
    )


def get_priced_streams(warehouse: Warehouse) -> list[FactStream]:
    """Return the streams that have promoted and quarantine tables in the warehouse."""
    return [
        stream for stream in (*STREAMS, FEED) if warehouse.has(stream.promoted_table)
    ]


def _read_conformed(warehouse: Warehouse, stream: FactStream, table: str) -> DataFrame:
    return stream.conform(
        warehouse.read(table).withColumn("fx_instant_ms", stream.layout.instant())
    )


def read_promoted(warehouse: Warehouse, streams: Iterable[FactStream]) -> DataFrame:
    """Read the promoted facts of the given streams, conformed to a common schema."""
    return union_by_name(
        _read_conformed(warehouse, stream, stream.promoted_table) for stream in streams
    )


def read_quarantined(warehouse: Warehouse, streams: Iterable[FactStream]) -> DataFrame:
    """Read the quarantined facts of the given streams, conformed to a common schema."""
    return union_by_name(
        _read_conformed(warehouse, stream, stream.quarantine_table)
        for stream in streams
    )
