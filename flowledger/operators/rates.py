"""Parse exported exchange rates and look up the rate in effect at a given timestamp."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from flowledger.functions.parsing import parse_rate
from flowledger.operators.asof import AsOfIndex
from flowledger.operators.joins import fits_broadcast, salted_lookup, union_by_name
from flowledger.operators.rate_index import StoredAsOfIndex
from flowledger.settings import BASE_CURRENCY
from flowledger.sources.documents import RATES, get_document_field, parse_documents
from flowledger.sources.scratch import Metrics, compute_metrics

EXPORT_ORDER = ("doc_id", "point_no")
POINT_KEY = ["currency", "valid_from_ms"]
NO_RATE_POINT = "fx_no_rate_point"
UNKNOWN_CURRENCY = "fx_unknown_currency"

# Maps each column to its field name in a document's `fieldOrder`.
TUPLE_FIELDS = {
    "rate_id": "rateId",
    "valid_from_ms": "validFromEpochMs",
    "valid_till_ms": "validTillEpochMs",
    "rate": "rateStr",
}
DOCUMENT_COLUMNS = ("doc_status", "missing_keys", "from_ms", "till_ms", "point_count")
COVERAGE_EXPRS = {"from_ms": "min(from_ms)", "till_ms": "max(till_ms)"}
POINT_ERROR_EXPR = """
    case when currency is null then 'missing_currency'
         when valid_from_ms is null or valid_till_ms is null then 'missing_bound'
         when rate is null then 'unreadable_rate' end"""


@dataclass(frozen=True)
class RateCoverage:
    """The half-open time range that the rate provider declares as covered. A bound of None means unbounded."""

    from_ms: int | None = None
    till_ms: int | None = None

    @classmethod
    def of(cls, metrics: Metrics) -> RateCoverage:
        """Create an instance from the `COVERAGE_EXPRS` aggregates."""
        return cls(metrics["from_ms"], metrics["till_ms"])

    def too_early(self, instant: str) -> Column:
        return lit(False) if self.from_ms is None else col(instant) < self.from_ms

    def too_late(self, instant: str) -> Column:
        return lit(False) if self.till_ms is None else col(instant) >= self.till_ms

    def excludes(self, instant: str) -> Column:
        return self.too_early(instant) | self.too_late(instant)


def flatten_rate_documents(documents: DataFrame) -> DataFrame:
    """Explode the documents into one row per rate tuple, parsed using each document's own field order.

    Every document yields at least one row, and each row includes the `DOCUMENT_COLUMNS`.
    `reason` holds the validation error for an invalid point, and is null otherwise.
    """
    field_order = get_document_field("meta.tuple.fieldOrder", "array<string>")
    indices = (
        (array_position(field_order, field) - 1).cast("int").alias(column)
        for column, field in TUPLE_FIELDS.items()
    )
    metadata_cols = {
        "from_ms": get_document_field("meta.coverage.fromEpochMs", "bigint"),
        "till_ms": get_document_field("meta.coverage.tillEpochMs", "bigint"),
        "point_count": RATES.actual_count(),
        "place": struct(*indices),
    }
    passthrough_cols = ("doc_id", *DOCUMENT_COLUMNS)
    tuples = (
        parse_documents(documents, RATES)
        .withColumns(metadata_cols)
        .selectExpr(*passthrough_cols, "place", "inline_outer(body)")
        .selectExpr(
            *passthrough_cols,
            "place",
            "currency",
            "posexplode_outer(points) as (position, point)",
        )
    )

    def parse_field(column: str) -> Column:
        raw_value = get("point", col("place")[column])
        return (
            parse_rate(raw_value) if column == "rate" else raw_value.try_cast("bigint")
        ).alias(column)

    # Parse inside a generator so that it runs once; otherwise a filter on `reason` would be pushed down and repeat it.
    parsed_fields = inline(array(struct(*map(parse_field, TUPLE_FIELDS))))
    points = tuples.select(
        "currency",
        parsed_fields,
        *passthrough_cols,
        F.expr("position + 1L as point_no"),
    )
    return points.withColumn("reason", F.expr(POINT_ERROR_EXPR))


def select_rate_points(flattened_df: DataFrame) -> DataFrame:
    """Return the rate points of the accepted documents, including invalid points."""
    return flattened_df.filter("point_no is not null").drop(*DOCUMENT_COLUMNS)


def summarize_coverage(flattened_df: DataFrame) -> DataFrame:
    """Return one row with the accepted documents' declared coverage and their total number of `points`."""
    documents = flattened_df.select(
        "doc_id", "from_ms", "till_ms", "point_count"
    ).distinct()
    agg_exprs = COVERAGE_EXPRS | {"points": "coalesce(sum(point_count), 0)"}
    return documents.agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )


def get_declared_coverage(documents: DataFrame) -> RateCoverage:
    """Return the range from the earliest start to the latest end declared by any accepted document."""
    return RateCoverage.of(
        compute_metrics(flatten_rate_documents(documents), **COVERAGE_EXPRS)
    )


def parse_exported_points(documents: DataFrame) -> DataFrame:
    """Flatten the documents and return their rate points, including invalid points."""
    return select_rate_points(flatten_rate_documents(documents))


def filter_valid_points(points: DataFrame) -> DataFrame:
    """Keep the valid exported points and add their validity bounds as timestamps."""
    return points.filter("reason is null").selectExpr(
        "currency",
        "rate_id",
        "valid_from_ms",
        "valid_till_ms",
        "timestamp_micros(try_multiply(valid_from_ms, 1000)) as valid_from",
        "timestamp_micros(try_multiply(valid_till_ms, 1000)) as valid_till",
        "rate",
        *EXPORT_ORDER,
    )


def parse_rate_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed `rate` to each rate message, and a `reason` if the message is invalid."""
    return messages.withColumn("rate", parse_rate(col("rate_str"))).withColumn(
        "reason", F.expr(POINT_ERROR_EXPR)
    )


def upsert_points(existing: DataFrame, messages: DataFrame) -> DataFrame:
    """Keep one point per currency and start time: the one with the highest message id, else the last exported."""
    existing = (
        existing
        if "origin" in existing.columns
        else existing.selectExpr("*", "'export' as origin")
    )
    candidates = union_by_name(
        [existing, messages.selectExpr("*", "'added' as origin")]
    )
    precedence_struct = (
        f"struct(message_id, {', '.join(EXPORT_ORDER)}, valid_till_ms, rate_id, rate)"
    )
    return (
        candidates.groupBy(*POINT_KEY)
        .agg(
            F.expr(f"max({precedence_struct}) as winner"),
            F.expr("any(origin != 'added') as exported"),
        )
        .selectExpr(
            *POINT_KEY,
            "winner.*",
            "case when winner.message_id is null then 'export' when exported then 'revised' else 'added' end as origin",
        )
    )


@dataclass(frozen=True)
class RateLookup:
    """Exchange rates for all currencies, loaded once and reused across fact tables or batches."""

    timelines: AsOfIndex | StoredAsOfIndex
    coverage: RateCoverage

    @classmethod
    def load(cls, points: DataFrame, coverage: RateCoverage) -> RateLookup:
        """Index valid points. If several have the same start time, the last exported takes precedence."""
        return cls(
            AsOfIndex.index(points, "currency", ["rate_id", "rate"], EXPORT_ORDER),
            coverage,
        )

    def match(
        self, facts: DataFrame, currency_col: str, spread_by: str = "fx_instant_ms"
    ) -> DataFrame:
        """Join each fact to the rate in effect at its `fx_instant_ms`, or set the first applicable quarantine reason.

        Adds `fx_rate_id`, `fx_rate`, `fx_valid_from_ms` and `fx_quarantine_reason`. The base currency gets
        rate 1 and no rate point at any non-null timestamp. `spread_by` is used for salting and should differ per fact.
        """
        is_base = col(currency_col) == BASE_CURRENCY
        is_out_of_coverage = self.coverage.excludes("fx_instant_ms")
        uses_rate_point = ~is_base & ~is_out_of_coverage
        reason = (
            when(isnull(currency_col), "fx_missing_currency")
            .when(isnull("fx_instant_ms"), "fx_missing_instant")
            .when(is_base, None)
            .when(~col("has_series"), UNKNOWN_CURRENCY)
            .when(is_out_of_coverage, "fx_out_of_coverage")
            .when(isnull("rate"), NO_RATE_POINT)
        )
        fx_cols = {
            "fx_rate_id": when(uses_rate_point, col("rate_id")),
            "fx_rate": when(is_base & isnotnull("fx_instant_ms"), 1.0).when(
                uses_rate_point, col("rate")
            ),
            "fx_valid_from_ms": when(uses_rate_point, col("valid_from_ms")),
            "fx_quarantine_reason": reason,
        }
        return (
            self._with_points(facts, currency_col, spread_by)
            .withColumns(fx_cols)
            .select(*facts.columns, *fx_cols)
        )

    def _with_points(
        self, facts: DataFrame, currency_col: str, spread_by: str
    ) -> DataFrame:
        """As-of join the facts to their rate points.

        If the rates are too large to broadcast, facts that need no rate skip the shuffle.
        The rest are salted to avoid skew, because all fees on a given day share one timestamp.
        """
        join_rates = partial(
            self.timelines.join, series=currency_col, instant="fx_instant_ms"
        )
        if fits_broadcast(self.timelines.intervals_size):
            return join_rates(facts)
        needs_rate = F.expr(
            f"({currency_col} != '{BASE_CURRENCY}') is true and fx_instant_ms is not null"
        )
        joined_df = salted_lookup(
            facts.filter(needs_rate),
            [currency_col, "fx_instant_ms"],
            spread_by,
            join_rates,
        )
        return union_by_name([joined_df, facts.filter(~needs_rate)])
