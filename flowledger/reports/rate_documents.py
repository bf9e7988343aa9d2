"""Validate each rate document's metadata against its contents and the assumptions made in pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_except, array_join, coalesce, expr, lit

from flowledger.operators.rates import TUPLE_FIELDS
from flowledger.settings import BASE_CURRENCY
from flowledger.sources.documents import RATES, get_document_field, parse_documents

# Rates are interpreted as GBP per unit of the source currency.
EXPECTED_DIRECTION = "source_to_base"


def validate_rate_metadata(documents: DataFrame) -> DataFrame:
    """Return one row per accepted document with a `passed` flag. A failed check does not reject the document."""
    declared_fields = coalesce(
        get_document_field("meta.tuple.fieldOrder", "array<string>"), array()
    )
    declared_count = get_document_field("meta.currencyCount", "bigint")
    actual_count = expr("bigint(coalesce(array_size(body), 0))")
    metadata = parse_documents(documents, RATES).select(
        "doc_id",
        get_document_field("meta.base", "string").alias("base_currency"),
        get_document_field("meta.direction", "string").alias("rate_direction"),
        get_document_field("meta.coverage.fromEpochMs", "bigint").alias(
            "coverage_from_ms"
        ),
        get_document_field("meta.coverage.tillEpochMs", "bigint").alias(
            "coverage_till_ms"
        ),
        declared_count.alias("declared_currencies"),
        actual_count.alias("found_currencies"),
        declared_count.eqNullSafe(actual_count).alias("currency_count_matches"),
        expr(
            f"array_contains(body.currency, '{BASE_CURRENCY}') is true as has_gbp_series"
        ),
        array_join(
            array_except(lit(list(TUPLE_FIELDS.values())), declared_fields), "|"
        ).alias("missing_fields"),
        # Filter with a generator, since predicate pushdown would make a regular filter repeat the parse.
        expr("explode(if(doc_status = 'accepted', array(true), null)) as accepted"),
    )
    pass_condition = f"""
        base_currency <=> '{BASE_CURRENCY}' and rate_direction <=> '{EXPECTED_DIRECTION}'
        and currency_count_matches and not has_gbp_series and missing_fields = ''"""
    return metadata.drop("accepted").withColumn("passed", expr(pass_condition))
