"""Flatten entity attributes, whose values may be scalars, objects or arrays, even for the same name.

An object is flattened one level deep into an attr_NAME_KEY column per key; any other value maps
to attr_NAME. If several attributes map to the same column, the last one in the list takes precedence.
All attributes of an entity come from one record, so they are resolved within the row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    lit,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from flowledger.functions.json_values import (
    json_type,
    json_to_text,
    read_json,
    tag_wide_numbers,
)
from flowledger.sources.stored import quoted

ATTRIBUTE_TYPE = "struct<name: string, value: variant, valueType: string>"


def parse_named_attributes() -> Column:
    """Parse `attributes_json` into (name, value, valueType) structs, dropping elements without a name."""
    lossless_json = coalesce(
        tag_wide_numbers(col("attributes_json")), "attributes_json"
    )
    attributes = transform(
        read_json(lossless_json, "array<variant>"),
        lambda entry: entry.try_cast(ATTRIBUTE_TYPE),
    )
    return F.filter(attributes, lambda attribute: attribute["name"].isNotNull())


def _flatten_attribute(attribute: Column, position: Column) -> Column:
    def build_cell(value: Column, *name_parts: Column) -> Column:
        return struct(
            concat_ws("_", lit("attr"), *name_parts).alias("column_name"),
            position.alias("position"),
            json_type(value).alias("value_kind"),
            json_to_text(value).alias("value_text"),
        )

    name = attribute["name"]
    value = attribute["value"]
    entries = map_entries(value.try_cast("map<string, variant>"))
    object_cells = transform(
        entries, lambda entry: build_cell(entry["value"], name, entry["key"])
    )
    return coalesce(object_cells, array(build_cell(value, name)))


def with_attribute_cells(entities: DataFrame) -> DataFrame:
    """Replace `attributes_json` with `cells`, the flattened attributes sorted by column name and list position."""
    cells = flatten(transform(parse_named_attributes(), _flatten_attribute))
    return entities.withColumn("cells", sort_array(cells)).drop("attributes_json")


def _deduplicate_cells() -> Column:
    def is_last_for_column(cell: Column, index: Column) -> Column:
        return ~cell["column_name"].eqNullSafe(get("cells", index + 1)["column_name"])

    return F.filter("cells", is_last_for_column)


def explode_attribute_cells(entities: DataFrame, key: str) -> DataFrame:
    """Explode `with_attribute_cells` output to one row per entity and `column_name`, with `value_kind` and `value_text`."""
    return entities.select(key, inline(_deduplicate_cells())).drop("position")


def get_attribute_column_names(entities: DataFrame) -> list[str]:
    """Return the distinct attribute column names in the output of `with_attribute_cells`."""
    return [
        name
        for (name,) in entities.select(explode("cells.column_name"))
        .distinct()
        .collect()
    ]


def _disambiguate_column_names(names: Iterable[str]) -> dict[str, str]:
    """Map names to unique aliases. Column names are case-insensitive, so 'attr_A' becomes 'attr_A~' if 'attr_a' exists."""
    aliases: dict[str, str] = {}
    seen: set[str] = set()
    for name in sorted(names, key=lambda name: (name.lower(), name.swapcase())):
        alias = name
        while alias.lower() in seen:
            alias += "~"
        seen.add(alias.lower())
        aliases[name] = alias
    return aliases


def widen(entities: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Pivot the `cells` from `with_attribute_cells` into one string column per name, with null for missing values."""
    entries = transform(
        _deduplicate_cells(),
        lambda cell: struct(cell["column_name"], cell["value_text"]),
    )
    columns = [
        try_element_at("cells", lit(name)).alias(alias)
        for name, alias in _disambiguate_column_names(column_names).items()
    ]
    return (
        entities.withColumn("cells", map_from_entries(entries))
        .select("*", *columns)
        .drop("cells")
    )


def get_attribute_column(wide_df: DataFrame, name: str) -> Column:
    """Return an attribute column of a wide table, or a null column if no entity has that attribute."""
    return col(quoted(name)) if name in wide_df.columns else lit(None).cast("string")
