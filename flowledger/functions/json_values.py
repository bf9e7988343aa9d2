"""Strict JSON parsing, plus type detection and canonical serialization for JSON values stored as variants.

A variant stores a number as a double or a 38-digit decimal. A *wide* number, which may not fit either
exactly, is therefore stored as a tagged string and converted back to a number on serialization.
"""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    create_map,
    from_json,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    rpad,
    rtrim,
    substr,
    substring_index,
    to_json,
    transform,
    try_element_at,
    when,
)

from flowledger.functions.parsing import (
    MAX_DIGITS,
    extract_exponent,
    raise_too_many_digits,
)

# Any other first character starts a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?\d[\d.eE+-]*+"
_WIDE_NUMBER_PATTERN = r"-?+(?:[\d.]{39}|[\d.]{16,}+[eE]|[\d.]++[eE][+-]?\d{3})"
# U+FDD0 is a Unicode noncharacter, reserved for internal use by applications.
_WIDE_NUMBER_TAG = "\ufdd0number:"
# Accept only standard JSON, with no limit on string length, number length or nesting depth.
_PARSER_OPTIONS = {
    **dict.fromkeys(["allowSingleQuotes", "allowNonNumericNumbers"], "false"),
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}


def read_json(text: Column | str, schema: str) -> Column:
    """Parse a JSON string with the given schema. Fields outside the schema are validated but discarded."""
    return from_json(text, schema, _PARSER_OPTIONS)


def tag_wide_numbers(text: Column) -> Column:
    """Tag the wide numbers in a valid JSON object or array; null if a cheap pre-check finds none."""
    next_wide_number_pattern = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++|(?!{_WIDE_NUMBER_PATTERN}){_NUMBER_PATTERN})*+)({_NUMBER_PATTERN})'
    return when(
        text.rlike(rf"[:,\[]\s*+{_WIDE_NUMBER_PATTERN}"),
        regexp_replace(text, next_wide_number_pattern, f'$1"{_WIDE_NUMBER_TAG}$2"'),
    )


def to_compact_json(value: Column) -> Column:
    """Serialize a variant as compact JSON with sorted keys, restoring wide numbers to their original form."""
    return regexp_replace(
        to_json(value), f'"{_WIDE_NUMBER_TAG}({_NUMBER_PATTERN})"', "$1"
    )


def json_type(value: Column) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'array', 'object' or 'null'. A missing value is 'null'."""
    type_map = create_map(*map(lit, chain(*_JSON_TYPE_BY_FIRST_CHAR.items())))
    first_char = coalesce(to_compact_json(value), lit("null")).substr(1, 1)
    return coalesce(try_element_at(type_map, first_char), lit("number"))


def _normalize_number_token(token: Column) -> Column:
    """Expand scientific notation and strip redundant zeros, using string operations to avoid precision loss."""
    mantissa = regexp_extract(token, r"[\d.]+", 0)
    zero = lit("0")
    point_position = length(substring_index(mantissa, ".", 1)) + extract_exponent(token)
    point_index = point_position.try_cast("int")
    digits = concat(repeat(zero, 1 - point_index), replace(mantissa, lit(".")))
    integer_length = greatest(point_index, lit(1))
    expanded = concat_ws(
        ".",
        rpad(digits, integer_length, "0"),
        rtrim(substr(digits, integer_length + 1), zero),
    )
    normalized = concat(
        regexp_extract(token, "^(-)[0.]*+[1-9]", 1),
        regexp_replace(expanded, r"^0+(?=\d)|\.\z", ""),
    )
    return (
        when(~token.rlike(r"^-?[\d.]++(?:[eE][+-]?\d++)?\z"), token)
        .when(mantissa.rlike(r"^[0.]++\z"), "0")
        .when(F.abs(point_position) > MAX_DIGITS, raise_too_many_digits(token))
        .otherwise(normalized)
    )


def json_to_text(value: Column) -> Column:
    """Return a string value unquoted, and any other value as compact JSON with sorted keys and plain decimal numbers.

    Variants already serialize this way, except for wide numbers and numbers in scientific notation.
    A number that would expand to more than `MAX_DIGITS` digits fails the job.
    """
    serialized = to_compact_json(value)
    may_need_normalizing = serialized.rlike(r'(?s)^(?!").*(?:\d[eE]|\.0\b|[\d.]{39})')
    tokens = regexp_extract_all(
        serialized, lit(f"{_STRING_PATTERN}|{_NUMBER_PATTERN}|."), 0
    )
    normalized = array_join(transform(tokens, _normalize_number_token), "")
    return when(may_need_normalizing, normalized).otherwise(value.cast("string"))
