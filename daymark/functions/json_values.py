"""Typed JSON accessors that parse one level at a time. Unlike casts, they never coerce between strings and numbers.

Values are encoded as strings: JSON strings get a leading space, JSON null becomes SQL null, and other values keep
their JSON text. Spark's VARIANT type preserves types natively, but rejects an entire document if it is too large or
has a duplicate key. These accessors keep the last value of a duplicate key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    coalesce,
    exists,
    from_json,
    greatest,
    length,
    lit,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    when,
)

from daymark.functions.labels import labels_from_pairs

_NO_LIMIT = str(2**31 - 1)
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
}
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Nesting depth and key length limits of Spark's JSON library. Neither is configurable.
MAX_DEPTH, MAX_KEY_CHARS = 997, 50_000


def prefix_string_values(json: Column) -> Column:
    """Prefix every string value in a JSON document with a space, leaving keys unchanged."""
    return regexp_replace(
        json,
        rf'(?s)("{_STRING_BODY_PATTERN}"\s*+:)|(")({_STRING_BODY_PATTERN}"?)',
        "$1$2 $3",
    )


def parse_error_reason(json: Column) -> Column:
    """Classify a document that failed to parse as "too_deep", "key_too_long" or, by default, "malformed"."""

    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return array(depth, greatest(acc[1], depth))

    brackets = split(
        regexp_replace(json, rf'(?s)"{_STRING_BODY_PATTERN}"?|[^"\[\]{{}}]++', ""), ""
    )
    keys = regexp_extract_all(
        json, lit(rf'(?s)"({_STRING_BODY_PATTERN})"\s*+:|"{_STRING_BODY_PATTERN}"?'), 1
    )
    return (
        when(aggregate(brackets, lit([0, 0]), track_depth)[1] > MAX_DEPTH, "too_deep")
        .when(exists(keys, lambda key: length(key) > MAX_KEY_CHARS), "key_too_long")
        .otherwise("malformed")
    )


def members(value: Column) -> Column:
    """Parse a JSON object into a map of encoded values. Return null for other types."""
    parsed = from_json(
        when(value.startswith("{"), value), "map<string, string>", STRICT_JSON
    )
    return transform(array(map_entries(parsed)), labels_from_pairs)[0]


def items(value: Column) -> Column:
    """Parse a JSON array into an array of encoded values. Return null for other types."""
    return from_json(when(value.startswith("["), value), "array<string>", STRICT_JSON)


def as_text(value: Column) -> Column:
    """Extract a JSON string. Return null for other types."""
    return when(value.startswith(" "), substr(value, lit(2)))


def as_number(value: Column, number_type: str = "double") -> Column:
    """Cast a JSON number to ``number_type``, truncating for integer types. Return null for non-numbers."""
    # Spark returns numbers that overflow a double as a quoted infinity.
    number_text = when(~value.startswith(" "), btrim(value, lit('"')))
    return (
        number_text
        if number_type == "double"
        else number_text.try_cast("decimal(38, 18)")
    ).try_cast(number_type)


def as_boolean(value: Column) -> Column:
    """Convert a JSON boolean, number or boolean-like string to a boolean. Return null otherwise."""
    return coalesce(as_number(value) != 0, value.try_cast("boolean"))
