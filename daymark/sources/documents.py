"""Strict, single-pass parsing of JSON columns. Use ``functions.json_values`` to extract the parsed values."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    explode_outer,
    from_json,
    isnull,
    length,
    lit,
    map_entries,
    map_keys,
    size,
    when,
)

from daymark.functions.json_values import (
    STRICT_JSON,
    prefix_string_values,
    parse_error_reason,
)
from daymark.functions.labels import labels_from_pairs

_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"


def with_parsed_json(
    df: DataFrame, text_column: str, schema: str = "string"
) -> DataFrame:
    """Replace ``text_column`` with ``document``, which is null unless the text is exactly one JSON value of ``schema``.

    In the schema, ``string`` matches any value. Spark ignores content after the first JSON value, so the text
    is wrapped in an envelope that must parse to exactly its two expected keys. The second key is a random sentinel,
    which prevents the input from passing validation by closing the envelope early.
    """
    prefix = f'{{"{_SENTINEL_FIELD}":{{"documents":['
    suffix = f'],"{_SENTINEL_FIELD}":[]}}}}'
    wrapped_json = concat(
        lit(prefix), prefix_string_values(col(text_column)), lit(suffix)
    )
    options = STRICT_JSON | {"columnNameOfCorruptRecord": "unreadable"}
    parsed = from_json(
        wrapped_json,
        f"{_SENTINEL_FIELD} map<string, array<{schema}>>, unreadable string",
        options,
    )
    envelope = col(text_column)[_SENTINEL_FIELD]
    is_valid_envelope = col(text_column)["unreadable"].isNull() & (
        map_keys(envelope) == lit(["documents", _SENTINEL_FIELD])
    )
    documents = when(
        is_valid_envelope & (size(envelope["documents"]) == 1), envelope["documents"]
    )
    return (
        df.withColumn(text_column, parsed)
        .withColumn("document", explode_outer(documents))
        .drop(text_column)
    )


def with_json_map(
    df: DataFrame, text_column: str, output_column: str = "document"
) -> DataFrame:
    """Add a map column parsed from ``text_column``, or null if the text is not a JSON object."""
    parsed_df = with_parsed_json(
        df.withColumn("_text", col(text_column)), "_text", "map<string, string>"
    )
    deduplicated_map = labels_from_pairs(map_entries("document"))
    return parsed_df.select(
        *df.columns, explode(array(deduplicated_map)).alias(output_column)
    )


def get_rejected_documents(df: DataFrame, text_column: str) -> DataFrame:
    """Return rows whose non-null text fails to parse, with the error ``reason`` and text length in ``characters``."""
    text = col("_refused")
    parsed_df = with_parsed_json(
        df.withColumn("_refused", col(text_column)), text_column
    )
    rejected_df = parsed_df.filter(isnull("document") & ~text.rlike(r"\A\s*null\s*\z"))
    return rejected_df.withColumns(
        {"reason": parse_error_reason(text), "characters": length(text)}
    ).drop("_refused", "document")
