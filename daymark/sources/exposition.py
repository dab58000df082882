"""Parse metrics in text exposition format: ``name{label="value",...} value epoch_seconds``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    timestamp_seconds,
    transform,
    trim,
    unix_millis,
    when,
)

from daymark.frames import with_computed
from daymark.functions.labels import labels_from_pairs
from daymark.functions.numbers import SAMPLE_VALUE_PATTERN

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_]*+"
_ESCAPED_TEXT_PATTERN = r'(?:[^"\\]++|\\[\\"n])*+'
_LABEL_PAIR_PATTERN = rf'{IDENTIFIER}="{_ESCAPED_TEXT_PATTERN}"'
_LABEL_PAIR_GROUPS_PATTERN = rf'[{{,]({IDENTIFIER})="({_ESCAPED_TEXT_PATTERN})"'
_LINE_PATTERN = (
    rf"\A{IDENTIFIER}(?:\{{(?:{_LABEL_PAIR_PATTERN}(?:,{_LABEL_PAIR_PATTERN})*+)?\}})?"
    rf" ++((?:{SAMPLE_VALUE_PATTERN})(?: ++[0-9]{{1,11}})?)\z"
)


def _unescape(value: Column) -> Column:
    """Unescape a label value, splitting on escaped backslashes first so they cannot start another escape sequence."""
    segments = transform(
        split(value, r"\\\\"),
        lambda segment: replace(
            replace(segment, lit('\\"'), lit('"')), lit("\\n"), lit("\n")
        ),
    )
    return when(value.contains("\\"), array_join(segments, "\\")).otherwise(value)


def parse_exposition_samples(lines: DataFrame) -> DataFrame:
    """Parse each line into a row, skipping blanks and comments. Parsed fields are null unless the line is ``valid``."""
    text = trim(col("line"))
    numeric_tokens = col("numbers")
    parsed_df = with_computed(
        lines.filter((text != "") & ~text.startswith("#")),
        numbers=split(regexp_extract(text, _LINE_PATTERN, 1), " +"),
        pairs=arrays_zip(
            regexp_extract_all(text, lit(_LABEL_PAIR_GROUPS_PATTERN), 1),
            transform(
                regexp_extract_all(text, lit(_LABEL_PAIR_GROUPS_PATTERN), 2), _unescape
            ),
        ),
    )
    is_valid = numeric_tokens[0] != ""
    return parsed_df.select(
        "line_id",
        "line",
        is_valid.alias("valid"),
        when(is_valid, regexp_extract(text, IDENTIFIER, 0)).alias("metric_name"),
        when(is_valid, labels_from_pairs(col("pairs"))).alias("labels"),
        numeric_tokens[0].try_cast("double").alias("value"),
        timestamp_seconds(get(numeric_tokens, 1).cast("bigint")).alias("ts"),
    )


def lines_to_submissions(lines: DataFrame, now: datetime) -> DataFrame:
    """Convert text lines to the output schema of ``requests_to_submissions``. Missing timestamps default to ``now``."""
    return parse_exposition_samples(lines).select(
        col("line_id").alias("request_id"),
        lit("text").alias("endpoint_path"),
        lit(now).alias("received_at"),
        lit(0).alias("series_pos"),
        lit(0).alias("sample_pos"),
        "metric_name",
        "labels",
        "value",
        unix_millis(coalesce("ts", lit(now))).alias("timestamp_ms"),
        when(~col("valid"), col("line")).alias("malformed_line"),
    )
