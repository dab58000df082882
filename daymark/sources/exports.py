"""Parse JSON Lines exports from the store: one series per line, with parallel arrays of values and timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    forall,
    get,
    isnotnull,
    map_entries,
    map_values,
    struct,
    transform,
    transform_values,
    when,
)

from daymark.frames import with_computed
from daymark.functions.json_values import as_number, as_text
from daymark.functions.labels import NAME, labels_from_pairs, without_labels
from daymark.sources.documents import with_parsed_json

_LINE_SCHEMA = "struct<metric: map<string, string>, values: array<double>, timestamps: array<string>>"


def _is_number_or_null(item: Column) -> Column:
    return item.isNull() | as_number(item).isNotNull()


def parse_export_series(lines: DataFrame) -> DataFrame:
    """Parse each line into a row with ``metric_name``, the remaining ``labels`` and an array of ``samples``.

    Each sample is a struct of ``timestamp_ms``, ``value`` and ``sample_pos``, so the maximum is the latest sample.
    All three columns are null if the line is blank, truncated, has invalid types or lacks a metric name.
    """
    document = col("document")
    string_labels = col("texts")
    samples = transform(
        document["timestamps"],
        lambda timestamp, index: struct(
            as_number(timestamp, "bigint").alias("timestamp_ms"),
            get(document["values"], index).alias("value"),
            index.alias("sample_pos"),
        ),
    )
    parsed_df = with_computed(
        with_parsed_json(lines, "line", _LINE_SCHEMA),
        texts=transform_values(
            labels_from_pairs(map_entries(document["metric"])),
            lambda _, value: as_text(value),
        ),
    )
    has_valid_types = (
        forall(map_values(string_labels), isnotnull)
        & document["values"].isNotNull()
        & forall(document["timestamps"], _is_number_or_null)
    )
    metric = col("metric")
    is_valid = metric[NAME] != ""
    complete_samples = F.filter(
        samples,
        lambda sample: sample["timestamp_ms"].isNotNull() & sample["value"].isNotNull(),
    )
    return with_computed(parsed_df, metric=when(has_valid_types, string_labels)).select(
        "line_id",
        when(is_valid, metric[NAME]).alias("metric_name"),
        when(is_valid, without_labels(metric, NAME)).alias("labels"),
        when(is_valid, complete_samples).alias("samples"),
    )
