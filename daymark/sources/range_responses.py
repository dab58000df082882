"""Parse range query responses: a matrix of series, each with ``[epoch seconds, "value"]`` pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    floor,
    get,
    posexplode,
    timestamp_millis,
    transform,
    transform_values,
    when,
)

from daymark.frames import with_computed
from daymark.functions.calendar import is_valid_epoch_ms
from daymark.functions.json_values import as_number, as_text, items, members
from daymark.functions.labels import NAME, label_json
from daymark.functions.numbers import parse_sample_value
from daymark.sources.documents import with_parsed_json

# Result entries are read as strings and parsed individually, so a malformed entry does not invalidate the others.
_BODY_SCHEMA = "struct<status: string, data: struct<result: array<string>>>"


def _parse_epoch_ms(pair: Column) -> Column:
    return as_number(get(pair, 0)) * 1000


def _parse_value(pair: Column) -> Column:
    return parse_sample_value(as_text(get(pair, 1)))


def _is_valid_point(timestamp_ms: Column, value: Column) -> Column:
    return is_valid_epoch_ms(timestamp_ms) & value.isNotNull()


def parse_response_series(responses: DataFrame) -> DataFrame:
    """Parse successful responses into one row per named series that has a valid point, keeping all its ``pairs``."""
    metric, entry = col("metric"), col("members")
    entries_df = (
        with_parsed_json(responses, "body", _BODY_SCHEMA)
        .filter(as_text(col("document.status")) == "success")
        .select(
            "response_id",
            "run_id",
            "job_id",
            posexplode("document.data.result").alias("series_pos", "entry"),
        )
        .transform(with_computed, members=members(col("entry")))
    )
    labels = transform_values(
        members(entry["metric"]), lambda _, value: coalesce(as_text(value), value)
    )
    return (
        with_computed(
            entries_df, metric=labels, pairs=transform(items(entry["values"]), items)
        )
        .filter(
            (metric[NAME] != "")
            & exists(
                "pairs",
                lambda pair: _is_valid_point(_parse_epoch_ms(pair), _parse_value(pair)),
            )
        )
        .select(
            "response_id",
            "run_id",
            "series_pos",
            when(metric["job"] != "", metric["job"])
            .otherwise(col("job_id"))
            .alias("job"),
            metric[NAME].alias("metric_name"),
            label_json(metric, without=(NAME, "job")).alias("labels"),
            "pairs",
        )
    )


def explode_series_points(series: DataFrame) -> DataFrame:
    """Explode ``pairs`` into one row per valid point, with its ``sample_pos``, ``ts`` and ``value``."""
    pairs_df = series.select("*", posexplode("pairs").alias("sample_pos", "pair"))
    return (
        with_computed(
            pairs_df, ms=_parse_epoch_ms(col("pair")), value=_parse_value(col("pair"))
        )
        .filter(_is_valid_point(col("ms"), col("value")))
        .withColumn("ts", timestamp_millis(floor(col("ms") + 0.5)))
        .drop("pairs", "pair", "ms")
    )
