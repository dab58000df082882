"""Generate synthetic submissions at any scale for smoke testing and load testing an installation."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    floor,
    lit,
    map_entries,
    sort_array,
    struct,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
)

from daymark.clock import epoch_ms
from daymark.functions.labels import (
    NAME,
    label_map,
    metric_line,
    series_text,
    with_labels,
)
from daymark.functions.numbers import floor_div


def generate_sample_grid(
    spark: SparkSession,
    jobs: Sequence[str],
    days: Sequence[date],
    metrics: Sequence[str],
    end_time: datetime,
    variants: int = 1,
    market_hours: Sequence[str] = (),
    spread: timedelta = timedelta(0),
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Generate one sample for each combination of job, business date, metric, variant and market hour.

    Sample n has the value 100 + n, and timestamps are evenly spaced backwards from ``end_time`` over ``spread``.
    Dimension values are derived by decoding the row ID as a mixed-radix number, which avoids a cross join.
    """
    dimensions = {
        "job": jobs,
        "biz_date": [f"{day:%d/%m/%Y}" for day in days],
        NAME: metrics,
    }
    if variants > 1:
        dimensions["series_id"] = range(variants)
    if market_hours:
        dimensions["market_hour"] = market_hours
    num_samples = stride = math.prod(map(len, dimensions.values()))
    if not num_samples:
        raise ValueError("jobs, days and metrics must not be empty")

    row_id = col("id")
    label_columns = {name: lit(value) for name, value in (labels or {}).items()}
    for name, values in dimensions.items():
        stride //= len(values)
        index = floor_div(row_id, stride) % len(values)
        label_columns[name] = (
            index.cast("string")
            if isinstance(values, range)
            else lit(list(values))[index]
        )
    offset_seconds = floor(row_id * (spread.total_seconds() / num_samples))
    return spark.range(num_samples).select(
        row_id.alias("number"),
        label_columns.pop(NAME).alias("metric_name"),
        label_map(label_columns).alias("labels"),
        timestamp_seconds(epoch_ms(end_time) // 1000 - offset_seconds).alias("ts"),
        (row_id + 100.0).alias("value"),
    )


def as_exposition_lines(grid: DataFrame) -> DataFrame:
    """Convert a sample grid to the ``exposition_lines`` table schema."""
    line = metric_line(
        series_text(col("metric_name"), col("labels")), col("value"), unix_seconds("ts")
    )
    return grid.select((col("number") + 1).alias("line_id"), line.alias("line"))


def as_write_requests(grid: DataFrame, series_per_request: int = 1000) -> DataFrame:
    """Convert a sample grid to the ``write_requests`` table schema."""
    label_pairs = map_entries(with_labels(col("labels"), {NAME: col("metric_name")}))
    series = struct(
        label_pairs.cast("array<struct<name: string, value: string>>").alias("labels"),
        array(struct("value", unix_millis("ts").alias("timestamp"))).alias("samples"),
    )
    return grid.groupBy(
        (floor_div(col("number"), series_per_request) + 1).alias("request_id")
    ).agg(
        F.max("ts").alias("received_at"),
        lit("load-test").alias("endpoint_path"),
        sort_array(collect_list(series)).alias("timeseries"),
    )
