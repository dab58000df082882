"""Watermarks that track each job's progress, persisted in the store as ordinary samples."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    greatest,
    least,
    lit,
    when,
)

from daymark.clock import DAY
from daymark.functions.calendar import SECONDS_PER_DAY, in_lookback, is_valid_epoch_ms
from daymark.functions.labels import label_map
from daymark.functions.numbers import is_finite
from daymark.operators.store import DAY_WATERMARK, LOOKBACK, label, get_latest_per_key

SOURCE_WATERMARK = "converter_source_wm"
COLLECTOR_WATERMARK = "collector_watermark"

# Watermarks are clamped to avoid overflow. The limit far exceeds any real timestamp but leaves headroom for addition.
_BIGINT_LIMIT = 9e18


def _filter_recent_samples(
    samples: DataFrame, metric: str, now: datetime, lookback: timedelta
) -> DataFrame:
    recent = samples.filter(
        (col("metric_name") == metric) & in_lookback(col("ts"), now, lookback)
    )
    return recent.withColumn("job", label("job"))


def _value_as_bigint() -> Column:
    return greatest(least(col("value"), lit(_BIGINT_LIMIT)), lit(-_BIGINT_LIMIT)).cast(
        "bigint"
    )


def filter_converter_watermark_samples(
    samples: DataFrame, now: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Keep the samples needed by ``get_source_watermarks`` and ``get_day_watermarks``, so they can share one scan."""
    is_watermark = col("metric_name").isin(SOURCE_WATERMARK, DAY_WATERMARK)
    return samples.filter(is_watermark & in_lookback(col("ts"), now, lookback))


def get_source_watermarks(
    samples: DataFrame, now: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return ``watermark_ms`` per job: the time up to which its samples have been converted."""
    watermarks = _filter_recent_samples(
        samples, SOURCE_WATERMARK, now, lookback
    ).filter(is_finite(col("value")))
    return get_latest_per_key(watermarks, ["job"]).select(
        "job", _value_as_bigint().alias("watermark_ms")
    )


def get_day_watermarks(
    samples: DataFrame, now: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return ``last_second`` per job and business date: the last epoch second assigned for that date."""
    biz_date = label("biz_date").try_cast("date")
    watermarks = (
        _filter_recent_samples(samples, DAY_WATERMARK, now, lookback)
        .filter(
            is_finite(col("value")) & (biz_date.cast("string") == label("biz_date"))
        )
        .withColumn("biz_date", biz_date)
    )
    return get_latest_per_key(watermarks, ["job", "biz_date"]).select(
        "job", "biz_date", _value_as_bigint().alias("last_second")
    )


def get_collector_watermarks(
    samples: DataFrame, now: datetime, lookback: timedelta = 90 * DAY
) -> DataFrame:
    """Return ``watermark`` per feed: the last collected date, or null if the latest value is not a valid timestamp."""
    epoch_seconds = col("value")
    watermark_date = date_from_unix_date(
        floor(epoch_seconds / SECONDS_PER_DAY).cast("int")
    )
    return get_latest_per_key(
        _filter_recent_samples(samples, COLLECTOR_WATERMARK, now, lookback), ["job"]
    ).select(
        col("job").alias("feed"),
        when(is_valid_epoch_ms(epoch_seconds * 1000), watermark_date).alias(
            "watermark"
        ),
    )


def build_watermark_samples(
    rows: DataFrame,
    metric: str,
    labels: Mapping[str, Column],
    value: Column,
    now: datetime,
) -> DataFrame:
    """Build watermark rows in the store's sample schema, as expected by the readers above."""
    return rows.select(
        lit(metric).alias("metric_name"),
        label_map(labels).alias("labels"),
        lit(now).alias("ts"),
        value.cast("double").alias("value"),
    )
