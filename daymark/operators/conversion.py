"""Merge series split by the ``biz_date`` label into continuous time series.

Each new value is timestamped with the next unused second of its business day, so values within a day keep their
order and never overwrite each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    split,
    struct,
    timestamp_seconds,
    transform,
    trim,
    when,
)

from daymark.clock import MINUTE, epoch_ms
from daymark.frames import with_computed
from daymark.functions.calendar import (
    SECONDS_PER_DAY,
    duration_seconds,
    midnight_seconds,
    parse_biz_date,
)
from daymark.functions.json_values import as_text
from daymark.functions.labels import label_json
from daymark.functions.numbers import floor_div
from daymark.operators.skew import max_per_key, join_lookup, with_row_number
from daymark.operators.store import LOOKBACK, label
from daymark.sources.documents import with_json_map

CONVERTED_SUFFIX = "_converted"
OVERLAP = 10 * MINUTE

SOURCE_SERIES_KEYS = ["job", "metric_name", "labels", "biz_date_raw"]
JOB_DAY_KEYS = ["job", "biz_date"]


def get_latest_per_line(
    exported: DataFrame, until: datetime | None = None
) -> DataFrame:
    """Return each export line's series keys and its ``latest`` sample up to ``until`` (null if there is none)."""
    samples = col("samples")
    if until is not None:
        samples = F.filter(
            samples, lambda sample: sample["timestamp_ms"] <= epoch_ms(until)
        )
    return with_computed(exported, latest=array_max(samples)).select(
        "line_id",
        label("job").alias("job"),
        "metric_name",
        label_json(col("labels"), without=("job", "biz_date")).alias("labels"),
        label("biz_date").alias("biz_date_raw"),
        "latest",
    )


def get_latest_per_series(lines: DataFrame) -> DataFrame:
    """Return each series' ``latest`` sample and ``lines`` count. Malformed lines share a row with no metric name."""
    return lines.groupBy(*SOURCE_SERIES_KEYS).agg(
        F.max("latest").alias("latest"), count("*").alias("lines")
    )


def is_convertible() -> Column:
    """Return whether a series has a non-empty job and a parseable business date."""
    return (
        coalesce(col("job") != "", lit(False))
        & parse_biz_date(col("biz_date_raw")).isNotNull()
    )


def filter_convertible(df: DataFrame) -> DataFrame:
    """Keep rows with a convertible sample and extract its ``biz_date``, ``source_ms`` and ``value``."""
    return (
        df.filter(is_convertible() & col("latest").isNotNull())
        .withColumns(
            {
                "biz_date": parse_biz_date(col("biz_date_raw")),
                "source_ms": col("latest.timestamp_ms"),
                "value": col("latest.value"),
            }
        )
        .drop("latest")
    )


def filter_after_watermark(
    series: DataFrame,
    watermarks: DataFrame,
    now: datetime,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Keep series newer than their job's source watermark, or at most ``lookback`` old if the job has none."""
    cutoff_ms = coalesce("watermark_ms", lit(epoch_ms(now - lookback) - 1))
    joined = join_lookup(
        series, watermarks, ["job"], spread_by=SOURCE_SERIES_KEYS, how="left"
    )
    return joined.filter(col("source_ms") > cutoff_ms).drop("watermark_ms")


def drop_stale_lines(
    lines: DataFrame, progress: DataFrame, block_lines: int = 5000
) -> DataFrame:
    """Keep lines that are newer than all preceding lines of their series and its ``converted_ms`` in ``progress``.

    The running maximum is computed in two stages, within blocks of consecutive line ids and then across the
    block maxima, so a skewed series that dominates the export is never sorted by a single task.
    """
    block_keys = [*SOURCE_SERIES_KEYS, "block"]
    first_line = F.min(struct("line_id", "value")).alias("first")
    deduplicated = (
        lines.groupBy(*SOURCE_SERIES_KEYS, "biz_date", "source_ms")
        .agg(first_line)
        .select(*SOURCE_SERIES_KEYS, "biz_date", "source_ms", "first.*")
        .withColumn("block", floor_div(col("line_id"), block_lines))
    )

    def get_preceding_max_ms(keys: Sequence[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return greatest(F.max("source_ms").over(window), col("converted_ms"))

    block_watermarks = (
        deduplicated.groupBy(*block_keys)
        .agg(F.max("source_ms").alias("source_ms"))
        .join(progress, SOURCE_SERIES_KEYS, "left")
        .select(
            *block_keys,
            get_preceding_max_ms(SOURCE_SERIES_KEYS, "block").alias("converted_ms"),
        )
    )
    return (
        deduplicated.join(block_watermarks, block_keys)
        .withColumn("earlier_ms", get_preceding_max_ms(block_keys, "line_id"))
        .filter(coalesce(col("source_ms") > col("earlier_ms"), lit(True)))
        .drop("block", "converted_ms", "earlier_ms")
    )


def assign_timestamps(
    df: DataFrame, day_watermarks: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign each row the next ``second`` after the ``last_second`` of its job and day, sorted by ``order_by``.

    ``ts`` is that second as a timestamp, capped at the final second of the day.
    """
    day_start = midnight_seconds(col("biz_date"))
    ranked = with_row_number(df, JOB_DAY_KEYS, order_by, "rank")
    return (
        join_lookup(
            ranked, day_watermarks, JOB_DAY_KEYS, spread_by=["rank"], how="left"
        )
        .withColumn("second", greatest(col("last_second"), day_start - 1) + col("rank"))
        .withColumn(
            "ts",
            timestamp_seconds(least(col("second"), day_start + SECONDS_PER_DAY - 1)),
        )
        .drop("rank", "last_second")
    )


def relabel_converted(df: DataFrame) -> DataFrame:
    """Append ``CONVERTED_SUFFIX`` to the job name, keeping the original as ``source_job``."""
    return df.withColumns(
        {"source_job": col("job"), "job": concat("job", lit(CONVERTED_SUFFIX))}
    )


def aggregate_day_progress(converted: DataFrame) -> DataFrame:
    """Return the last assigned second and the latest converted source timestamp per source job and day."""
    return converted.groupBy(col("source_job").alias("job"), "biz_date").agg(
        F.max("second").alias("last_second"), F.max("source_ms").alias("source_ms")
    )


def parse_comma_list(text: Column) -> Column:
    """Split a comma-separated string into distinct, trimmed, non-blank items."""
    return array_distinct(
        array_remove(transform(split(text, ","), lambda item: trim(item)), "")
    )


def compute_read_windows(
    executions: DataFrame, watermarks: DataFrame, now: datetime
) -> DataFrame:
    """Compute the lookback window in seconds per converter and source job, using the converter's latest settings."""
    settings = col("document")

    def get_duration_setting(name: str, default: timedelta) -> Column:
        integer_text = settings[name].try_cast("bigint").cast("string")
        return duration_seconds(
            coalesce(as_text(settings[name]), integer_text), default
        )

    converters = executions.filter(col("job_type") == "converter")
    latest = max_per_key(
        converters, ["job_id"], ["started_at", "execution_id", "config_json"]
    )
    sources = with_json_map(latest, "config_json").select(
        "job_id",
        explode(parse_comma_list(as_text(settings["jobs"]))).alias("job"),
        get_duration_setting("source_overlap_duration", OVERLAP).alias("overlap_s"),
        get_duration_setting("source_initial_lookback", LOOKBACK).alias("lookback_s"),
    )
    catchup_s = (
        epoch_ms(now) // 1000 - floor_div(col("watermark_ms"), 1000) + col("overlap_s")
    )
    window_s = when(catchup_s.isNull(), col("lookback_s")).otherwise(
        greatest(catchup_s, lit(1))
    )
    return join_lookup(
        sources, watermarks, ["job"], spread_by=["job_id"], how="left"
    ).select(
        "job_id",
        col("job").alias("source_job"),
        "overlap_s",
        "lookback_s",
        "watermark_ms",
        window_s.alias("window_s"),
    )
