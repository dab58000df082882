"""Converter job: convert an export of business-dated series into continuous series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from daymark.clock import DAY, epoch_ms
from daymark.operators import watermarks
from daymark.operators import conversion as ops
from daymark.operators.executions import run_status
from daymark.plans.context import (
    WATERMARKS,
    JobContext,
    JobResult,
    row_count_column,
    total,
)
from daymark.session import materialize
from daymark.sources.exports import parse_export_series
from daymark.storage.warehouse import Table

CONVERTED_SAMPLES = Table(
    "converted_samples",
    """job string, metric_name string, labels string, biz_date_raw string, value double, source_ms bigint,
    ts timestamp, source_job string, biz_date date, second bigint, line_id bigint""",
)


def _build_watermark_updates(context: JobContext, converted: DataFrame) -> DataFrame:
    day_progress = materialize(ops.aggregate_day_progress(converted))
    job_labels = {"job": col("job")}
    job_progress = day_progress.groupBy("job").agg(
        F.max("source_ms").alias("source_ms")
    )
    day_labels = job_labels | {"biz_date": col("biz_date").cast("string")}
    source_updates = watermarks.build_watermark_samples(
        job_progress,
        watermarks.SOURCE_WATERMARK,
        job_labels,
        col("source_ms"),
        context.now,
    )
    day_updates = watermarks.build_watermark_samples(
        day_progress,
        watermarks.DAY_WATERMARK,
        day_labels,
        col("last_second"),
        context.now,
    )
    return source_updates.unionByName(day_updates)


def convert_exports(
    context: JobContext, jobs: list[str] | None = None, lookback_days: int = 30
) -> JobResult:
    """Convert each series' latest exported value, optionally limited to the given source ``jobs``.

    The result rows are the new samples. Samples and watermark updates are committed atomically, so reruns are
    idempotent. A series with a business date label but no job or no parseable date counts as failed.
    ``stalled_jobs`` counts source jobs whose watermark is in the future, for example because it uses the wrong unit.
    Those jobs convert nothing until the watermark is corrected.
    """
    lines = ops.get_latest_per_line(
        parse_export_series(context.table("export_lines")), until=context.now
    )
    is_malformed = col("metric_name").isNull()
    if jobs is not None:
        lines = lines.filter(col("job").isin(jobs) | is_malformed)
    series = materialize(ops.get_latest_per_series(lines))

    watermark_samples = materialize(
        watermarks.filter_converter_watermark_samples(context.watermarks(), context.now)
    )
    source_watermarks = watermarks.get_source_watermarks(watermark_samples, context.now)
    pending = ops.filter_after_watermark(
        ops.filter_convertible(series),
        source_watermarks,
        context.now,
        lookback_days * DAY,
    )
    order_by = ["source_ms", "metric_name", "labels", "biz_date_raw"]
    timestamped = ops.assign_timestamps(
        pending, watermarks.get_day_watermarks(watermark_samples, context.now), order_by
    )
    with context.warehouse.transaction():
        converted = context.warehouse.append(
            CONVERTED_SAMPLES, ops.relabel_converted(timestamped)
        )
        context.warehouse.append(
            WATERMARKS, _build_watermark_updates(context, converted)
        )

    is_failed = (
        col("latest").isNotNull()
        & col("biz_date_raw").isNotNull()
        & ~ops.is_convertible()
    )
    bad_line_count = total(when(is_malformed, col("lines")))
    stalled_jobs = source_watermarks.filter(col("watermark_ms") > epoch_ms(context.now))
    if jobs is not None:
        stalled_jobs = stalled_jobs.filter(col("job").isin(jobs))
    report = (
        series.agg(
            bad_line_count.alias("bad_lines"), count_if(is_failed).alias("failed_count")
        )
        .withColumns(
            {
                "metrics_converted": row_count_column(converted),
                "stalled_jobs": row_count_column(stalled_jobs),
            }
        )
        .withColumn("status", run_status(col("metrics_converted"), col("failed_count")))
    )
    return JobResult(
        converted.select(*ops.SOURCE_SERIES_KEYS, "value", "source_ms", "ts"), report
    )
