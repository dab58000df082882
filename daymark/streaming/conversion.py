"""Streaming conversion of exported samples, allocating each business day's second offsets across micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc
from pyspark.sql.streaming import StreamingQuery

from daymark.frames import ensure_parallelism
from daymark.functions.calendar import parse_biz_date
from daymark.operators import conversion as ops
from daymark.plans.convert import CONVERTED_SAMPLES
from daymark.session import materialize
from daymark.sources.exports import parse_export_series
from daymark.storage.warehouse import Table
from daymark.streaming.runner import StreamContext

SERIES_PROGRESS = Table(
    "conversion_progress",
    "job string, metric_name string, labels string, biz_date_raw string, converted_ms bigint",
    key=tuple(ops.SOURCE_SERIES_KEYS),
    partition=lambda: trunc(parse_biz_date(col("biz_date_raw")), "week"),
)
DAY_COUNTERS = Table(
    "conversion_day_counters",
    "job string, biz_date date, last_second bigint",
    key=tuple(ops.JOB_DAY_KEYS),
    partition=lambda: trunc("biz_date", "month"),
)


def convert_continuously(context: StreamContext) -> StreamingQuery:
    """Convert each line that has a sample past its series' high-water mark. Files must arrive in line id order.

    Progress is tracked in tables rather than Spark state, because state keyed by day would route a high-volume job's
    whole day to one task. The tables are committed with the samples, so a restart never reuses or skips an offset.
    """
    warehouse = context.warehouse

    def write_batch(batch_df: DataFrame) -> None:
        lines = materialize(
            ops.filter_convertible(
                ops.get_latest_per_line(
                    parse_export_series(ensure_parallelism(batch_df))
                )
            )
        )
        progress = warehouse.read_matching(
            SERIES_PROGRESS, lines.select(*ops.SOURCE_SERIES_KEYS)
        )
        counters = warehouse.read_matching(
            DAY_COUNTERS, lines.select(*ops.JOB_DAY_KEYS)
        )
        timestamped = ops.assign_timestamps(
            ops.drop_stale_lines(lines, progress), counters, ["line_id"]
        )
        converted = warehouse.append(
            CONVERTED_SAMPLES, ops.relabel_converted(timestamped)
        )
        by_source_series = converted.withColumn("job", col("source_job")).groupBy(
            *ops.SOURCE_SERIES_KEYS
        )
        warehouse.upsert(
            SERIES_PROGRESS,
            by_source_series.agg(F.max("source_ms").alias("converted_ms")),
        )
        warehouse.upsert(DAY_COUNTERS, ops.aggregate_day_progress(converted))

    return context.start(
        context.read("export_lines"),
        write_batch,
        lambda: warehouse.compact(CONVERTED_SAMPLES),
    )
