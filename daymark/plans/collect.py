"""Collector job: publish the numeric fields of REST feeds as metrics for each business day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, unix_millis, when

from daymark.functions.calendar import midnight, midnight_seconds
from daymark.functions.labels import label_json, label_map, metric_line, series_text
from daymark.operators import collection as ops
from daymark.operators.executions import run_status, success_rate
from daymark.operators.watermarks import (
    COLLECTOR_WATERMARK,
    get_collector_watermarks,
    build_watermark_samples,
)
from daymark.plans.context import (
    WATERMARKS,
    JobContext,
    JobResult,
    row_count_column,
    total,
)
from daymark.session import materialize
from daymark.sources.documents import get_rejected_documents
from daymark.sources.rest_feeds import METRIC_PREFIX, parse_feed_metrics
from daymark.storage.warehouse import Table, by_week, text_table

COLLECTED = Table(
    "collected_metrics",
    """feed string, business_date date, record_pos int, metric_name string, labels map<string, string>,
    value double, ts timestamp""",
    key=("feed", "business_date", "record_pos", "metric_name"),
    partition=by_week("business_date"),
)
COLLECTED_LINES = text_table("collected_lines")
FEED_DAYS = Table(
    "feed_days",
    "feed string, day date, outcome string, metrics bigint, watermark date, due boolean",
    key=tuple(ops.FEED_DAY_KEYS),
    partition=by_week("day"),
)
FEED_REPORTS = Table(
    "feed_reports",
    """feed string, run_timestamp timestamp, old_watermark date, skipped_days bigint, processed_days bigint,
    failed_days bigint, metrics bigint, success_rate double, status string, new_watermark date""",
)


def _labels(
    common_labels: dict[str, str], feed_labels: dict[str, dict[str, str]]
) -> Column:
    defaults = {
        "business_date": col("business_date").cast("string"),
        "job": col("feed"),
        "source": lit("rest"),
    }

    def merge_labels(overrides: dict[str, str]) -> Column:
        return label_map(
            defaults
            | {name: lit(value) for name, value in (common_labels | overrides).items()}
        )

    feed_cases = [
        when(col("feed") == feed, merge_labels(overrides))
        for feed, overrides in feed_labels.items()
    ]
    return coalesce(*feed_cases, merge_labels({}))


def collect_feeds(
    context: JobContext,
    day_limit: int = ops.CollectionPolicy.day_limit,
    lag_days: int = ops.CollectionPolicy.lag_days,
    reprocess_days: int = ops.CollectionPolicy.reprocess_days,
    backfill_from: date | None = None,
    oldest_first: bool = False,
    retry_missed: bool = False,
    labels: dict[str, str] | None = None,
    feed_lag_days: dict[str, int] | None = None,
    feed_labels: dict[str, dict[str, str]] | None = None,
    metric_prefix: str = METRIC_PREFIX,
) -> JobResult:
    """Publish each feed's pending days and advance its watermark. The result rows are the published metrics.

    See ``CollectionPolicy`` for how days are selected. Each day's outcome is stored in ``feed_days``, and
    ``retry_missed`` also fetches days that were skipped or failed in earlier runs. Each feed's outcome is appended to
    ``feed_reports``. Label precedence, from highest to lowest, is ``feed_labels``, ``labels``, then the defaults.
    """
    policy = ops.CollectionPolicy(
        lag_days=lag_days,
        backfill_from=backfill_from,
        day_limit=day_limit,
        oldest_first=oldest_first,
        reprocess_days=reprocess_days,
        feed_lag_days=feed_lag_days or {},
    )
    warehouse = context.warehouse
    now = context.now
    responses = context.table("source_responses")
    watermarks = get_collector_watermarks(context.watermarks(), now)
    backlog = materialize(
        ops.compute_backlog(responses, watermarks, context.business_date, policy)
    )
    missed_days = (
        warehouse.read(FEED_DAYS).filter(col("outcome") != "collected")
        if retry_missed
        else None
    )
    planned_days = ops.select_days_to_fetch(backlog, policy, missed_days)

    processed = col("processed_days")
    failed = col("failed_days")
    latest_responses = materialize(
        ops.get_latest_planned_responses(responses, planned_days)
    )
    metrics = parse_feed_metrics(latest_responses, metric_prefix).withColumns(
        {
            "labels": _labels(labels or {}, feed_labels or {}),
            "ts": midnight(col("business_date")),
        }
    )
    status_columns = {
        "success_rate": success_rate(processed, failed),
        "status": run_status(processed, failed),
    }
    line = metric_line(
        series_text(col("metric_name"), col("labels")), col("value"), unix_millis("ts")
    )

    with warehouse.transaction():
        collected = warehouse.upsert(COLLECTED, metrics)
        warehouse.append(COLLECTED_LINES, collected.select(line.alias("line")))
        feed_days = warehouse.upsert(
            FEED_DAYS, ops.compute_day_outcomes(backlog, planned_days, collected)
        )
        outcomes = ops.summarize_feed_outcomes(feed_days).withColumns(
            {"run_timestamp": lit(now), **status_columns}
        )
        feed_reports = warehouse.append(FEED_REPORTS, outcomes)
        updated = feed_reports.filter(
            ~col("new_watermark").eqNullSafe(col("old_watermark"))
        )
        job_labels = {"job": col("feed")}
        watermark = midnight_seconds(col("new_watermark"))
        warehouse.append(
            WATERMARKS,
            build_watermark_samples(
                updated, COLLECTOR_WATERMARK, job_labels, watermark, now
            ),
        )

    report = feed_reports.agg(
        *[
            total(name).alias(name)
            for name in ("processed_days", "failed_days", "skipped_days")
        ],
        total("metrics").alias("total_number_published_metrics"),
    ).withColumn(
        "refused_bodies",
        row_count_column(
            get_rejected_documents(
                latest_responses.filter(col("http_status") == 200), "body"
            )
        ),
    )
    rows = collected.withColumn("labels", label_json(col("labels")))
    return JobResult(
        rows,
        report.withColumns(status_columns).withColumnRenamed(
            "failed_days", "failed_count"
        ),
    )
