"""Daily monitoring outputs: the completeness report, job telemetry and job status."""

from __future__ import annotations

import json
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from daymark.frames import single_row_df
from daymark.operators import completeness as ops
from daymark.operators.executions import (
    build_status_samples,
    telemetry,
    telemetry_lines,
)
from daymark.operators.shortfall import delivery_shortfall
from daymark.plans.context import JobContext, JobResult, row_count_column
from daymark.session import materialize
from daymark.sources.documents import get_rejected_documents
from daymark.storage.day_folders import DayPartitions
from daymark.storage.warehouse import Table, Warehouse, text_table

TELEMETRY = Table(
    "telemetry",
    "execution_id bigint, metric string, job_id string, value bigint, ended_at timestamp",
)
TELEMETRY_LINES = text_table("telemetry_lines")
JOB_STATUS = Table(
    "job_status",
    "execution_id bigint, metric_name string, status string, labels string, value int, ts timestamp, line string",
)
JOB_STATUS_LINES = text_table("job_status_lines")
# Input columns that hold one JSON document per row, as (table, id column, JSON column).
JSON_COLUMNS = [
    ("range_responses", "response_id", "body"),
    ("source_responses", "response_id", "body"),
    ("job_executions", "execution_id", "result_json"),
    ("job_executions", "execution_id", "config_json"),
    ("selector_runs", "run_id", "model_config"),
    ("forecast_configs", "config_id", "model_params"),
]


def _day_folder(spark: SparkSession, output_folder: str, business_date: date) -> str:
    return DayPartitions(spark, f"{output_folder.rstrip('/')}/reports").folder(
        business_date
    )


def _next_run_folder(context: JobContext, business_date: date) -> str:
    """Return the next numbered run folder for a business date, so that runs never overwrite each other."""
    folder = _day_folder(context.spark, context.output_folder, business_date)
    run_numbers = [
        int(name[4:])
        for name in context.warehouse.files.names(folder)
        if name[4:].isdigit()
    ]
    return f"{folder}/run={max(run_numbers, default=0) + 1:06d}"


def _publish_summary(
    context: JobContext, folder: str, attempts: DataFrame
) -> DataFrame:
    summary = ops.summarize(attempts)
    counters = summary.first().asDict()
    context.warehouse.files.publish_text(f"{folder}/summary.json", json.dumps(counters))
    return single_row_df(context.spark, **counters).to(summary.schema)


def report_completeness(
    context: JobContext,
    business_date: date | None = None,
    lookback_days: int = ops.REPORT_DAYS,
) -> JobResult:
    """Write and return the report of submission attempts for a business date.

    The JSON summary is written last and marks the run as complete.
    """
    business_date = business_date or context.business_date
    samples = context.table("store_samples")
    attempts = ops.attempts(
        ops.filter_to_report_period(samples, business_date, lookback_days)
    )
    with_expected = ops.with_expected_count(attempts, samples, context.now)
    sort_columns = [*ops.JOB_LABEL_KEYS, "attempt"]
    report = ops.with_latest_exported(
        with_expected, context.table("extraction_log")
    ).select(
        *sort_columns,
        "actual_count",
        "expected_count",
        "date_format",
        "biz_date",
        "latest_exported",
    )
    folder = _next_run_folder(context, business_date)
    # Materialize first: a global sort reads its input twice, once to sample the range partition bounds.
    materialize(report).orderBy(*sort_columns).write.parquet(f"{folder}/attempts")
    stored = context.spark.read.schema(report.schema).parquet(f"{folder}/attempts")
    return JobResult(
        stored,
        _publish_summary(context, folder, stored).withColumn("status", lit("success")),
    )


def summarize_completeness(
    context: JobContext,
    business_date: date | None = None,
    lookback_days: int = ops.REPORT_DAYS,
) -> JobResult:
    """Write only the JSON summary of a business date's attempts, and return its single row as both rows and report."""
    business_date = business_date or context.business_date
    attempts = ops.attempts(
        ops.filter_to_report_period(
            context.table("store_samples"), business_date, lookback_days
        )
    )
    summary = _publish_summary(
        context, _next_run_folder(context, business_date), attempts
    )
    return JobResult(summary, summary)


def report_shortfall(
    context: JobContext,
    business_date: date | None = None,
    lookback_days: int = ops.REPORT_DAYS,
) -> JobResult:
    """Count missing expected series per job and date, per job, and overall. The report holds the grand total."""
    business_date = business_date or context.business_date
    rows = delivery_shortfall(
        context.table("store_samples"), business_date, context.now, lookback_days
    )
    return JobResult(
        rows, rows.filter(col("level") == "total").drop("level", "job", "biz_date")
    )


def read_latest_report(warehouse: Warehouse, business_date: date) -> DataFrame | None:
    """Return the latest complete report for a business date, or ``None`` if there is none."""
    folder = _day_folder(warehouse.spark, warehouse.root, business_date)
    for run in reversed(warehouse.files.names(folder)):
        if {"attempts", "summary.json"} <= set(
            warehouse.files.names(f"{folder}/{run}")
        ):
            return warehouse.spark.read.parquet(f"{folder}/{run}/attempts")
    return None


def store_telemetry(warehouse: Warehouse, executions: DataFrame) -> DataFrame:
    """Append the executions' metrics as rows and as text lines for the store, and return the rows."""
    with warehouse.transaction():
        metrics = warehouse.append(TELEMETRY, telemetry(executions))
        warehouse.append(TELEMETRY_LINES, telemetry_lines(metrics))
    return metrics


def publish_telemetry(context: JobContext) -> JobResult:
    """Publish and return the timing and counter metrics of unpublished job executions."""
    execution_key = ["execution_id", "job_id", "ended_at"]
    published = context.warehouse.read(TELEMETRY).filter(col("metric") == "end_time")
    executions = context.table("job_executions").join(
        published, execution_key, "left_anti"
    )
    metrics = store_telemetry(context.warehouse, executions)
    rejected = get_rejected_documents(executions, "result_json")
    report = metrics.agg(count("*").alias("metrics_published")).withColumn(
        "refused_results", row_count_column(rejected)
    )
    return JobResult(metrics.drop("ended_at"), report)


def publish_status(context: JobContext) -> JobResult:
    """Publish and return a status sample (1 or 0) for each unpublished execution of a data job."""
    warehouse = context.warehouse
    executions = context.table("job_executions").join(
        warehouse.read(JOB_STATUS), "execution_id", "left_anti"
    )
    with warehouse.transaction():
        samples = warehouse.append(JOB_STATUS, build_status_samples(executions))
        warehouse.append(JOB_STATUS_LINES, samples)
    counts = count("*").alias("samples_published"), count_if(col("value") == 0).alias(
        "unsuccessful_executions"
    )
    return JobResult(samples, samples.agg(*counts))


def audit_documents(context: JobContext) -> JobResult:
    """List every input JSON document that the jobs cannot parse, with its source and rejection reason."""

    def find_rejected(table: str, id_column: str, column: str) -> DataFrame:
        source = lit(f"{table}.{column}").alias("source")
        return get_rejected_documents(
            context.table(table).select(source, col(id_column).alias("id"), column),
            column,
        )

    rows = reduce(
        DataFrame.union, [find_rejected(*column_spec) for column_spec in JSON_COLUMNS]
    )
    reason_counts = [
        count_if(col("reason") == name).alias(name)
        for name in ("malformed", "too_deep", "key_too_long")
    ]
    return JobResult(rows, rows.agg(*reason_counts))
