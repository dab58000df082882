"""Daily extraction job: extract each audited series' closing value per business day from the sample store."""

from __future__ import annotations

import time
from datetime import UTC, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, format_string, isnull, lit, when

from daymark.clock import DAY
from daymark.operators import extraction as ops
from daymark.operators.executions import run_status
from daymark.plans.context import EXTRACTION_LOG, JobContext, JobResult, total
from daymark.session import materialize
from daymark.storage.warehouse import Table

EXTRACTED = Table(
    "extracted_values",
    """job_id string, biz_date date, auid string, metric_name string, labels string, ts timestamp,
    value decimal(20, 8), execution_timestamp timestamp""",
)


def _log_rows(context: JobContext, days: DataFrame, seconds: float) -> DataFrame:
    """Build extraction log rows. A failed day gets a null ``max_data_timestamp``, so it stays stale and is retried."""
    is_valid = col("unfit") == 0
    error_message = format_string(
        "%d values are not finite or too large to store", "unfit"
    )
    return days.withColumns(
        {
            "execution_timestamp": lit(context.now),
            "started_at": lit(context.now),
            "completed_at": lit(context.now + timedelta(seconds=seconds)),
            "execution_time_seconds": lit(seconds),
            "records_processed": when(is_valid, col("audited")).otherwise(0),
            "records_failed": col("unfit"),
            "max_data_timestamp": when(is_valid, col("store_ts")),
            "error_message": when(~is_valid, error_message),
        }
    )


def extract_days(
    context: JobContext, jobs: list[str] | None = None, lookback_days: int = 30
) -> JobResult:
    """Extract stale business days for ``jobs`` (default: all logged jobs). The result rows are the appended values.

    A single value that cannot be stored fails the entire day. Values and log entries are committed atomically.
    """
    start_time = time.monotonic()
    warehouse = context.warehouse
    first_day = context.business_date - lookback_days * DAY
    last_day = context.business_date
    log = context.extraction_log().filter(
        col("biz_date").between(lit(first_day), lit(last_day))
    )

    today = context.now.astimezone(UTC).date()
    samples = ops.business_day_samples(
        context.table("store_samples"), first_day, last_day, today
    )
    closing_values = materialize(
        ops.get_closing_values(
            samples if jobs is None else samples.filter(col("job_id").isin(jobs))
        )
    )
    stale_days = ops.find_stale_days(closing_values, log)
    if jobs is None:
        stale_days = stale_days.join(
            warehouse.read(EXTRACTION_LOG).select("job_id").distinct(),
            "job_id",
            "left_semi",
        )
    stale_days = materialize(stale_days)

    values = ops.extracted_values(closing_values, stale_days.filter(col("unfit") == 0))
    with warehouse.transaction():
        extracted = warehouse.append(
            EXTRACTED, values.withColumn("execution_timestamp", lit(context.now))
        )
        log_entries = warehouse.upsert(
            EXTRACTION_LOG,
            _log_rows(context, stale_days, time.monotonic() - start_time),
        )

    report = log_entries.agg(
        count_if(isnull("error_message")).alias("days_extracted"),
        count("error_message").alias("days_failed"),
        total("records_processed").alias("metrics_saved_count"),
    ).withColumn("status", run_status(col("days_extracted"), col("days_failed")))
    return JobResult(extracted.drop("execution_timestamp"), report)
