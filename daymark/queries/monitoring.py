"""Monitoring reports on producer submissions and job executions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daymark.operators import completeness, executions, run_history
from daymark.plans import report
from daymark.queries.snapshot import AS_OF, BUSINESS_DATE, create_job_context
from daymark.sources.tables import read_table


def completeness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the report of all submission attempts in the last 14 days."""
    return report.report_completeness(create_job_context(spark, folder)).rows


def completeness_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the completeness report's summary counts as JSON and return them."""
    return report.summarize_completeness(create_job_context(spark, folder)).rows


def biz_date_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each job's business date labels as day-first (expected), ambiguous, month-first or invalid."""
    return completeness.summarize_date_formats(
        read_table(spark, folder, "store_samples")
    )


def wrong_format_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return attempts with month-first dates in the last 14 days, flagging dates also sent in the correct format."""
    samples = read_table(spark, folder, "store_samples")
    attempts = completeness.attempts(
        completeness.filter_to_report_period(samples, BUSINESS_DATE)
    )
    return completeness.with_expected_count(
        completeness.find_month_first_attempts(attempts), samples, AS_OF
    ).select(
        "job",
        "biz_date_raw",
        "attempt",
        "biz_date",
        "actual_count",
        "expected_count",
        "also_sent_correctly",
    )


def expected_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Compare expected and actual sample counts per job and business date over the last 14 days."""
    samples = read_table(spark, folder, "store_samples")
    actual_counts = completeness.get_actual_counts(
        completeness.filter_to_report_period(samples, BUSINESS_DATE)
    )
    comparison = completeness.with_expected_count(actual_counts, samples, AS_OF)
    return comparison.select("job", "biz_date", "expected_count", "actual_count")


def delivery_shortfall_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up missing series counts for the last 14 days by job and business date, by job, and overall."""
    return report.report_shortfall(create_job_context(spark, folder)).rows


def latest_extracted_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's latest business date in the extraction log."""
    return completeness.get_latest_extracted_dates(
        read_table(spark, folder, "extraction_log")
    )


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten latest runs of each kind: daily extraction, selector extraction and forecast."""
    return run_history.get_latest_runs(
        read_table(spark, folder, "selector_runs"),
        read_table(spark, folder, "extraction_log"),
    )


def failed_extractions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all failed daily extractions, ranked newest first within each job."""
    return run_history.failed_days(read_table(spark, folder, "extraction_log"))


def compare_run_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model parameters and outcomes of each selector's last five forecast runs."""
    return run_history.get_recent_model_settings(
        read_table(spark, folder, "selector_runs")
    )


def publish_job_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Write each job execution's timings and counters as metric lines, and return the metrics."""
    return report.publish_telemetry(create_job_context(spark, folder)).rows


def publish_job_status(spark: SparkSession, folder: str) -> DataFrame:
    """Write a status metric line (1 or 0) for each data job execution, and return the samples."""
    return report.publish_status(create_job_context(spark, folder)).rows


def execution_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job execution's status and success rate."""
    return executions.compute_outcomes(read_table(spark, folder, "job_executions"))


def business_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job execution's business date and the weekday ranges derived from it."""
    return executions.execution_calendar(read_table(spark, folder, "job_executions"))


def mask_config_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each job execution's config and mask secrets so it can be shared."""
    return executions.flatten_masked_settings(
        read_table(spark, folder, "job_executions")
    )


def refused_json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """List JSON responses, results and configs that fail to parse, with the reason (malformed or over a limit)."""
    return report.audit_documents(create_job_context(spark, folder)).rows
