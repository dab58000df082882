"""Inspection and maintenance queries for the sample store and the fact table."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from daymark.clock import DAY, start_of_day
from daymark.operators import store
from daymark.operators.catalog import filter_points_by_labels
from daymark.plans import maintenance
from daymark.queries.snapshot import (
    AS_OF,
    AUDITED_JOB,
    BUSINESS_DATE,
    create_job_context,
)
from daymark.sources.tables import read_table


def _read_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "store_samples")


def list_active_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the selector of each series that received a sample in the last 30 days."""
    return store.get_active_series(_read_samples(spark, folder), AS_OF)


def latest_sample_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest sample of each series within the last 30 days."""
    return store.get_current_values(_read_samples(spark, folder), AS_OF)


def sample_hourly_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Resample series without a business date label to an hourly grid, forward-filling up to three hours."""
    return store.resample_to_grid(
        _read_samples(spark, folder).filter(store.label("biz_date").isNull())
    )


def discover_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """List the business jobs that sent metrics in the last 30 days."""
    return store.label_values(
        _read_samples(spark, folder), "job", AS_OF, deny=store.SERVICE_JOBS
    )


def daily_samples_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count samples per job over a 24-hour window that slides every six hours."""
    return store.rolling_sample_counts(_read_samples(spark, folder))


def weekly_samples_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count samples per job over the last seven days."""
    return store.count_samples_by_job(_read_samples(spark, folder), AS_OF)


def latest_submission_by_biz_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest submission time per job and business date label."""
    return store.get_latest_submission_times(_read_samples(spark, folder), AS_OF)


def lookup_job_biz_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audited job's samples for business date 10 March 2026, newest first."""
    return store.business_day_audit(
        _read_samples(spark, folder), AUDITED_JOB, date(2026, 3, 10)
    )


def approx_series_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate series cardinality per job with and without the business date label to show how much it adds."""
    return store.estimate_series_cardinality(_read_samples(spark, folder))


def find_points_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last week's points for all production series."""
    points = read_table(spark, folder, "metric_points")
    catalog = read_table(spark, folder, "metric_catalog")
    return filter_points_by_labels(
        points, catalog, {"env": "prod"}, start_of_day(BUSINESS_DATE - 7 * DAY)
    )


def delete_series_by_biz_date(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the store without the audited job's business dates before 2 March 2026, and report outcomes per series."""
    cutoff_date = date(2026, 3, 2)
    return maintenance.delete_by_biz_date(
        create_job_context(spark, folder), AUDITED_JOB, "lt", cutoff_date, apply=True
    ).rows


def delete_series_by_second(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the store without the series in one faulty submission of the audited job, and return the deleted series."""
    epoch_second = int(datetime(2026, 3, 10, 22, 15, 7, tzinfo=UTC).timestamp())
    return maintenance.delete_by_second(
        create_job_context(spark, folder), AUDITED_JOB, epoch_second, apply=True
    ).rows


def archive_expired_days(spark: SparkSession, folder: str) -> DataFrame:
    """Partition samples by day, archive partitions older than two weeks, and return each partition's location."""
    context = create_job_context(spark, folder)
    return maintenance.retain_samples(
        context, archive_folder=f"{context.output_folder}/archive"
    ).rows


def lookup_retained_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Partition samples by day, and find the audited job's samples for 3 March 2026 in live and archived partitions."""
    context = create_job_context(spark, folder)
    business_date = date(2026, 3, 3)
    maintenance.retain_samples(
        context, archive_folder=(archive_folder := f"{context.output_folder}/archive")
    )
    samples = maintenance.find_samples(
        context, AUDITED_JOB, business_date, archive_folder=archive_folder
    ).rows
    return store.business_day_audit(samples, AUDITED_JOB, business_date)


def reorganize_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Repartition seven years of points by month and job bucket, and return a summary per month and job."""
    return maintenance.reorganize_facts(create_job_context(spark, folder)).rows


def monthly_metric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each metric per month, bucketing the fact table by series so the catalog join shuffles no points."""
    context = create_job_context(spark, folder)
    maintenance.reorganize_facts(context, series_buckets=4)
    return maintenance.summarize_months(context).rows
