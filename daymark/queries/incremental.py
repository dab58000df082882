"""Queries for incremental jobs that resume from a watermark or run log, and for their pending work plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daymark.operators import collection, conversion, extraction, watermarks
from daymark.operators.store import LOOKBACK
from daymark.plans.collect import FEED_REPORTS, collect_feeds
from daymark.plans.convert import convert_exports
from daymark.plans.extract_days import extract_days
from daymark.plans.extract_series import extract_series
from daymark.plans.load_points import load_responses, register_response_series
from daymark.plans.schedule import Settings, run_day
from daymark.queries.snapshot import AS_OF, BUSINESS_DATE, create_job_context
from daymark.session import new_temp_path
from daymark.sources.tables import read_table


def convert_business_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each exported series' new value a timestamp within its business date and return the new samples."""
    return convert_exports(create_job_context(spark, folder)).rows


def converter_read_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lookback window for each converter and source job."""
    watermarks_df = watermarks.get_source_watermarks(
        read_table(spark, folder, "store_samples"), AS_OF
    )
    return conversion.compute_read_windows(
        read_table(spark, folder, "job_executions"), watermarks_df, AS_OF
    )


def extract_business_days(spark: SparkSession, folder: str) -> DataFrame:
    """Extract missing or stale business days and return the appended closing values."""
    return extract_days(create_job_context(spark, folder)).rows


def days_to_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Flag which weekdays in the last 30 days need to be re-extracted, per job."""
    date_range = (BUSINESS_DATE - LOOKBACK, BUSINESS_DATE)
    samples_df = extraction.business_day_samples(
        read_table(spark, folder, "store_samples"), *date_range, AS_OF.date()
    )
    return extraction.build_refresh_plan(
        samples_df, read_table(spark, folder, "extraction_log"), *date_range
    )


def extract_series_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Resume extraction for each logged selector and return the upserted hourly points."""
    return extract_series(create_job_context(spark, folder)).rows


def extract_resume_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timestamp to resume extraction from for each job and selector."""
    return extraction.get_resume_points(
        read_table(spark, folder, "selector_runs"), AS_OF
    )


def collect_source_records(spark: SparkSession, folder: str) -> DataFrame:
    """Collect the five most recent pending days per feed and return the published metrics."""
    return collect_feeds(create_job_context(spark, folder)).rows


def collector_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the collector and return each feed's processed, failed and skipped day counts and its watermarks."""
    context = create_job_context(spark, folder)
    collect_feeds(context)
    day_count_cols = [
        col(name).cast("int")
        for name in ("skipped_days", "processed_days", "failed_days")
    ]
    metrics_published = col("metrics").alias("metrics_published")
    return context.warehouse.read(FEED_REPORTS).select(
        "feed",
        "old_watermark",
        *day_count_cols,
        metrics_published,
        "success_rate",
        "status",
        "new_watermark",
    )


def collector_work_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates to fetch per feed, including a two-day reprocessing window before each due date."""
    watermarks_df = watermarks.get_collector_watermarks(
        read_table(spark, folder, "store_samples"), AS_OF
    )
    policy = collection.CollectionPolicy(reprocess_days=2)
    return collection.build_fetch_plan(
        read_table(spark, folder, "source_responses"),
        watermarks_df,
        BUSINESS_DATE,
        policy,
    )


def assign_series_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Register the series found in the store's responses and return the updated catalog."""
    return register_response_series(create_job_context(spark, folder)).rows


def upsert_metric_points(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the store's responses into the fact table and return the table with each row's change type."""
    return load_responses(create_job_context(spark, folder)).rows


def run_daily_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Run the six jobs scheduled for the business date and return their run records."""
    runs_df = run_day(spark, Settings(folder, new_temp_path(spark, "output")), AS_OF)
    return runs_df.select(
        col("job_id").alias("job"),
        "position",
        "business_date",
        "rows_written",
        "completed",
    )
