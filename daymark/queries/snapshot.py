"""Fixed as-of time and shared helpers for the built-in queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from daymark.clock import DAY, business_date_at
from daymark.operators.daily import HISTORY_DAYS, histories, filter_points_since
from daymark.plans.context import JobContext
from daymark.session import new_temp_path
from daymark.sources.tables import read_table

AS_OF = datetime(2026, 3, 18, 9, tzinfo=UTC)
BUSINESS_DATE = business_date_at(AS_OF)
AUDITED_JOB = "ledger_close"


def create_job_context(spark: SparkSession, folder: str) -> JobContext:
    """Create a job context that reads from ``folder`` and writes to a new temporary path."""
    return JobContext(spark, folder, new_temp_path(spark, "output"), AS_OF)


def read_last_year_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Read the series histories used for classification and model fitting."""
    return histories(
        filter_points_since(
            read_table(spark, folder, "metric_points"),
            BUSINESS_DATE - HISTORY_DAYS * DAY,
        )
    )
