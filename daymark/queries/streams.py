"""Run each streaming job to completion by replaying a stored table in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daymark.operators.catalog import SERIES_NAME
from daymark.plans.convert import CONVERTED_SAMPLES
from daymark.plans.ingest import read_current_values
from daymark.sources.tables import read_table
from daymark.storage.facts import FactStore
from daymark.storage.warehouse import Warehouse
from daymark.streaming import activity, submissions
from daymark.streaming.closed_attempts import announce_attempts, build_attempt_report
from daymark.streaming.conversion import convert_continuously
from daymark.streaming.points import load_continuously
from daymark.streaming.replay import create_replay_context
from daymark.streaming.runner import StreamContext


def _replay_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    job: Callable[[StreamContext], StreamingQuery],
    order_by: str | None = None,
) -> Warehouse:
    context = create_replay_context(spark, folder, table, order_by=order_by)
    job(context).awaitTermination()
    return context.warehouse


def stream_ingest_write_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest write requests as a stream, and return the final value table."""
    warehouse = _replay_stream(
        spark, folder, "write_requests", submissions.ingest_continuously
    )
    return read_current_values(warehouse).drop("created_at", "updated_at")


def stream_latest_values(spark: SparkSession, folder: str) -> DataFrame:
    """Track revisions in a stream, and return the original and current value per series and business date."""
    warehouse = _replay_stream(
        spark, folder, "write_requests", submissions.track_revisions
    )
    return warehouse.read(submissions.REVISIONS).drop("first", "last")


def stream_late_data_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit a stream for late data, and return sample counts per job and arrival date."""
    warehouse = _replay_stream(
        spark, folder, "write_requests", submissions.audit_lateness
    )
    return warehouse.read(submissions.LATENESS_AUDIT)


def stream_upsert_points(spark: SparkSession, folder: str) -> DataFrame:
    """Load range query responses as a stream, and return the points upserted into the fact table."""
    fact_store = FactStore(
        _replay_stream(
            spark,
            folder,
            "range_responses",
            partial(load_continuously, seed_folder=folder),
        )
    )
    loaded_points = fact_store.with_replaced(
        fact_store.loaded_points(), read_table(spark, folder, "metric_points")
    )
    return loaded_points.select(
        *SERIES_NAME, "metric_timestamp", "metric_value", "run_id", "replaced"
    )


def stream_convert_business_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the export as a stream in line order, and return every converted sample."""
    warehouse = _replay_stream(
        spark, folder, "export_lines", convert_continuously, order_by="line_id"
    )
    return warehouse.read(CONVERTED_SAMPLES).select(
        "line_id", "job", "metric_name", "labels", "value", "source_ms", "ts"
    )


def stream_step_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the store's samples, and return counts per job, business date label and five-minute window."""
    return _replay_stream(spark, folder, "store_samples", activity.count_steps).read(
        activity.STEP_COUNTS
    )


def stream_attempt_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize a stream of the store's samples, and return the submission attempts."""
    attempts = _replay_stream(
        spark, folder, "store_samples", activity.detect_attempts
    ).read(activity.ATTEMPTS)
    return attempts.withColumnsRenamed(
        {"first_step": "first_minute", "last_step": "last_minute"}
    )


def stream_closed_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit attempts as they close in a stream of write requests, and return them with rejected sample counts."""
    return build_attempt_report(
        _replay_stream(
            spark, folder, "write_requests", announce_attempts, order_by="received_at"
        )
    )
