"""Queries that parse and ingest payloads from producers and the metrics store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from daymark.functions.labels import label_json
from daymark.operators import submissions
from daymark.operators.store import label
from daymark.plans import ingest
from daymark.plans.migrate import migrate_store
from daymark.queries.snapshot import create_job_context
from daymark.session import materialize
from daymark.sources.exports import parse_export_series
from daymark.sources.exposition import parse_exposition_samples
from daymark.sources.range_responses import parse_response_series, explode_series_points
from daymark.sources.rest_feeds import parse_feed_metrics
from daymark.sources.tables import read_table
from daymark.sources.write_requests import requests_to_submissions

_BOOKKEEPING = ("accepted_samples", "created_at", "updated_at")


def _with_label_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "job": label("job"),
            "biz_date_raw": label("biz_date"),
            "labels": label_json(col("labels")),
        }
    )


def _read_validated_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return submissions.validate(
        requests_to_submissions(read_table(spark, folder, "write_requests"))
    )


def flatten_write_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten write requests to one row per raw sample, with its position in the request."""
    samples_df = _with_label_columns(
        requests_to_submissions(read_table(spark, folder, "write_requests"))
    )
    return samples_df.select(
        *submissions.ARRIVAL,
        "metric_name",
        "job",
        "biz_date_raw",
        "labels",
        "value",
        "timestamp_ms",
    )


def ingest_write_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest write requests and return the latest value per series and business date."""
    return ingest.ingest_requests(create_job_context(spark, folder)).rows.drop(
        *_BOOKKEEPING
    )


def migrate_store_history(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest write requests, merge in the store's business-dated history and report mismatches between them."""
    context = create_job_context(spark, folder)
    ingest.ingest_requests(context)
    return migrate_store(context).rows.drop(*_BOOKKEEPING)


def ingest_rejected_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rejected samples and return each with the first validation check it failed."""
    return ingest.quarantine_rejected(
        create_job_context(spark, folder).warehouse,
        _read_validated_submissions(spark, folder),
    ).drop("malformed_line")


def ingest_series_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Register each distinct accepted series and return the series dictionary."""
    return ingest.register_series(
        create_job_context(spark, folder).warehouse,
        _read_validated_submissions(spark, folder),
    )


def ingest_forward_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted samples as text lines for the store and return each line with its component fields."""
    lines_df = materialize(
        submissions.forward_lines(_read_validated_submissions(spark, folder))
    )
    create_job_context(spark, folder).warehouse.append(ingest.FORWARDED, lines_df)
    return lines_df


def ingest_exposition_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest pushed exposition lines and return the latest value per series and business date."""
    return ingest.ingest_lines(create_job_context(spark, folder)).rows.drop(
        *_BOOKKEEPING
    )


def parse_exposition_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each exposition line into metric name, labels, value and timestamp, flagging malformed lines."""
    samples_df = parse_exposition_samples(read_table(spark, folder, "exposition_lines"))
    return samples_df.withColumn("labels", label_json(col("labels"))).drop("line")


def parse_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per parseable sample in the store export."""
    series_df = _with_label_columns(
        parse_export_series(read_table(spark, folder, "export_lines"))
    )
    return series_df.select("*", inline("samples")).select(
        "line_id",
        "sample_pos",
        "metric_name",
        "job",
        "biz_date_raw",
        "labels",
        "value",
        "timestamp_ms",
    )


def parse_range_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per parseable point in the store's successful range query responses."""
    points_df = explode_series_points(
        parse_response_series(read_table(spark, folder, "range_responses"))
    )
    return points_df.select(
        "response_id",
        "series_pos",
        "sample_pos",
        "job",
        "metric_name",
        "labels",
        "ts",
        "value",
    )


def unpivot_source_records(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the numeric fields of every REST response record into metric rows."""
    return parse_feed_metrics(read_table(spark, folder, "source_responses"))
