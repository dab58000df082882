"""Ingest submissions: quarantine invalid rows, register series, upsert the latest value per business date, forward.

Each load commits the submission log, quarantine, series dictionary and values in one transaction. Forwarding runs
after that commit and reads from an outbox, so a failure there rolls nothing back and is retried by the next load.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    timestamp_millis,
)

from daymark.operators import submissions as ops
from daymark.operators.catalog import SERIES_NAME
from daymark.operators.executions import run_status
from daymark.operators.skew import materialize_and_check_broadcast, with_row_number
from daymark.plans.context import JobContext, JobResult
from daymark.session import materialize
from daymark.sources.exposition import lines_to_submissions
from daymark.sources.write_requests import requests_to_submissions
from daymark.storage.chunks import JOB_BUCKETS
from daymark.storage.warehouse import Table, Warehouse, by_week, text_table

_log = logging.getLogger(__name__)


def _merge_value_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("metric_id", "biz_date").agg(
        F.max("last").alias("last"),
        F.sum("accepted_samples").alias("accepted_samples"),
        F.min("created_at").alias("created_at"),
        F.max("updated_at").alias("updated_at"),
    )


_SUBMISSION_SCHEMA = """
    request_id bigint, series_pos int, sample_pos int, reason string, endpoint_path string,
    received_at timestamp, metric_name string, job string, biz_date_raw string, labels string, value double,
    timestamp_ms bigint, malformed_line string"""
SUBMISSIONS = Table(
    "submissions",
    f"{_SUBMISSION_SCHEMA}, raw_labels map<string, string>, biz_date date, metric_ms bigint",
)
OUTBOX = replace(SUBMISSIONS, name="unforwarded_submissions")
QUARANTINE = Table("rejected_samples", _SUBMISSION_SCHEMA)
SERIES_DICTIONARY = Table(
    "ingested_series",
    "job string, metric_name string, labels string, first_seen_labels string, created_at timestamp, metric_id bigint",
    partition=lambda: pmod(F.hash("job"), lit(JOB_BUCKETS)),
)
SAMPLE_TYPE = """struct<
    timestamp_ms: bigint, request_id: bigint, series_pos: int, sample_pos: int, value: double, metric_ms: bigint>"""
VALUES = Table(
    "ingested_values",
    f"""metric_id bigint, biz_date date, last {SAMPLE_TYPE}, accepted_samples bigint, created_at timestamp,
    updated_at timestamp""",
    key=("metric_id", "biz_date"),
    partition=by_week("biz_date"),
    merge=_merge_value_versions,
)
FORWARDED = text_table("forwarded_lines")
_LAST_SERIES_ID = "last_ingested_series"


def quarantine_rejected(warehouse: Warehouse, validated: DataFrame) -> DataFrame:
    """Append the rejected submissions to the quarantine table and return them."""
    return warehouse.append(QUARANTINE, ops.rejected(validated))


def _split_known_and_candidates(
    warehouse: Warehouse, validated: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return existing dictionary entries for the accepted series, and candidate submissions covering all new series.

    Finding first occurrences shuffles raw labels, so when the new series are small enough to broadcast, the
    candidates are filtered to those series.
    """
    series_keys = ops.accepted(validated).select(*SERIES_NAME)
    if not warehouse.folders(SERIES_DICTIONARY):
        return warehouse.read_matching(SERIES_DICTIONARY, series_keys), validated
    series_keys = materialize(series_keys.distinct())
    known = materialize(warehouse.read_matching(SERIES_DICTIONARY, series_keys))
    new_keys, can_broadcast = materialize_and_check_broadcast(
        series_keys.join(known, SERIES_NAME, "left_anti")
    )
    return known, (
        validated.join(broadcast(new_keys), SERIES_NAME, "left_semi")
        if can_broadcast
        else validated
    )


def register_series(warehouse: Warehouse, validated: DataFrame) -> DataFrame:
    """Add new accepted series to the dictionary with sequential ids, and return the entries for all accepted series."""
    known, candidates = _split_known_and_candidates(warehouse, validated)
    new_series = with_row_number(
        ops.first_sightings(candidates).join(known, SERIES_NAME, "left_anti"),
        [],
        SERIES_NAME,
        "rank",
    )
    if (last_id := warehouse.mark(_LAST_SERIES_ID)) is None:
        last_id = (
            warehouse.read(SERIES_DICTIONARY).agg(F.max("metric_id")).first()[0] or 0
        )
    with warehouse.transaction():
        added = warehouse.append(
            SERIES_DICTIONARY, new_series.withColumn("metric_id", col("rank") + last_id)
        )
        warehouse.set_mark(_LAST_SERIES_ID, last_id + new_series.count())
    return added.unionByName(known)


def load(
    warehouse: Warehouse, submissions: DataFrame, now: datetime, staleness_days: int
) -> DataFrame:
    """Validate and load new submissions in one transaction. Return them with their validation results."""
    with warehouse.transaction():
        validated = warehouse.append(
            SUBMISSIONS, ops.validate(submissions, staleness_days)
        )
        warehouse.set_folders(
            OUTBOX, [*warehouse.folders(OUTBOX), warehouse.folders(SUBMISSIONS)[-1]]
        )
        quarantine_rejected(warehouse, validated)
        series_ids = register_series(warehouse, validated).select(
            *SERIES_NAME, "metric_id"
        )
        values = ops.submission_span(validated).join(series_ids, SERIES_NAME)
        warehouse.upsert(
            VALUES, values.withColumns({"created_at": lit(now), "updated_at": lit(now)})
        )
    return validated


def flush_outbox(warehouse: Warehouse) -> bool:
    """Forward the accepted samples in the outbox as text lines. Return whether the outbox is now empty."""
    if not warehouse.folders(OUTBOX):
        return True
    try:
        with warehouse.transaction():
            warehouse.append(FORWARDED, ops.forward_lines(warehouse.read(OUTBOX)))
            warehouse.set_folders(OUTBOX, [])
    except (OSError, Py4JJavaError, PySparkException):
        _log.warning(
            "Forwarding failed; the samples stay in the outbox for the next load",
            exc_info=True,
        )
        return False
    return True


def read_current_values(warehouse: Warehouse) -> DataFrame:
    """Return the latest value per series and business date, joined to the series names."""
    series = warehouse.read(SERIES_DICTIONARY).select(*SERIES_NAME, "metric_id")
    return (
        warehouse.read(VALUES)
        .join(series, "metric_id")
        .select(
            *SERIES_NAME,
            "biz_date",
            "last.value",
            timestamp_millis("last.timestamp_ms").alias("submission_ts"),
            timestamp_millis("last.metric_ms").alias("metric_ts"),
            "accepted_samples",
            "created_at",
            "updated_at",
        )
    )


def _ingest(
    context: JobContext,
    submissions: DataFrame,
    request_ids: DataFrame,
    staleness_days: int,
) -> JobResult:
    """Load and forward submissions, skipping logged requests so that a growing folder can be ingested incrementally.

    The log is filtered on the minimum of the incoming ``request_ids``, so its older files are skipped.
    """
    warehouse = context.warehouse
    request_key = ["endpoint_path", "request_id"]
    logged = warehouse.read(SUBMISSIONS).filter(
        col("request_id") >= request_ids.agg(F.min(*request_ids.columns)).scalar()
    )
    new_submissions = submissions.join(
        logged.select(*request_key).distinct(), request_key, "left_anti"
    )
    validated = load(warehouse, new_submissions, context.now, staleness_days)
    forwarded = flush_outbox(warehouse)
    report = validated.agg(
        count_if(isnull("reason")).alias("accepted"), count("reason").alias("rejected")
    )
    status = run_status(col("accepted"), col("rejected"))
    return JobResult(
        read_current_values(warehouse),
        report.withColumns({"forwarded": lit(forwarded), "status": status}),
    )


def ingest_requests(
    context: JobContext, staleness_days: int = ops.STALENESS_DAYS
) -> JobResult:
    """Ingest producers' write requests and return the full value table."""
    requests = context.table("write_requests")
    return _ingest(
        context,
        requests_to_submissions(requests),
        requests.select("request_id"),
        staleness_days,
    )


def ingest_lines(
    context: JobContext, staleness_days: int = ops.STALENESS_DAYS
) -> JobResult:
    """Ingest producers' text exposition lines and return the full value table."""
    lines = context.table("exposition_lines")
    return _ingest(
        context,
        lines_to_submissions(lines, context.now),
        lines.select("line_id"),
        staleness_days,
    )
