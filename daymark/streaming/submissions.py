"""Streaming jobs over producers' write requests.

These jobs avoid Spark watermarks, which would drop late rows silently. Lateness is determined only by the explicit
ingest rule, and late submissions are quarantined.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daymark.operators.catalog import SERIES_NAME
from daymark.operators.submissions import (
    STALENESS_DAYS,
    merge_spans,
    lateness_audit,
    with_revisions,
    submission_span,
    validate,
)
from daymark.plans import ingest
from daymark.session import materialize
from daymark.sources.write_requests import requests_to_submissions
from daymark.storage.warehouse import Table, by_week
from daymark.streaming.runner import StreamContext


def _merge_audits(versions: DataFrame) -> DataFrame:
    counts = [
        F.sum(name).alias(name)
        for name in ("accepted", "dated_ahead", "too_late", "malformed")
    ]
    return versions.groupBy("job", "received_day").agg(
        *counts, F.max("max_delay_ms").alias("max_delay_ms")
    )


REVISIONS = Table(
    "value_revisions",
    f"""job string, metric_name string, labels string, biz_date date, original_value double, current_value double,
    first_submitted timestamp, last_submitted timestamp, revised boolean,
    first {ingest.SAMPLE_TYPE}, last {ingest.SAMPLE_TYPE}""",
    key=(*SERIES_NAME, "biz_date"),
    partition=by_week("biz_date"),
)
LATENESS_AUDIT = Table(
    "lateness_audit",
    """job string, received_day date, accepted bigint, dated_ahead bigint, too_late bigint, malformed bigint,
    max_delay_ms bigint""",
    key=("job", "received_day"),
    partition=by_week("received_day"),
    merge=_merge_audits,
)


def ingest_continuously(
    context: StreamContext, staleness_days: int = STALENESS_DAYS
) -> StreamingQuery:
    """Ingest each micro-batch of incoming requests into the same tables as the batch job."""
    warehouse = context.warehouse
    tables = (
        ingest.SUBMISSIONS,
        ingest.QUARANTINE,
        ingest.SERIES_DICTIONARY,
        ingest.FORWARDED,
    )
    return context.start(
        requests_to_submissions(context.read("write_requests")),
        store=lambda batch_df: ingest.load(
            warehouse, batch_df, datetime.now(UTC), staleness_days
        ),
        compact=lambda: warehouse.compact(*tables),
        after_commit=lambda: ingest.flush_outbox(warehouse),
    )


def track_revisions(
    context: StreamContext, staleness_days: int = STALENESS_DAYS
) -> StreamingQuery:
    """Track the original and current value per series and business date, upserting the rows each batch changes.

    The first and last sample per key are stored in the table rather than in Spark state, which could never be expired.
    """
    warehouse = context.warehouse

    def write_batch(submissions: DataFrame) -> None:
        spans = materialize(submission_span(validate(submissions, staleness_days)))
        existing = warehouse.read_matching(REVISIONS, spans.select(*REVISIONS.key))
        warehouse.upsert(
            REVISIONS,
            with_revisions(
                merge_spans(spans.unionByName(existing, allowMissingColumns=True))
            ),
        )

    stream_df = requests_to_submissions(context.read("write_requests"))
    return context.start(stream_df, write_batch)


def audit_lateness(
    context: StreamContext, staleness_days: int = STALENESS_DAYS
) -> StreamingQuery:
    """Count incoming samples as accepted, future-dated, too late or malformed, and quarantine the rejected ones."""
    warehouse = context.warehouse

    def write_batch(requests: DataFrame) -> None:
        validated = validate(requests_to_submissions(requests), staleness_days)
        ingest.quarantine_rejected(warehouse, validated)
        warehouse.upsert(LATENESS_AUDIT, lateness_audit(validated))

    return context.start(
        context.read("write_requests"),
        write_batch,
        lambda: warehouse.compact(ingest.QUARANTINE),
    )
