"""Emit each submission attempt exactly once, as soon as no on-time sample can extend it.

Open attempts are session windows in Spark's state store. The watermark closes and evicts them, so state is bounded to
about an hour of activity however long the stream runs. Samples are pre-aggregated per minute before the shuffle, so a
high-volume job shuffles no more rows than a low-volume one. A watermark drops late rows silently; here those samples
are quarantined instead, so closed, open and quarantined sample counts reconcile with the input.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    session_window,
    timestamp_millis,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from daymark.clock import MINUTE
from daymark.functions.calendar import to_micros, ceil_to_step
from daymark.functions.labels import label_json
from daymark.operators.completeness import JOB_LABEL_KEYS
from daymark.operators.store import label
from daymark.operators.submissions import ARRIVAL
from daymark.session import materialize
from daymark.sources.write_requests import requests_to_submissions
from daymark.storage.warehouse import Table, Warehouse
from daymark.streaming.runner import StreamContext

LATENESS_MINUTES = 60
# The gap covers the next minute but not the one after, so a single empty minute ends the session.
_SESSION_GAP = 1.5 * MINUTE

CLOSED_ATTEMPTS = Table(
    "closed_attempts",
    "job string, biz_date_raw string, first_minute timestamp, last_minute timestamp, samples bigint",
)
UNTIMELY_SAMPLES = Table(
    "untimely_samples",
    """request_id bigint, series_pos int, sample_pos int, received_at timestamp, job string, biz_date_raw string,
    outcome string, labels string, value double, timestamp_ms bigint""",
)


def classify_sample_timeliness(requests: DataFrame, lateness: timedelta) -> DataFrame:
    """Return samples that have job and business date labels, with an ``outcome`` of "ahead", "late" or "timely".

    Only timely samples get a ``minute``, so an out-of-range timestamp cannot overflow or advance the watermark.
    """
    delay = (
        unix_micros("received_at") - col("timestamp_ms").cast("decimal(19, 0)") * 1000
    )
    outcome = (
        when(delay < 0, "ahead")
        .when(delay <= to_micros(lateness), "timely")
        .otherwise("late")
    )
    minute = when(
        col("outcome") == "timely",
        ceil_to_step(timestamp_millis("timestamp_ms"), MINUTE),
    )
    return (
        requests_to_submissions(requests)
        .withColumns(
            {"job": label("job"), "biz_date_raw": label("biz_date"), "outcome": outcome}
        )
        .filter((col("job") != "") & (col("biz_date_raw") != ""))
        .select(
            *ARRIVAL,
            "received_at",
            *JOB_LABEL_KEYS,
            "outcome",
            "labels",
            "value",
            "timestamp_ms",
        )
        .withColumn("minute", minute)
    )


def sessionize_attempts(samples: DataFrame, lateness: timedelta) -> DataFrame:
    """Group samples into attempts, each emitted once any job's event time is ``lateness`` plus two minutes past it."""
    return (
        samples.filter(col("outcome") == "timely")
        .select(*JOB_LABEL_KEYS, "minute")
        .withWatermark("minute", f"{to_micros(lateness)} microseconds")
        .groupBy(
            *JOB_LABEL_KEYS,
            session_window("minute", f"{to_micros(_SESSION_GAP)} microseconds").alias(
                "session"
            ),
        )
        .agg(count("*").alias("samples"))
        .withColumns(
            {
                "first_minute": col("session.start"),
                "last_minute": col("session.end") - lit(_SESSION_GAP),
            }
        )
        .select(
            *JOB_LABEL_KEYS,
            lit("closed").alias("outcome"),
            "first_minute",
            "last_minute",
            "samples",
        )
    )


def announce_attempts(
    context: StreamContext, lateness_minutes: int = LATENESS_MINUTES
) -> StreamingQuery:
    """Append each attempt when it closes, and quarantine rejected samples.

    A sample is accepted if its timestamp is at most ``lateness_minutes`` before its request was received, and not after.
    Requests should land in the order they were received. If one lands after the watermark has already closed its
    windows, its samples are quarantined as "overtaken".
    """
    warehouse = context.warehouse
    lateness = lateness_minutes * MINUTE
    outcome = col("outcome")

    def write_batch(batch_df: DataFrame) -> None:
        # Spark evicts sessions using the current watermark, but drops late rows using the previous batch's watermark.
        late_event_key = context.mark_name("refusing_watermark")
        eviction_key = context.mark_name("closing_watermark")
        is_behind_watermark = unix_micros("minute") + to_micros(_SESSION_GAP) <= (
            warehouse.mark(late_event_key) or 0
        )
        batch_df = materialize(
            batch_df.withColumn(
                "outcome", when(is_behind_watermark, "overtaken").otherwise(outcome)
            )
        )
        warehouse.append(
            CLOSED_ATTEMPTS, batch_df.filter(outcome == "closed").hint("rebalance")
        )
        rejected = batch_df.filter(~outcome.isin("closed", "timely"))
        warehouse.append(
            UNTIMELY_SAMPLES, rejected.withColumn("labels", label_json(col("labels")))
        )
        watermark = warehouse.mark(eviction_key) or 0
        max_event_time = batch_df.agg(unix_micros(F.max("minute"))).first()[0] or 0
        warehouse.set_mark(late_event_key, watermark)
        warehouse.set_mark(
            eviction_key, max(watermark, max_event_time - to_micros(lateness))
        )

    samples = classify_sample_timeliness(context.read("write_requests"), lateness)
    stream_df = sessionize_attempts(samples, lateness).unionByName(
        samples, allowMissingColumns=True
    )
    return context.start(
        stream_df,
        write_batch,
        lambda: warehouse.compact(CLOSED_ATTEMPTS, UNTIMELY_SAMPLES),
    )


def build_attempt_report(warehouse: Warehouse) -> DataFrame:
    """Return all closed attempts, plus the count of quarantined ``samples`` per job, date label and ``outcome``."""
    closed = warehouse.read(CLOSED_ATTEMPTS).withColumn("outcome", lit("closed"))
    rejected = (
        warehouse.read(UNTIMELY_SAMPLES)
        .groupBy(*JOB_LABEL_KEYS, "outcome")
        .agg(count("*").alias("samples"))
    )
    report = closed.unionByName(rejected, allowMissingColumns=True)
    return report.select(
        *JOB_LABEL_KEYS, "outcome", "first_minute", "last_minute", "samples"
    )
