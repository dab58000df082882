"""Streaming aggregations of sample activity: counts per step and submission attempts.

Both aggregations are order-independent, so each micro-batch merges its partial results into the affected weekly
partitions. Executors accumulate no state, and a sample is counted in its event-time step however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc
from pyspark.sql.streaming import StreamingQuery

from daymark.clock import MINUTE
from daymark.functions.calendar import parse_biz_date, utc_day
from daymark.operators.completeness import (
    JOB_LABEL_KEYS,
    merge_bursts,
    build_step_bursts,
    step_counts,
)
from daymark.storage.warehouse import Table
from daymark.streaming.runner import StreamContext


def _merge_counts(versions: DataFrame) -> DataFrame:
    return versions.groupBy(*JOB_LABEL_KEYS, "step").agg(
        F.sum("samples").alias("samples"), F.max("latest_ts").alias("latest_ts")
    )


STEP_COUNTS = Table(
    "step_counts",
    "job string, biz_date_raw string, step timestamp, samples bigint, latest_ts timestamp",
    key=(*JOB_LABEL_KEYS, "step"),
    partition=lambda: trunc(utc_day(col("step")), "week"),
    merge=_merge_counts,
)
ATTEMPTS = Table(
    "attempts",
    "job string, biz_date_raw string, first_step timestamp, last_step timestamp, samples bigint",
    key=(*JOB_LABEL_KEYS, "first_step"),
    partition=lambda: trunc(parse_biz_date(col("biz_date_raw")), "week"),
    merge=merge_bursts,
)


def count_steps(context: StreamContext, step_minutes: int = 5) -> StreamingQuery:
    """Count incoming samples per job, business date label and step."""
    warehouse = context.warehouse
    return context.start(
        context.read("store_samples").select("labels", "ts"),
        store=lambda samples: warehouse.upsert(
            STEP_COUNTS, step_counts(samples, step_minutes * MINUTE)
        ),
    )


def detect_attempts(context: StreamContext) -> StreamingQuery:
    """Sessionize samples into bursts per job and business date label. A late sample may extend a burst or merge two."""
    warehouse = context.warehouse
    return context.start(
        context.read("store_samples").select("labels", "ts"),
        store=lambda samples: warehouse.upsert(
            ATTEMPTS, merge_bursts(build_step_bursts(samples))
        ),
    )
