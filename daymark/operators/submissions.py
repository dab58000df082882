"""Validate submitted samples, and derive values, series and store lines from the accepted ones.

Producers set a value's business date in the ``biz_date`` label and may resubmit the value for up to a year.
Ingestion encodes that date in the timestamp by scaling the allowed delay to fit within the business day. Later
submissions map to later times of day, so the store has one continuous series in which corrections take precedence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    map_entries,
    map_from_entries,
    struct,
    timestamp_millis,
    try_subtract,
    when,
)

from daymark.frames import with_computed
from daymark.functions.calendar import (
    SECONDS_PER_DAY,
    is_valid_epoch_ms,
    midnight_seconds,
    parse_biz_date,
    utc_day,
)
from daymark.functions.labels import (
    label_json,
    label_or_empty,
    metric_line,
    series_text,
    without_labels,
)
from daymark.functions.numbers import floor_div
from daymark.operators.catalog import SERIES_NAME

STALENESS_DAYS = 365
OUT_OF_WINDOW = "out of allowed window"

ARRIVAL = ["request_id", "series_pos", "sample_pos"]


def validate(submissions: DataFrame, staleness_days: int = STALENESS_DAYS) -> DataFrame:
    """Add ``reason``, the first validation check a submission fails, or null if it is accepted.

    Accepted rows also get ``labels``, the label JSON that forms the series key with job and metric name, and
    ``metric_ms``, their timestamp within the business day. The original labels are kept in ``raw_labels``.
    A non-positive ``staleness_days`` falls back to the default.
    """
    staleness_days = staleness_days if staleness_days > 0 else STALENESS_DAYS
    labels = col("raw_labels")
    submitted_ms = col("timestamp_ms")
    day_start_ms = midnight_seconds(col("biz_date")) * 1000
    reason = (
        when(col("malformed_line").isNotNull(), "malformed line")
        .when(col("job") == "", "missing job label")
        .when(
            submitted_ms.isNull() | ~is_valid_epoch_ms(submitted_ms),
            "invalid submission timestamp",
        )
        .when(col("biz_date_raw") == "", "missing biz_date label")
        .when(col("biz_date").isNull(), "invalid biz_date format")
        .when(
            ~submitted_ms.between(
                day_start_ms, day_start_ms + staleness_days * SECONDS_PER_DAY * 1000
            ),
            OUT_OF_WINDOW,
        )
    )
    parsed = with_computed(
        submissions.withColumnRenamed("labels", "raw_labels"),
        job=label_or_empty(labels, "job"),
        biz_date_raw=label_or_empty(labels, "biz_date"),
        biz_date=parse_biz_date(labels["biz_date"]),
    )
    is_valid = col("reason").isNull()
    return parsed.withColumn("reason", reason).withColumns(
        {
            "labels": when(is_valid, label_json(labels, without=("job", "biz_date"))),
            "metric_ms": when(
                is_valid,
                day_start_ms + floor_div(submitted_ms - day_start_ms, staleness_days),
            ),
        }
    )


def accepted(checked: DataFrame) -> DataFrame:
    """Return the submissions that passed validation."""
    return checked.filter(col("reason").isNull())


def rejected(checked: DataFrame) -> DataFrame:
    """Return the rejected submissions with their rejection reason and original fields."""
    return checked.filter(col("reason").isNotNull()).select(
        *ARRIVAL,
        "reason",
        "endpoint_path",
        "received_at",
        "metric_name",
        "job",
        "biz_date_raw",
        label_json(col("raw_labels")).alias("labels"),
        "value",
        "timestamp_ms",
        "malformed_line",
    )


def first_sightings(checked: DataFrame) -> DataFrame:
    """Return one row per accepted series, with the labels and arrival time of its first sample."""
    first_sample = F.min(
        struct(*ARRIVAL, "received_at", map_entries("raw_labels").alias("pairs"))
    ).alias("first")
    return (
        accepted(checked)
        .groupBy(*SERIES_NAME)
        .agg(first_sample)
        .select(
            *SERIES_NAME,
            label_json(map_from_entries("first.pairs")).alias("first_seen_labels"),
            col("first.received_at").alias("created_at"),
        )
    )


def submission_span(checked: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` accepted sample and the accepted count per series and business date.

    Samples are ordered by event time with arrival order as the tiebreaker, so the result does not depend
    on read order.
    """
    sample = struct("timestamp_ms", *ARRIVAL, "value", "metric_ms")
    return (
        accepted(checked)
        .groupBy(*SERIES_NAME, "biz_date")
        .agg(
            F.min(sample).alias("first"),
            F.max(sample).alias("last"),
            count("*").alias("accepted_samples"),
        )
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge ``submission_span`` rows into one ``first`` and ``last`` sample per series and business date."""
    return spans.groupBy(*SERIES_NAME, "biz_date").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def with_revisions(spans: DataFrame) -> DataFrame:
    """Add each span's original and current values, their submission times, and whether the values differ."""
    return spans.select(
        "*",
        col("first.value").alias("original_value"),
        col("last.value").alias("current_value"),
        timestamp_millis("first.timestamp_ms").alias("first_submitted"),
        timestamp_millis("last.timestamp_ms").alias("last_submitted"),
        (col("first.value") != col("last.value")).alias("revised"),
    )


def forward_lines(checked: DataFrame) -> DataFrame:
    """Format each accepted sample as a text line for the store, with its business date encoded in the timestamp."""
    series = series_text(
        col("metric_name"), without_labels(col("raw_labels"), "biz_date")
    )
    return (
        accepted(checked)
        .select(
            *ARRIVAL,
            series.alias("series_text"),
            "value",
            col("metric_ms").alias("timestamp_ms"),
        )
        .withColumn(
            "line", metric_line(col("series_text"), col("value"), col("timestamp_ms"))
        )
    )


def lateness_audit(checked: DataFrame) -> DataFrame:
    """Count accepted, future-dated, too-late and malformed samples per job and arrival date."""
    reason = col("reason")
    delay_ms = try_subtract(
        col("timestamp_ms"), midnight_seconds(col("biz_date")) * 1000
    )
    return checked.groupBy(
        "job", utc_day(col("received_at")).alias("received_day")
    ).agg(
        count_if(reason.isNull()).alias("accepted"),
        count_if((reason == OUT_OF_WINDOW) & (delay_ms < 0)).alias("dated_ahead"),
        count_if((reason == OUT_OF_WINDOW) & (delay_ms > 0)).alias("too_late"),
        count_if(reason != OUT_OF_WINDOW).alias("malformed"),
        F.max(when(reason.isNull(), delay_ms)).alias("max_delay_ms"),
    )
