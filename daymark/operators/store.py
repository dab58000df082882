"""Queries on the sample store: active series and jobs, sample volumes and values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    least,
    lit,
    map_entries,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    unix_millis,
    xxhash64,
)

from daymark.clock import DAY, HOUR
from daymark.functions.calendar import (
    in_lookback,
    to_micros,
    ceil_to_step,
    parse_biz_date,
)
from daymark.functions.labels import (
    label_json,
    label_or_empty,
    selector_text,
    without_labels,
)
from daymark.operators.skew import max_per_key, with_row_number

LOOKBACK = 30 * DAY
STORE_JOB = "metrics-store"
SCHEDULER_JOB = "scheduler"
SERVICE_JOBS = rf"\A(?:(?:{SCHEDULER_JOB}|{STORE_JOB})\z|internal_|system_)"

STORE_SERIES_KEYS = ["metric_name", "labels"]
PROMOTED_LABELS = ["job", "biz_date", "auid"]
# Metric under which the converter stores its watermark for each business date.
DAY_WATERMARK = "converter_day_wm"


def label(name: str) -> Column:
    """Return the value of a sample's label, or null if absent."""
    return col("labels")[name]


def series_key_columns() -> dict[str, Column]:
    """Return the key columns of a store series: its metric name (empty if missing) and its label JSON."""
    return {
        "metric_name": coalesce("metric_name", lit("")),
        "labels": label_json(col("labels")),
    }


def with_promoted_labels(samples: DataFrame) -> DataFrame:
    """Promote the ``job``, parsed ``biz_date`` and ``auid`` labels to columns, unless those columns already exist."""
    promoted = {name: label(name) for name in PROMOTED_LABELS} | {
        "biz_date": parse_biz_date(label("biz_date"))
    }
    return samples.withColumns(
        {name: value for name, value in promoted.items() if name not in samples.columns}
    )


def filter_business_samples(samples: DataFrame) -> DataFrame:
    """Keep samples with a business date label, excluding day watermarks."""
    return samples.filter(
        label("biz_date").isNotNull() & ~col("metric_name").eqNullSafe(DAY_WATERMARK)
    )


def filter_dated_samples(samples: DataFrame) -> DataFrame:
    """Keep samples with both job and business date labels, adding them as ``job`` and ``biz_date_raw``."""
    return samples.withColumns(
        {"job": label("job"), "biz_date_raw": label("biz_date")}
    ).filter(col("job").isNotNull() & col("biz_date_raw").isNotNull())


def get_latest_per_key(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``ts`` and ``value`` of the latest sample per key, breaking ties by the largest value."""
    return max_per_key(samples, keys, ["ts", "value"])


def get_active_series(
    samples: DataFrame, now: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the fully qualified selector and sample count of each series in the lookback window (inclusive)."""
    return (
        samples.filter(col("ts").between(lit(now - lookback), lit(now)))
        .groupBy(coalesce("metric_name", lit("")).alias("metric_name"), "labels")
        .agg(count("*").alias("samples"))
        .select(
            selector_text(col("metric_name"), col("labels")).alias("selector"),
            label("job").alias("job"),
            "samples",
        )
    )


def get_current_values(
    samples: DataFrame, now: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the latest sample of each series in the lookback window."""
    recent = samples.filter(in_lookback(col("ts"), now, lookback))
    return get_latest_per_key(
        recent.withColumns(series_key_columns()), STORE_SERIES_KEYS
    )


def resample_to_grid(
    samples: DataFrame, step: timedelta = HOUR, staleness: timedelta = 3 * HOUR
) -> DataFrame:
    """Resample each series to a time grid using the latest sample in (step - staleness, step], omitting empty steps.

    This avoids a join to the grid. Samples are first deduplicated per series and step, which bounds each window
    partition by the number of steps. Each remaining sample is then forward-filled until it is superseded or stale.
    """
    bucketed = samples.withColumns(
        {
            **series_key_columns(),
            "first_step": unix_micros(ceil_to_step(col("ts"), step)),
        }
    )
    first_step = col("first_step")
    next_sample_step = lead(first_step).over(
        Window.partitionBy(*STORE_SERIES_KEYS).orderBy(first_step)
    )
    return (
        get_latest_per_key(bucketed, [*STORE_SERIES_KEYS, "first_step"])
        .withColumn(
            "until", least(next_sample_step, unix_micros("ts") + to_micros(staleness))
        )
        .filter(first_step < col("until"))
        .withColumn(
            "step",
            explode(sequence(first_step, col("until") - 1, lit(to_micros(step)))),
        )
        .select(
            *STORE_SERIES_KEYS,
            timestamp_micros("step").alias("step"),
            col("ts").alias("sample_ts"),
            "value",
        )
    )


def label_values(
    samples: DataFrame,
    name: str,
    now: datetime,
    lookback: timedelta = LOOKBACK,
    deny: str | None = None,
) -> DataFrame:
    """Return a label's distinct values across named metrics in the lookback window, excluding matches of ``deny``."""
    values = (
        samples.filter(
            in_lookback(col("ts"), now, lookback) & (col("metric_name") != "")
        )
        .select(label(name).alias(name))
        .dropna()
        .distinct()
    )
    return values.filter(~col(name).rlike(deny)) if deny else values


def _producer_samples(samples: DataFrame) -> DataFrame:
    return samples.withColumn("job", label("job")).filter(col("job") != STORE_JOB)


def rolling_sample_counts(
    samples: DataFrame, window_size: timedelta = DAY, step: timedelta = 6 * HOUR
) -> DataFrame:
    """Count samples per job and step over the sliding window (step - window_size, step].

    Samples are pre-aggregated per step, so only the counts are exploded across overlapping windows.
    """
    if window_size % step:
        raise ValueError("span must be a multiple of step")
    first_step = col("first_step")
    window_ends = sequence(
        first_step, first_step + to_micros(window_size - step), lit(to_micros(step))
    )
    return (
        _producer_samples(samples)
        .groupBy("job", unix_micros(ceil_to_step(col("ts"), step)).alias("first_step"))
        .count()
        .withColumn("step", explode(window_ends))
        .groupBy("job", timestamp_micros("step").alias("step"))
        .agg(F.sum("count").alias("samples"))
    )


def count_samples_by_job(
    samples: DataFrame, now: datetime, lookback: timedelta = 7 * DAY
) -> DataFrame:
    """Count samples per job in the lookback window."""
    recent = _producer_samples(samples).filter(in_lookback(col("ts"), now, lookback))
    return recent.groupBy("job").agg(count("*").alias("samples"))


def get_latest_submission_times(
    samples: DataFrame, now: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the latest submission time per job and business date label, in epoch milliseconds."""
    recent = filter_dated_samples(_producer_samples(samples)).filter(
        in_lookback(col("ts"), now, lookback)
    )
    return recent.groupBy("job", "biz_date_raw").agg(
        unix_millis(F.max("ts")).alias("latest_ms")
    )


def filter_by_promoted_labels(samples: DataFrame, **filters: object) -> DataFrame:
    """Keep samples whose promoted labels equal the given values. Filters set to None are ignored."""
    filtered = with_promoted_labels(samples)
    for name, value in filters.items():
        filtered = (
            filtered if value is None else filtered.filter(col(name) == lit(value))
        )
    return filtered


def business_day_audit(samples: DataFrame, job: str, business_date: date) -> DataFrame:
    """Return all samples a job submitted for a business date, numbered from newest to oldest."""
    job_samples = filter_by_promoted_labels(
        samples, job=job, biz_date=business_date
    ).select(
        coalesce("metric_name", lit("")).alias("metric_name"),
        label_json(col("labels"), without=("job", "biz_date")).alias("labels"),
        "ts",
        "value",
    )
    numbered = with_row_number(
        job_samples, [], [desc("ts"), *STORE_SERIES_KEYS, "value"], "position"
    )
    return numbered.select("position", *job_samples.columns)


def estimate_series_cardinality(samples: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct series counts, with and without ``biz_date``, per job and for the whole store.

    The per-job HyperLogLog sketches are reused for both scopes; 14 bits give a standard error of about 0.8%.
    """

    def build_scope(name: str, job: Column) -> Column:
        return struct(lit(name).alias("scope"), job.alias("job"))

    labels = col("labels")
    logical_hash = col("logical")
    logical_labels = sort_array(map_entries(without_labels(labels, "biz_date")))
    hashed = samples.select(
        label_or_empty(labels, "job").alias("own_job"),
        label("biz_date").alias("biz_date"),
        xxhash64(coalesce("metric_name", lit("")), logical_labels).alias("logical"),
    )
    job_sketches = hashed.groupBy("own_job").agg(
        count("*").alias("samples"),
        hll_sketch_agg(xxhash64(logical_hash, "biz_date"), sketch_bits).alias("stored"),
        hll_sketch_agg(logical_hash, sketch_bits).alias("logical"),
    )
    return (
        job_sketches.select(
            "*",
            inline(
                array(build_scope("job", col("own_job")), build_scope("all", lit("")))
            ),
        )
        .groupBy("scope", "job")
        .agg(
            F.sum("samples").alias("samples"),
            hll_sketch_estimate(hll_union_agg("stored")).alias("stored_series"),
            hll_sketch_estimate(hll_union_agg("logical")).alias("logical_series"),
        )
    )
