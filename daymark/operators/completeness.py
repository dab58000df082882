"""Check the completeness of producer data: submission attempts per business date, sample counts and date formats."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    unix_micros,
    when,
)

from daymark.clock import DAY, MINUTE, start_of_day
from daymark.frames import with_computed
from daymark.functions.calendar import (
    parse_date_with_format,
    to_micros,
    ceil_to_step,
    parse_biz_date,
)
from daymark.operators.skew import join_lookup
from daymark.operators.store import filter_dated_samples, label, get_latest_per_key

EXPECTED_METRIC = "expected_number_of_metrics_count"
REPORT_DAYS = 14

JOB_LABEL_KEYS = ["job", "biz_date_raw"]


def _is_day_first() -> Column:
    return col("date_format").isin("ddmm", "ddmm_ambiguous")


def _is_month_first() -> Column:
    return col("date_format") == "mmdd"


def first_report_day(business_date: date, days: int = REPORT_DAYS) -> date:
    """Return the start of the report period, which spans ``days`` (at least two) and ends on the business date."""
    return business_date - max(1, days - 1) * DAY


def filter_to_report_period(
    samples: DataFrame,
    business_date: date,
    days: int = REPORT_DAYS,
    step: timedelta = MINUTE,
) -> DataFrame:
    """Keep samples whose time step falls within the ``days`` (at least two) ending on the business date."""
    first_step = start_of_day(first_report_day(business_date, days))
    last_step = start_of_day(business_date + DAY) - step
    return samples.filter(
        (col("ts") > lit(first_step - step)) & (col("ts") <= lit(last_step))
    )


def step_counts(samples: DataFrame, step: timedelta) -> DataFrame:
    """Return the sample count and latest timestamp per job, date label and time bucket (end - ``step``, end]."""
    return (
        filter_dated_samples(samples)
        .groupBy(*JOB_LABEL_KEYS, ceil_to_step(col("ts"), step).alias("step"))
        .agg(count("*").alias("samples"), F.max("ts").alias("latest_ts"))
    )


def build_step_bursts(samples: DataFrame, step: timedelta = MINUTE) -> DataFrame:
    """Build a single-step burst for each non-empty time step, as input to ``merge_bursts``."""
    return step_counts(samples, step).select(
        *JOB_LABEL_KEYS,
        col("step").alias("first_step"),
        col("step").alias("last_step"),
        "samples",
    )


def merge_bursts(bursts: DataFrame, step: timedelta = MINUTE) -> DataFrame:
    """Merge overlapping or adjacent bursts per job and date label into chronologically numbered attempts.

    Samples are pre-aggregated per step, so the window size is bounded by the time range rather than a job's volume.
    """
    window = Window.partitionBy(*JOB_LABEL_KEYS).orderBy("first_step")
    previous_end = F.max("last_step").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    after_gap = unix_micros("first_step") - unix_micros(previous_end) > to_micros(step)
    return (
        bursts.withColumn("after_gap", after_gap)
        .withColumn("attempt", (count_if("after_gap").over(window) + 1).cast("int"))
        .groupBy(*JOB_LABEL_KEYS, "attempt")
        .agg(
            F.min("first_step").alias("first_step"),
            F.max("last_step").alias("last_step"),
            F.sum("samples").alias("samples"),
        )
    )


def attempts(samples: DataFrame, step: timedelta = MINUTE) -> DataFrame:
    """Return one row per submission attempt: a maximal run of consecutive non-empty steps for a job and date."""
    return (
        merge_bursts(build_step_bursts(samples, step), step)
        .select(*JOB_LABEL_KEYS, "attempt", col("samples").alias("actual_count"))
        .withColumns(parse_date_with_format(col("biz_date_raw")))
    )


def get_expected_counts(samples: DataFrame, now: datetime) -> DataFrame:
    """Return the latest expected sample count per business day reported by each ``job``, as ``value``."""
    expected_samples = samples.filter(
        (col("metric_name") == EXPECTED_METRIC) & (col("ts") <= lit(now))
    )
    return get_latest_per_key(
        expected_samples.withColumn("job", label("job")), ["job"]
    ).select("job", "value")


def with_expected_count(df: DataFrame, samples: DataFrame, now: datetime) -> DataFrame:
    """Add the job's latest expected sample count per business day to each row, defaulting to 0."""
    joined = join_lookup(
        df, get_expected_counts(samples, now), ["job"], spread_by=df.columns, how="left"
    )
    return joined.withColumn("expected_count", coalesce("value", lit(0.0))).drop(
        "value"
    )


def get_latest_extracted_dates(log: DataFrame) -> DataFrame:
    """Return each job's latest business date in the extraction log."""
    return log.groupBy(col("job_id").alias("job")).agg(
        F.max("biz_date").alias("latest_exported")
    )


def with_latest_exported(df: DataFrame, log: DataFrame) -> DataFrame:
    """Add the job's latest extracted business date to each row, or null if extraction never ran."""
    return join_lookup(
        df, get_latest_extracted_dates(log), ["job"], spread_by=df.columns, how="left"
    )


def find_month_first_attempts(all_attempts: DataFrame) -> DataFrame:
    """Return attempts with month-first dates, flagging whether the job also sent that date in the correct format."""
    job_day_window = Window.partitionBy("job", "biz_date")
    return (
        all_attempts.filter(col("date_format") != "invalid")
        .withColumn(
            "also_sent_correctly", bool_or(_is_day_first()).over(job_day_window)
        )
        .filter(_is_month_first())
    )


def _count_by_date_label(samples: DataFrame) -> DataFrame:
    return (
        filter_dated_samples(samples)
        .groupBy(*JOB_LABEL_KEYS)
        .agg(count("*").alias("samples"))
    )


def summarize_date_formats(samples: DataFrame) -> DataFrame:
    """Return the detected format, parsed date and sample count for each job and raw business date label."""
    parsed = _count_by_date_label(samples).withColumns(
        parse_date_with_format(col("biz_date_raw"))
    )
    return parsed.select(*JOB_LABEL_KEYS, "date_format", "biz_date", "samples")


def get_actual_counts(samples: DataFrame) -> DataFrame:
    """Count samples per job and business date, across all attempts and day-first date formats."""
    return (
        with_computed(
            _count_by_date_label(samples), biz_date=parse_biz_date(col("biz_date_raw"))
        )
        .filter(col("biz_date").isNotNull())
        .groupBy("job", "biz_date")
        .agg(F.sum("samples").alias("actual_count"))
    )


def summarize(all_attempts: DataFrame) -> DataFrame:
    """Aggregate a report's attempts into a single row of summary counts."""
    day_first_count = col("good")
    month_first_count = col("wrong")
    day = col("biz_date")

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0))

    daily_counts = all_attempts.groupBy("job", day).agg(
        count("*").alias("attempts"),
        count_if(_is_day_first()).alias("good"),
        count_if(_is_month_first()).alias("wrong"),
        count_if(col("date_format") == "ddmm_ambiguous").alias("ambiguous"),
        count_if(col("date_format") == "invalid").alias("invalid"),
    )
    return daily_counts.agg(
        count_distinct(when(day_first_count > 0, col("job"))).alias(
            "reports_generated"
        ),
        sum_or_zero("attempts").alias("rows_total"),
        sum_or_zero("good").alias("rows_expected_format"),
        sum_or_zero("wrong").alias("rows_wrong_format"),
        sum_or_zero("ambiguous").alias("rows_ambiguous"),
        sum_or_zero("invalid").alias("rows_invalid"),
        count_distinct(when(month_first_count > 0, day)).alias("wrong_dates"),
        count_distinct(
            when((month_first_count > 0) & (day_first_count > 0), day)
        ).alias("wrong_dates_also_correct"),
    )
