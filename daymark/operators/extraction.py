"""Plan and run incremental extraction from the store, by business day or by selector."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    length,
    lit,
    map_entries,
    map_from_entries,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from daymark.clock import DAY, HOUR, start_of_day
from daymark.frames import with_computed
from daymark.functions.calendar import (
    is_weekday,
    to_micros,
    midnight,
    ceil_to_step,
    parse_biz_date,
    weekdays_between,
)
from daymark.functions.labels import NAME, label_json, with_labels
from daymark.operators.catalog import SERIES_NAME
from daymark.operators.selectors import match_selectors, within_reach
from daymark.operators.skew import max_per_key, join_lookup
from daymark.operators.store import LOOKBACK, label, get_latest_per_key
from daymark.session import materialize

JOB_DAY = ["job_id", "biz_date"]
SELECTOR = ["job_id", "selection_value"]

# Extracted values are stored as decimal(20, 8), which leaves twelve digits before the decimal point.
_VALUE_LIMIT = 1e12


def business_day_samples(
    samples: DataFrame, first_day: date, last_day: date, today: date
) -> DataFrame:
    """Return samples labelled with a weekday in the range (strictly dd/mm/yyyy), adding ``job_id`` and ``biz_date``.

    Timestamps may range from the start of the business date to the end of ``today``, to include late corrections.
    """
    biz_date, ts = col("biz_date"), col("ts")
    recent_df = samples.filter(
        ts.between(lit(start_of_day(first_day)), lit(start_of_day(today + DAY)))
    )
    labelled_df = recent_df.filter(
        (length(label("biz_date")) == len("dd/mm/yyyy")) & label("job").isNotNull()
    )
    return with_computed(
        labelled_df, job_id=label("job"), biz_date=parse_biz_date(label("biz_date"))
    ).filter(
        biz_date.between(lit(first_day), lit(last_day))
        & is_weekday(biz_date)
        & (ts >= midnight(biz_date))
    )


def _get_logged_watermarks(extraction_log: DataFrame) -> DataFrame:
    latest_df = max_per_key(
        extraction_log, JOB_DAY, ["execution_timestamp", "max_data_timestamp"]
    )
    return latest_df.select(*JOB_DAY, col("max_data_timestamp").alias("logged_ts"))


def _is_stale() -> Column:
    return col("logged_ts").isNull() | coalesce(
        col("store_ts") > col("logged_ts"), lit(False)
    )


def build_refresh_plan(
    day_samples: DataFrame, extraction_log: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Flag each logged job and weekday in the range for refresh if its watermark is missing or behind the store."""
    start, end = lit(first_day), lit(last_day)
    return (
        extraction_log.select("job_id")
        .distinct()
        .withColumn("biz_date", explode(weekdays_between(start, end)))
        .join(
            _get_logged_watermarks(
                extraction_log.filter(col("biz_date").between(start, end))
            ),
            JOB_DAY,
            "left",
        )
        .join(
            day_samples.groupBy(*JOB_DAY).agg(F.max("ts").alias("store_ts")),
            JOB_DAY,
            "left",
        )
        .withColumn("refresh", _is_stale())
    )


def get_closing_values(day_samples: DataFrame) -> DataFrame:
    """Return the latest sample per job, business day and series."""
    keyed_df = day_samples.withColumns(
        {
            "auid": label("auid"),
            "source": label("source"),
            "labels": label_json(
                col("labels"), without=("job", "source", "auid", "biz_date")
            ),
        }
    )
    return get_latest_per_key(
        keyed_df, [*JOB_DAY, "auid", "source", "metric_name", "labels"]
    )


def find_stale_days(closing_values: DataFrame, extraction_log: DataFrame) -> DataFrame:
    """Find days with unextracted samples, counting their ``audited`` and ``unfit`` (out-of-range or NaN) values."""
    is_audited = col("auid").isNotNull()
    daily_stats_df = closing_values.groupBy(*JOB_DAY).agg(
        F.max("ts").alias("store_ts"),
        count_if(is_audited).alias("audited"),
        count_if(is_audited & ~(F.abs("value") < _VALUE_LIMIT)).alias("unfit"),
    )
    return (
        daily_stats_df.join(_get_logged_watermarks(extraction_log), JOB_DAY, "left")
        .filter(_is_stale())
        .drop("logged_ts")
    )


def extracted_values(closing_values: DataFrame, days: DataFrame) -> DataFrame:
    """Return the closing values of audited series (those with an ``auid``) on the given days."""
    audited_df = closing_values.filter(col("auid").isNotNull())
    matched_df = join_lookup(
        audited_df,
        days.select(*JOB_DAY),
        JOB_DAY,
        ["auid", "metric_name", "labels"],
        "left_semi",
    )
    return matched_df.select(
        *JOB_DAY,
        "auid",
        coalesce("metric_name", lit("unknown")).alias("metric_name"),
        "labels",
        "ts",
        col("value").try_cast("decimal(20, 8)").alias("value"),
    )


def get_resume_points(
    runs: DataFrame, now: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the resume point per job and selector: the last recorded watermark, or ``now - lookback`` if none."""
    watermark_run_id = when(col("last_timestamp").isNotNull(), col("run_id"))
    return (
        runs.filter(col("run_kind") == "extract")
        .groupBy(*SELECTOR)
        .agg(
            F.max("run_id").alias("latest_run_id"),
            max_by("status", "run_id").alias("latest_status"),
            F.max(watermark_run_id).alias("resume_run_id"),
            coalesce(
                max_by("last_timestamp", watermark_run_id), lit(now - lookback)
            ).alias("resume_from"),
        )
    )


def extract_selector_series(
    samples: DataFrame, runs: DataFrame, now: datetime, step: timedelta = HOUR
) -> DataFrame:
    """Return one row per run and matching series, with the latest sample of each non-empty step in ``points``.

    ``runs`` holds parsed selectors, whose steps span ``resume_from`` to ``now``. Selectors are evaluated once per series,
    and ``decided`` indicates whether evaluation succeeded. Each sample maps to exactly one step of a run, so no time
    grid is built. The array size is bounded by the number of steps, regardless of a series' sample count.
    """
    resume_from = col("resume_from")
    step_ts = col("metric_timestamp")

    def get_selector_label(name: str) -> Column:
        return (
            when(col("labels").isNotNull(), col("metric_name"))
            if name == NAME
            else label(name)
        )

    # Pre-filter so that one lagging selector does not pull old samples for all the others into the shuffles.
    lower_bound = timestamp_micros(unix_micros(resume_from) - to_micros(step))
    candidates_df = within_reach(samples, runs, lower_bound, get_selector_label)

    def get_samples_for_runs(runs_df: DataFrame) -> DataFrame:
        start_micros = runs_df.agg(
            unix_micros(F.min(resume_from)) - to_micros(step)
        ).first()[0]
        in_range = (col("ts") > timestamp_micros(lit(start_micros).cast("bigint"))) & (
            col("ts") <= lit(now)
        )
        return candidates_df.filter((col("metric_name") != "") & in_range).withColumn(
            "labels", map_entries("labels")
        )

    # Use a 128-bit hash as the series join key to avoid shuffling each sample's label strings.
    hash_keys = {
        half: xxhash64(lit(half), "metric_name", "labels") for half in ("high", "low")
    }
    selector_labels = with_labels(
        map_from_entries("labels"), {NAME: col("metric_name")}
    )
    series_df = (
        get_samples_for_runs(runs)
        .groupBy("metric_name", "labels")
        .agg(F.max("ts").alias("newest"))
    )
    series_df = series_df.withColumns({**hash_keys, "labels": selector_labels})
    matched_df = match_selectors(
        series_df,
        runs.select("run_id", "job_id", resume_from, "matchers"),
        list(hash_keys),
    )
    name_columns = {
        "job": coalesce(label("job"), "job_id"),
        "labels": label_json(col("labels"), without=(NAME, "job")),
    }
    matched_df = materialize(
        matched_df.filter(col("newest") > lower_bound).withColumns(name_columns)
    )
    # Read values only as far back as the selectors that matched a series require.
    values_df = (
        get_samples_for_runs(matched_df)
        .withColumns(hash_keys)
        .select(*hash_keys, "ts", "value")
    )
    aligned_df = join_lookup(
        values_df, matched_df, list(hash_keys), ["ts", "value"], salts=4
    ).withColumn("metric_timestamp", ceil_to_step(col("ts"), step, origin=resume_from))
    keys = ["run_id", *SERIES_NAME, "decided"]
    latest_df = get_latest_per_key(
        aligned_df.filter(step_ts.between(resume_from, lit(now))),
        [*keys, "metric_timestamp"],
    )
    return latest_df.groupBy(*keys).agg(
        collect_list(struct(step_ts, "ts", "value")).alias("points")
    )
