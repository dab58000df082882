"""Monitor job executions: telemetry, status, business dates and masked settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    date_sub,
    explode,
    get,
    greatest,
    lit,
    map_entries,
    map_filter,
    nvl,
    timestamp_seconds,
    transform,
    transform_values,
    unix_micros,
    unix_millis,
    when,
)

from daymark.clock import CUTOFF_HOUR
from daymark.frames import with_computed
from daymark.functions.calendar import (
    business_date,
    count_weekdays,
    add_weekdays,
    subtract_weekdays,
)
from daymark.functions.json_values import as_number, as_text, members
from daymark.functions.labels import (
    label_json,
    label_map,
    labels_from_pairs,
    series_text,
)
from daymark.functions.numbers import floor_div
from daymark.functions.secrets import is_secret, json_leaves, mask_secret_value
from daymark.operators.store import SCHEDULER_JOB
from daymark.sources.documents import with_json_map
from daymark.sources.exposition import IDENTIFIER

# Job types that move data and therefore publish a status metric.
DATA_JOB_TYPES = ("collector", "extractor", "converter", "series_extract", "forecast")

# The result fields that hold each job type's counters, in priority order. None is the fallback for other types.
PROCESSED_FIELDS = {
    "collector": ("total_number_published_metrics", "data_collected"),
    "extractor": ("metrics_saved_count",),
    "converter": ("metrics_converted",),
    "series_extract": ("metrics_saved_count",),
    "forecast": ("series_processed",),
    "notebooks": ("timeseries_processed", "notebooks_executed"),
    "report": ("reports_generated",),
    None: ("number_of_processed_metrics", "processed_count"),
}
FAILED_FIELDS = {
    "collector": ("failed_count",),
    "extractor": (),
    "converter": ("failed_count",),
    "series_extract": ("failed_series",),
    "forecast": ("failed_series",),
    "notebooks": ("timeseries_failed", "notebooks_failed"),
    "report": ("notebooks_failed",),
    None: ("number_of_failed_metrics", "failed_count"),
}


def run_status(processed: Column, failed: Column) -> Column:
    """Return "error" if all items failed, "partial_success" if some failed, and "success" otherwise."""
    return (
        when((failed > 0) & (processed == 0), "error")
        .when(failed > 0, "partial_success")
        .otherwise("success")
    )


def success_rate(processed: Column, failed: Column) -> Column:
    """Return the percentage of items processed successfully, or 0 if there were no items."""
    return 100.0 * processed / greatest(processed.cast("double") + failed, lit(1.0))


def _extract_counter(fields_by_type: dict[str | None, tuple[str, ...]]) -> Column:
    def get_field_names(job_type: str | None) -> Column:
        return lit(list(fields_by_type[job_type])).cast("array<string>")

    field_map = label_map(
        {job_type: get_field_names(job_type) for job_type in fields_by_type if job_type}
    )
    candidates = transform(
        coalesce(field_map[col("job_type")], get_field_names(None)),
        lambda name: as_number(col("result")[name], "bigint"),
    )
    return get(array_compact(candidates), 0)


def with_counters(executions: DataFrame) -> DataFrame:
    """Add the ``processed`` and ``failed`` counters from the result JSON; null if missing or not numeric."""
    parsed_df = with_json_map(executions, "result_json", "result")
    return with_computed(
        parsed_df,
        processed=_extract_counter(PROCESSED_FIELDS),
        failed=_extract_counter(FAILED_FIELDS),
    )


def telemetry(executions: DataFrame) -> DataFrame:
    """Unpivot timings (in milliseconds) and reported counters into one row per execution and metric."""
    start = unix_millis("started_at")
    end = unix_millis("ended_at")
    wide_df = with_counters(executions).withColumns(
        {"start_time": start, "end_time": end, "run_time": end - start}
    )
    metrics = ["start_time", "end_time", "run_time", "processed", "failed"]
    return wide_df.unpivot(
        ["execution_id", "job_id", "ended_at"], metrics, "metric", "value"
    ).dropna(subset="value")


def telemetry_lines(metrics: DataFrame) -> DataFrame:
    """Format telemetry as exposition lines for the store, timestamped with the execution's end time."""
    labels = label_map({"job": lit(SCHEDULER_JOB), "job_id": col("job_id")})
    series = series_text(concat(lit("job_"), "metric"), labels)
    return metrics.select(
        concat_ws(" ", series, "value", unix_millis("ended_at")).alias("line")
    )


def _with_status(executions: DataFrame) -> DataFrame:
    status = when(
        col("exit_code") == 0, run_status(col("processed"), col("failed"))
    ).otherwise("failure")
    return (
        with_counters(executions)
        .fillna(0, ["processed", "failed"])
        .withColumn("status", status)
    )


def compute_outcomes(executions: DataFrame) -> DataFrame:
    """Compute each execution's status and success rate. The status is "failure" unless the exit code is 0."""
    rate = success_rate(col("processed"), col("failed")).alias("success_rate")
    return _with_status(executions).select(
        "execution_id", "job_type", "processed", "failed", "status", rate
    )


def build_status_samples(executions: DataFrame) -> DataFrame:
    """Build a status sample and its exposition ``line`` for each data job execution: 1 for full success, else 0.

    The default labels are the job ID, status and configured environment. Configured labels extend and override them.
    """
    settings = col("settings")
    labels = col("labels")
    end_seconds = floor_div(unix_micros("ended_at"), 10**6)
    environment = coalesce(as_text(settings["env"]), lit("default"))
    default_labels = label_map(
        {"job_id": col("job_id"), "status": col("status"), "env": environment}
    )
    config_labels = transform_values(
        members(settings["labels"]), lambda _, value: as_text(value)
    )
    valid_labels = map_filter(
        config_labels,
        lambda name, value: name.rlike(rf"\A{IDENTIFIER}\z") & value.isNotNull(),
    )
    status_df = _with_status(executions.filter(col("job_type").isin(*DATA_JOB_TYPES)))
    return (
        with_json_map(status_df, "config_json", "settings")
        .transform(
            with_computed,
            pairs=concat(
                map_entries(default_labels), nvl(map_entries(valid_labels), array())
            ),
        )
        .withColumns(
            {
                "metric_name": concat("job_type", lit("_job_status")),
                "labels": labels_from_pairs(col("pairs")),
                "value": (col("status") == "success").cast("int"),
            }
        )
        .select(
            "execution_id",
            "metric_name",
            "status",
            label_json(labels).alias("labels"),
            "value",
            timestamp_seconds(end_seconds).alias("ts"),
            concat_ws(
                " ", series_text(col("metric_name"), labels), "value", end_seconds
            ).alias("line"),
        )
    )


def execution_calendar(
    executions: DataFrame, horizon_days: int = 20, lookback_days: int = 30
) -> DataFrame:
    """Compute each execution's business date from its configured cutoff hour, and the derived weekday ranges."""
    configured_hour = col("configured_hour")
    biz_date = col("business_date")
    parsed_df = with_computed(
        with_json_map(executions, "config_json"),
        configured_hour=as_number(col("document")["cutoff_hour"]),
    )
    cutoff_hour = when(configured_hour % 1 == 0, configured_hour).otherwise(CUTOFF_HOUR)
    return parsed_df.withColumn(
        "business_date", business_date(col("started_at"), cutoff_hour)
    ).select(
        "execution_id",
        biz_date,
        subtract_weekdays(biz_date, 1).alias("lagged_date"),
        add_weekdays(biz_date, horizon_days).alias("horizon_end"),
        count_weekdays(date_sub(biz_date, lookback_days), biz_date)
        .cast("int")
        .alias("lookback_weekdays"),
    )


def flatten_masked_settings(
    executions: DataFrame, extra_keywords: Sequence[str] = ()
) -> DataFrame:
    """Flatten configs to one row per execution and setting, masking secrets. ``extra_keywords`` also mark keys as secret."""
    leaf = col("leaf")
    return executions.select(
        "execution_id", explode(json_leaves(col("config_json"))).alias("leaf")
    ).select(
        "execution_id",
        leaf["path"].alias("path"),
        is_secret(leaf, extra_keywords).alias("masked"),
        mask_secret_value(leaf, extra_keywords).alias("value"),
    )
