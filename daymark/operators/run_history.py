"""Query the logs of previous extraction and forecast runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from daymark.functions.json_values import as_number
from daymark.operators.skew import top_n_per_key, with_row_number
from daymark.sources.documents import with_json_map

COMPARED_SETTINGS = ("changepoint_prior_scale", "seasonality_prior_scale")


def get_latest_runs(
    selector_runs: DataFrame, extraction_log: DataFrame, count: int = 10
) -> DataFrame:
    """Return the ``count`` most recent runs of each kind across both logs."""
    by_selector = selector_runs.select(
        col("run_kind").alias("kind"),
        "job_id",
        col("selection_value").alias("subject"),
        col("run_timestamp").alias("run_time"),
        col("series_count").alias("items"),
        col("duration_seconds").alias("seconds"),
        "run_id",
    )
    by_day = extraction_log.select(
        lit("day_extraction").alias("kind"),
        "job_id",
        col("biz_date").cast("string").alias("subject"),
        col("execution_timestamp").alias("run_time"),
        col("records_processed").alias("items"),
        col("execution_time_seconds").alias("seconds"),
    )
    runs = by_selector.unionByName(by_day, allowMissingColumns=True)
    sort_order = [desc("run_time"), desc("run_id"), "job_id", "subject"]
    return top_n_per_key(runs, ["kind"], sort_order, count).select(
        "kind", "position", "job_id", "subject", "run_time", "items", "seconds"
    )


def failed_days(extraction_log: DataFrame) -> DataFrame:
    """Return daily extractions that logged an error, numbered per job from newest to oldest."""
    failures = extraction_log.filter(col("error_message").isNotNull()).select(
        "job_id", "biz_date", "execution_timestamp", "error_message"
    )
    ranked = with_row_number(
        failures,
        ["job_id"],
        [desc("execution_timestamp"), desc("biz_date")],
        "position",
    )
    return ranked.withColumn("position", col("position").cast("int"))


def get_recent_model_settings(selector_runs: DataFrame, count: int = 5) -> DataFrame:
    """Return the model settings and outcomes of the last ``count`` forecast runs for each selector."""
    forecast_runs = selector_runs.filter(col("run_kind") == "forecast")
    recent_runs = top_n_per_key(
        forecast_runs,
        ["selection_value"],
        [desc("run_timestamp"), desc("run_id")],
        count,
    )
    setting_cols = [
        as_number(col("document")[name]).alias(name) for name in COMPARED_SETTINGS
    ]
    return with_json_map(recent_runs, "model_config").select(
        "selection_value",
        "position",
        "run_id",
        "run_timestamp",
        *setting_cols,
        "success_count",
        "failed_count",
    )
