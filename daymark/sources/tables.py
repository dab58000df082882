"""Read input tables with explicit schemas to avoid opening files for schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daymark.frames import ensure_parallelism

SCHEMAS = {
    "write_requests": """
        request_id bigint, received_at timestamp, endpoint_path string,
        timeseries array<struct<
            labels: array<struct<name: string, value: string>>,
            samples: array<struct<value: double, timestamp: bigint>>>>""",
    "store_samples": "metric_name string, labels map<string, string>, ts timestamp, value double",
    "export_lines": "line_id bigint, line string",
    "exposition_lines": "line_id bigint, line string",
    "range_responses": "response_id bigint, run_id bigint, job_id string, fetched_at timestamp, body string",
    "source_responses": """
        response_id bigint, feed string, requested_date date, fetched_at timestamp, http_status int,
        body string""",
    "metric_catalog": """
        job_idx bigint, metric_id bigint, job_id string, metric_name string, metric_labels string""",
    "metric_points": """
        job_idx bigint, metric_id bigint, metric_timestamp timestamp, metric_value double, run_id bigint""",
    "extraction_log": """
        job_id string, biz_date date, execution_timestamp timestamp, started_at timestamp,
        completed_at timestamp, records_processed int, records_failed int,
        execution_time_seconds decimal(10, 3), max_data_timestamp timestamp, error_message string""",
    "selector_runs": """
        run_id bigint, run_kind string, run_timestamp timestamp, job_id string, selection_value string,
        last_timestamp timestamp, model_config string, series_count int, metrics_saved_count int,
        success_count int, failed_count int, completed_at timestamp, duration_seconds decimal(10, 2),
        status string, error_message string""",
    "job_executions": """
        execution_id bigint, job_id string, job_type string, started_at timestamp, ended_at timestamp,
        exit_code int, result_json string, config_json string""",
    "forecast_configs": """
        config_id bigint, job_id string, selection_value string, model_params string, fit_params string,
        history_days int, history_offset_days int, history_step_hours int, forecast_horizon_days int,
        min_history_points int, cutoff_hour int, enabled boolean, created_at timestamp,
        updated_at timestamp, notes string""",
}
# Decoding these payloads is CPU-intensive: a few megabytes take many seconds on one core.
_COSTLY_TO_DECODE = {
    "write_requests",
    "export_lines",
    "exposition_lines",
    "range_responses",
}


def table_path(folder: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder of them."""
    return f"{folder.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table using its schema from ``SCHEMAS``."""
    df = spark.read.schema(SCHEMAS[table_name]).parquet(table_path(folder, table_name))
    return ensure_parallelism(df) if table_name in _COSTLY_TO_DECODE else df
