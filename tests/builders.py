"""Builders for small input tables. All data they produce is synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daymark.clock import epoch_ms, start_of_day
from daymark.sources.tables import SCHEMAS

NOW = datetime(2026, 3, 18, 9, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")
YESTERDAY = date(2026, 3, 17)


def at(text: str) -> datetime:
    """Parse an ISO timestamp as UTC. The year defaults to 2026 if omitted."""
    return datetime.fromisoformat(text if text[4] == "-" else f"2026-{text}").replace(
        tzinfo=UTC
    )


def ms(text: str) -> int:
    """Parse a timestamp with ``at`` and return epoch milliseconds."""
    return epoch_ms(at(text))


def _to_arrow(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame. ``schema`` is an input table name or a DDL string."""
    return spark.createDataFrame(_to_arrow(schema, rows))


def write_file(folder: Path, table: str, rows: Iterable[dict | tuple]) -> None:
    """Write the rows to a new Parquet file in ``folder``."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(table, rows), folder / f"{uuid.uuid4().hex}.parquet")


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Append rows to the tables in an input folder and return its path."""
    for name, rows in tables.items():
        write_file(folder / f"{name}.parquet", name, rows)
    return str(folder)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    selected = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in selected.orderBy(*selected.columns).toArrow().to_pylist()
    ]


def make_request_series(
    *samples: tuple[float, int],
    name: str | None = "sales",
    extra: tuple = (),
    **labels: str,
) -> dict:
    """Build one series of a write request. ``extra`` holds additional (name, value) labels and allows duplicate names."""
    label_pairs = [
        *([("__name__", name)] if name is not None else []),
        *labels.items(),
        *extra,
    ]
    return {
        "labels": [{"name": label, "value": value} for label, value in label_pairs],
        "samples": [
            {"value": value, "timestamp": timestamp} for value, timestamp in samples
        ],
    }


def make_request(
    request_id: int, *series: dict, received: str = "03-17 12:00"
) -> tuple:
    """Build a write_requests row."""
    return request_id, at(received), "/write", list(series)


def sample(
    ts: str, value: float = 1.0, name: str | None = "sales", **labels: str
) -> tuple:
    """Build a store_samples row."""
    return name, list(labels.items()), at(ts), float(value)


def make_export_line(
    *samples: tuple[float | None, int | None], name: str = "sales", **labels: str
) -> str:
    """Build one JSON line of an export."""
    values = [value for value, _ in samples]
    timestamps = [timestamp for _, timestamp in samples]
    return json.dumps(
        {
            "metric": {"__name__": name, **labels},
            "values": values,
            "timestamps": timestamps,
        }
    )


def make_line_rows(lines: Iterable[str], first: int = 1) -> list[tuple]:
    """Build export_lines or exposition_lines rows, numbered from ``first``."""
    return list(enumerate(lines, first))


def make_response_series(*pairs: object, name: str = "sales", **labels: str) -> dict:
    """Build one series of a range query response."""
    return {"metric": {"__name__": name, **labels}, "values": list(pairs)}


def pair(ts: str, value: object) -> list:
    """Build one [epoch seconds, value] point of a response series."""
    return [ms(ts) // 1000, str(value)]


def make_response(response_id: int, *series: object, body: str | None = None) -> tuple:
    """Build a range_responses row whose run id is ``100 + response_id``."""
    payload = {
        "status": "success",
        "data": {"resultType": "matrix", "result": list(series)},
    }
    return (
        response_id,
        100 + response_id,
        "asker",
        NOW,
        json.dumps(payload) if series else body,
    )


def make_feed_response(
    response_id: int, feed: str, day: str, body: object, status: int | None = 200
) -> tuple:
    """Build a source_responses row."""
    return (
        response_id,
        feed,
        at(day).date(),
        NOW,
        status,
        body if isinstance(body, str | None) else json.dumps(body),
    )


def entry(
    job_idx: int, metric_id: int, job: str = "shop", name: str = "sales", **labels: str
) -> tuple:
    """Build a metric_catalog row."""
    return job_idx, metric_id, job, name, json.dumps(labels)


def make_daily_points(
    metric_id: int,
    values: Iterable[float | None],
    job_idx: int = 1,
    last: date = YESTERDAY,
) -> list[tuple]:
    """Build daily metric_points rows ending on ``last``. A None value leaves a gap."""
    values = list(values)
    start = start_of_day(last) - timedelta(days=len(values) - 1)
    return [
        (job_idx, metric_id, start + timedelta(days=offset), float(value), 1)
        for offset, value in enumerate(values)
        if value is not None
    ]


def make_extraction_log_row(
    job: str,
    day: str,
    executed_at: str,
    max_data_ts: str | None = None,
    **overrides: object,
) -> dict:
    """Build an extraction_log row."""
    timestamps = {
        "execution_timestamp": at(executed_at),
        "started_at": at(executed_at),
        "max_data_timestamp": max_data_ts and at(max_data_ts),
    }
    return {"job_id": job, "biz_date": at(day).date(), **timestamps, **overrides}


def make_selector_run(
    run_id: int, selector: str, last_ts: str | None = None, **overrides: object
) -> dict:
    """Build a selector_runs row."""
    run = {
        "run_id": run_id,
        "run_kind": "extract",
        "run_timestamp": at("03-17"),
        "job_id": "hourly",
    }
    return {
        **run,
        "selection_value": selector,
        "last_timestamp": last_ts and at(last_ts),
        **overrides,
    }


def execution(
    execution_id: int,
    job_type: str,
    result: object = None,
    config: object = "{}",
    **overrides: object,
) -> dict:
    """Build a job_executions row."""
    result, config = (
        value if isinstance(value, str | None) else json.dumps(value)
        for value in (result, config)
    )
    timestamps = {
        "started_at": at("03-17 07:00:00.0009"),
        "ended_at": at("03-17 07:00:02.5"),
    }
    identifiers = {
        "execution_id": execution_id,
        "job_id": f"{job_type}_job",
        "job_type": job_type,
    }
    return {
        **identifiers,
        **timestamps,
        "exit_code": 0,
        "result_json": result,
        "config_json": config,
        **overrides,
    }


def make_forecast_config(config_id: int, selector: str, **overrides: object) -> dict:
    """Build a forecast_configs row."""
    config = {"config_id": config_id, "job_id": "nightly", "selection_value": selector}
    return {**config, "model_params": "{}", "enabled": True, **overrides}
