"""Run one business day's jobs in order, record each outcome, and resume after an interruption.

Triggering is left to the calling orchestrator. A job's table writes and its execution record commit in one
transaction, so on restart each job is either complete or not started.
"""

from __future__ import annotations

import json
import logging
import time
import tomllib
import typing
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, max_by, struct

from daymark.clock import CUTOFF_HOUR
from daymark.frames import single_row_df
from daymark.functions.secrets import json_leaves, to_masked_json
from daymark.plans.collect import collect_feeds
from daymark.plans.context import JobContext, JobResult
from daymark.plans.convert import convert_exports
from daymark.plans.extract_days import extract_days
from daymark.plans.extract_series import extract_series
from daymark.plans.forecast import forecast_configured
from daymark.plans.options import validate_options
from daymark.plans.report import report_completeness, store_telemetry
from daymark.sources.tables import SCHEMAS
from daymark.storage.warehouse import Table, Warehouse

_log = logging.getLogger(__name__)

EXECUTIONS = Table(
    "scheduled_executions",
    f"{SCHEMAS['job_executions']}, position int, business_date date, rows_written bigint, completed boolean",
)
_LAST_EXECUTION = "last_execution"
_LAST_PUBLISHED = "last_published_execution"


@dataclass(frozen=True)
class ScheduledJob:
    """A daily job's function, its telemetry job type, and the name of its rows-written counter."""

    run: Callable[..., JobResult]
    job_type: str
    rows_counter: str


DAILY_JOBS = {
    "collect_source_records": ScheduledJob(
        collect_feeds, "collector", "total_number_published_metrics"
    ),
    "extract_business_days": ScheduledJob(
        extract_days, "extractor", "metrics_saved_count"
    ),
    "convert_business_dates": ScheduledJob(
        convert_exports, "converter", "metrics_converted"
    ),
    "publish_forecast_facts": ScheduledJob(
        forecast_configured, "forecast", "points_written"
    ),
    "extract_series_incremental": ScheduledJob(
        extract_series, "series_extract", "metrics_saved_count"
    ),
    "completeness_report": ScheduledJob(report_completeness, "report", "rows_total"),
}


def _validate_job_name(name: str) -> None:
    if name not in DAILY_JOBS:
        raise ValueError(f"unknown job {name}; expected one of {', '.join(DAILY_JOBS)}")


@dataclass(frozen=True)
class Settings:
    """``JobContext`` settings shared by all jobs, plus options keyed by job name.

    ``deployment`` is free-form and only recorded with each execution, with its secrets masked. Keys that contain
    any of ``secret_words`` are also treated as secrets.
    """

    input_folder: str
    output_folder: str
    cutoff_hour: int = CUTOFF_HOUR
    chained: bool = False
    jobs: dict = field(default_factory=dict)
    deployment: dict = field(default_factory=dict)
    secret_words: list = field(default_factory=list)

    def __post_init__(self) -> None:
        for name, expected_type in typing.get_type_hints(Settings).items():
            if (
                type(getattr(self, name)) is not expected_type
                or getattr(self, name) == ""
            ):
                raise ValueError(f"{name} must be a non-empty {expected_type.__name__}")
        if not all(isinstance(word, str) and word for word in self.secret_words):
            raise ValueError("secret_words must hold only text")
        for name, options in self.jobs.items():
            _validate_job_name(name)
            if not isinstance(options, dict):
                raise ValueError(f"jobs.{name} must be a table of options")
            validate_options(DAILY_JOBS[name].run, options)

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load settings from a TOML file. Raise ``ValueError`` for missing, unknown or invalid settings."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        try:
            return cls(**config)
        except TypeError as error:
            raise ValueError(f"invalid settings in {path}: {error}") from error


def _record_execution(
    context: JobContext,
    settings: Settings,
    name: str,
    period: tuple[datetime, datetime],
    result: dict,
) -> None:
    warehouse = context.warehouse
    job = DAILY_JOBS[name]
    completed = job.rows_counter in result
    execution_id = (warehouse.mark(_LAST_EXECUTION) or 0) + 1
    job_config = {
        "cutoff_hour": settings.cutoff_hour,
        "deployment": settings.deployment,
        **settings.jobs.get(name, {}),
    }
    execution = single_row_df(
        context.spark,
        execution_id=execution_id,
        job_id=name,
        job_type=job.job_type,
        started_at=period[0],
        ended_at=period[1],
        exit_code=0 if completed else 1,
        result_json=json.dumps(result),
        config_json=json.dumps(job_config, default=str),
        position=list(DAILY_JOBS).index(name) + 1,
        business_date=context.business_date,
        rows_written=result.get(job.rows_counter, 0),
        completed=completed,
    ).withColumn("leaves", json_leaves(col("config_json")))
    masked_config = to_masked_json(col("leaves"), settings.secret_words)
    with warehouse.transaction():
        warehouse.append(EXECUTIONS, execution.withColumn("config_json", masked_config))
        warehouse.set_mark(_LAST_EXECUTION, execution_id)


def _publish_new_telemetry(warehouse: Warehouse) -> None:
    """Publish telemetry for all unpublished executions, including any left by an interrupted earlier run."""
    last_published_id = warehouse.mark(_LAST_PUBLISHED) or 0
    last_execution_id = warehouse.mark(_LAST_EXECUTION) or 0
    if last_execution_id > last_published_id:
        with warehouse.transaction():
            store_telemetry(
                warehouse,
                warehouse.read(EXECUTIONS).filter(
                    col("execution_id") > last_published_id
                ),
            )
            warehouse.set_mark(_LAST_PUBLISHED, last_execution_id)


def get_latest_executions(context: JobContext) -> DataFrame:
    """Return the latest execution of each job for the context's business date."""
    executions = context.warehouse.read(EXECUTIONS).filter(
        col("business_date") == lit(context.business_date)
    )
    return (
        executions.groupBy("job_id")
        .agg(max_by(struct("*"), "execution_id").alias("last"))
        .select("last.*")
    )


def run_day(
    spark: SparkSession, settings: Settings, now: datetime, only: str | None = None
) -> DataFrame:
    """Run the business date's incomplete jobs, or ``only`` one of them, and return each job's latest execution.

    A failed job changes no table except the execution log, is recorded as not completed, and does not stop the others.
    """
    if only is not None:
        _validate_job_name(only)
    folders = (settings.input_folder, settings.output_folder)
    context = JobContext(spark, *folders, now, settings.cutoff_hour, settings.chained)
    completed_jobs = (
        get_latest_executions(context)
        .filter("completed")
        .agg(collect_set("job_id"))
        .first()[0]
    )
    monotonic_start = time.monotonic()

    def current_time() -> datetime:
        return now + timedelta(seconds=time.monotonic() - monotonic_start)

    for name, job in DAILY_JOBS.items():
        if name in completed_jobs or only not in (None, name):
            continue
        started_at = current_time()
        try:
            with context.warehouse.transaction():
                result = job.run(context, **settings.jobs.get(name, {})).counters()
                _record_execution(
                    context, settings, name, (started_at, current_time()), result
                )
        except Exception as error:
            _log.exception("Job %s failed", name)
            # The error message may contain settings or paths, so the shared log records only the exception type.
            _record_execution(
                context,
                settings,
                name,
                (started_at, current_time()),
                {"status": "failure", "error": type(error).__name__},
            )
    _publish_new_telemetry(context.warehouse)
    return get_latest_executions(context)
