"""Command-line interface with one subcommand per job. Options are derived from each job function's parameters."""

from __future__ import annotations

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from daymark.plans import assess, forecast, ingest, load_points, maintenance, report
from daymark.plans.audit_configs import audit_configs
from daymark.plans.check_forecasts import check_forecasts
from daymark.plans.collect import collect_feeds
from daymark.plans.context import JobContext
from daymark.plans.convert import convert_exports
from daymark.plans.extract_days import extract_days
from daymark.plans.extract_series import extract_series
from daymark.plans.forecast_models import run_models
from daymark.plans.migrate import migrate_store
from daymark.plans.options import validate_options, get_job_options
from daymark.plans.schedule import DAILY_JOBS, Settings, run_day
from daymark.plans.text_files import import_lines
from daymark.queries import query_functions
from daymark.session import build_session
from daymark.streaming import activity, closed_attempts, conversion, points, submissions
from daymark.streaming.runner import StreamContext

JOBS = {
    "ingest-requests": ingest.ingest_requests,
    "ingest-lines": ingest.ingest_lines,
    "migrate-store": migrate_store,
    "collect": collect_feeds,
    "convert": convert_exports,
    "extract-days": extract_days,
    "extract-series": extract_series,
    "register-series": load_points.register_response_series,
    "load-responses": load_points.load_responses,
    "report": report.report_completeness,
    "summarize": report.summarize_completeness,
    "shortfall": report.report_shortfall,
    "telemetry": report.publish_telemetry,
    "job-status": report.publish_status,
    "audit-json": report.audit_documents,
    "features": assess.compute_features,
    "assess": assess.assess_series,
    "compare-sets": assess.compare_sets,
    "draft-config": assess.draft_config,
    "audit-configs": audit_configs,
    "classify": assess.classify_series,
    "backtest": assess.backtest_series,
    "forecast-configured": forecast.forecast_configured,
    "forecast-adaptive": forecast.forecast_by_class,
    "forecast-saturating": forecast.forecast_saturating,
    "forecast-arima": forecast.forecast_with_arima,
    "forecast-models": run_models,
    "simulate-paths": forecast.simulate_paths,
    "check-forecasts": check_forecasts,
    "save-metadata": forecast.save_metadata,
    "copy-store": maintenance.copy_store,
    "delete-by-date": maintenance.delete_by_biz_date,
    "delete-by-second": maintenance.delete_by_second,
    "retain-samples": maintenance.retain_samples,
    "find-samples": maintenance.find_samples,
    "reorganize": maintenance.reorganize_facts,
    "summarize-months": maintenance.summarize_months,
    "compact": maintenance.compact_facts,
}
STREAMS = {
    "stream-ingest": submissions.ingest_continuously,
    "stream-revisions": submissions.track_revisions,
    "stream-lateness": submissions.audit_lateness,
    "stream-points": points.load_continuously,
    "stream-convert": conversion.convert_continuously,
    "stream-steps": activity.count_steps,
    "stream-attempts": activity.detect_attempts,
    "stream-closed-attempts": closed_attempts.announce_attempts,
}
TOOLS = {"import-lines": import_lines, "expire-days": maintenance.expire_days}

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    dict: {"type": json.loads, "metavar": "JSON"},
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_provided_options(arguments: argparse.Namespace) -> dict:
    options = {
        name: value
        for name in get_job_options(arguments.function)
        if (value := getattr(arguments, name)) is not None
    }
    validate_options(arguments.function, options)
    return options


def _run_job(arguments: argparse.Namespace) -> int:
    options = _get_provided_options(arguments)
    paths = (arguments.input, arguments.output)
    context = JobContext(
        _get_or_create_session(),
        *paths,
        arguments.now,
        arguments.cutoff_hour,
        arguments.chained,
    )
    result = arguments.function(context, **options)
    if arguments.show:
        result.rows.show(arguments.show, truncate=False)
    counters = result.counters()
    print(json.dumps(counters))
    return int(counters.get("status") == "error")


def _run_stream(arguments: argparse.Namespace) -> int:
    options = _get_provided_options(arguments)
    paths = (arguments.input, arguments.output, arguments.checkpoint)
    context = StreamContext(
        _get_or_create_session(_ROCKSDB_STATE_STORE_CONF),
        *paths,
        arguments.files_per_batch,
        arguments.interval,
    )
    arguments.function(context, **options).awaitTermination()
    return 0


def _run_tool(arguments: argparse.Namespace) -> int:
    options = _get_provided_options(arguments)
    print(
        json.dumps({"count": arguments.function(_get_or_create_session(), **options)})
    )
    return 0


def _run_schedule(arguments: argparse.Namespace) -> int:
    settings = Settings.from_file(arguments.settings)
    run_log_df = run_day(
        _get_or_create_session(), settings, arguments.now, arguments.only
    )
    run_log_df.sort("position").select(
        "job_id", "completed", "rows_written", "result_json"
    ).show(truncate=False)
    return int(not run_log_df.filter("NOT completed").isEmpty())


def _run_query(arguments: argparse.Namespace) -> int:
    result_df = query_functions()[arguments.name](
        _get_or_create_session(), arguments.input
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.show, truncate=False)
    return 0


def _list_queries(_: argparse.Namespace) -> int:
    for name, function in query_functions().items():
        print(f"{name:33}{inspect.getdoc(function)}")
    return 0


def _get_or_create_session(settings: dict[str, str] | None = None) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(settings=settings)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="daymark", description="Jobs over business-dated metrics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, doc_source: Callable, handler: Callable, with_now: bool = False
    ) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(doc_source)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0].split(". ")[0], description=docstring
        )
        subparser.set_defaults(run=handler)
        if with_now:
            subparser.add_argument(
                "--now",
                type=_parse_timestamp,
                default=datetime.now(UTC),
                help="ISO time, UTC unless stated",
            )
        return subparser

    def add_options(
        subparser: argparse.ArgumentParser,
        job: Callable,
        path_options: Sequence[str] = (),
    ) -> None:
        subparser.set_defaults(function=job)
        for path_option in path_options:
            subparser.add_argument(f"--{path_option}", required=True, metavar="FOLDER")
        for option in get_job_options(job).values():
            kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(option.kind, {"type": option.kind})
            if option.kind is list:
                (item_type,) = typing.get_args(option.hint)
                kwargs = {
                    "nargs": "+",
                    **_ARGPARSE_KWARGS_BY_TYPE.get(
                        typing.get_origin(item_type), {"type": item_type}
                    ),
                }
            help_text = None if option.default is None else f"default: {option.default}"
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                required=option.required,
                help=help_text,
                **kwargs,
            )

    for name, job in JOBS.items():
        subparser = add_command(name, job, _run_job, with_now=True)
        add_options(subparser, job, ["input", "output"])
        subparser.add_argument(
            "--cutoff-hour", type=int, default=JobContext.cutoff_hour
        )
        subparser.add_argument(
            "--chained",
            action="store_true",
            help="build on the tables in the output folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="print this many of the job's rows",
        )
    for name, job in STREAMS.items():
        subparser = add_command(name, job, _run_stream)
        add_options(subparser, job, ["input", "output", "checkpoint"])
        subparser.add_argument(
            "--files-per-batch", type=int, default=StreamContext.files_per_batch
        )
        subparser.add_argument(
            "--interval",
            help='keep running with a batch every interval, such as "1 minute"',
        )
    for name, tool in TOOLS.items():
        add_options(add_command(name, tool, _run_tool), tool)

    schedule_parser = add_command("schedule", run_day, _run_schedule, with_now=True)
    schedule_parser.add_argument("settings", help="a TOML settings file")
    schedule_parser.add_argument("--only", choices=DAILY_JOBS)

    subparsers.add_parser("queries", help="List the ready-made queries").set_defaults(
        run=_list_queries
    )
    query_parser = subparsers.add_parser(
        "query", help="Show or store the result of a ready-made query"
    )
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument("name", choices=query_functions(), metavar="NAME")
    query_parser.add_argument("--input", required=True, metavar="FOLDER")
    query_parser.add_argument(
        "--output", metavar="FOLDER", help="a new folder to write Parquet to"
    )
    query_parser.add_argument("--show", type=int, default=20, metavar="ROWS")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a job failed, and 2 for invalid arguments or settings."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    try:
        return arguments.run(arguments)
    except ValueError as error:
        parser.error(str(error))
