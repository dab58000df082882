"""Forecast jobs: fit each series once, store the forecasts as regular series and log the run."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    least,
    lit,
    struct,
    to_json,
    when,
)

from daymark.frames import single_row_df
from daymark.models.arima import DEFAULT_ORDER
from daymark.operators import classification, forecast_configs, forecasting, step_grid
from daymark.operators.catalog import POINT_KEY, SERIES_ID, SERIES_NAME
from daymark.operators.daily import HISTORY_DAYS, histories, observed_days
from daymark.operators.executions import run_status
from daymark.operators.selectors import MALFORMED, UNTESTABLE, drop_undecided_selectors
from daymark.operators.skew import with_row_number
from daymark.plans.context import JobContext, JobResult, row_count_column, total
from daymark.session import materialize
from daymark.storage.warehouse import Table

FORECAST_METADATA = Table(
    "forecast_metadata",
    "job_idx bigint, metric_id bigint, run_id bigint, metadata string",
    key=(*SERIES_ID, "run_id"),
    partition=lambda: col("run_id"),
)
# Holds every slice of a configured daily forecast as originally issued, plus one marker row per run with no series.
ISSUED_FORECASTS = Table(
    "issued_forecasts",
    """business_date date, config_id bigint, run_id bigint, job_idx bigint, metric_id bigint, baseline double,
    days_before int, future array<int>, yhat array<double>, yhat_lower array<double>, yhat_upper array<double>""",
)
FORECAST_PATHS = Table(
    "forecast_paths",
    "business_date date, job_idx bigint, metric_id bigint, day date, days_ahead int, "
    + ", ".join(f"{name} double" for name in forecasting.PATH_QUANTILES),
    key=("business_date", *SERIES_ID, "day"),
    partition=lambda: col("business_date"),
)


@dataclass(frozen=True)
class ForecastResult(JobResult):
    """A job result that also holds the upserted ``points`` with their source series (None in a dry run)."""

    points: DataFrame | None = None


def _resolve_forecast_types(forecast_types: dict[str, str] | None) -> dict[str, str]:
    types = forecast_types or forecasting.FORECAST_TYPES
    if not set(types.values()) <= set(forecasting.BANDS):
        raise ValueError(
            f"a forecast type must take its values from one of {', '.join(forecasting.BANDS)}"
        )
    return types


def _count_unconverged(fits: DataFrame) -> Column:
    """Count the fits that reached the iteration limit without converging. Their forecasts are still published."""
    is_iterative = "converged" in fits.schema["fit"].dataType.names
    return count_if(~col("fit.converged") if is_iterative else lit(False)).alias(
        "unconverged"
    )


def _summarize_fits(fits: DataFrame) -> DataFrame:
    fitted = forecasting.is_fitted()
    counts = fits.agg(
        count_if(fitted).alias("processed"),
        count_if(~fitted).alias("skipped"),
        _count_unconverged(fits),
    )
    return counts.withColumn(
        "status", when(col("skipped") > 0, "partial").otherwise("completed")
    )


def _store_metadata(context: JobContext, parameters: DataFrame) -> DataFrame:
    return context.warehouse.upsert(
        FORECAST_METADATA, classification.build_audit_metadata(parameters)
    )


def _run_model(
    context: JobContext,
    fit: Callable[[DataFrame], DataFrame],
    settings: dict,
    selector: str | None,
    forecast_types: dict[str, str] | None,
    dry_run: bool,
) -> ForecastResult:
    """Apply ``fit`` to recent points in one run. Points, audit metadata and the final run record commit atomically."""
    types = _resolve_forecast_types(forecast_types)
    if dry_run:
        fits = materialize(
            fit(context.recent_points(settings["history_days"], selector))
        )
        return ForecastResult(forecasting.forecast_days(fits), _summarize_fits(fits))

    log = context.run_log()
    facts = context.facts()
    warehouse = context.warehouse
    run_id = log.last_run_id() + 1
    run_record = single_row_df(
        context.spark,
        run_id=run_id,
        job_id=f"forecast_{settings['model']}",
        selection_value=selector or '{job=~".*"}',
        model_config=json.dumps(settings),
        business_date=context.business_date,
    )
    with log.running(run_record, "forecast") as active_run, warehouse.transaction():
        fits = fit(context.recent_points(settings["history_days"], selector))
        fits = materialize(fits.withColumn("run_id", lit(run_id).cast("bigint")))
        series = forecasting.build_forecast_series(
            fits, context.table("metric_catalog"), types=types
        )
        points = forecasting.build_forecast_points(
            facts.with_ids(series, spread_by=forecasting.SOURCE_ID)
        )
        facts.upsert(points)
        if "category" in fits.columns:
            _store_metadata(context, fits)
        summary = {"run_id": run_id, **_summarize_fits(fits).first().asDict()}
        outcome = {
            "series_count": summary["processed"] + summary["skipped"],
            "success_count": summary["processed"],
            "failed_count": summary["skipped"],
            "status": summary["status"],
        }
        log.close(
            active_run.withColumns(
                {name: lit(value) for name, value in outcome.items()}
            )
        )

    warehouse.files.publish_text(
        f"{warehouse.root}/run_summaries/{run_id}.json", json.dumps(summary)
    )
    return ForecastResult(
        forecasting.forecast_days(fits), single_row_df(context.spark, **summary), points
    )


def forecast_saturating(
    context: JobContext,
    selector: str | None = None,
    flexibility: float = forecasting.FLOOR_FLEXIBILITY,
    horizon: int = forecasting.HORIZON,
    history_days: int = HISTORY_DAYS,
    forecast_types: dict[str, str] | None = None,
    dry_run: bool = False,
) -> ForecastResult:
    """Forecast the selected series (default: all) with a trend floored at zero. The result rows are the forecasts."""
    settings = {
        "model": "saturating",
        "changepoint_prior_scale": flexibility,
        "interval_width": forecasting.INTERVAL_WIDTH,
        "history_days": history_days,
        "forecast_horizon_days": horizon,
    }

    def fit(points: DataFrame) -> DataFrame:
        return forecasting.fit_saturating_models(
            histories(points), [flexibility], horizon
        )

    return _run_model(context, fit, settings, selector, forecast_types, dry_run)


def forecast_with_arima(
    context: JobContext,
    selector: str | None = None,
    horizon: int = forecasting.HORIZON,
    history_days: int = HISTORY_DAYS,
    forecast_types: dict[str, str] | None = None,
    dry_run: bool = False,
    order: list[int] | None = None,
) -> ForecastResult:
    """Forecast the selected series (default: all) for each weekday with ARIMA. The result rows are the forecasts.

    ``order`` is the ARIMA (p, d, q) order and defaults to (1, 1, 1).
    """
    order = DEFAULT_ORDER if order is None else order
    if len(order) != 3 or min(order) < 0:
        raise ValueError("order must be three numbers, none of them negative")
    settings = {
        "model": "arima",
        "order": order,
        "interval_width": forecasting.INTERVAL_WIDTH,
        "history_days": history_days,
        "forecast_horizon_days": horizon,
    }

    def fit(points: DataFrame) -> DataFrame:
        return forecasting.fit_arima_models(observed_days(points), horizon, order)

    return _run_model(context, fit, settings, selector, forecast_types, dry_run)


def forecast_by_class(
    context: JobContext,
    selector: str | None = None,
    horizon: int = forecasting.ADAPTIVE_HORIZON,
    history_days: int = HISTORY_DAYS,
    forecast_types: dict[str, str] | None = None,
    dry_run: bool = False,
) -> ForecastResult:
    """Classify the selected series (default: all) and forecast the eligible ones with class-specific parameters.

    The result rows are the forecasts.
    """
    settings = {
        "model": "adaptive",
        "seasonality_mode": "multiplicative",
        "history_days": history_days,
        "forecast_horizon_days": horizon,
    }

    def fit(points: DataFrame) -> DataFrame:
        return forecasting.fit_adaptive_models(
            classification.select_model_parameters(histories(points)), horizon
        )

    return _run_model(context, fit, settings, selector, forecast_types, dry_run)


def simulate_paths(
    context: JobContext,
    selector: str | None = None,
    horizon: int = forecasting.HORIZON,
    paths: int = forecasting.PATHS,
    seed: int = 0,
    history_days: int = HISTORY_DAYS,
) -> JobResult:
    """Simulate future paths for the selected series (default: all) by bootstrapping each series' residuals.

    The result rows hold quantiles for each future weekday and for the cumulative total up to that day, which cannot
    be derived from daily prediction intervals.
    """
    daily_values = observed_days(context.recent_points(history_days, selector))
    fits = materialize(
        forecasting.simulate_arima_paths(daily_values, horizon, paths, seed)
    )
    quantiles = forecasting.daily_path_quantiles(fits).withColumn(
        "business_date", lit(context.business_date)
    )
    written = context.warehouse.upsert(FORECAST_PATHS, quantiles).drop("business_date")
    error = col("fit.error")
    counts = fits.agg(
        count_if(error.isNull()).alias("simulated"), count(error).alias("failed")
    )
    return JobResult(
        written,
        counts.withColumn("status", run_status(col("simulated"), col("failed"))),
    )


def save_metadata(
    context: JobContext, run_id: int | None = None, history_days: int = HISTORY_DAYS
) -> JobResult:
    """Store each forecastable series' features, class and parameters. The result rows are the metadata documents.

    Documents are stored under ``run_id``, which defaults to the next run ID. Saving a run again overwrites them.
    """
    run_id = context.run_log().last_run_id() + 1 if run_id is None else run_id
    parameters = classification.select_model_parameters(
        histories(context.recent_points(history_days))
    )
    documents = _store_metadata(context, parameters.withColumn("run_id", lit(run_id)))
    return JobResult(documents, documents.agg(count("*").alias("documents_saved")))


def _summarize_config_runs(
    runs: DataFrame, selection: DataFrame, fits: DataFrame
) -> DataFrame:
    """Add series counts, a status and an error message to each config's run.

    A series with a point in the window but no forecast counts as failed, whether due to insufficient history or any
    other reason, and makes its run partial. A run is marked failed only if it could not be executed at all.
    """
    selector_status = selection.groupBy("config_id").agg(
        bool_and("decided").alias("decided")
    )
    fit_stats = (
        forecasting.summarize_series_fits(fits)
        .groupBy("config_id")
        .agg(
            count("*").alias("series_count"),
            count_if("fitted").alias("success_count"),
            F.min("error").alias("series_error"),
        )
    )
    date_overflow = forecasting.exceeds_max_date(
        least("history_start", "business_date")
    )
    run_error = when(~col("decided"), UNTESTABLE).when(
        date_overflow, "the horizon goes past the year 9999"
    )
    failed_count = col("series_count") - col("success_count")
    return (
        runs.join(selector_status, "config_id", "left")
        .join(fit_stats, "config_id", "left")
        .fillna(0, ["series_count", "success_count"])
        .withColumns(
            {
                "failed_count": failed_count,
                "status": when(run_error.isNotNull(), "failed")
                .when(failed_count > 0, "partial")
                .otherwise("completed"),
                "error_message": coalesce(
                    run_error, when(isnull("matchers"), MALFORMED), "series_error"
                ),
            }
        )
    )


def select_config_series(context: JobContext, configs: DataFrame) -> DataFrame:
    """Return the series matched by each config, with the config's window and step."""
    catalog = context.table("metric_catalog")
    return materialize(
        forecast_configs.match_config_series(configs, catalog, *step_grid.GRID_SETTINGS)
    )


def issue_daily(
    context: JobContext, runs: DataFrame, selection: DataFrame
) -> DataFrame:
    """Fit each run's series on weekday values, store the forecasts for later evaluation and return the fits."""
    valid_series = drop_undecided_selectors(selection, "config_id")
    run_columns = ["business_date", "run_id"]
    daily_values = forecast_configs.aggregate_daily_in_windows(
        runs, valid_series, context.table("metric_points")
    )
    fits = materialize(forecasting.configured_fits(runs, daily_values, *run_columns))
    forecasts = fits.filter(forecasting.is_fitted()).select("*", "fit.*")
    context.warehouse.append(
        ISSUED_FORECASTS,
        forecasts.unionByName(
            runs.select("config_id", *run_columns), allowMissingColumns=True
        ),
    )
    return fits


def _fit_on_grid(
    context: JobContext, runs: DataFrame, selection: DataFrame
) -> DataFrame:
    steps = step_grid.observed_steps(
        runs,
        drop_undecided_selectors(selection, "config_id"),
        context.table("metric_points"),
    )
    return materialize(step_grid.fit_step_models(runs, steps, "run_id"))


def forecast_configured(
    context: JobContext,
    job_id: str | None = None,
    own_cutoff: bool = False,
    as_points: bool = False,
    forecast_types: dict[str, str] | None = None,
    on_step_grid: bool = False,
) -> JobResult:
    """Forecast the series selected by enabled configs, with one run per config, optionally for one scheduled job.

    Series are sampled and forecast once per weekday, or every ``history_step_hours`` on weekdays if ``on_step_grid``
    is set. The result rows are the forecasts, or the stored forecast points if ``as_points`` is set.
    ``forecast_types`` maps each series to publish to its forecast column and defaults to trend, lower and upper.
    """
    types = _resolve_forecast_types(forecast_types)
    log = context.run_log()
    facts = context.facts()
    catalog = context.table("metric_catalog")
    configs = forecast_configs.resolve_enabled_configs(
        context.table("forecast_configs"), context.now, job_id, own_cutoff
    )
    grid = lit("steps" if on_step_grid else "weekdays").alias("grid")
    settings = struct(
        "model.*",
        *forecast_configs.DEFAULT_SETTINGS,
        "history_end",
        grid,
        "ignored_settings",
    )
    runs = with_row_number(configs, [], ["config_id"], "rank").withColumns(
        {"run_id": col("rank") + log.last_run_id(), "model_config": to_json(settings)}
    )
    with log.running(runs, "forecast") as active_runs, context.warehouse.transaction():
        selection = select_config_series(context, configs)
        fits = (_fit_on_grid if on_step_grid else issue_daily)(context, runs, selection)
        series = materialize(
            forecasting.build_forecast_series(fits, catalog, ["config_id"], types)
        )
        points = forecasting.build_forecast_points(
            facts.with_ids(series, forecasting.SOURCE_ID), ["config_id"]
        )
        written = facts.upsert(points)
        finished_runs = log.close(_summarize_config_runs(active_runs, selection, fits))

    unconverged = (
        fits.filter(col("days_before") == 0).agg(_count_unconverged(fits)).scalar()
    )
    report = (
        finished_runs.agg(
            total("success_count").alias("series_processed"),
            total("failed_count").alias("failed_series"),
            count_if(
                (col("status") == "failed") | (col("error_message") == MALFORMED)
            ).alias("failed_selectors"),
        )
        .withColumns(
            {"points_written": row_count_column(written), "unconverged": unconverged}
        )
        .withColumn(
            "status",
            run_status(
                col("series_processed"), col("failed_series") + col("failed_selectors")
            ),
        )
    )
    if not as_points:
        return JobResult(
            (forecasting.forecast_steps if on_step_grid else forecasting.forecast_days)(
                fits
            ),
            report,
        )
    source_columns = ["config_id", "source_metric_id"]
    enriched = facts.with_sources(
        written, points.select(*POINT_KEY, *source_columns), POINT_KEY
    )
    return JobResult(
        enriched.select(
            *SERIES_NAME, "metric_timestamp", *source_columns, "metric_value"
        ),
        report,
    )
