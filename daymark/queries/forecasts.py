"""Queries that forecast each series and backtest the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daymark.clock import DAY
from daymark.operators import backtest, forecast_configs
from daymark.operators.catalog import SERIES_ID
from daymark.operators.classification import class_distribution
from daymark.operators.forecasting import BANDS, forecast_days, fit_saturating_models
from daymark.operators.selectors import parse_selectors
from daymark.plans import assess, forecast
from daymark.plans.audit_configs import audit_configs
from daymark.plans.check_forecasts import check_forecasts
from daymark.plans.forecast_models import run_models
from daymark.queries.snapshot import (
    AS_OF,
    BUSINESS_DATE,
    create_job_context,
    read_last_year_histories,
)
from daymark.session import materialize
from daymark.sources.tables import read_table


def match_config_selectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog series matched by each forecast config, including disabled configs."""
    configs_df = parse_selectors(read_table(spark, folder, "forecast_configs"))
    matches_df = forecast_configs.match_config_series(
        configs_df, read_table(spark, folder, "metric_catalog"), "enabled"
    )
    return matches_df.filter("decided").drop("decided")


def audit_forecast_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Report each config's matched, unevaluable and overridden series, and any settings that have no effect."""
    return audit_configs(create_job_context(spark, folder)).rows


def resolve_forecast_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the resolved settings, history window and workload of each enabled config."""
    configs_df = forecast_configs.resolve_enabled_configs(
        read_table(spark, folder, "forecast_configs"), AS_OF
    )
    catalog_df = read_table(spark, folder, "metric_catalog")
    points_df = read_table(spark, folder, "metric_points")
    return forecast_configs.compute_workloads(configs_df, catalog_df, points_df)


def forecast_configured_series(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return forecasts for the series matched by enabled configs."""
    return forecast.forecast_configured(create_job_context(spark, folder)).rows.select(
        "config_id", *SERIES_ID, "day", *BANDS
    )


def forecast_on_step_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return forecasts for the series matched by enabled configs, at each config's step interval."""
    forecasts_df = forecast.forecast_configured(
        create_job_context(spark, folder), on_step_grid=True
    ).rows
    return forecasts_df.select(
        "config_id",
        *SERIES_ID,
        "step",
        "history_step_hours",
        "observed_steps",
        "last_value",
        *BANDS,
    )


def check_forecasts_against_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the configured forecasts as of four weeks ago with actuals and return a verdict for each day."""
    return check_forecasts(
        create_job_context(spark, folder), BUSINESS_DATE - 28 * DAY
    ).rows


def publish_forecast_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Write forecasts for the series matched by enabled configs and return the points written."""
    return forecast.forecast_configured(
        create_job_context(spark, folder), as_points=True
    ).rows


def forecast_run_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write forecasts for the series matched by enabled configs and return each config's finalized run record."""
    context = create_job_context(spark, folder)
    forecast.forecast_configured(context)
    count_cols = [
        col(name).cast("bigint")
        for name in ("series_count", "success_count", "failed_count")
    ]
    return (
        context.run_log()
        .runs()
        .dropna(subset="config_id")
        .select(
            "config_id",
            "run_id",
            "job_id",
            "selection_value",
            "business_date",
            "model_params",
            "fit_params",
            "history_days",
            "forecast_horizon_days",
            "min_history_points",
            *count_cols,
            "status",
        )
    )


def run_forecast_models(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ARIMA, saturating and adaptive forecasts to one fact table and return the resulting points."""
    return run_models(create_job_context(spark, folder)).rows


def forecast_adaptive(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each suitable series 90 days ahead using parameters derived from its features."""
    forecasts_df = forecast.forecast_by_class(create_job_context(spark, folder)).rows
    return forecasts_df.select(*SERIES_ID, "day", "category", "cap", "trend", "yhat")


def forecast_with_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each series 20 days ahead with a floor of zero."""
    return forecast.forecast_saturating(create_job_context(spark, folder)).rows.select(
        *SERIES_ID, "day", "cap", *BANDS
    )


def forecast_arima(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each series 20 weekdays ahead with ARIMA(1,1,1)."""
    return forecast.forecast_with_arima(create_job_context(spark, folder)).rows.select(
        *SERIES_ID, "day", "ar", "ma", *BANDS
    )


def simulate_forecast_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate 100 paths per series and return daily and cumulative prediction intervals for the next 20 weekdays."""
    return forecast.simulate_paths(create_job_context(spark, folder)).rows


def forecast_parameter_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each series with three trend flexibility values for parameter tuning."""
    fits_df = fit_saturating_models(
        read_last_year_histories(spark, folder), flexibilities=(0.1, 0.5, 1.0)
    )
    return forecast_days(fits_df).select(
        *SERIES_ID, col("flexibility").cast("decimal(2, 1)"), "day", *BANDS, "fit_rmse"
    )


def compare_parameter_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the level, spread and uncertainty of each series' forecast across five named parameter sets."""
    return assess.compare_sets(create_job_context(spark, folder)).rows


def series_assessment(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per series with its full-history level, stationarity, trend, seasonality and backtest classes."""
    return assess.assess_series(create_job_context(spark, folder)).rows


def walk_forward_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Return five expanding-window train/test splits per series."""
    return backtest.fold_dates(read_table(spark, folder, "metric_points"))


def backtest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trend and ARIMA model predictions for each fold's test days."""
    predictions_df = backtest.fold_predictions(
        materialize(read_last_year_histories(spark, folder))
    )
    return predictions_df.select(
        *SERIES_ID, "model", "fold", "day", "actual", "predicted"
    )


def _backtest_scores(spark: SparkSession, folder: str) -> DataFrame:
    return backtest.score_predictions(
        backtest.fold_predictions(materialize(read_last_year_histories(spark, folder)))
    )


def backtest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean walk-forward errors per series for both models."""
    return _backtest_scores(spark, folder).drop("mean", "fallback_folds")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each model has the best backtest score, per job."""
    return backtest.count_model_wins(_backtest_scores(spark, folder))


def classify_by_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each series by its walk-forward errors, per model."""
    return backtest.classify_by_error(
        materialize(read_last_year_histories(spark, folder))
    ).drop("fallback_folds")


def class_recommended_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recommended forecast parameters for each of the trend model's backtest classes."""
    classified_df = backtest.classify_by_error(
        materialize(read_last_year_histories(spark, folder)), models=["trend"]
    )
    return backtest.recommended_settings(classified_df)


def backtest_class_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's backtest class distribution and the number of seasonal series per class."""
    return class_distribution(classify_by_backtest(spark, folder), per=["model"])
