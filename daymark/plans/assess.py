"""Assessment jobs that determine which series can be forecast, and by which model.

Classifications are partitioned by business date, so a rerun upserts that date's results and keeps earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_from_entries,
    struct,
)

from daymark.clock import DAY, start_of_day
from daymark.operators import backtest, classification, forecast_configs, forecasting
from daymark.operators.assessment import assessments
from daymark.operators.catalog import SERIES_ID, max_id_or_zero
from daymark.operators.custom_features import (
    Feature,
    summarize_feature_failures,
    named_features,
)
from daymark.operators.daily import HISTORY_DAYS, aggregate_daily, histories
from daymark.operators.selectors import parse_selector
from daymark.plans.context import JobContext, JobResult, total
from daymark.session import materialize
from daymark.storage.warehouse import Table

_ASSESSMENT_SCHEMA = "business_date date, job_idx bigint, metric_id bigint, category string, weekly boolean, monthly boolean"
FEATURE_CLASSES = Table(
    "feature_classes",
    f"{_ASSESSMENT_SCHEMA}, quarterly boolean, noise_indicators int, rule string, reason string",
    key=("business_date", *SERIES_ID),
    partition=lambda: col("business_date"),
)
BACKTEST_CLASSES = Table(
    "backtest_classes",
    f"{_ASSESSMENT_SCHEMA}, model string, mape double, rmse_pct double, fallback_folds bigint",
    key=("business_date", *SERIES_ID, "model"),
    partition=lambda: col("business_date"),
)
FEATURE_VALUES = Table(
    "feature_values",
    "business_date date, job_idx bigint, metric_id bigint, feature string, value double, failed boolean, error string",
    key=("business_date", *SERIES_ID, "feature"),
    partition=lambda: col("business_date"),
)


def _store_classes(
    context: JobContext, table: Table, classes: DataFrame, *sum_cols: str
) -> JobResult:
    upserted = context.warehouse.upsert(
        table, classes.withColumn("business_date", lit(context.business_date))
    )
    category_counts = [
        count_if(col("category") == category).alias(category)
        for category in classification.CATEGORIES
    ]
    return JobResult(
        upserted,
        upserted.agg(*category_counts, *[total(name).alias(name) for name in sum_cols]),
    )


def classify_series(
    context: JobContext,
    selector: str | None = None,
    history_days: int = HISTORY_DAYS,
    quarterly: bool = True,
    unfilled: bool = False,
) -> JobResult:
    """Classify the selected series (default: all) by their features, returning each class with its reason.

    If ``quarterly`` is false, only weekly and monthly seasonality is considered. With ``unfilled``, seasonality,
    outliers and changepoints are detected on observed days only, and long memory does not improve the class.
    """
    series = histories(context.recent_points(history_days, selector))
    profiles = (
        classification.build_unfilled_profiles(series)
        if unfilled
        else classification.build_filled_profiles(series)
    )
    seasons = (
        tuple(classification.SEASON_LAGS) if quarterly else classification.SHORT_SEASONS
    )
    return _store_classes(
        context,
        FEATURE_CLASSES,
        classification.classify(profiles, seasons, trust_memory=not unfilled),
    )


def backtest_series(
    context: JobContext,
    selector: str | None = None,
    history_days: int = HISTORY_DAYS,
    folds: int = backtest.Folds.count,
    horizon: int = backtest.Folds.horizon,
) -> JobResult:
    """Classify the selected series (default: all) by walk-forward error, returning one row per series and model."""
    series = materialize(histories(context.recent_points(history_days, selector)))
    classes = backtest.classify_by_error(series, backtest.Folds(folds, horizon))
    return _store_classes(context, BACKTEST_CLASSES, classes, "fallback_folds")


def compute_features(
    context: JobContext,
    built_in: list[str] | None = None,
    custom: list[dict[str, object]] | None = None,
    selector: str | None = None,
    history_days: int | None = None,
) -> JobResult:
    """Compute named features for the selected series (default: all), returning one row per series and feature.

    Each ``custom`` entry has a "name", a "function" of a series' daily values (a callable or "module:function"), and
    optional "parameters". The report gives each feature's failure count and an example error.
    """
    try:
        features = [
            *(built_in or []),
            *(Feature(**definition) for definition in custom or []),
        ]
    except TypeError as error:
        raise ValueError(f"invalid feature: {error}") from error
    values = named_features(
        histories(context.recent_points(history_days, selector)), features
    )
    upserted = context.warehouse.upsert(
        FEATURE_VALUES, values.withColumn("business_date", lit(context.business_date))
    )
    failures_by_feature = map_from_entries(
        collect_list(struct("feature", struct("failures", "error")))
    )
    return JobResult(
        upserted.drop("business_date"),
        summarize_feature_failures(upserted).agg(failures_by_feature.alias("features")),
    )


def assess_series(
    context: JobContext, selector: str | None = None, history_days: int | None = None
) -> JobResult:
    """Assess the selected series (default: all) over ``history_days`` or their full history, one wide row each."""
    series = materialize(histories(context.recent_points(history_days, selector)))
    return JobResult(
        assessments(series, context.table("metric_catalog")),
        series.agg(count("*").alias("series")),
    )


def compare_sets(
    context: JobContext,
    sets: dict[str, dict[str, object]] | None = None,
    selector: str | None = None,
    history_days: int = HISTORY_DAYS,
    horizon: int = forecasting.HORIZON,
) -> JobResult:
    """Forecast the selected series (default: all) with each named parameter set and summarize each forecast.

    A set holds the same options as a configuration's ``model_params`` and ``fit_params``. Defaults to five presets.
    """
    points = context.recent_points(history_days, selector)
    daily_values = aggregate_daily(
        points.filter(
            col("metric_timestamp") < lit(start_of_day(context.business_date + DAY))
        )
    )
    parameter_sets = forecast_configs.build_parameter_sets(
        context.spark, sets or forecast_configs.PARAMETER_SETS
    )
    fits = materialize(
        forecasting.fit_parameter_sets(
            forecast_configs.with_model(parameter_sets), daily_values, horizon
        )
    )
    forecast_stats = forecasting.with_forecast_stats(fits).select(
        *SERIES_ID,
        "parameter_set",
        "model.changepoint_prior_scale",
        "model.seasonality_prior_scale",
        "model.seasonality_mode",
        "yhat_mean",
        "yhat_std",
        "lower_mean",
        "upper_mean",
        "uncertainty_width",
    )
    report = fits.agg(
        count_if(forecasting.is_fitted()).alias("forecasts"),
        count("fit.error").alias("failed_fits"),
    )
    return JobResult(forecast_stats, report)


def draft_config(
    context: JobContext,
    parameter_set: str,
    job_id: str,
    selector: str,
    sets: dict[str, dict[str, object]] | None = None,
) -> JobResult:
    """Build an enabled configuration from a parameter set, as one row that can be appended to ``forecast_configs``."""
    sets = sets or forecast_configs.PARAMETER_SETS
    configs = context.table("forecast_configs")
    if parameter_set not in sets:
        raise ValueError(
            f"unknown parameter set {parameter_set}; expected one of {', '.join(sets)}"
        )
    parse_selector(context.spark, selector)
    values = {
        "job_id": job_id,
        "selection_value": selector,
        "enabled": True,
        "notes": f"parameter set {parameter_set}",
    }
    values |= {
        "created_at": context.now,
        "updated_at": context.now,
        **forecast_configs.DEFAULT_SETTINGS,
    }
    config = (
        forecast_configs.build_parameter_sets(
            context.spark, {parameter_set: sets[parameter_set]}
        )
        .withColumns({name: lit(value) for name, value in values.items()})
        .withColumn("config_id", max_id_or_zero(configs, "config_id") + 1)
        .to(configs.schema)
    )
    return JobResult(
        config,
        config.select(
            "config_id", "job_id", "selection_value", "model_params", "fit_params"
        ),
    )
