"""Tests that slicing a forecast horizon of any length does not change its dates, values or counters."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from daymark.clock import HOUR
from daymark.operators import forecast_configs, forecasting, step_grid
from daymark.operators.forecast_checks import compare_with_actuals
from daymark.plans import forecast
from tests.builders import (
    NOW,
    YESTERDAY,
    at,
    make_daily_points,
    entry,
    make_forecast_config,
    collect_tuples,
)


def _weekdays_after(day, count):
    return np.busday_offset(day, np.arange(1, count + 1), roll="backward").tolist()


def _runs_and_selection(context):
    runs_df = forecast_configs.resolve_enabled_configs(
        context.table("forecast_configs"), NOW
    ).withColumn("run_id", lit(1))
    return runs_df, forecast.select_config_series(context, runs_df)


def test_century_long_horizon_is_fully_forecast_in_bounded_slices(job_context):
    saturday = date(2026, 3, 14)
    context = job_context(
        forecast_configs=[
            make_forecast_config(1, "sales", forecast_horizon_days=27_000)
        ],
        metric_catalog=[entry(1, 1), entry(1, 2, unit="short")],
        metric_points=make_daily_points(1, [5] * 60, last=saturday)
        + make_daily_points(2, [1, 2]),
    )
    fits_df = forecast.issue_daily(context, *_runs_and_selection(context))
    expected_days = _weekdays_after(saturday, 27_000)
    assert collect_tuples(forecasting.forecast_days(fits_df), "day", "yhat") == [
        (day, 5) for day in expected_days
    ]
    assert collect_tuples(
        fits_df.groupBy("metric_id").agg(F.count("*"), F.max(size("future")))
    ) == [(1, 52, 520), (2, 1, 0)]
    comparison_df = compare_with_actuals(
        context.warehouse.read(forecast.ISSUED_FORECASTS),
        context.table("metric_points"),
        expected_days[599],
    )
    assert collect_tuples(comparison_df, "days_ahead", "day") == list(
        enumerate(expected_days[:600], 1)
    )


def test_sliced_step_forecast_matches_unsliced_steps_and_intervals(
    job_context, monkeypatch
):
    noise = np.random.default_rng(0).normal(size=400)
    points = [
        (1, 1, at("03-18") - 12 * lag * HOUR, 500 - lag + noise[lag], 1)
        for lag in range(400)
    ]
    settings = {"forecast_horizon_days": 11, "min_history_points": 10}
    configs = [
        make_forecast_config(hours, "sales", history_step_hours=hours, **settings)
        for hours in (7, 24, 100)
    ]
    context = job_context(
        forecast_configs=configs, metric_catalog=[entry(1, 1)], metric_points=points
    )
    runs_df, selection_df = _runs_and_selection(context)
    steps_df = step_grid.observed_steps(
        runs_df, selection_df, context.table("metric_points")
    )

    def collect_forecasts():
        return collect_tuples(
            forecasting.forecast_steps(step_grid.fit_step_models(runs_df, steps_df)),
            "config_id",
            "step",
            "yhat_upper",
        )

    unsliced = collect_forecasts()
    monkeypatch.setattr(forecasting, "SLICE_VALUES", 2)
    assert {row[0] for row in unsliced} == {7, 24, 100}
    assert collect_forecasts() == [
        (config_id, step, pytest.approx(upper)) for config_id, step, upper in unsliced
    ]


def test_series_is_counted_once_regardless_of_slice_count(job_context, monkeypatch):
    monkeypatch.setattr(forecasting, "SLICE_VALUES", 6)
    context = job_context(
        forecast_configs=[
            make_forecast_config(1, "sales", fit_params='{"iterations": 1}')
        ],
        metric_catalog=[entry(1, 1), entry(1, 2, unit="short")],
        metric_points=make_daily_points(
            1, [abs(day - 60) + day % 3 for day in range(120)]
        )
        + make_daily_points(2, [1, 2]),
    )
    result = forecast.forecast_configured(context)
    assert collect_tuples(result.rows, "day") == [
        (day,) for day in _weekdays_after(YESTERDAY, 20)
    ]
    counters = collect_tuples(
        result.report,
        "series_processed",
        "failed_series",
        "points_written",
        "unconverged",
    )
    assert counters == [(1, 1, 60, 1)]
