"""Tests for sampling and forecasting on each config's step grid, and for applied and ignored model settings."""

import json
from datetime import date

import numpy as np
import pytest

from daymark.clock import HOUR
from daymark.plans import forecast
from tests.builders import (
    INF,
    NAN,
    at,
    make_daily_points,
    entry,
    make_forecast_config,
    collect_tuples,
)


def test_daily_seasonality_is_captured_with_12_hour_steps_but_not_24_hour_steps(
    job_context,
):
    twice_daily_points = [
        (1, 1, at("03-18 12:00") - 12 * offset * HOUR, 10 if offset % 2 else 30, 1)
        for offset in range(740)
    ]
    step_hours = {1: 12, 2: 24, 3: 12, 4: 0}
    configs = [
        make_forecast_config(
            config_id,
            "sales",
            history_step_hours=step_hours[config_id],
            forecast_horizon_days=3,
        )
        for config_id in step_hours
    ]
    configs[2]["model_params"] = '{"daily_seasonality": false}'
    tables = {
        "forecast_configs": configs,
        "metric_catalog": [entry(1, 1)],
        "metric_points": twice_daily_points,
    }
    forecast_df = forecast.forecast_configured(
        job_context(**tables), on_step_grid=True
    ).rows

    def build_expected_rows(config_id, observed_steps, last_value, levels):
        steps = [
            (at(f"{day} {time}"), level)
            for day in ("03-19", "03-20", "03-23")
            for time, level in levels.items()
        ]
        return [
            (config_id, step, observed_steps, last_value, pytest.approx(level, abs=1))
            for step, level in steps
        ]

    forecasts = collect_tuples(
        forecast_df, "config_id", "step", "observed_steps", "last_value", "yhat"
    )
    assert forecasts[:9] == build_expected_rows(
        1, 524, 30, {"00:00": 10, "12:00": 30}
    ) + build_expected_rows(2, 262, 10, {"00:00": 10})
    assert [row[0] for row in forecasts[9:]] == [3] * 6 and abs(
        forecasts[10][-1] - forecasts[9][-1]
    ) < 10

    forecast.forecast_configured(context := job_context(), on_step_grid=True)
    published_df = context.facts().points().where("job_idx = 2")
    assert collect_tuples(published_df.groupBy("metric_timestamp").count()) == [
        (row[1], 3) for row in forecasts[:6]
    ]
    assert collect_tuples(
        context.run_log().runs().where("run_id > 4"),
        "config_id",
        "history_step_hours",
        "success_count",
    ) == [
        (1, 12, 1),
        (2, 24, 1),
        (3, 12, 1),
        (4, 0, 0),
    ]


def test_each_step_samples_latest_point_since_previous_step(job_context):
    # Starting at 00:00 on Thursday, 36-hour steps fall on Friday noon, Sunday, Monday noon and Wednesday.
    values_by_time = {
        "03-10 12:00": INF,
        "03-10 12:01": 5,
        "03-13 11:00": INF,
        "03-13 12:00": 5,
        "03-14": 9,
        "03-17": 5,
    }
    points = [
        (1, 1, at(time), value, 1)
        for time, value in {**values_by_time, "03-18": NAN, "03-18 00:01": 9}.items()
    ]
    points += make_daily_points(2, [1, 1, 1, 1, 1, 1, INF]) + make_daily_points(
        3, [1, 1]
    )
    settings = {
        "history_days": 6,
        "history_step_hours": 36,
        "forecast_horizon_days": 4,
        "min_history_points": 3,
    }
    context = job_context(
        forecast_configs=[make_forecast_config(1, "sales", **settings)],
        metric_catalog=[
            entry(1, metric_id, unit=str(metric_id)) for metric_id in (1, 2, 3)
        ],
        metric_points=points,
    )
    result = forecast.forecast_configured(context, on_step_grid=True)
    assert collect_tuples(
        result.rows, "metric_id", "step", "observed_steps", "yhat"
    ) == [
        (1, at("03-19 12:00"), 3, 5),
        (1, at("03-24"), 3, 5),
    ]
    assert result.counters()["failed_series"] == 2


def test_applies_growth_and_changepoints_and_logs_ignored_settings(job_context):
    model_params = [
        {},
        {"growth": "flat"},
        {"growth": "logistic", "cap": 310},
        {"changepoints": []},
        {
            "changepoints": ["2025-12-07", "1999-01-01"],
            "changepoint_prior_scale": 5,
            "holidays": [],
            "mcmc_samples": 9,
        },
    ]
    configs = [
        make_forecast_config(config_id, "sales", model_params=json.dumps(params))
        for config_id, params in enumerate(model_params)
    ]
    configs[4]["fit_params"] = '{"algorithm": "Newton", "iterations": 50}'
    flat_then_rising = [100] * 100 + list(range(102, 302, 2))
    context = job_context(
        forecast_configs=configs,
        metric_catalog=[entry(1, 1)],
        metric_points=make_daily_points(1, flat_then_rising),
    )
    forecast_df = forecast.forecast_configured(context).rows
    last_day_forecasts = dict(
        collect_tuples(
            forecast_df.where(forecast_df.day == date(2026, 4, 14)), "config_id", "yhat"
        )
    )
    (
        default_yhat,
        flat_yhat,
        logistic_yhat,
        no_changepoints_yhat,
        explicit_changepoints_yhat,
    ) = last_day_forecasts.values()
    assert (default_yhat, flat_yhat, explicit_changepoints_yhat) == (
        pytest.approx(356, abs=3),
        pytest.approx(150, abs=5),
        pytest.approx(356, abs=0.01),
    )
    assert 280 < logistic_yhat < 315 and no_changepoints_yhat < 290
    ignored_settings = collect_tuples(
        context.run_log().runs(), "config_id", "ignored_settings"
    )
    assert ignored_settings == [
        (0, []),
        (1, []),
        (2, []),
        (3, []),
        (4, ["algorithm", "holidays", "mcmc_samples"]),
    ]


def test_most_step_grid_forecasts_stay_within_historical_range(result_of):
    forecasts = result_of("forecast_on_step_grid", "medium").to_pandas()
    join_keys = ["job_idx", "metric_id"]
    series_stats = result_of("series_basic_stats", "medium").to_pandas()
    forecasts = forecasts.merge(series_stats, on=join_keys)
    assert np.isfinite(forecasts[["yhat_lower", "yhat_upper"]]).all(axis=None)
    assert (
        forecasts["yhat"]
        .between(forecasts["yhat_lower"], forecasts["yhat_upper"])
        .all()
    )
    in_range_ratio = (
        forecasts["yhat"]
        .between(forecasts["min_value"], forecasts["max_value"])
        .groupby(forecasts["history_step_hours"])
        .mean()
    )
    assert list(in_range_ratio.index) == [12, 24] and in_range_ratio.min() >= 0.75
