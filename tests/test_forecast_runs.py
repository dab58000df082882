"""Forecast runs account for every config, model and series, and isolate failures from one another."""

import json
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from daymark.operators import backtest
from daymark.operators.daily import histories
from daymark.plans import assess, forecast
from tests.builders import (
    INF,
    NAN,
    at,
    make_daily_points,
    entry,
    make_forecast_config,
    make_df,
    make_selector_run,
    collect_tuples,
)
from tests.comparison import run_sql

SERIES_KEY = ["job_idx", "metric_id"]
SEASONAL_VALUES = [100 + 20 * np.sin(2 * np.pi * day / 7) for day in range(200)]


def test_each_enabled_config_gets_an_independent_run_record(job_context):
    configs = [
        make_forecast_config(1, "sales", fit_params='{"iterations": 800}'),
        make_forecast_config(
            2, '{unit=""}', history_days=2**31 - 1, history_offset_days=1
        ),
        make_forecast_config(
            3, '{unit=""}', model_params='{"interval_width": 0.9999999999999999}'
        ),
        make_forecast_config(4, '{unit=""}', forecast_horizon_days=999_999_999),
        make_forecast_config(5, '{unit=~"(a|b|/)*"}'),
        make_forecast_config(6, "{unit="),
        make_forecast_config(7, "sales", enabled=False),
    ]
    catalog = [
        entry(1, 1),
        entry(1, 2, unit="nan"),
        entry(1, 3, unit="old"),
        entry(1, 4, unit="ab/" * 100_000),
    ]
    points = (
        make_daily_points(1, SEASONAL_VALUES)
        + make_daily_points(2, [NAN])
        + make_daily_points(3, SEASONAL_VALUES, last=date(2020, 1, 1))
    )
    context = job_context(
        forecast_configs=configs,
        metric_catalog=catalog,
        metric_points=points,
        selector_runs=[make_selector_run(10, "sales")],
    )
    result = forecast.forecast_configured(context, forecast_types={"expected": "yhat"})
    assert collect_tuples(result.rows.groupBy("config_id").count()) == [
        (1, 20),
        (2, 20),
        (3, 20),
    ]
    runs_df = context.run_log().runs().dropna(subset="duration_seconds")
    assert collect_tuples(
        runs_df,
        "config_id",
        "run_id",
        "series_count",
        "success_count",
        "failed_count",
        "status",
    ) == [
        (1, 11, 2, 1, 1, "partial"),
        (2, 12, 1, 1, 0, "completed"),
        (3, 13, 1, 1, 0, "completed"),
        (4, 14, 1, 0, 1, "failed"),
        (5, 15, 0, 0, 0, "failed"),
        (6, 16, 0, 0, 0, "completed"),
    ]
    settings = collect_tuples(
        runs_df,
        "config_id",
        "business_date",
        "fit_params",
        "history_days",
        "min_history_points",
    )
    assert settings[0] == (1, date(2026, 3, 18), '{"iterations": 800}', 365, 30)
    assert collect_tuples(
        context.facts().catalog().where("job_idx = 2"), "metric_labels"
    ) == [('{"forecast_type":"expected"}',)]


def test_run_success_counts_match_forecast_series(result_of):
    forecasts = (
        result_of("forecast_configured_series", "small")
        .to_pandas()
        .drop_duplicates(["config_id", *SERIES_KEY])
    )
    records = (
        result_of("forecast_run_records", "small").to_pandas().set_index("config_id")
    )
    assert set(records.index) == set(
        result_of("resolve_forecast_configs", "small")["config_id"].to_pylist()
    )
    successes = records["success_count"]
    assert (
        successes[successes > 0].to_dict()
        == forecasts["config_id"].value_counts().to_dict()
    )


def test_most_configured_forecasts_start_within_range_of_last_30_values(
    result_of, folders
):
    starts = (
        result_of("forecast_configured_series", "medium").to_pandas().sort_values("day")
    )
    starts = starts.drop_duplicates(["config_id", *SERIES_KEY]).rename(
        columns={"day": "start"}
    )
    weekdays_sql = """SELECT *, metric_timestamp::DATE AS day FROM metric_points
        WHERE isodow(day) < 6 AND isfinite(metric_value)"""
    history = (
        starts.merge(run_sql(weekdays_sql, folders["medium"]).to_pandas())
        .query("day < start")
        .sort_values("day")
    )
    recent = (
        history.drop_duplicates(["config_id", *SERIES_KEY, "day"])
        .groupby(["config_id", *SERIES_KEY])
        .tail(30)
    )
    ranges = (
        recent.groupby(["config_id", *SERIES_KEY, "yhat"])["metric_value"]
        .agg(["min", "max"])
        .reset_index()
    )
    assert (
        len(ranges) >= 100
        and ranges["yhat"].between(ranges["min"], ranges["max"]).mean() >= 0.75
    )


def test_trend_model_extrapolates_linear_series_in_every_fold(spark):
    histories_df = histories(
        make_df(spark, "metric_points", make_daily_points(1, range(1000, 1400, 2)))
    )
    rows = collect_tuples(
        backtest.fold_predictions(histories_df, models=["trend"]),
        "actual",
        "predicted",
        "fallback",
    )
    assert len(rows) == 5 * 14 and all(
        abs(actual - predicted) < 0.02 * 400 and not used_fallback
        for actual, predicted, used_fallback in rows
    )


def test_failed_fit_is_counted_as_fallback(job_context):
    context = job_context(metric_points=make_daily_points(1, [1.7e308, -1.7e308] * 70))
    assert collect_tuples(
        assess.backtest_series(context).rows.where("model = 'arima'"), "fallback_folds"
    ) == [(5,)]


def test_arima_uses_specified_order(job_context):
    context = job_context(metric_points=make_daily_points(1, SEASONAL_VALUES))
    result = forecast.forecast_with_arima(context, order=[0, 1, 0], dry_run=True)
    assert (
        collect_tuples(result.rows.select("yhat").distinct())
        == [(SEASONAL_VALUES[-1],)]
        and result.counters()["unconverged"] == 0
    )


def test_assessments_match_hand_computed_values(job_context):
    yearly = 100 + 50 * np.sin(2 * np.pi * np.arange(800) / 365.25)
    values = {
        1: [-4] * 130,
        2: [1, 3] * 42,
        3: [5] * 83,
        4: [*SEASONAL_VALUES, INF],
        5: yearly,
        6: yearly[:729],
        7: [NAN],
    }
    points = [
        point
        for metric_id, series in values.items()
        for point in make_daily_points(metric_id, series)
    ]
    context = job_context(
        metric_points=points,
        metric_catalog=[entry(1, metric_id, unit="a") for metric_id in range(1, 9)],
    )
    rows = assess.assess_series(context).rows.orderBy("metric_id").collect()
    assert [row.seasonality for row in rows] == [
        "None",
        "weekly, monthly",
        "None",
        "None",
        "weekly, monthly, yearly",
        "weekly, monthly",
        "None",
    ]
    unscored = (None, None, None, None, 0, "Not Suitable") * 2
    assert tuple(rows[0])[2:10] == ("sales", '{"unit":"a"}', 130, -4, 0, 0, False, None)
    assert tuple(rows[0])[14:] == (0, 0, 0, 0, 5, "Not Suitable") * 2
    assert (
        tuple(rows[1])[4:8] == pytest.approx((84, 2, 1, 0.5))
        and tuple(rows[1])[14:] == unscored
    )
    for row, count in ((rows[2], 83), (rows[3], 200), (rows[6], 0)):
        assert tuple(row)[4:] == (
            count,
            None,
            None,
            None,
            False,
            None,
            False,
            False,
            False,
            "None",
            *unscored,
        )
    assert (rows[4].arima_folds, rows[4].arima_category) == (5, "Predictable")


def test_assessments_match_backtest_for_series_started_within_last_year(
    result_of, folders
):
    recent_series_sql = "SELECT job_idx, metric_id FROM metric_points GROUP BY ALL HAVING min(metric_timestamp) >= '2025-03-18'"
    rows = (
        result_of("series_assessment", "medium")
        .to_pandas()
        .merge(run_sql(recent_series_sql, folders["medium"]).to_pandas())
    )
    for model, classes in (
        result_of("classify_by_backtest", "medium").to_pandas().groupby("model")
    ):
        joined = rows.merge(classes, on=SERIES_KEY)
        assert (
            joined["scored"].any()
            and (joined[f"{model}_category"] == joined["category"]).all()
        )
        np.testing.assert_allclose(joined[f"{model}_mape"], joined["mape"], rtol=1e-9)


def test_parameter_sets_produce_distinct_plausible_forecasts(result_of):
    rows = result_of("compare_parameter_sets", "medium").to_pandas()
    assert (
        np.isfinite(rows.select_dtypes("number")).all(axis=None)
        and (rows.groupby(SERIES_KEY).size() == 5).all()
    )
    assert rows["yhat_mean"].between(rows["lower_mean"], rows["upper_mean"]).all()
    training = result_of("business_day_training_frame", "medium").to_pandas()
    training = training[training["day"].between(date(2025, 3, 18), date(2026, 3, 18))]
    training = training.groupby(SERIES_KEY)["y"].agg(["min", "max"])
    means = (
        rows.pivot(index=SERIES_KEY, columns="parameter_set", values="yhat_mean")
        .join(training)
        .query("min < max")
    )
    assert means["default"].between(means["min"], means["max"]).mean() > 0.6
    assert (means["rigid_trend"] != means["flexible_trend"]).mean() > 0.9


def test_config_drafted_from_parameter_set_reproduces_its_forecast(job_context):
    points = make_daily_points(1, SEASONAL_VALUES) + make_daily_points(2, [0.1] * 60)
    parameter_sets = {"mine": {"interval_width": 0.5, "iterations": 9}}
    context = job_context(
        metric_points=points,
        metric_catalog=[entry(1, 1)],
        forecast_configs=[make_forecast_config(4, "other")],
    )
    stats = collect_tuples(
        assess.compare_sets(context, parameter_sets).rows,
        "metric_id",
        "yhat_mean",
        "yhat_std",
        "upper_mean",
    )
    assert stats[1] == (2, pytest.approx(0.1), 0, pytest.approx(0.1))
    config = collect_tuples(
        assess.draft_config(context, "mine", "nightly", "sales", parameter_sets).rows
    )
    assert config[0][:5] == (
        5,
        "nightly",
        "sales",
        '{"interval_width": 0.5}',
        '{"iterations": 9}',
    )
    forecasts = forecast.forecast_configured(
        job_context(forecast_configs=config)
    ).rows.toPandas()
    assert stats[0] == pytest.approx(
        (
            1,
            forecasts["yhat"].mean(),
            forecasts["yhat"].std(),
            forecasts["yhat_upper"].mean(),
        )
    )
