"""Tests that the models recover the parameters of synthetic series and match naive reference implementations."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from daymark.models.arima import forecast_arima, forecast_by_order
from daymark.models.breaks import find_breaks
from daymark.models.trend import forecast_trend
from daymark.models.udf import apply_per_series
from tests.builders import make_df

WEEKLY_PATTERN = np.array([100.0, 110, 125, 130, 120, 40, 20])


def test_forecasts_linear_trend_with_weekly_seasonality():
    days = np.array([day for day in range(400) if day % 7 < 5])
    values = 50 + 0.4 * days + WEEKLY_PATTERN[days % 7]
    forecast = forecast_trend(days[:261], values[:261], days[261:], seasons=["weekly"])
    np.testing.assert_allclose(
        forecast["yhat"], values[261:], atol=0.002 * np.ptp(values)
    )


@pytest.mark.parametrize("cap", [None, 400.0])
def test_forecasts_multiplicative_seasonality(cap):
    days = np.arange(395)
    values = (1 + days / 500) * WEEKLY_PATTERN[days % 7]
    forecast = forecast_trend(
        days[:365],
        values[:365],
        days[365:],
        seasons=["weekly"],
        multiplicative=True,
        cap=cap,
    )
    np.testing.assert_allclose(forecast["yhat"], values[365:], rtol=0.01)


@pytest.mark.parametrize("slope", [-1.0, 1.0])
def test_saturating_trend_is_monotonic_and_bounded(slope):
    days = np.arange(300)
    values = 101 + slope * days[:100]
    forecast = forecast_trend(
        days[:100], values, days[100:], flexibility=0.5, cap=1.5 * values.max()
    )
    assert (slope * np.diff(forecast["yhat"]) > 0).all()
    assert (
        forecast["yhat_lower"].min() >= 0
        and forecast["yhat"].max() <= 1.5 * values.max()
    )


def test_higher_flexibility_fits_slope_change_with_lower_rmse():
    days = np.arange(200)
    values = (
        50 + 3 * np.maximum(days - 100, 0) + np.random.default_rng(0).normal(0, 2, 200)
    )
    low_flex_rmse, high_flex_rmse = (
        forecast_trend(days, values, days[-1:] + 1, flexibility, cap=600)["fit_rmse"]
        for flexibility in (0.1, 1.0)
    )
    assert high_flex_rmse < low_flex_rmse


@pytest.mark.parametrize("cap", [None, 600.0])
def test_trend_fit_reports_convergence(cap):
    days = np.arange(200)
    values = (
        50 + 3 * np.maximum(days - 100, 0) + np.random.default_rng(0).normal(0, 2, 200)
    )
    fits = [
        forecast_trend(days, values, days[-1:] + 1, cap=cap, iterations=count)
        for count in (1, 800)
    ]
    assert [fit["converged"] for fit in fits] == [False, True] and fits[1][
        "fit_rmse"
    ] < 1.01 * fits[0]["fit_rmse"]


def test_short_history_uses_all_requested_changepoints():
    days = np.arange(31)
    fits = [
        forecast_trend(
            days, days % 4 * 1.0, days[-1:] + 1, 1e3, changepoint_count=count
        )
        for count in (10, 27)
    ]
    assert fits[1]["fit_rmse"] < fits[0]["fit_rmse"] / 2


def test_trend_changes_slope_at_explicit_changepoints():
    days = np.arange(220)
    values = 10 + 2.0 * np.maximum(days - 195, 0)
    forecast = forecast_trend(
        days[:200], values[:200], days[200:], flexibility=1.0, changepoints=[195]
    )
    np.testing.assert_allclose(forecast["yhat"], values[200:], rtol=0.01)


def test_prediction_intervals_match_nominal_coverage_on_holdout():
    rng = np.random.default_rng(1)
    days = np.arange(220)
    hits_by_model = {"trend": [], "arima": []}
    for _ in range(60):
        linear_trend = 100 + 0.1 * days + rng.normal(0, 3, 220)
        random_walk = np.cumsum(rng.normal(0, 1, 220))
        forecasts = forecast_trend(
            days[:200], linear_trend[:200], days[200:]
        ), forecast_arima(random_walk[:200], 20)
        for hits, values, forecast in zip(
            hits_by_model.values(), (linear_trend, random_walk), forecasts
        ):
            hits.extend(
                (forecast["yhat_lower"] <= values[200:])
                & (values[200:] <= forecast["yhat_upper"])
            )
    assert np.mean(hits_by_model["trend"]) == pytest.approx(0.8, abs=0.07)
    assert np.mean(hits_by_model["arima"]) == pytest.approx(0.95, abs=0.05)


def _simulate_arima_series(ar, ma, count):
    innovations = np.random.default_rng(2).normal(size=count)
    diffs = np.zeros(count)
    for t in range(1, count):
        diffs[t] = ar * diffs[t - 1] + innovations[t] + ma * innovations[t - 1]
    return np.cumsum(diffs)


@pytest.mark.parametrize(("ar", "ma"), [(0.6, 0.3), (-0.5, -0.4), (0.2, -0.8)])
def test_arima_recovers_coefficients(ar, ma):
    fit = forecast_arima(_simulate_arima_series(ar, ma, 2000), 20)
    assert (fit["ar"], fit["ma"]) == pytest.approx((ar, ma), abs=0.1)


def test_general_arima_matches_specialized_fit_for_default_order():
    values = _simulate_arima_series(0.6, 0.3, 300)
    default_fit = forecast_arima(values, 20)
    general_fit = forecast_by_order(values, 20, (1, 1, 1))
    assert general_fit["converged"]
    for field in ("yhat", "yhat_upper"):
        np.testing.assert_allclose(
            general_fit[field] - values[-1],
            default_fit[field] - values[-1],
            rtol=0.02,
            atol=0.02,
        )


def test_custom_arima_orders_forecast_mean_linear_trend_and_sinusoid():
    steps = np.arange(205)
    assert forecast_by_order(np.array([1.0, 3] * 20), 2, (0, 0, 0))[
        "yhat"
    ].tolist() == [2, 2]
    assert forecast_by_order(3.0 * steps[:200], 2, (0, 2, 1))["yhat"].tolist() == [
        600,
        603,
    ]
    sinusoid = 50 + 10 * np.sin(2 * np.pi * steps / 5)
    np.testing.assert_allclose(
        forecast_by_order(sinusoid[:200], 5, (2, 0, 0))["yhat"],
        sinusoid[200:],
        atol=0.3,
    )


def test_arima_matches_reference_recursion():
    values = _simulate_arima_series(0.5, -0.9, 80)

    def compute_residuals(ar, ma):
        residuals, prev_diff = [0.0], 0.0
        for diff in np.diff(values):
            residuals.append(diff - ar * prev_diff - ma * residuals[-1])
            prev_diff = diff
        return np.array(residuals[1:])

    fit = forecast_arima(values, 3)
    grid = np.linspace(-0.95, 0.95, 39)
    fit_residuals = compute_residuals(fit["ar"], fit["ma"])
    assert (
        fit_residuals @ fit_residuals
        <= min(np.square(compute_residuals(ar, ma)).sum() for ar in grid for ma in grid)
        + 1e-9
    )
    assert fit["yhat"][0] == pytest.approx(
        values[-1]
        + fit["ar"] * (values[-1] - values[-2])
        + fit["ma"] * fit_residuals[-1]
    )
    assert fit["yhat_upper"][0] - fit["yhat"][0] == pytest.approx(
        1.959964 * np.sqrt(np.mean(fit_residuals**2))
    )


@pytest.mark.parametrize(
    ("length", "jump"), [(100, 45), (150, 50), (365, 300), (100, 12)]
)
def test_level_shift_is_detected_on_exact_day(length, jump):
    days = np.arange(length)
    values = (
        100
        + 0.5 * days
        + 80.0 * (days >= jump)
        + np.random.default_rng(3).normal(0, 1, length)
    )
    assert list(find_breaks(values)["steps"]) == [jump]


def test_linear_series_has_no_structural_breaks():
    assert len(find_breaks(1000 + 0.1 * np.arange(300))["starts"]) == 0


def test_failed_series_does_not_affect_other_series(spark):
    def invert(values):
        return {"inverse": np.linalg.inv(np.diag(values)).diagonal()}

    series_df = make_df(
        spark, "values array<double>", zip([[2.0], [0.0], [1e-320], [], None])
    ).coalesce(1)
    result_df = series_df.select(
        apply_per_series(invert, "inverse array<double>", values=col("values"))[
            "inverse"
        ]
    )
    assert [inverse for inverse, in result_df.collect()] == [
        [0.5],
        None,
        None,
        None,
        None,
    ]
