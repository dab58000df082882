"""Tests for comparing stored forecasts with actuals and for prediction intervals from simulated paths."""

from datetime import date

import numpy as np

from daymark.models.arima import simulate_paths
from daymark.operators import forecasting
from daymark.plans import forecast
from daymark.plans.check_forecasts import (
    FLAGGED_DAYS,
    FORECAST_ACCURACY,
    check_forecasts,
    of_date,
)
from tests.builders import (
    NAN,
    at,
    make_daily_points,
    entry,
    make_forecast_config,
    collect_tuples,
)

ISSUED_ON = date(2026, 3, 11)


def test_verdicts_match_expected_values_and_rerun_does_not_refit(
    job_context, monkeypatch
):
    actuals = [
        (1, 1, at(time), value, 1)
        for time, value in {"03-12": 5, "03-13": 0, "03-13 01:00": 8}.items()
    ]
    context = job_context(
        forecast_configs=[
            make_forecast_config(1, "sales"),
            make_forecast_config(2, "nothing"),
        ],
        metric_catalog=[entry(1, 1, env="prod")],
        metric_points=make_daily_points(1, [5] * 60, last=ISSUED_ON)
        + actuals
        + make_daily_points(1, [2, NAN]),
    )
    expected = [(1, 5, 0, "inside"), (2, 8, 3, "above"), (3, 2, -3, "below")]
    expected += [(days_ahead, None, None, "missing") for days_ahead in (4, 5)]
    for _ in range(2):
        result = check_forecasts(context, ISSUED_ON)
        assert (
            collect_tuples(result.rows, "days_ahead", "actual", "error", "verdict")
            == expected
        )
        flagged_df = context.warehouse.read(of_date(FLAGGED_DAYS, ISSUED_ON))
        accuracy_df = context.warehouse.read(of_date(FORECAST_ACCURACY, ISSUED_ON))
        assert (
            collect_tuples(flagged_df, "job", "labels")
            == [("shop", '{"env":"prod"}')] * 4
        )
        assert collect_tuples(accuracy_df) == [
            (1, 1, 1, 1, 2, 1 / 3, 2, 2),
            (2, 0, 0, 0, 0, None, None, None),
        ]
        monkeypatch.delattr(forecasting, "configured_fits", raising=False)
        context = job_context()
    assert result.counters() == {"inside": 1, "above": 1, "below": 1, "missing": 2}


def test_flagged_days_join_catalog_without_broadcast(job_context, many_partitions):
    context = job_context(
        forecast_configs=[make_forecast_config(1, "sales")],
        metric_catalog=[entry(1, 1, env="prod")],
        metric_points=make_daily_points(1, [5] * 60, last=ISSUED_ON)
        + make_daily_points(1, [5, 8]),
    )
    assert check_forecasts(context, ISSUED_ON).counters() == {
        "inside": 1,
        "above": 1,
        "below": 0,
        "missing": 3,
    }
    flagged_df = context.warehouse.read(of_date(FLAGGED_DAYS, ISSUED_ON))
    assert collect_tuples(flagged_df, "job", "verdict") == [
        ("shop", "above"),
        *[("shop", "missing")] * 3,
    ]


def test_stored_forecast_intervals_cover_most_actuals_of_noisy_linear_series(
    job_context, monkeypatch
):
    rng = np.random.default_rng(0)
    metric_ids = range(100)
    series = [
        50 + rng.normal(0, 0.1) * np.arange(393) + rng.normal(0, 3, 393)
        for _ in metric_ids
    ]
    past_context = job_context(
        at("02-18 09:00"),
        forecast_configs=[make_forecast_config(1, "sales")],
        metric_catalog=[
            entry(1, metric_id, unit=str(metric_id)) for metric_id in metric_ids
        ],
        metric_points=[
            point
            for metric_id in metric_ids
            for point in make_daily_points(metric_id, series[metric_id])
        ],
    )
    forecast.forecast_configured(past_context)
    monkeypatch.delattr(forecasting, "configured_fits")
    counters = check_forecasts(job_context(), past_context.business_date).counters()
    assert counters["missing"] == 100 and 0.7 < counters["inside"] / 1900 < 0.9


def test_simulated_intervals_cover_random_walks_and_reflect_residual_skew():
    rng = np.random.default_rng(0)
    covered = {"day": [], "total": []}
    right_skewed = []
    for trial in range(200):
        walk = np.cumsum(rng.exponential(size=281) - 1)
        bands = simulate_paths(walk[:261], 20, 100, [0, trial], 0.95)
        for measure, actual in (("day", walk[261:]), ("total", walk[261:].cumsum())):
            covered[measure] += list(
                (bands[f"{measure}_lower"] <= actual)
                & (actual <= bands[f"{measure}_upper"])
            )
        right_skewed.append(
            bands["day_upper"][0] + bands["day_lower"][0] > 2 * bands["day_median"][0]
        )
    assert (
        all(0.85 < np.mean(flags) < 0.98 for flags in covered.values())
        and np.mean(right_skewed) > 0.95
    )


def test_simulated_paths_depend_on_seed_but_not_on_other_series(job_context):
    def run_simulation(context, **options):
        result = forecast.simulate_paths(context, horizon=3, **options)
        return collect_tuples(result.rows.drop("job_idx", "day")), result.counters()

    baseline, _ = run_simulation(
        job_context(
            metric_points=make_daily_points(1, np.random.default_rng(1).normal(size=90))
        )
    )
    other_points = (
        make_daily_points(2, [4] * 90)
        + make_daily_points(3, [1.7e308, -1.7e308] * 45)
        + make_daily_points(4, [1, 2, 3])
    )
    combined, counters = run_simulation(job_context(metric_points=other_points))
    assert combined == baseline + [
        (2, days_ahead, 4, 4, 4, *[4 * days_ahead] * 3) for days_ahead in (1, 2, 3)
    ]
    assert counters == {"simulated": 2, "failed": 1, "status": "partial_success"}
    assert (
        baseline[0][2:5] == baseline[0][5:]
        and run_simulation(job_context(), seed=1)[0][:3] != baseline
    )


def test_simulated_intervals_contain_arima_forecast_on_sample_data(result_of):
    paths, forecasts = (
        result_of(name, "medium").to_pandas()
        for name in ("simulate_forecast_paths", "forecast_arima")
    )
    joined = paths.merge(forecasts)
    assert len(joined) == len(paths) == len(forecasts)
    assert (
        joined["yhat"].between(joined["day_lower"], joined["day_upper"]).mean() >= 0.9
    )
