"""Forecasts cover the expected series and days, stay within bounds, beat a naive baseline and publish idempotently."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from daymark.operators import backtest
from daymark.operators.daily import histories
from daymark.plans import assess, forecast
from daymark.plans.load_points import load_responses
from daymark.queries.classes_sql import LAST_YEAR
from daymark.queries.profiling_sql import filled, observed
from tests.builders import (
    INF,
    make_response_series,
    make_daily_points,
    entry,
    make_forecast_config,
    make_df,
    pair,
    make_response,
    make_selector_run,
    collect_tuples,
)
from tests.comparison import run_sql

SERIES_KEY = ["job_idx", "metric_id"]
SEASONAL_VALUES = [100 + 20 * np.sin(2 * np.pi * day / 7) for day in range(455)]


@pytest.fixture(scope="module")
def results(result_of):
    """Return a function that loads a query result as a pandas DataFrame.

    It defaults to the medium dataset, which is large enough for assertions on proportions to be meaningful.
    """
    return lambda name, data="medium": result_of(name, data).to_pandas()


@pytest.fixture(scope="module")
def daily_values(folders):
    observations = run_sql(
        f"{observed(LAST_YEAR)} ORDER BY ALL", folders["medium"]
    ).to_pandas()
    return {
        key: rows.set_index("day")["value"]
        for key, rows in observations.groupby(SERIES_KEY)
    }


def _group_by_series(rows):
    return {key: group.sort_values("day") for key, group in rows.groupby(SERIES_KEY)}


def _dates_after(day, count, frequency="D"):
    return list(
        pd.date_range(day + pd.Timedelta(days=1), periods=count, freq=frequency).date
    )


def _starts_in_range(rows, values):
    return values.iloc[-30:].min() <= rows["yhat"].iloc[0] <= values.iloc[-30:].max()


def _assert_yhat_within_bounds(rows):
    assert np.isfinite(rows[["yhat", "yhat_lower", "yhat_upper"]]).all(axis=None)
    assert rows["yhat"].between(rows["yhat_lower"], rows["yhat_upper"]).all()


def test_saturating_forecasts(results, daily_values):
    rows = results("forecast_with_floor")
    _assert_yhat_within_bounds(rows)
    assert (rows["yhat_lower"] >= 0).all() and (rows["yhat"] <= rows["cap"]).all()
    forecasts = _group_by_series(rows)
    assert set(forecasts) == {
        key for key, values in daily_values.items() if len(values) >= 30
    }
    for key, group in forecasts.items():
        values = daily_values[key]
        assert list(group["day"]) == _dates_after(values.index[-1], 20)
        assert set(group["cap"]) == {1.5 * values.max() if values.max() > 0 else 1}
        assert (
            group["yhat"].is_monotonic_increasing
            or group["yhat"].is_monotonic_decreasing
        )
    assert (
        np.mean(
            [
                _starts_in_range(group, daily_values[key])
                for key, group in forecasts.items()
            ]
        )
        > 0.8
    )


def test_parameter_grid_reproduces_default_and_higher_flexibility_improves_fit(results):
    grid = results("forecast_parameter_grid").astype({"flexibility": float})
    join_keys = [*SERIES_KEY, "day"]
    joined = grid[grid["flexibility"] == 0.5].merge(
        results("forecast_with_floor"), on=join_keys, how="outer"
    )
    np.testing.assert_allclose(
        joined["yhat_x"], joined["yhat_y"], rtol=1e-9, equal_nan=False
    )
    errors = grid.pivot_table("fit_rmse", SERIES_KEY, "flexibility")
    assert (errors[1.0] <= errors[0.1] * 1.01).mean() > 0.95


def test_arima_forecasts(results, daily_values):
    rows = results("forecast_arima")
    _assert_yhat_within_bounds(rows)
    assert rows[["ar", "ma"]].abs().le(1).all(axis=None)
    forecasts = _group_by_series(rows)
    for key, group in forecasts.items():
        assert list(group["day"]) == _dates_after(daily_values[key].index[-1], 20, "B")
        diffs = np.diff(group["yhat"])
        np.testing.assert_allclose(
            diffs[1:], group["ar"].iloc[0] * diffs[:-1], atol=1e-6
        )
        assert (np.diff(group["yhat_upper"] - group["yhat_lower"]) >= 0).all()
    assert (
        np.mean(
            [
                _starts_in_range(group, daily_values[key])
                for key, group in forecasts.items()
            ]
        )
        > 0.9
    )


def test_adaptive_forecasts(results, daily_values):
    rows = results("forecast_adaptive")
    parameters = results("adaptive_model_parameters").set_index(SERIES_KEY)
    assert (
        rows["trend"].between(0, rows["cap"]).all()
        and rows["yhat"].between(0, 1e300).all()
    )
    forecasts = _group_by_series(rows)
    assert set(forecasts) == set(parameters.index)
    for key, group in forecasts.items():
        assert list(group["day"]) == _dates_after(daily_values[key].index[-1], 90)
        assert (group["yhat"] == group["trend"]).all() != parameters.loc[
            key, ["weekly", "monthly", "quarterly"]
        ].any()
    assert (
        np.mean(
            [
                _starts_in_range(group, daily_values[key])
                for key, group in forecasts.items()
            ]
        )
        > 0.8
    )


@pytest.mark.parametrize("data", ["small", "odd"])
def test_configured_forecasts_cover_exactly_the_eligible_series(results, folders, data):
    points = run_sql("FROM metric_points", folders[data]).to_pandas()
    points["day"] = points["metric_timestamp"].dt.date
    config_points = (
        results("match_config_selectors", data)
        .merge(results("resolve_forecast_configs", data))
        .merge(points)
    )
    expected = []

    for key, group in config_points[
        config_points["day"].between(
            config_points["history_start"], config_points["history_end"]
        )
    ].groupby(["config_id", *SERIES_KEY]):
        days, settings = group["day"][np.isfinite(group["metric_value"])], group.iloc[0]
        is_usable = not np.isinf(group["metric_value"]).any() and any(
            day.weekday() < 5 for day in days
        )
        if (
            is_usable
            and len(pd.bdate_range(days.min(), days.max()))
            >= settings["min_history_points"]
        ):
            expected += [
                (*key, day)
                for day in _dates_after(
                    days.max(), settings["forecast_horizon_days"], "B"
                )
            ]
    rows = results("forecast_configured_series", data)
    _assert_yhat_within_bounds(rows)
    assert (
        sorted(
            rows[["config_id", *SERIES_KEY, "day"]].itertuples(index=False, name=None)
        )
        == expected
    )


@pytest.mark.parametrize("data", ["small", "odd"])
def test_published_points_keep_highest_precedence_forecast_per_key(
    results, folders, data
):
    forecasts = results("forecast_configured_series", data).merge(
        run_sql("FROM metric_catalog", folders[data]).to_pandas()
    )
    expected = {}
    for row in forecasts.sort_values(["config_id", *SERIES_KEY]).itertuples():
        labels = {
            k: v
            for k, v in json.loads(row.metric_labels).items()
            if k not in ("auid", "biz_date", "forecast")
        }
        for forecast_type, value in (
            ("trend", row.yhat),
            ("lower", row.yhat_lower),
            ("upper", row.yhat_upper),
        ):
            labels_json = json.dumps(
                labels | {"forecast_type": forecast_type},
                sort_keys=True,
                separators=(",", ":"),
                ensure_ascii=False,
            )
            key = (
                f"{row.job_id}_forecast",
                row.metric_name,
                labels_json,
                pd.Timestamp(row.day, tz="UTC"),
            )
            expected[key] = (
                row.config_id,
                row.metric_id,
                pytest.approx(value, rel=1e-9),
            )
    published = list(
        results("publish_forecast_facts", data).itertuples(index=False, name=None)
    )
    assert (
        len(published) == len(expected)
        and {row[:4]: row[4:] for row in published} == expected
    )


def test_model_params_have_expected_effect_on_forecast(job_context):
    days = np.arange(200)
    values = (
        (100 + 2 * np.maximum(days - 100, 0)) * np.array(SEASONAL_VALUES[:200]) / 100
    )
    variants = {
        "default": {},
        "multiplicative": {"seasonality_mode": "multiplicative"},
        "seasonless": {"weekly_seasonality": False},
        "faint season": {"seasonality_prior_scale": 1e-6},
        "straight": {"n_changepoints": 0},
        "stiff": {"changepoint_prior_scale": 1e-6},
        "wide": {"interval_width": 0.99},
    }
    configs = [
        make_forecast_config(n, "sales", model_params=json.dumps(params))
        for n, params in enumerate(variants.values())
    ]
    context = job_context(
        forecast_configs=configs,
        metric_catalog=[entry(1, 1)],
        metric_points=make_daily_points(1, values),
    )
    rows = (
        forecast.forecast_configured(context)
        .rows.toPandas()
        .eval("band = yhat_upper - yhat_lower")
    )
    pivoted = rows.assign(
        variant=rows["config_id"].map(dict(enumerate(variants)))
    ).pivot(index="day", columns="variant")
    yhat = pivoted["yhat"]
    diff_std = pivoted["yhat"].diff().std()

    assert (
        diff_std["multiplicative"]
        > diff_std["default"]
        > 1
        > max(diff_std["seasonless"], diff_std["faint season"]) / 2
    )
    np.testing.assert_allclose(yhat["stiff"], yhat["straight"], rtol=1e-3)
    assert yhat["straight"].mean() < 0.9 * yhat["default"].mean()
    np.testing.assert_allclose(
        pivoted["band"]["wide"] / pivoted["band"]["default"], 2.5758 / 1.2816, rtol=1e-4
    )


def test_assessments_are_stored_once_per_business_date(job_context):
    context = job_context(
        metric_points=make_daily_points(1, SEASONAL_VALUES[:200])
        + make_daily_points(2, [1, 2, 3])
    )
    for unfilled in (False, True):
        counters = assess.classify_series(context, unfilled=unfilled).counters()
        assert counters == {
            "Predictable": 1,
            "Low Predictability": 0,
            "Not Suitable": 1,
        }
    assert collect_tuples(
        context.warehouse.read(assess.FEATURE_CLASSES), "metric_id", "rule"
    ) == [(1, "seasonal"), (2, "gate")]
    backtest_df = assess.backtest_series(context, folds=2, horizon=7).rows.where(
        "model = 'trend'"
    )
    assert collect_tuples(backtest_df, "metric_id", "weekly", "category") == [
        (1, True, "Predictable"),
        (2, False, "Not Suitable"),
    ]


def test_publishing_twice_adds_no_series_or_rows(job_context):
    context = job_context(
        forecast_configs=[
            make_forecast_config(1, "sales"),
            make_forecast_config(2, "{job="),
            make_forecast_config(3, "a", job_id="b"),
        ],
        metric_catalog=[entry(1, 1), entry(1, 2, unit="broken")],
        metric_points=make_daily_points(1, SEASONAL_VALUES[:100])
        + make_daily_points(2, [*SEASONAL_VALUES[:99], INF]),
    )
    for first_run_id in (1, 3):
        counters = forecast.forecast_configured(context, job_id="nightly").counters()
        assert (
            counters["series_processed"],
            counters["points_written"],
            counters["status"],
        ) == (1, 60, "partial_success")
        context = job_context()
        points_df = context.facts().points()
        assert (context.facts().catalog().count(), points_df.count()) == (5, 260)
        assert collect_tuples(
            points_df.where("job_idx = 2").select("run_id").distinct()
        ) == [(first_run_id,)]
        runs_df = context.run_log().runs().where(col("run_id") >= first_run_id)
        assert collect_tuples(
            runs_df, "status", "series_count", "success_count", "failed_count"
        ) == [("completed", 0, 0, 0), ("partial", 2, 1, 1)]


@pytest.mark.parametrize(
    "job",
    [
        forecast.forecast_saturating,
        forecast.forecast_with_arima,
        forecast.forecast_by_class,
    ],
)
def test_dry_run_writes_nothing(job_context, job):
    context = job_context(metric_points=make_daily_points(1, SEASONAL_VALUES[:100]))
    assert not job(context, dry_run=True).rows.isEmpty()
    assert not Path(context.output_folder).exists()


def test_adaptive_run_forecasts_weekly_seasonality_and_writes_run_records(job_context):
    points = make_daily_points(1, SEASONAL_VALUES[:365]) + make_daily_points(
        2, [1, 2, 3]
    )
    context = job_context(
        metric_points=points, metric_catalog=[entry(1, 1), entry(1, 2, unit="short")]
    )
    rows = collect_tuples(forecast.forecast_by_class(context).rows, "day", "yhat")
    np.testing.assert_allclose(
        [yhat for _, yhat in rows], SEASONAL_VALUES[365:], atol=0.5
    )

    assert collect_tuples(
        context.run_log().runs(), "run_id", "status", "success_count", "failed_count"
    ) == [(1, "partial", 1, 1)]
    assert collect_tuples(
        context.warehouse.read(forecast.FORECAST_METADATA), "metric_id", "run_id"
    ) == [(1, 1)]
    summary = json.loads(
        Path(context.output_folder, "run_summaries/1.json").read_text()
    )
    assert summary == {
        "run_id": 1,
        "processed": 1,
        "skipped": 1,
        "unconverged": 0,
        "status": "partial",
    }
    assert context.facts().points().count() == len(points) + 3 * 90


def test_chained_run_reads_stored_points_and_excludes_its_own_forecasts(job_context):
    context = job_context(
        metric_catalog=[entry(1, 1), entry(1, 2, name="refunds")],
        metric_points=make_daily_points(1, [5] * 50) + make_daily_points(2, [7] * 50),
        range_responses=[
            make_response(1, make_response_series(pair("03-18", 5), job="shop"))
        ],
    )
    load_responses(context, fold=False)
    for _ in range(2):
        result = forecast.forecast_saturating(
            replace(job_context(), chained=True), selector="sales", horizon=40
        )
        assert (result.counters()["processed"], result.counters()["skipped"]) == (1, 0)
        assert collect_tuples(result.rows, "day", "yhat")[0] == (date(2026, 3, 19), 5.0)


def test_saving_metadata_again_overwrites_only_the_same_run(job_context):
    context = job_context(
        metric_points=make_daily_points(1, SEASONAL_VALUES[:100]),
        selector_runs=[make_selector_run(7, "sales")],
    )
    for run_id in (None, 3, None):
        forecast.save_metadata(context, run_id)
    assert collect_tuples(
        context.warehouse.read(forecast.FORECAST_METADATA), "run_id"
    ) == [(3,), (8,)]


def test_forecast_metadata_is_strict_json_and_matches_sources(result_of):
    def reject_constant(constant):
        raise AssertionError(f"{constant} is not JSON")

    parameters = {
        (row["job_idx"], row["metric_id"]): row
        for row in result_of("adaptive_model_parameters", "odd").to_pylist()
    }
    documents = result_of("save_forecast_metadata", "odd").to_pylist()
    assert len(documents) == len(parameters)
    for row in documents:
        document = json.loads(row["metadata"], parse_constant=reject_constant)
        assert document["model_params"] == parameters[row["job_idx"], row["metric_id"]]
        assert (
            list(document["features"])
            == result_of("series_features", "odd").column_names
        )
        assert (row["category"], row["acf1"]) == (
            document["classification"]["category"],
            document["features"]["acf1"],
        )


def test_both_models_beat_naive_last_value_baseline(results, folders):
    rows = results("backtest_predictions")
    history = run_sql(filled(LAST_YEAR), folders["medium"]).to_pandas()
    assert (rows.merge(history)["value"] == rows["actual"]).all()
    rows["day"] = rows.groupby([*SERIES_KEY, "fold"])["day"].transform(
        "min"
    ) - pd.Timedelta(days=1)
    rows = (
        rows.merge(history)
        .eval("error = (actual - predicted) ** 2")
        .eval("naive = (actual - value) ** 2")
    )
    errors = rows.groupby(["model", *SERIES_KEY])[["error", "naive"]].mean()
    assert ((errors["error"] <= errors["naive"]).groupby("model").mean() > 0.7).all()


def test_backtest_folds_do_not_leak_future_values(spark):
    points_df = make_df(
        spark,
        "metric_points",
        make_daily_points(1, SEASONAL_VALUES[:200])
        + make_daily_points(2, SEASONAL_VALUES[:190] + [105] * 10),
    )
    predictions_df = backtest.fold_predictions(histories(points_df))
    first, second = (
        collect_tuples(
            predictions_df.where(f"metric_id = {n}"), "model", "day", "predicted"
        )
        for n in (1, 2)
    )
    assert len(first) == 2 * 5 * 14 and first == second


@pytest.mark.parametrize("data", ["medium", "odd"])
def test_scores_wins_classes_and_votes_match_backtest_predictions(results, data):
    rows = (
        results("backtest_predictions", data)
        .eval("error = abs(actual - predicted)")
        .eval("square = error ** 2")
    )
    rows = rows[
        rows["actual"]
        .ne(0)
        .groupby([rows[name] for name in (*SERIES_KEY, "fold")])
        .transform("all")
    ]
    folds = rows.eval("share = 100 * error / abs(actual)").groupby(
        [*SERIES_KEY, "model", "fold"]
    )
    folds = pd.DataFrame(
        {
            "mape": folds["share"].mean(),
            "rmse": folds["square"].mean() ** 0.5,
            "mae": folds["error"].mean(),
        }
    )
    scores = results("backtest_scores", data).set_index([*SERIES_KEY, "model"])
    per_model = folds.groupby([*SERIES_KEY, "model"])
    expected = (
        per_model.mean()
        .join(per_model.std(ddof=0), rsuffix="_std")
        .reindex(scores.index)
    )
    np.testing.assert_allclose(scores[expected.columns], expected, rtol=1e-7, atol=1e-9)
    assert (
        scores["folds_scored"] == per_model.size().reindex(scores.index, fill_value=0)
    ).all()

    mape_diff = scores["mape"].unstack().eval("arima - trend").dropna()
    wins = results("compare_models", data)[
        ["compared", "trend_wins", "arima_wins", "ties"]
    ].sum()
    assert list(wins) == [
        len(mape_diff),
        (mape_diff >= 1).sum(),
        (mape_diff <= -1).sum(),
        (mape_diff.abs() < 1).sum(),
    ]

    classes = results("classify_by_backtest", data)
    np.testing.assert_allclose(
        classes.set_index([*SERIES_KEY, "model"])["mape"].reindex(scores.index),
        scores["mape"],
    )
    is_predictable = classes.eval(
        "(mape < 30 and rmse_pct < 50) or ((weekly or monthly) and mape < 50 and rmse_pct < 80)"
    )
    expected_categories = np.select(
        [classes["rmse_pct"].isna(), is_predictable],
        ["Not Suitable", "Predictable"],
        "Low Predictability",
    )
    assert (classes["category"] == expected_categories).all()

    votes = results("class_recommended_parameters", data).set_index("category")
    class_counts = (
        classes.query("model == 'trend'")
        .groupby("category")["weekly"]
        .agg(["size", "sum"])
    )
    class_counts = class_counts.reindex(
        ["Predictable", "Low Predictability", "Not Suitable"], fill_value=0
    )
    assert (
        votes.loc[class_counts.index, ["series", "weekly_series"]].to_numpy().tolist()
        == class_counts.to_numpy().tolist()
    )
    assert (
        votes["use_weekly"]
        == (votes["weekly_series"] >= np.maximum(1, votes["series"] // 5))
    ).all()


def test_backtest_classes_are_summarized_per_model(results):
    summary = (
        results("backtest_class_summary", "odd")
        .set_index(["model", "category"])
        .sort_index()
    )
    assert summary["series"].equals(
        results("classify_by_backtest", "odd").groupby(["model", "category"]).size()
    )
    np.testing.assert_allclose(summary.groupby("model")["series_pct"].sum(), 100)


def test_backtest_selects_eligible_series_and_detects_seasonality(
    results, folders, daily_values
):
    infinite_rows = run_sql(
        f"SELECT job_idx, metric_id FROM {LAST_YEAR} WHERE isinf(metric_value)",
        folders["medium"],
    )
    excluded_keys = {tuple(row.values()) for row in infinite_rows.to_pylist()}
    with np.errstate(invalid="ignore"):
        expected = {
            key: tuple(
                values.nunique() > 1 and abs(values.autocorr(lag)) > 0.3
                for lag in (7, 30)
            )
            for key, values in daily_values.items()
            if key not in excluded_keys
            and len(values) >= 84
            and (values.index[-1] - values.index[0]).days >= 129
        }
    scores = results("backtest_scores").itertuples()
    assert {
        (row.job_idx, row.metric_id): (row.weekly, row.monthly) for row in scores
    } == expected
