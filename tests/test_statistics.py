"""Check statistical tests against textbook formulas and approximations against their error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daymark.operators.daily import histories
from daymark.operators.features import value_at_offset, compute_profile
from daymark.queries.profiling_sql import observed
from daymark.queries.store_sql import SERIES_CARDINALITY
from tests.builders import make_daily_points, make_df, collect_tuples
from tests.comparison import run_sql

parametrize_datasets = pytest.mark.parametrize("data", ["small", "odd"])


def _pair_rows_with_values(result, folder, min_values):
    daily_pdf = run_sql(f"{observed()} ORDER BY ALL", folder).to_pandas()
    series = {
        key: group["value"].to_numpy()
        for key, group in daily_pdf.groupby(["job_idx", "metric_id"])
    }
    eligible_series = {
        key: values
        for key, values in series.items()
        if len(values) >= min_values and np.ptp(values) > 0
    }
    rows_by_key = {
        (row["job_idx"], row["metric_id"]): row for row in result.to_pylist()
    }
    assert rows_by_key.keys() == eligible_series.keys()
    return [(rows_by_key[key], values) for key, values in eligible_series.items()]


def _two_sided_t_p_value(t, dof):
    """Compute the two-sided p-value by integrating the density of atan(t / sqrt(dof)), a power of its cosine."""
    start = math.atan(abs(t) / math.sqrt(dof))
    tail_grid, full_grid = (
        np.linspace(lower, math.pi / 2, 200_001) for lower in (start, 0)
    )
    return np.trapezoid(np.cos(tail_grid) ** (dof - 1), tail_grid) / np.trapezoid(
        np.cos(full_grid) ** (dof - 1), full_grid
    )


@parametrize_datasets
def test_linear_trends(result_of, folders, data):
    for row, values in _pair_rows_with_values(
        result_of("trend_regression", data), folders[data], 3
    ):
        positions = np.arange(len(values))
        dof = len(values) - 2
        slope, intercept = np.polyfit(positions, values - values[0], 1)
        r2 = np.corrcoef(positions, values - values[0])[0, 1] ** 2
        p_value = _two_sided_t_p_value(math.sqrt(dof * r2 / max(1 - r2, 1e-300)), dof)
        expected = (
            len(values),
            slope,
            intercept + values[0],
            r2,
            p_value if p_value >= 1e-8 else 0,
        )
        assert [
            row[name] for name in ("n", "slope", "intercept", "r2", "p_value")
        ] == pytest.approx(expected, rel=1e-6)


def _fit_dickey_fuller(values, lag_order, start_idx):
    diffs = np.diff(values)
    design = np.array(
        [
            [1, values[t], *diffs[t - lag_order : t]]
            for t in range(start_idx, len(diffs))
        ]
    )
    coefficients, _, rank, _ = np.linalg.lstsq(design, diffs[start_idx:])
    rss = np.square(diffs[start_idx:] - design @ coefficients).sum()
    if rank < lag_order + 2 or rss <= 1e-18 * np.square(diffs).sum():
        return None
    std_error = math.sqrt(
        rss / (len(design) - lag_order - 2) * np.linalg.inv(design.T @ design)[1, 1]
    )
    return (
        len(design) * math.log(rss / len(design)) + 2 * (lag_order + 2),
        coefficients[1] / std_error,
    )


@parametrize_datasets
def test_dickey_fuller(result_of, folders, data):
    for row, values in _pair_rows_with_values(
        result_of("stationarity_adf", data), folders[data], 84
    ):
        values, max_lag = values - values[0], math.ceil(
            12 * (len(values) / 100) ** 0.25
        )
        fits = [
            _fit_dickey_fuller(values, lag_order, max_lag)
            for lag_order in range(max_lag + 1)
        ]
        expected = (None, None, False)
        if None not in fits:
            lags = int(np.argmin([aic for aic, _ in fits]))
            statistic = _fit_dickey_fuller(values, lags, lags)[1]
            expected = (lags, pytest.approx(statistic, rel=1e-8), statistic < -2.8616)
        assert (row["lags"], row["statistic"], row["stationary"]) == expected


@parametrize_datasets
def test_kpss(result_of, folders, data):
    for row, values in _pair_rows_with_values(
        result_of("stationarity_kpss", data), folders[data], 84
    ):
        values, n, positions = values - values[0], len(values), np.arange(len(values))
        residuals = values - np.polyval(np.polyfit(positions, values, 1), positions)
        expected = (None, None, False)
        if np.abs(residuals).max() > 1e-9:
            autocov = [residuals[lag:] @ residuals[: n - lag] / n for lag in range(n)]
            pilot_lags = [lag for lag in range(1, n) if lag < n ** (2 / 9)]
            ratio = (
                2
                * sum(lag * autocov[lag] for lag in pilot_lags)
                / (autocov[0] + 2 * sum(autocov[lag] for lag in pilot_lags))
            )
            lags = min(n - 1, math.floor(1.1447 * (n * ratio**2) ** (1 / 3)))
            variance = autocov[0] + 2 * sum(
                (1 - lag / (lags + 1)) * autocov[lag] for lag in range(1, lags + 1)
            )
            statistic = np.square(np.cumsum(residuals)).sum() / n**2 / variance
            expected = (lags, pytest.approx(statistic, rel=1e-8), statistic < 0.146)
        assert (row["lags"], row["statistic"], row["stationary"]) == expected


@pytest.mark.parametrize("data", ["medium", "odd"])
def test_approx_series_cardinality_is_within_tolerance(result_of, folders, data):
    key_cols = ["scope", "job"]
    estimate_cols = ["stored_series", "logical_series"]
    exact_pdf = (
        run_sql(SERIES_CARDINALITY, folders[data])
        .to_pandas()
        .set_index(key_cols)
        .sort_index()
    )
    approx_pdf = (
        result_of("approx_series_cardinality", data)
        .to_pandas()
        .set_index(key_cols)
        .sort_index()
    )
    assert approx_pdf["samples"].equals(exact_pdf["samples"])
    np.testing.assert_allclose(
        approx_pdf[estimate_cols], exact_pdf[estimate_cols], rtol=0.03
    )


@pytest.mark.parametrize("data", ["medium", "odd"])
def test_approx_quartiles_have_bounded_rank_error_and_exact_outlier_counts(
    result_of, folders, data
):
    sql = "FROM metric_points JOIN metric_catalog USING (job_idx, metric_id) WHERE isfinite(metric_value)"
    groups = dict(
        iter(
            run_sql(sql, folders[data])
            .to_pandas()
            .groupby("metric_name")["metric_value"]
        )
    )
    rows = result_of("approx_outlier_fences", data).to_pylist()
    assert {row["metric_name"] for row in rows} == set(groups)
    for row in rows:
        values = groups[row["metric_name"]]
        fence_offset = 1.5 * (row["q3"] - row["q1"])
        rank_tol = 0.002 * len(values) + 1
        for name, quantile in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert (values == row[name]).any()
            assert (
                (values < row[name]).sum() + 1 - rank_tol
                <= quantile * len(values)
                <= (values <= row[name]).sum() + rank_tol
            )
        assert (row["points"], row["lower_fence"], row["upper_fence"]) == (
            len(values),
            row["q1"] - fence_offset,
            row["q3"] + fence_offset,
        )
        assert (
            row["outliers"]
            == (~values.between(row["lower_fence"], row["upper_fence"])).sum()
        )


def test_compute_profile_supports_custom_aggregates(spark):
    series_df = histories(
        make_df(spark, "metric_points", make_daily_points(1, [1, None, 5, 2]))
    )
    custom_features = {"largest_step": F.max(F.abs(col("value") - value_at_offset(-1)))}
    assert collect_tuples(
        compute_profile(series_df, ["n"], custom=custom_features), "n", "largest_step"
    ) == [(4, 4.0)]
    assert collect_tuples(compute_profile(series_df, ["n"], filled=False), "n") == [
        (3,)
    ]
