"""Unit root and stationarity test statistics."""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from daymark.models.autocorrelation import lag_products


def _standardize(values: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the centred, scaled values and the tolerance below which a derived vector's norm is rounding error."""
    value_range = np.ptp(values)
    scaled = (values - values[0]) / value_range
    return (
        scaled - scaled.mean(),
        1e-14 * math.sqrt(len(values)) * np.abs(values).max() / value_range,
    )


def _dickey_fuller_factor(values: np.ndarray, lags: int) -> np.ndarray:
    """Return the R factor from the QR decomposition of the ADF regression matrix.

    Its columns are a constant, the lagged level, ``lags`` lagged differences and the current difference.
    """
    diffs = sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    columns = [np.ones(len(diffs)), values[lags:-1], diffs[:, 1:], diffs[:, 0]]
    return np.linalg.qr(np.column_stack(columns), mode="r")


def augmented_dickey_fuller(values: np.ndarray) -> dict | None:
    """Return ``lags`` selected by AIC and the ADF ``statistic`` (Said and Dickey, 1984), or None for a degenerate fit.

    The candidate regressions are nested, so one decomposition gives the residual sums of squares for all of them.
    """
    values, tolerance = _standardize(values)
    max_lags = math.ceil(12 * (len(values) / 100) ** 0.25)
    r_factor = _dickey_fuller_factor(values, max_lags)
    if (
        np.abs(r_factor.diagonal())
        <= tolerance + 1e-10 * np.linalg.norm(r_factor, axis=0)
    ).any():
        return None
    num_obs = len(values) - 1 - max_lags
    rss = np.cumsum(r_factor[:1:-1, -1] ** 2)[::-1]
    lags = int(np.argmin(num_obs * np.log(rss / num_obs) + 2 * np.arange(max_lags + 1)))

    r_factor = _dickey_fuller_factor(values, lags)
    level_row = np.linalg.inv(r_factor[:-1, :-1])[1]
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(
        len(values) - 1 - lags - (lags + 2)
    )
    return {
        "lags": lags,
        "statistic": level_row
        @ r_factor[:-1, -1]
        / (residual_std * np.linalg.norm(level_row)),
    }


def kpss(values: np.ndarray) -> dict | None:
    """Return ``lags`` (Hobijn et al., 1998) and the KPSS trend-stationarity ``statistic`` (Kwiatkowski et al., 1992).

    Returns None if the series is a straight line.
    """
    values, tolerance = _standardize(values)
    num_obs = len(values)
    time = np.arange(num_obs) - (num_obs - 1) / 2
    residuals = values - time * (time @ values / (time @ time))
    if np.linalg.norm(residuals) <= tolerance:
        return None
    covariances = lag_products(residuals) / num_obs

    pilot_lags = np.array(
        [
            lag
            for lag in range(1, math.ceil(num_obs ** (2 / 9)) + 1)
            if lag**9 < num_obs**2
        ]
    )
    ratio = (
        2
        * (pilot_lags @ covariances[pilot_lags])
        / (covariances[0] + 2 * covariances[pilot_lags].sum())
    )
    lags = int(np.fmin(1.1447 * np.cbrt(num_obs * ratio**2), num_obs - 1))
    long_run_variance = (
        covariances[0]
        + 2 * (1 - np.arange(1, lags + 1) / (lags + 1)) @ covariances[1 : lags + 1]
    )
    return {
        "lags": lags,
        "statistic": np.square(np.cumsum(residuals)).sum()
        / num_obs**2
        / long_run_variance,
    }
