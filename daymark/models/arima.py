"""ARIMA models without drift, fitted by conditional least squares (Box and Jenkins, 1970)."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np

from daymark.models.autocorrelation import lag_products

DEFAULT_ORDER = (1, 1, 1)
_MA_LIMIT = 0.995
_COARSE_GRID = np.linspace(-0.96, 0.96, 25)
_FINE_GRID = np.linspace(-0.08, 0.08, 33)


def _grid_search_ma(
    diffs: np.ndarray, products: np.ndarray, grid: np.ndarray
) -> tuple[float, float, float, float]:
    """Return ``ar``, ``ma``, the residual sum of squares and the last residual for the best ``ma`` in ``grid``.

    For a given ``ma``, let u be the differences filtered by 1 / (1 + ma B). The residuals are u[t] - ar u[t-1], so
    the best ``ar`` is a regression slope, and the sums it needs are polynomials in ``ma`` whose coefficients are
    the lag products. No loop over time is needed.
    """
    root = -grid
    powers = np.vander(root, len(diffs) - 1, increasing=True)
    weighted_products = powers @ products[1:]
    u_prev = powers @ diffs[-2::-1]
    u_last = diffs[-1] + root * u_prev
    sum_squares = (
        products[0] + 2 * root * weighted_products - (root * u_last) ** 2
    ) / (1 - root**2)
    lagged_sum_squares = sum_squares - u_last**2
    cross_sum = weighted_products + root * lagged_sum_squares
    ar = np.where(
        lagged_sum_squares > 1e-9 * products[0], cross_sum / lagged_sum_squares, 0
    ).clip(-1, 1)
    rss = sum_squares - 2 * ar * cross_sum + ar**2 * lagged_sum_squares
    # The small penalty term breaks ties in favour of the MA coefficient closest to zero.
    best = np.argmin(rss + 1e-9 * products[0] * np.abs(grid))
    return (
        ar[best],
        grid[best],
        max(rss[best], 0.0),
        u_last[best] - ar[best] * u_prev[best],
    )


def forecast_arima(
    values: np.ndarray, horizon: int, interval_width: float = 0.95
) -> dict:
    """Fit a ``DEFAULT_ORDER`` model and return ``ar``, ``ma``, and ``yhat`` with its bounds for ``horizon`` steps."""
    diffs = np.diff(values)
    scale = np.abs(diffs).max()
    ar = ma = rss = last_residual = 0.0
    if scale > 0:
        diffs = diffs / scale
        products = lag_products(diffs)
        _, coarse_ma, _, _ = _grid_search_ma(diffs, products, _COARSE_GRID)
        fine_grid = (coarse_ma + _FINE_GRID).clip(-_MA_LIMIT, _MA_LIMIT)
        ar, ma, rss, last_residual = _grid_search_ma(diffs, products, fine_grid)

    ar_power_sums = np.cumsum(ar ** np.arange(horizon))
    yhat = values[-1] + scale * (ar * diffs[-1] + ma * last_residual) * ar_power_sums
    psi_weights = np.concatenate([[1.0], 1 + (ar + ma) * ar_power_sums[:-1]])
    std_error = scale * np.sqrt(rss / len(diffs) * np.cumsum(psi_weights**2))
    margin = NormalDist().inv_cdf((1 + interval_width) / 2) * std_error
    return {
        "ar": ar,
        "ma": ma,
        "yhat": yhat,
        "yhat_lower": yhat - margin,
        "yhat_upper": yhat + margin,
    }


def _divide_power_series(
    numerator: np.ndarray, denominator: np.ndarray, length: int
) -> np.ndarray:
    """Return the first ``length`` terms of the quotient by Newton iteration. ``denominator`` must start with 1."""
    inverse = np.ones(1)
    while len(inverse) < length:
        size = 2 * len(inverse)
        inverse = np.pad(inverse, (0, len(inverse)))
        inverse = (
            2 * inverse
            - np.convolve(inverse, np.convolve(denominator, inverse)[:size])[:size]
        )
    return np.convolve(numerator, inverse[:length])[:length]


def _stable_polynomial(params: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to a lag polynomial with no roots inside the unit circle (Monahan, 1984)."""
    polynomial = np.ones(1)
    for reflection in _MA_LIMIT * np.tanh(params):
        extended = np.append(polynomial, 0)
        polynomial = extended + reflection * extended[::-1]
    return polynomial


def _fit_arma(
    diffs: np.ndarray, p: int, q: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
    """Fit ARMA(p, q) by Levenberg-Marquardt and return the AR and MA polynomials, residuals and convergence flag."""

    def compute_residuals(params: np.ndarray) -> np.ndarray:
        return _divide_power_series(
            np.convolve(_stable_polynomial(params[:p]), diffs),
            _stable_polynomial(params[p:]),
            len(diffs),
        )

    params, residuals, damping, converged = (
        np.zeros(p + q),
        diffs,
        1e-2,
        not (p + q and diffs.any()),
    )
    for _ in range(0 if converged else 100):
        jacobian = np.array(
            [
                (compute_residuals(params + delta) - residuals) / 1e-6
                for delta in 1e-6 * np.eye(p + q)
            ]
        )
        hessian = jacobian @ jacobian.T + damping * (residuals @ residuals) * np.eye(
            p + q
        )
        new_residuals = compute_residuals(
            new_params := params - np.linalg.solve(hessian, jacobian @ residuals)
        )
        gain = 1 - new_residuals @ new_residuals / (residuals @ residuals)
        params, residuals, damping = (
            (new_params, new_residuals, damping / 3)
            if gain > 0
            else (params, residuals, damping * 4)
        )
        if converged := abs(gain) < 1e-6:
            break
    return (
        _stable_polynomial(params[:p]),
        _stable_polynomial(params[p:]),
        residuals,
        bool(converged),
    )


def forecast_by_order(
    values: np.ndarray, horizon: int, order: Sequence[int], interval_width: float = 0.95
) -> dict:
    """Fit ARIMA(p, d, q) and return ``yhat``, its bounds and ``converged``. The model includes the mean if d = 0."""
    p, d, q = order
    level = 0 if d else values.mean()
    diffs = np.diff(values - level, d)
    scale = np.abs(diffs).max() or 1
    ar, ma, residuals, converged = _fit_arma(diffs / scale, p, q)
    yhat = (
        scale
        * _divide_power_series(
            np.convolve(ma, residuals), ar, len(residuals) + horizon
        )[len(residuals) :]
    )
    psi_weights = _divide_power_series(ma, ar, horizon)
    for diff_order in reversed(range(d)):
        yhat = np.diff(values, diff_order)[-1] + np.cumsum(yhat)
        psi_weights = np.cumsum(psi_weights)
    std_error = scale * np.sqrt(np.mean(residuals**2) * np.cumsum(psi_weights**2))
    yhat = level + yhat
    margin = NormalDist().inv_cdf((1 + interval_width) / 2) * std_error
    return {
        "yhat": yhat,
        "yhat_lower": yhat - margin,
        "yhat_upper": yhat + margin,
        "converged": converged,
    }


def simulate_paths(
    values: np.ndarray,
    horizon: int,
    paths: int,
    seed: Sequence[int],
    interval_width: float,
) -> dict:
    """Return per-step and cumulative forecast quantiles from ``paths`` simulations of the ``DEFAULT_ORDER`` model.

    Shocks are bootstrapped from the series' one-step residuals, so the intervals reflect their skew and tails. The
    random draws are fully determined by the integers in ``seed``.
    """
    fit = forecast_arima(values, horizon)
    diffs = np.diff(values)
    scale = np.abs(diffs).max() or 1
    residuals = _divide_power_series(
        np.convolve([1, -fit["ar"]], diffs / scale),
        np.array([1, fit["ma"]]),
        len(diffs),
    )
    rng = np.random.default_rng([int(number) % 2**64 for number in seed])
    shocks = rng.choice(residuals - residuals.mean(), (horizon, paths))
    diff_errors = shocks.copy()
    for step in range(1, horizon):
        diff_errors[step] += (
            fit["ar"] * diff_errors[step - 1] + fit["ma"] * shocks[step - 1]
        )
    daily_values = fit["yhat"][:, None] + scale * diff_errors.cumsum(axis=0)
    quantile_levels = {
        "lower": (1 - interval_width) / 2,
        "median": 0.5,
        "upper": (1 + interval_width) / 2,
    }
    return {
        f"{measure}_{name}": quantile
        for measure, simulated in (
            ("day", daily_values),
            ("total", daily_values.cumsum(axis=0)),
        )
        for name, quantile in zip(
            quantile_levels,
            np.quantile(simulated, list(quantile_levels.values()), axis=1),
        )
    }
