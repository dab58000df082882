"""Piecewise trend model with Fourier seasonality (Taylor and Letham, "Forecasting at Scale", 2018).

Slope changes have a Laplace prior, which encourages sparsity; seasonal terms have a normal prior. The model is fitted
by maximum a posteriori (MAP) estimation using iteratively reweighted least squares, and prediction intervals are
computed analytically. No sampling is involved, so forecasts are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice, pairwise
from statistics import NormalDist

import numpy as np

# Period in days and Fourier order of each seasonality.
SEASONS = {
    "daily": (1.0, 4),
    "weekly": (7.0, 3),
    "monthly": (30.5, 5),
    "quarterly": (91.25, 5),
    "yearly": (365.25, 10),
}
# Default number of changepoints (at most one per three observations) and the fraction of the history they span.
CHANGEPOINT_COUNT, CHANGEPOINT_RANGE = 25, 0.9
DEFAULT_COUNT = -1
ITERATIONS = 30

_FORECAST_COLUMNS = ("trend", "yhat", "yhat_lower", "yhat_upper")
_TREND_PRIOR_SCALE = 5.0
_NOISE_FLOOR = 1e-10
_CONVERGENCE_TOLERANCE = 0.05
_MIN_PRIOR_SCALE = 1e-12
_MINUTES_PER_DAY = 1440.0


@dataclass(frozen=True)
class _Curve:
    """The model on a fixed set of days. Weight order: intercept, slope, one delta per changepoint, seasonal terms."""

    line: np.ndarray
    waves: np.ndarray
    saturating: bool
    multiplicative: bool

    def evaluate(
        self, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the trend, the prediction, and its derivative with respect to the piecewise linear term."""
        n_trend = self.line.shape[1]
        trend = self.line @ weights[:n_trend]
        seasonal = self.waves @ weights[n_trend:]
        gradient = np.ones(len(trend))
        if self.saturating:
            trend = 1 / (1 + np.exp(-trend))
            gradient = trend * (1 - trend)
        if self.multiplicative:
            return trend, trend * (1 + seasonal), gradient * (1 + seasonal)
        return trend, trend + seasonal, gradient

    def linearize(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the prediction and its Jacobian with respect to the weights."""
        trend, predicted, gradient = self.evaluate(weights)
        seasonal_jacobian = (
            self.waves * trend[:, None] if self.multiplicative else self.waves
        )
        return predicted, np.hstack([self.line * gradient[:, None], seasonal_jacobian])


@dataclass(frozen=True)
class _Prior:
    """Prior scale of each weight. Weights in the ``sparse`` slice have a Laplace prior, the rest a normal prior."""

    scales: np.ndarray
    sparse: slice

    def cost(self, weights: np.ndarray, sse: float, count: int) -> float:
        """Return the negative log posterior at the optimal noise variance."""
        magnitudes = np.abs(weights) / self.scales
        penalties = magnitudes**2 / 2
        penalties[self.sparse] = magnitudes[self.sparse]
        return count / 2 * np.log(sse / count + _NOISE_FLOOR) + penalties.sum()

    def approach(
        self, design: np.ndarray, target: np.ndarray, initial: np.ndarray
    ) -> Iterator[tuple[np.ndarray, float]]:
        """Iterate from ``initial`` toward a linear model's MAP estimate, yielding weights and sum of squared errors.

        Each iteration solves a ridge regression with updated prior and noise variances.
        """
        gram = design.T @ design
        xty = design.T @ target
        yty = target @ target
        weights = initial
        variances = self.scales**2
        scales = self.scales[self.sparse]
        reweight = initial[self.sparse].any()
        while True:
            yield weights, (sse := max(yty - weights @ (2 * xty - gram @ weights), 0))
            if reweight:
                variances[self.sparse] = scales * (
                    np.abs(weights[self.sparse]) + 1e-3 * scales
                )
            noise_var = sse / len(target) + _NOISE_FLOOR
            weights = np.linalg.solve(gram + np.diag(noise_var / variances), xty)
            reweight = True


def _iter_optimizer_steps(
    curve: _Curve, prior: _Prior, target: np.ndarray
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield weights and cost, starting from a flat trend. Nonlinear models use Gauss-Newton with backtracking."""
    weights = np.zeros(len(prior.scales))
    level = np.clip(target.mean(), 1e-3, 1 - 1e-3)
    weights[0] = np.log(level / (1 - level)) if curve.saturating else target.mean()
    if not curve.saturating and not curve.multiplicative:
        steps = islice(
            prior.approach(np.hstack([curve.line, curve.waves]), target, weights),
            2,
            None,
            2,
        )
        yield from (
            (weights, prior.cost(weights, sse, len(target))) for weights, sse in steps
        )

    def compute_cost(weights: np.ndarray) -> float:
        residuals = target - curve.evaluate(weights)[1]
        return prior.cost(weights, residuals @ residuals, len(target))

    cost = compute_cost(weights)
    while True:
        yield weights, cost
        predicted, jacobian = curve.linearize(weights)
        proposal, _ = next(
            islice(
                prior.approach(
                    jacobian, target - predicted + jacobian @ weights, weights
                ),
                3,
                None,
            )
        )
        for candidate in (
            weights + step_size * (proposal - weights)
            for step_size in (1, 0.5, 0.2, 0.05, 0.01)
        ):
            if (candidate_cost := compute_cost(candidate)) < cost:
                weights, cost = candidate, candidate_cost
                break


def _fit(
    curve: _Curve, prior: _Prior, target: np.ndarray, iterations: int
) -> tuple[np.ndarray, bool]:
    """Return the fitted weights and whether the optimizer converged within ``iterations`` steps."""
    for (_, prev_cost), (weights, cost) in islice(
        pairwise(_iter_optimizer_steps(curve, prior, target)), max(iterations, 1)
    ):
        if not prev_cost - cost > _CONVERGENCE_TOLERANCE:
            return weights, True
    return weights, False


def _fourier_features(
    days: np.ndarray, n_train: int, seasons: Sequence[str]
) -> np.ndarray:
    """Build Fourier features, capping the daily order at what the first ``n_train`` timestamps can resolve."""
    times_of_day = len(
        np.unique(np.round(days[:n_train] * _MINUTES_PER_DAY) % _MINUTES_PER_DAY)
    )
    harmonics = {name: count for name, (_, count) in SEASONS.items()}
    harmonics["daily"] = min(harmonics["daily"], times_of_day // 2)
    frequencies = [
        order / SEASONS[name][0]
        for name in seasons
        for order in range(1, harmonics[name] + 1)
    ]
    angles = 2 * np.pi * np.outer(days, frequencies)
    return np.hstack([np.sin(angles), np.cos(angles)])


def _piecewise_linear_features(
    days: np.ndarray, changepoints: Sequence[int]
) -> np.ndarray:
    """Build features for the intercept, slope and each slope change, with time scaled to [0, 1]."""
    knots = np.concatenate([days[:1], changepoints])
    return np.column_stack(
        [
            np.ones(len(days)),
            np.maximum(days[:, None] - knots, 0) / (days[-1] - days[0]),
        ]
    )


def forecast_trend(
    days: np.ndarray,
    values: np.ndarray,
    future: np.ndarray,
    flexibility: float = 0.05,
    seasons: Sequence[str] = (),
    season_scale: float = 10.0,
    multiplicative: bool = False,
    cap: float | None = None,
    flat: bool = False,
    changepoints: Sequence[int] = (),
    changepoint_count: int = DEFAULT_COUNT,
    changepoint_range: float = CHANGEPOINT_RANGE,
    interval_width: float = 0.8,
    iterations: int = ITERATIONS,
) -> dict:
    """Forecast the ``future`` days, returning ``trend``, ``yhat`` and its bounds, ``fit_rmse`` and ``converged``.

    Days are ascending day numbers and may be fractional. The slope can change at ``changepoints`` or, if none are
    given, at up to ``changepoint_count`` evenly spaced observations; ``flexibility`` is the prior scale of the changes.
    Unless ``cap`` is None or NaN, the trend is logistic between 0 and ``cap`` and results are non-negative. With
    ``flat``, the trend is constant.
    """
    cap = None if cap is None or np.isnan(cap) else cap
    if values.min() == values.max():
        level = values[0] if cap is None else np.clip(values[0], 0, cap)
        forecast = dict.fromkeys(_FORECAST_COLUMNS, np.full(len(future), level))
        return forecast | {"fit_rmse": abs(level - values[0]), "converged": True}

    if not len(changepoints):
        max_count = (
            min(CHANGEPOINT_COUNT, len(days) // 3)
            if changepoint_count == DEFAULT_COUNT
            else changepoint_count
        )
        max_index = changepoint_range * (len(days) - 1)
        changepoints = days[
            np.linspace(0, max_index, min(max_count, int(max_index)) + 1)[1:].astype(
                int
            )
        ]
    n_train = len(days)
    x_trend = _piecewise_linear_features(days, changepoints)
    x_season = _fourier_features(
        np.concatenate([days, future]) - days[0], n_train, seasons
    )
    # Centre the seasonal features so they cannot absorb the intercept, e.g. when the series has no weekend data.
    x_season -= x_season[:n_train].mean(axis=0)
    curve = _Curve(
        x_trend,
        x_season[:n_train],
        saturating=cap is not None,
        multiplicative=multiplicative and x_season.size > 0,
    )
    delta_slice = slice(2, x_trend.shape[1])
    scales = np.repeat(
        [_TREND_PRIOR_SCALE, flexibility, season_scale],
        [2, x_trend.shape[1] - 2, x_season.shape[1]],
    )
    if flat:
        scales[1 : delta_slice.stop] = _MIN_PRIOR_SCALE
    y_scale = np.abs(values).max() if cap is None else cap
    weights, converged = _fit(
        curve, _Prior(scales, delta_slice), values / y_scale, iterations
    )
    noise_var = np.mean((values / y_scale - curve.evaluate(weights)[1]) ** 2)

    # Extrapolate the piecewise linear term from its final level and slope.
    t_future = (future - days[-1]) / (days[-1] - days[0])
    future_curve = replace(
        curve,
        line=np.column_stack([np.ones(len(future)), t_future]),
        waves=x_season[n_train:],
    )
    last_segment = [
        x_trend[-1] @ weights[: delta_slice.stop],
        weights[1 : delta_slice.stop].sum(),
    ]
    trend, yhat, gradient = future_curve.evaluate(
        np.concatenate([last_segment, weights[delta_slice.stop :]])
    )
    # Model the future slope as a random walk with the historical rate of change; the trend is its integral.
    trend_var = np.sum(weights[delta_slice] ** 2) * t_future**3 / 3
    margin = -NormalDist().inv_cdf((1 - interval_width) / 2) * np.sqrt(
        noise_var + trend_var * gradient**2
    )
    forecast = y_scale * np.array([trend, yhat, yhat - margin, yhat + margin])
    diagnostics = {"fit_rmse": y_scale * np.sqrt(noise_var), "converged": converged}
    return (
        dict(zip(_FORECAST_COLUMNS, forecast if cap is None else forecast.clip(min=0)))
        | diagnostics
    )
