"""Evaluation of user-defined feature functions on the values of a single series, with a few example features."""

from __future__ import annotations

import math
import pickle
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa

RESULTS_SCHEMA = "array<struct<value: double, error: string>>"
_RESULTS_ARROW_TYPE = pa.list_(
    pa.struct([("value", pa.float64()), ("error", pa.string())])
)


def evaluate(pickled_funcs: Sequence[bytes], signals: pa.Array) -> pa.Array:
    """Apply each pickled function to each signal and return its value or the error it raised.

    Each function receives a copy of the signal and may mutate it. Unpickling failures, such as a missing import,
    are reported like any other error.
    """
    load_func = cache(pickle.loads)

    def try_evaluate(
        pickled_func: bytes, signal: np.ndarray
    ) -> tuple[float | None, str | None]:
        try:
            return float(load_func(pickled_func)(signal.copy())), None
        except (Exception, SystemExit) as error:
            return (
                None,
                f"{type(error).__name__}: {error}".encode(errors="replace").decode(),
            )

    with np.errstate(all="ignore"):
        results = [
            [try_evaluate(func, signal.values.to_numpy()) for func in pickled_funcs]
            for signal in signals
        ]
    return pa.array(results, _RESULTS_ARROW_TYPE)


def median_change(signal: np.ndarray, lag: int = 1) -> float:
    """Return the median absolute difference between values ``lag`` days apart."""
    return np.median(np.abs(signal[lag:] - signal[:-lag]))


def max_drawdown(signal: np.ndarray) -> float:
    """Return the largest peak-to-trough decline."""
    return np.max(np.maximum.accumulate(signal) - signal)


def geometric_mean(signal: np.ndarray) -> float:
    """Return the geometric mean, computed in log space to avoid overflow."""
    if signal.min() <= 0:
        raise ValueError("a geometric mean needs positive values")
    return math.exp(np.log(signal).mean())
