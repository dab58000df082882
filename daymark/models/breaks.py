"""Moving variance and structural break detection.

The window width varies by series, which Spark window frames do not support.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MIN_WIDTH, MAX_WIDTH = 5, 20


def moving_variance(values: np.ndarray) -> dict | None:
    """Return the window ``width`` and the sample ``variances`` of all full windows, or None if the series is too short.

    The width is a quarter of the series length, capped at ``MAX_WIDTH``. Subtracting each window's first value makes
    the variance of a constant window exactly 0.
    """
    width = min(MAX_WIDTH, len(values) // 4)
    if width < MIN_WIDTH:
        return None
    windows = sliding_window_view(values, width)
    return {"width": width, "variances": (windows - windows[:, :1]).var(axis=1, ddof=1)}


def find_breaks(values: np.ndarray) -> dict:
    """Return the start index of each high-variance region and the index of the largest step within the next window.

    Ties go to the earliest step. The threshold is two standard deviations above the mean variance. If the variances
    differ only by rounding error, as on a straight line, it is twice the mean instead, which no window exceeds.
    """
    window_stats = moving_variance(values)
    if window_stats is None:
        return {"starts": [], "steps": []}
    width = window_stats["width"]
    variances = window_stats["variances"]
    mean = variances.mean()
    std = variances.std(ddof=1)
    is_high = variances > (mean + 2 * std if std > 1e-9 * mean else 2 * mean)
    starts = np.flatnonzero(np.diff(is_high, prepend=False) & is_high) + width // 2
    windows = [values[start : start + width + 1] for start in starts]
    return {
        "starts": starts,
        "steps": starts
        + [np.abs(np.diff(window, prepend=window[0])).argmax() for window in windows],
    }
