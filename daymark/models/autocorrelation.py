"""FFT-based autocorrelation of a series at all lags."""

from __future__ import annotations

import numpy as np


def lag_products(values: np.ndarray) -> np.ndarray:
    """Return the sum of ``values[t] * values[t + lag]`` for every lag from 0, in O(n log n)."""
    fft_size = 1 << (2 * len(values) - 1).bit_length()
    spectrum = np.fft.rfft(values, fft_size)
    return np.fft.irfft(spectrum.real**2 + spectrum.imag**2, fft_size)[: len(values)]


def persistence(values: np.ndarray) -> dict | None:
    """Return the first ``lag``, up to a third of the series length, with autocorrelation below 1/e, or None."""
    products = lag_products(values - values.mean())
    below_threshold = np.flatnonzero(
        products[1 : len(values) // 3 + 1] < products[0] / np.e
    )
    return {"lag": int(below_threshold[0]) + 1} if len(below_threshold) else None
