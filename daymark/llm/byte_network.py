"""A small convolutional network over byte windows: embedding, multi-width filters, max pooling and softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from daymark.llm.batches import concat_ranges

# This byte never occurs in valid UTF-8.
_PADDING = 0xFF
# Keep batches small enough for their activations to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 16


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters. Increase ``filters_per_width`` and ``steps`` for more languages."""

    window: int = 128
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    embedding_size: int = 8
    steps: int = 500
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 0


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class ByteNetwork:
    """Byte-level CNN classifier. All filters share one weight matrix, with narrower filters zero-padded."""

    def __init__(self, n_classes: int, settings: NetworkSettings) -> None:
        self.settings = settings
        self._span = max(settings.widths)
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self._within = (
            np.repeat(np.arange(self._span), settings.embedding_size)[:, None] < widths
        )
        initial_weights = {
            "embedding": rng.normal(0, 0.5, (256, settings.embedding_size)),
            "filters": rng.normal(size=self._within.shape)
            * self._within
            / np.sqrt(self._within.sum(axis=0)),
            "filter_bias": np.zeros(len(widths)),
            "output": rng.normal(0, 0.1, (len(widths), n_classes)),
            "output_bias": np.zeros(n_classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in initial_weights.items()
        }

    def _windows(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        positions = np.arange(self.settings.window)
        return np.where(
            positions < lengths[:, None],
            data.take(starts[:, None] + positions, mode="clip"),
            _PADDING,
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte patches and filter responses, both indexed by position and window."""
        patches = sliding_window_view(windows.T, self._span, axis=0)
        embedded = (
            self.weights["embedding"]
            .take(patches, axis=0)
            .reshape(-1, len(self._within))
        )
        return patches, (embedded @ self.weights["filters"]).reshape(
            len(patches), len(windows), -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.weights["filter_bias"], 0)
        return hidden, _softmax(
            hidden @ self.weights["output"] + self.weights["output_bias"]
        )

    def window_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        starts = range(0, len(windows), _WINDOW_BATCH_SIZE)
        pooled = [
            self._convolve(windows[start : start + _WINDOW_BATCH_SIZE])[1].max(axis=0)
            for start in starts
        ]
        return self._classify(np.concatenate(pooled))[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute mean cross-entropy gradients. Max pooling backpropagates only to each filter's argmax patch."""
        patches, responses = self._convolve(windows)
        rows = np.arange(len(windows))
        hidden, grad_logits = self._classify(responses.max(axis=0))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.weights["output"].T * (hidden > 0)
        max_patches = patches[responses.argmax(axis=0), rows[:, None]]
        embedded = self.weights["embedding"][max_patches].reshape(
            *grad_pooled.shape, -1
        )
        grad_embed = (grad_pooled[:, :, None] * self.weights["filters"].T).reshape(
            max_patches.size, -1
        )
        return {
            "embedding": np.stack(
                [
                    np.bincount(max_patches.ravel(), column, 256)
                    for column in grad_embed.T
                ],
                axis=1,
            ),
            "filters": np.einsum("wfe,wf->ef", embedded, grad_pooled) * self._within,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def fit(self, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> None:
        """Train with Adam on randomly sampled windows. About half are truncated to mimic the ends of texts."""
        settings, sizes = self.settings, np.diff(offsets)
        rng = np.random.default_rng(settings.seed)
        moment1, moment2 = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step in range(1, settings.steps + 1):
            text_ids = rng.integers(len(sizes), size=settings.batch_size)
            target_lengths = rng.integers(
                self._span, 2 * settings.window, len(text_ids)
            ).clip(max=settings.window)
            lengths = np.minimum(target_lengths, sizes[text_ids])
            windows = self._windows(
                data,
                offsets[text_ids] + rng.integers(sizes[text_ids] - lengths + 1),
                lengths,
            )
            bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            step_size = (
                settings.learning_rate
                * (1 - (step - 1) / settings.steps)
                * bias_correction
            )
            for name, gradient in self.gradients(windows, labels[text_ids]).items():
                moment1[name] += 0.1 * (gradient - moment1[name])
                moment2[name] += 0.01 * (gradient**2 - moment2[name])
                self.weights[name] -= (
                    step_size * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
                )

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's length-weighted mean window probabilities. Windows overlap to cover every patch."""
        stride = self.settings.window - self._span + 1
        window_counts = -(-np.diff(offsets) // stride)
        text_ids = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = offsets[text_ids] + stride * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        lengths = np.minimum(offsets[text_ids + 1] - starts, self.settings.window)
        totals = np.zeros((len(window_counts), len(self.weights["output_bias"])))
        for batch_start in range(0, len(text_ids), 64 * _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + 64 * _WINDOW_BATCH_SIZE)
            window_probs = self.window_probabilities(
                self._windows(data, starts[batch], lengths[batch])
            )
            np.add.at(totals, text_ids[batch], window_probs * lengths[batch, None])
        return totals / totals.sum(axis=1, keepdims=True).clip(min=np.finfo(float).tiny)
