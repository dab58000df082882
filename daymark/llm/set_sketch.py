"""SetSketch (Ertl, 2021): a sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Each register takes the minimum of its own exponentially distributed hashes of the elements and stores only its
truncated logarithm. The sketch of a union is the element-wise maximum of the individual sketches.
"""

from __future__ import annotations

import numpy as np

NUM_REGISTERS = 128
REGISTER_DTYPE = np.dtype("<u2")
BASE, RATE = 1.001, 20.0
# _MISS_RATE is the probability that a pair exactly at the threshold shares no LSH band. _EVIDENCE is the
# log-likelihood ratio above which a pair is rejected, which gives a similar false negative rate for such a pair.
_MISS_RATE, _EVIDENCE = 1e-6, 14.0
_ELEMENTS_AT_ONCE, _PAIRS_AT_ONCE = 1024, 1 << 14
_MULTIPLIERS = (
    np.random.default_rng(0).integers(1 << 32, size=(NUM_REGISTERS, 1), dtype=np.uint32)
    | 1
)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Compute a set's registers from well-mixed element hashes. Large sets are sketched in batches and merged."""
    registers = np.zeros(NUM_REGISTERS, REGISTER_DTYPE)
    elements = hashes.astype(np.uint32)
    for start in range(0, len(elements), _ELEMENTS_AT_ONCE):
        min_hashes = (_MULTIPLIERS * elements[start : start + _ELEMENTS_AT_ONCE]).min(
            axis=1
        )
        exponential = np.log1p((min_hashes + 0.5) / -(1 << 32)) / -RATE
        np.maximum(
            registers,
            (1 - np.log(exponential) / np.log(BASE)).clip(min=0).astype(REGISTER_DTYPE),
            out=registers,
        )
    return registers


def band_width(threshold: float) -> int:
    """Return the largest LSH band width whose false negative rate is within ``_MISS_RATE``, or 1 if there is none."""
    valid_widths = [
        width
        for width in range(1, 17)
        if (1 - threshold**width) ** (NUM_REGISTERS // width) <= _MISS_RATE
    ]
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute an LSH key for each sketch (rows) and band (columns). Bands with equal registers get equal keys."""
    bands = registers[:, : NUM_REGISTERS // width * width].reshape(
        len(registers), -1, width
    )
    return bands @ _MULTIPLIERS[:width, 0].astype(np.uint64) ** 3


class JointEstimate:
    """Jaccard similarity likelihood for pairs of sketches with known set sizes.

    Uses the counts of greater, smaller and equal registers, which is more informative than the equal count alone.
    """

    def __init__(
        self,
        registers: np.ndarray,
        other_registers: np.ndarray,
        size: np.ndarray,
        other_size: np.ndarray,
    ) -> None:
        n_greater = np.count_nonzero(registers > other_registers, axis=1)
        n_smaller = np.count_nonzero(registers < other_registers, axis=1)
        self._unequal = np.array([n_greater, n_smaller])
        self._equal = NUM_REGISTERS - n_greater - n_smaller
        self._shares = np.array([size, other_size]) / (size + other_size)
        self.ceiling = np.minimum(size, other_size) / np.maximum(size, other_size)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of each pair's registers at the given Jaccard similarity."""
        exclusive_fractions = (self._shares - self._shares[::-1] * similarity).clip(
            min=1e-12
        )
        probabilities = np.log1p(exclusive_fractions * (1 / BASE - 1)) / -np.log(BASE)
        return (self._unequal * np.log(probabilities)).sum(
            axis=0
        ) + self._equal * np.log1p(-probabilities.sum(axis=0))

    def likeliest(self) -> np.ndarray:
        """Find each pair's maximum-likelihood similarity by bisection on the slope of the concave log-likelihood."""
        similarity = self.ceiling / 2
        step = self.ceiling / 4
        for _ in range(8):
            is_increasing = self.log_likelihood(
                similarity + step / 16
            ) > self.log_likelihood(similarity)
            similarity = similarity + np.where(is_increasing, step, -step)
            step = step / 2
        return similarity


def filter_candidate_pairs(
    registers: np.ndarray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and similarity estimates of the (``left``, ``right``) row pairs that may reach the threshold."""
    # By Hoeffding's bound, pairs with fewer equal registers can be rejected without computing the likelihood.
    min_equal = NUM_REGISTERS * threshold - np.sqrt(NUM_REGISTERS * _EVIDENCE / 2)
    candidates = [np.zeros(0, np.int64)]
    estimates = [np.zeros(0)]
    for start in range(0, len(left), _PAIRS_AT_ONCE):
        batch = slice(start, start + _PAIRS_AT_ONCE)
        pairs = start + np.flatnonzero(
            (registers[left[batch]] == registers[right[batch]]).sum(axis=1) >= min_equal
        )
        if len(pairs):
            pair_rows = np.array([left[pairs], right[pairs]])
            joint = JointEstimate(*registers[pair_rows], *sizes[pair_rows])
            estimate = joint.likeliest()
            log_ratio = joint.log_likelihood(estimate) - joint.log_likelihood(
                np.maximum(estimate, threshold)
            )
            is_candidate = (joint.ceiling >= threshold) & (log_ratio <= _EVIDENCE)
            candidates.append(pairs[is_candidate])
            estimates.append(estimate[is_candidate])
    return np.concatenate(candidates), np.concatenate(estimates)
