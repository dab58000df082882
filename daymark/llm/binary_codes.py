"""Encode vectors as binary codes for Hamming hash tables using iterative quantisation (Gong and Lazebnik, 2011).

Keys long enough to be unique would rarely match between near-duplicates and would require hundreds of tables. Instead,
a short key selects a small bucket, and the rest of each entry (its suffix) is probed within a Hamming radius.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from daymark.llm.vectors import l2_normalize

KEY_DTYPE = np.dtype("<u4")
MAX_TABLES = 256
SUFFIX_BYTES = 16
_SUFFIX_BITS = 8 * SUFFIX_BYTES
_SUFFIX_WORDS = SUFFIX_BYTES // KEY_DTYPE.itemsize
# Target average number of unrelated vectors per bucket.
_BUCKET_VECTORS = 128
_MIN_KEY_BITS = 4
_MARGIN = 1.25
_BITS_PER_ROTATION = 64
_VECTOR_BATCH_SIZE = 512


def learn_rotation(
    centred: np.ndarray, rng: np.random.Generator, steps: int = 15
) -> np.ndarray:
    """Learn an orthonormal projection that moves vectors towards hypercube vertices, away from sign boundaries."""
    n_bits = min(centred.shape[1], _BITS_PER_ROTATION)
    basis = np.linalg.qr(rng.normal(size=(centred.shape[1], n_bits)))[0]
    projected = centred @ basis
    rotation = np.eye(n_bits)
    for _ in range(steps):
        u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = u @ vt
    return basis @ rotation


@dataclass(frozen=True)
class BinaryEncoder:
    """Encode a vector as one key of ``key_bits`` bits per hash table, plus a suffix shared by all tables.

    ``suffix_radius`` and ``radius`` are the maximum Hamming distances between the suffixes and the full codes of
    near-duplicates, respectively.
    """

    centre: np.ndarray
    rotations: np.ndarray
    key_bits: int
    tables: int
    suffix_radius: int = 0
    radius: int = 0

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row per vector, containing its keys followed by its suffix words."""
        codes = np.zeros((len(vectors), self.tables + _SUFFIX_WORDS), KEY_DTYPE)
        hyperplanes = self.rotations[:, : _SUFFIX_BITS + self.tables * self.key_bits]
        for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
            batch = slice(start, start + _VECTOR_BATCH_SIZE)
            suffix, keys = np.hsplit(
                (l2_normalize(vectors[batch]) - self.centre) @ hyperplanes > 0,
                [_SUFFIX_BITS],
            )
            codes[batch] = np.hstack(
                [_pack_bits(keys, self.tables), _pack_bits(suffix, _SUFFIX_WORDS)]
            )
        return codes

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of hash table keys per vector."""
        return self.codes(vectors)[:, : self.tables]


def _pack_bits(bits: np.ndarray, words: int) -> np.ndarray:
    width = bits.shape[1] // words
    return bits.reshape(len(bits), words, width) @ (1 << np.arange(width))


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distance between two arrays of codes."""
    return np.bitwise_count(left ^ right).sum(axis=1)


def _perturb_to_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-12)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def fit_binary_encoder(
    sample: np.ndarray, n_rows: int, threshold: float, recall: float
) -> BinaryEncoder:
    """Fit an encoder on a sample of ``n_rows`` vectors so pairs at ``threshold`` share a key at the target ``recall``.

    The initial key length keeps buckets small, and the table count follows from the theoretical collision probability.
    Recall is measured on sample vectors perturbed to the threshold, and keys are shortened until it meets the target.
    Zero-bit keys put all vectors in one bucket, so the target is always reachable. The radii are the maximum Hamming
    distances of those same pairs, plus a margin.
    """
    rng = np.random.default_rng(0)
    vectors = l2_normalize(sample)
    target_bits = min(
        max(math.ceil(math.log2(n_rows / _BUCKET_VECTORS)), _MIN_KEY_BITS),
        8 * KEY_DTYPE.itemsize,
    )
    match_prob = (1 - math.acos(threshold) / math.pi) ** target_bits
    code_bits = target_bits * min(
        math.ceil(_MARGIN * math.log1p(-recall) / math.log1p(-match_prob)), MAX_TABLES
    )
    centre = vectors.mean(axis=0)
    training = vectors[::2]
    held_out = vectors[min(len(vectors) - 1, 1) :: 2]
    n_rotations = -(
        -(_SUFFIX_BITS + code_bits) // min(vectors.shape[1], _BITS_PER_ROTATION)
    )
    rotations = np.hstack(
        [learn_rotation(training - centre, rng) for _ in range(n_rotations)]
    )
    probes = held_out[np.arange(max(len(held_out), 2000)) % len(held_out)]
    neighbours = _perturb_to_cosine(probes, threshold, rng)
    for key_bits in range(target_bits, -1, -1):
        n_tables = min(code_bits // key_bits, MAX_TABLES) if key_bits else 1
        left, right = map(
            BinaryEncoder(centre, rotations, key_bits, n_tables).codes,
            (probes, neighbours),
        )
        if (left == right)[:, :n_tables].any(axis=1).mean() >= recall:
            break
    radii = (
        math.ceil(_MARGIN * hamming_distance(left[:, start:], right[:, start:]).max())
        for start in (n_tables, 0)
    )
    return BinaryEncoder(centre, rotations, key_bits, n_tables, *radii)
