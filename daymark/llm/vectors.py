"""Shared helpers for embedding operators: vector validation, bounded sampling and normalization."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    forall,
    lit,
    pmod,
    size,
    xxhash64,
)

from daymark.llm.batches import to_matrix


def id_and_vector(id_column: str, vector_column: str) -> list[Column]:
    """Return the two columns aliased as ``id`` (cast to bigint) and ``vector``."""
    return [
        col(id_column).cast("bigint").alias("id"),
        col(vector_column).alias("vector"),
    ]


def is_valid_vector(dimension: int | None = None) -> Column:
    """Return whether a row has a non-null ``id`` and a finite, nonzero ``vector``, of length ``dimension`` if given."""
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return coalesce(
        is_valid if dimension is None else is_valid & (size("vector") == dimension),
        lit(False),
    )


def count_by_dimension(df: DataFrame) -> dict[int, int]:
    """Count the valid vectors of each dimension."""
    return dict(
        sorted(df.filter(is_valid_vector()).groupBy(size("vector")).count().collect())
    )


def sample_vectors(
    df: DataFrame, count: int, sample_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to ``sample_size`` ids and vectors by hash from ``count`` valid rows. Requires at least one row."""
    df = df.select("id", "vector")
    row_hash = xxhash64("id", "vector")
    sample = (
        df.filter(pmod(row_hash, lit(count)) < 2 * sample_size)
        .orderBy(row_hash)
        .limit(sample_size)
        .toArrow()
    )
    # The sample can be empty only if the input consists of a few heavily duplicated rows.
    sample = sample or df.distinct().orderBy(row_hash).limit(sample_size).toArrow()
    return sample["id"].to_numpy(), to_matrix(
        sample["vector"].combine_chunks(), np.float64
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize vectors to unit length, rescaling them first to avoid overflow or underflow when squaring."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
