"""Helpers for processing Arrow batches as NumPy arrays, using sub-batches to bound task memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

SUB_BATCH_BYTES = 2 << 20


def text_or_empty(name: str) -> Column:
    """Sanitize a text column for workers, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets (the inverse of ``to_bytes``)."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Convert equal-length lists or binary-packed ``dtype`` vectors to a matrix with one row per value."""
    if pa.types.is_list(values.type):
        return (
            values.flatten()
            .to_numpy()
            .astype(dtype, copy=False)
            .reshape(len(values), -1)
        )
    return to_bytes(values)[0].view(dtype).reshape(len(values), -1)


def byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the size in bytes of each string, binary value or list of 32-bit numbers."""
    if pa.types.is_list(values.type):
        return 4 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def runs(*keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive rows with identical keys."""
    boundaries = (
        np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    )
    return (
        slice(*bounds)
        for bounds in pairwise([0, *boundaries.tolist(), len(keys[0])])
        if bounds[1]
    )


def iter_sub_batch_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Yield row slices of at most ``SUB_BATCH_BYTES``, not counting the last row of each."""
    return runs(lengths_to_offsets(sizes)[:-1] // SUB_BATCH_BYTES)


def concat_batches_by_key[K](
    keyed_batches: Iterable[tuple[K, pa.RecordBatch]],
) -> Iterator[tuple[K, pa.RecordBatch]]:
    """Concatenate consecutive record batches that have the same key."""
    for key, group in groupby(keyed_batches, itemgetter(0)):
        batches = [batch for _, batch in group]
        yield key, batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def sub_batch_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``function`` to one sub-batch at a time.

    The UDF is marked nondeterministic only to stop Catalyst from inlining it into filters and evaluating it twice.
    """

    def map_sub_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in iter_sub_batch_slices(byte_sizes(values)):
                yield function(values[row_slice])

    return arrow_udf(map_sub_batches, return_type).asNondeterministic()


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *vocabulary: object
) -> Callable[[], T]:
    """Return a getter that calls ``factory(*vocabulary)`` once per Python worker and caches the result across tasks.

    ``vocabulary`` is broadcast. It comes from a tokenizer file, so its size does not depend on the corpus.
    """
    broadcast = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["vocabulary"])
        return cache["built"]

    return get_or_build
