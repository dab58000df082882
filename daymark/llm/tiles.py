"""Compare the members of hash buckets in tasks of bounded size, however large a bucket is.

A bucket's members are dealt into blocks, and a tile is two blocks or one by itself. Pairs exist only inside the
task that holds their tile. What leaves it is at most one row per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sign,
    substring,
    when,
    xxhash64,
)

from daymark.llm.batches import concat_batches_by_key, runs
from daymark.session import shuffle_partitions

_TILES_PER_BATCH = 64


def with_buckets(
    rows: DataFrame, signature: str, bands: int, band_bytes: int, *scope: str
) -> DataFrame:
    """Each row once per ``band`` of its binary signature, with the ``bucket`` of that band's value in its scope."""
    banded = rows.withColumn("band", explode(sequence(lit(0), lit(bands - 1))))
    value = substring(signature, col("band") * band_bytes + 1, band_bytes)
    return banded.withColumn("bucket", xxhash64(*scope, "band", value))


def with_tiles(
    members: DataFrame, block: Column, blocks: Column, leading: Column
) -> DataFrame:
    """Each member once per ``tile`` of its block, with its ``side`` there: -1 or 1, or 0 if the block is alone.

    The first ``leading`` of a bucket's ``blocks`` meet every block. The others do not meet each other.
    """
    members = members.withColumn("block", block.cast("bigint"))
    last = when(col("block") < leading, blocks).otherwise(leading).cast("bigint") - 1
    return (
        members.withColumn("partner", explode(sequence(lit(0), last)))
        .withColumn(
            "tile",
            xxhash64("bucket", least("block", "partner"), greatest("block", "partner")),
        )
        .withColumn("side", sign(col("block") - col("partner")).cast("int"))
    )


def first_shared_band_pairs(
    tile: pa.RecordBatch, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a tile's rows that share no earlier band, so that each pair comes up in one tile only.

    ``keys`` has a row per member and a column per band.
    """
    side = tile["side"].to_numpy()
    earlier = keys[:, : tile["band"][0].as_py()].T
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    new = (
        np.ascontiguousarray(earlier[:, left, None])
        != np.ascontiguousarray(earlier[:, None, right])
    ).all(axis=0)
    one, other = np.nonzero(new if side[0] else new & (left[:, None] < right))
    return left[one], right[other]


def map_tiles(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: object,
) -> DataFrame:
    """The rows that ``work`` makes of each tile. Most tiles are tiny, so they travel many to an Arrow batch."""

    def each_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple[int, pa.RecordBatch]]:
            for batch in batches:
                tiles = batch["tile"].to_numpy()
                yield from ((tiles[run.start], batch[run]) for run in runs(tiles))

        results = filter(
            None, (work(tile) for _, tile in concat_batches_by_key(parts()))
        )
        return map(pa.concat_batches, batched(results, _TILES_PER_BATCH))

    # Work grows with the square of a tile's rows, so the number of tasks is not left to be sized by bytes.
    dealt = rows.repartition(shuffle_partitions(rows.sparkSession), "tile")
    return dealt.sortWithinPartitions("tile").mapInArrow(each_tile, schema)
