"""Compute digests of sorted id lists that may be too large to fit in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_list, shiftright, sort_array
from pyspark.sql.pandas.types import to_arrow_schema

EMPTY_SHA256 = hashlib.sha256().hexdigest()
_BLOCK_BITS = 10
_ROWS_PER_BATCH = 10_000


def compute_id_list_digests(
    df: DataFrame, keys: Sequence[str], id_column: str, output_column: str
) -> DataFrame:
    """Return the hex SHA-256 of each key's ascending, comma-separated integer ids in ``output_column``.

    Ids are sorted and serialized in parallel, in blocks of contiguous id ranges. SHA-256 is sequential, so each key's
    blocks are then streamed in order through one hash, without holding the full list in memory.
    """
    ids_csv = array_join(sort_array(collect_list(id_column)).cast("array<string>"), ",")
    blocks = df.groupBy(*keys, shiftright(id_column, _BLOCK_BITS).alias("_block")).agg(
        ids_csv.alias(output_column)
    )
    sorted_blocks = (
        blocks.repartition(*keys).sortWithinPartitions(*keys, "_block").drop("_block")
    )
    schema = to_arrow_schema(sorted_blocks.schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        records = (
            record for batch in batches for record in zip(*batch.to_pydict().values())
        )
        for key, key_blocks in groupby(records, lambda record: record[:-1]):
            digest = hashlib.sha256(next(key_blocks)[-1].encode())
            for *_, ids in key_blocks:
                digest.update(f",{ids}".encode())
            yield *key, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in batched(iter_digests(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*records)), schema=schema)

    return sorted_blocks.mapInArrow(hash_partition, sorted_blocks.schema)
