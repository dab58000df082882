"""Pack documents into training sequences in id order, minimizing padding and mid-sentence splits.

The corpus is range-partitioned by id into shards. Within a shard, dynamic programming chooses the split points that
minimize the sum of padding and penalties. Shard boundaries depend only on the data, so the result is deterministic
regardless of input partitioning or task retries.
"""

from __future__ import annotations

import gc
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from daymark.llm.batches import (
    byte_sizes,
    from_bytes,
    lengths_to_offsets,
    iter_sub_batch_slices,
    concat_ranges,
    concat_batches_by_key,
    runs,
    text_or_empty,
)
from daymark.llm.token_counts import shared_encoder
from daymark.llm.word_memo import TOKEN, CachedWordEncoder
from daymark.session import materialize, shuffle_partitions

SHARD_BYTES = 4 << 20
MAX_SHARDS = 1 << 16
_MARKS_PER_SHARD = 16
_SEQUENCES_PER_SHARD = 1 << 36
_PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length and split penalties, with each penalty expressed in tokens of padding.

    Splitting between documents has no penalty. Within a sentence, a split is allowed every ``stride`` tokens.
    """

    window: int = 4096
    sentence_penalty: int = 16
    truncation_penalty: int = 96
    stride: int = 32


def find_optimal_splits(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return the split positions that minimize padding plus penalties.

    The splits include the first and last positions and are at most ``window`` apart. Tokens and padding always fill
    a whole window, so a sequence costs ``window`` plus the penalty of its closing split, wherever it starts. The best
    start is therefore the cheapest one within the window, which is kept at the front of a monotonic queue.
    """
    costs, predecessors, queue = [0], [0], deque([0])
    for end in range(1, len(positions)):
        min_start = positions[end] - window
        while positions[queue[0]] < min_start:
            queue.popleft()
        cost = costs[queue[0]] + window + penalties[end]
        predecessors.append(queue[0])
        costs.append(cost)
        while costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(end)
    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


def get_candidate_splits(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, settings: PackingSettings
) -> tuple[list[int], list[int]]:
    """Return the positions and penalties of all candidate splits, given document offsets and sentence ends."""
    penalties = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = settings.sentence_penalty
    penalties[doc_offsets] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    stride = min(settings.stride, settings.window)
    n_inner = (np.diff(boundaries) - 1) // stride
    penalties[
        np.repeat(boundaries[:-1], n_inner)
        + stride * concat_ranges(np.ones_like(n_inner), n_inner)
    ] = settings.truncation_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def get_sentence_end_ids(tokenizer: Tokenizer) -> np.ndarray:
    """Return the ids of the tokens that end a sentence."""
    sentence_end_pattern = re.compile(r"""[.!?]["')\]]*(</w>)?$""")
    token_ids = {
        token_id
        for token, token_id in tokenizer.get_vocab().items()
        if sentence_end_pattern.search(token)
    }
    for terminator in "。！？\n":
        token_ids.update(
            tokenizer.encode(terminator, add_special_tokens=False).ids[-1:]
        )
    return np.array(sorted(token_ids), TOKEN)


def _encode(
    texts: pa.Array, words: CachedWordEncoder, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts, appending ``eos_id`` to each, and return the concatenated token ids and document offsets."""
    chunks = [
        words.encode(texts[sub_batch])
        for sub_batch in iter_sub_batch_slices(byte_sizes(texts))
    ]
    token_ids = np.concatenate(
        [np.insert(token_ids, offsets[1:], eos_id) for token_ids, offsets in chunks]
    )
    return token_ids, lengths_to_offsets(
        np.concatenate([np.diff(offsets) + 1 for _, offsets in chunks])
    )


def _build_piece_batch(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    splits: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    """Build one row per piece of a document within a sequence, numbering sequences from ``first_sequence_id``."""
    boundaries = np.union1d(doc_offsets, splits)
    starts = boundaries[:-1]
    doc_index, sequence_index = (
        np.searchsorted(offsets, starts, "right") - 1
        for offsets in (doc_offsets, splits)
    )
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_index),
            "start": starts - doc_offsets[doc_index],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(doc_offsets)[doc_index],
            "sequence_id": first_sequence_id + sequence_index,
            "offset": starts - splits[sequence_index],
            "ids": from_bytes(token_ids, boundaries * TOKEN.itemsize).cast(pa.binary()),
        }
    )


def _iter_shard_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Key sorted rows by (shard, block), so that a large shard is held in memory one block at a time."""
    current_shard, bytes_read = None, 0
    for batch in batches:
        for run in runs(batch["shard"].to_numpy()):
            rows, shard = batch[run], batch["shard"][run.start].as_py()
            offsets = lengths_to_offsets(byte_sizes(rows["text"]) + 1) + (
                bytes_read if shard == current_shard else 0
            )
            current_shard, bytes_read, block_ids = (
                shard,
                offsets[-1],
                offsets[:-1] // block_bytes,
            )
            yield from (
                ((shard, block_ids[block_run.start]), rows[block_run])
                for block_run in runs(block_ids)
            )


def _assign_shard(texts: DataFrame, shard_bytes: int) -> Column:
    """Map ids to range shards of about ``shard_bytes`` each, or larger if needed to stay within ``MAX_SHARDS``.

    Documents are sampled by id hash in proportion to their size, and a shard starts every ``_MARKS_PER_SHARD`` samples.
    """
    sizes = materialize(
        texts.select("id", (octet_length("text").cast("bigint") + 1).alias("size"))
    )
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    sample_interval = (
        max(shard_bytes, total_bytes // MAX_SHARDS, _MARKS_PER_SHARD)
        // _MARKS_PER_SHARD
    )
    sampled = sizes.filter(
        col("id").isNotNull()
        & (pmod(xxhash64("id"), lit(sample_interval)) < col("size"))
    )
    shard_starts = np.sort(sampled.toArrow()["id"].to_numpy())[
        _MARKS_PER_SHARD::_MARKS_PER_SHARD
    ]

    @arrow_udf("bigint")
    def get_shard(ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                shard_starts, ids.fill_null(np.iinfo(np.int64).min).to_numpy(), "right"
            )
        )

    return get_shard("id")


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    settings: PackingSettings = PackingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece of a document in a sequence.

    Each document is encoded as its token ids followed by ``eos_id``. A piece has its document's integer id, its
    ``start`` and ``length`` within the document's ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence,
    and its token ``ids`` as little-endian 32-bit integers. Sequence ids increase with document ids, with gaps
    between shards.

    A null or empty text encodes to just ``eos_id``, and a long text spans as many sequences as it needs. Null ids
    sort first. Rows that share an id are all packed, ordered by text. Empty input gives empty output, and other
    columns are ignored regardless of their names. Ties between splits of equal cost go to the later split.
    """
    if (
        min(settings.window, settings.stride) < 1
        or min(settings.sentence_penalty, settings.truncation_penalty) < 0
    ):
        raise ValueError(
            "window and stride must be positive, and penalties must not be negative"
        )
    spark = documents.sparkSession
    get_encoder = shared_encoder(spark, tokenizer_file)
    sentence_end_ids = get_sentence_end_ids(Tokenizer.from_file(tokenizer_file))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers are reused across tasks and may still hold an earlier job's encoder, which only a GC pass frees.
        gc.collect()
        sequence_id = 0
        for (shard, _), block in concat_batches_by_key(
            _iter_shard_blocks(batches, 2 * shard_bytes)
        ):
            token_ids, doc_offsets = _encode(block["text"], get_encoder().words, eos_id)
            sentence_ends = (
                np.flatnonzero(
                    np.isin(token_ids[:-1], sentence_end_ids, kind="table")
                    & (token_ids[1:] != eos_id)
                )
                + 1
            )
            splits = np.array(
                find_optimal_splits(
                    *get_candidate_splits(doc_offsets, sentence_ends, settings),
                    settings.window,
                )
            )
            sequence_id = max(sequence_id, shard * _SEQUENCES_PER_SHARD)
            yield _build_piece_batch(
                block["id"], token_ids, doc_offsets, splits, sequence_id
            )
            sequence_id += len(splits) - 1
            pa.default_memory_pool().release_unused()

    texts = documents.select(
        col(id_column).cast("bigint").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    return (
        texts.withColumn("shard", _assign_shard(texts, shard_bytes))
        .repartition(shuffle_partitions(spark), "shard")
        .sortWithinPartitions("shard", "id", "text")
        .mapInArrow(pack_partition, f"id bigint, {_PIECE_SCHEMA}")
        .withColumnRenamed("id", id_column)
    )


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Return each sequence's ``n_tokens`` and ``ids``, padded to ``window`` unless its length is a power of two."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))["ids"]
    token_ids = aggregate(sorted_pieces, lit(b""), lambda acc, ids: concat(acc, ids))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), token_ids.alias("ids")
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window).cast("int")
    )
    padding = lit(np.array(pad_id, TOKEN).tobytes())
    return sequences.withColumn(
        "ids", rpad("ids", padded_length * TOKEN.itemsize, padding)
    )
