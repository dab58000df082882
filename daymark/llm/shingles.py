"""Build word shingle sets from texts. Words are split on ASCII whitespace, with A-Z lowercased."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from daymark.llm.batches import lengths_to_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _shingle_sets(
    texts: pa.Array,
    width: int,
    encode_words: Callable[[pa.Array], np.ndarray],
    encode_pairs: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> list[np.ndarray]:
    """Return each text's distinct shingles. A non-blank text under ``width`` words yields one zero-padded shingle."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    words = word_lists.flatten().dictionary_encode()
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    word_ids = encode_words(words.dictionary)[words.indices.to_numpy()]
    shingles = word_ids = np.insert(
        word_ids, np.repeat(lengths_to_offsets(counts)[1:], padding), 0
    )
    for shift in range(1, width):
        shingles = encode_pairs(shingles[:-1], word_ids[shift:])
    shingle_sets = []
    for start, end in pairwise(lengths_to_offsets(counts + padding).tolist()):
        sorted_ids = np.sort(shingles[start : max(start, end - width + 1)])
        shingle_sets.append(
            np.concatenate(
                [sorted_ids[:1], sorted_ids[1:][sorted_ids[1:] != sorted_ids[:-1]]]
            )
        )
    return shingle_sets


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ values >> np.uint64(29)


def hashed_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's shingles as sorted 64-bit hashes that are stable across batches."""

    def hash_words(words: pa.Array) -> np.ndarray:
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    return _shingle_sets(
        texts,
        width,
        hash_words,
        lambda prefix_hash, word_hash: _mix_hash(prefix_hash) + word_hash,
    )


def numbered_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's shingles as sorted integer ids that are collision-free but only valid within this call."""

    def encode_pairs(prefix_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        return (
            pa.array(prefix_ids << 32 | word_ids)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )

    return _shingle_sets(
        texts, width, lambda words: np.arange(1, len(words) + 1), encode_pairs
    )
