"""Tokenize each distinct word once. Most words in a corpus are repeats, and a cache lookup is far cheaper."""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from daymark.llm.batches import byte_sizes, from_bytes, lengths_to_offsets, to_bytes

TOKEN = np.dtype("<u4")
MEMO_BYTES = 128 << 20
_ENTRY_BYTES = 120


def _build_word_boundary_table() -> np.ndarray:
    """Flag byte pairs that span a word boundary: whitespace after visible ASCII, or punctuation after a letter."""
    table = np.zeros((256, 256), bool)
    table[np.ix_(range(0x21, 0x7F), list(b" \n"))] = True
    table[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True
    return table.ravel()


_CUTS = _build_word_boundary_table()


def word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the words in UTF-8 texts. Whitespace belongs to the following word."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _CUTS.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    # A space also ends a word after U+00C0 to U+07FF, none of which is whitespace.
    is_boundary[2:-1] |= (data[:-2] >= 0xC3) & (data[2:] == ord(" "))
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def split_tokens(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Split token ids at the given offsets and serialize each slice as packed ``TOKEN`` values."""
    packed = ids.astype(TOKEN).tobytes()
    return [
        packed[start:end]
        for start, end in pairwise((offsets * TOKEN.itemsize).tolist())
    ]


class CachedWordEncoder:
    """Encodes texts word by word. The tokenizer must never look across the boundaries from ``word_offsets``.

    ``encode_words`` is called only for cache misses. The cache is cleared when it exceeds ``MEMO_BYTES``.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], list[bytes]]) -> None:
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def _look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each distinct word's tokens, each word's dictionary index, and each text's offset in words."""
        if self._size > MEMO_BYTES:
            self._known, self._size = {}, 0
        data, offsets = to_bytes(texts)
        boundaries = word_offsets(data, offsets)
        words = from_bytes(data, boundaries).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        tokens = np.fromiter(
            map(self._known.get, distinct_words), object, len(distinct_words)
        )
        cache_misses = np.flatnonzero(np.equal(tokens, None))
        if len(cache_misses):
            new_words = distinct_words[cache_misses].tolist()
            new_tokens = self._encode_words(new_words)
            tokens[cache_misses] = np.fromiter(new_tokens, object, len(cache_misses))
            self._known.update(zip(new_words, new_tokens))
            self._size += (
                sum(map(len, new_words))
                + sum(map(len, new_tokens))
                + _ENTRY_BYTES * len(cache_misses)
            )
        return (
            pa.array(tokens, pa.large_binary()),
            words.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        tokens, word_indices, text_offsets = self._look_up(texts)
        data, byte_offsets = to_bytes(tokens.take(word_indices))
        return data.view(TOKEN), byte_offsets[text_offsets] // TOKEN.itemsize

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        tokens, word_indices, text_offsets = self._look_up(texts)
        return (
            np.diff(lengths_to_offsets(byte_sizes(tokens)[word_indices])[text_offsets])
            // TOKEN.itemsize
        )
