"""Exact token counts in bounded memory: large documents are encoded in overlapping chunks and spliced.

A tokenizer splits text into words from left to right and encodes each word independently, so a chunk's encoding
can be wrong only at its boundaries. Once the previous chunk, which is known to be correct, and the next chunk
start a word at the same character offset, the next chunk is correct from that offset on.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from daymark.llm.batches import cache_per_worker, sub_batch_udf, text_or_empty
from daymark.llm.word_memo import TOKEN, CachedWordEncoder, split_tokens

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 128
# How many characters common pre-tokenizer patterns look past the end of a word, e.g. for the contraction in "we'll".
_LOOKAHEAD = 3
_WORDS_PER_CALL = 256
_PROBE_TEXT = (
    "It's 12,345.6 km, isn't it?\n\n  Déjà vu:  naïve\tcafé; e.g. x=y!\nEnd.\n 東京 \n"
)


class _Chunk:
    """The encoding of ``text[start:end]``."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int) -> None:
        self.start, self.end = start, min(end, len(text))
        self._encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
        self.ids = self._encoding.ids

    def _position(self, token_idx: int) -> int:
        return self.start + self._encoding.token_to_chars(token_idx)[0]

    def word_starts(self, low: int, high: int) -> dict[int, int]:
        """Map the character offset of each word starting in ``text[low:high]`` to the index of its first token."""
        first, last = (
            bisect_left(range(len(self.ids)), bound, key=self._position)
            for bound in (low, high)
        )
        to_word = self._encoding.token_to_word
        return {
            self._position(idx): idx
            for idx in range(max(first, 1), last)
            if to_word(idx) != to_word(idx - 1)
        }


class ChunkedEncoder:
    """A ``tokenizers`` wrapper that encodes at most one chunk at a time, unless a single word is longer."""

    def __init__(
        self,
        tokenizer_json: str,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ) -> None:
        if min(chunk_chars, overlap_chars) < 1:
            raise ValueError("chunks and overlaps need at least one character")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._chunk_chars = chunk_chars
        self._overlap_chars = overlap_chars
        special_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._margin = _LOOKAHEAD + max(map(len, special_tokens), default=0)
        self.words = CachedWordEncoder(self._encode_words)
        probe = " x ".join([_PROBE_TEXT, *special_tokens, _PROBE_TEXT])
        if (
            self.words.encode(pa.array([probe]))[0].tolist()
            != _Chunk(self.tokenizer, probe, 0, len(probe)).ids
        ):
            raise ValueError(
                "the tokenizer must split its input into words before it encodes them"
            )

    def _seam(self, left: _Chunk, right: _Chunk) -> tuple[int, int] | None:
        """Return the token index in each chunk at which the two can safely be spliced, or None if none is found.

        The chunks must share at least two word start offsets and agree on every token in between. Offsets near a
        chunk boundary are excluded, because the boundary may have truncated a special token or a lookahead.
        """
        low = right.start + self._margin
        high = left.end - self._margin
        left_starts = left.word_starts(low, high)
        right_starts = right.word_starts(low, high)
        common_offsets = sorted(left_starts.keys() & right_starts.keys())
        if len(common_offsets) < 2:
            return None
        first = common_offsets[0]
        last = common_offsets[-1]
        ids_match = (
            left.ids[left_starts[first] : left_starts[last]]
            == right.ids[right_starts[first] : right_starts[last]]
        )
        return (left_starts[first], right_starts[first]) if ids_match else None

    def spliced(self, text: str) -> Iterator[list[int]]:
        """Yield the token ids of ``text`` chunk by chunk, quadrupling the overlap when it has no safe splice point."""
        overlap = self._overlap_chars
        left = _Chunk(self.tokenizer, text, 0, self._chunk_chars + overlap)
        start_idx = 0
        while left.end < len(text):
            overlap_start = left.end - overlap
            right = _Chunk(
                self.tokenizer,
                text,
                overlap_start,
                left.end + self._chunk_chars + self._overlap_chars,
            )
            if splice_point := self._seam(left, right):
                yield left.ids[start_idx : splice_point[0]]
                left = right
                start_idx = splice_point[1]
                overlap = self._overlap_chars
            else:
                overlap *= 4
                left = _Chunk(self.tokenizer, text, left.start, overlap_start + overlap)
        yield left.ids[start_idx:]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        tokens = []
        for batch in batched(words, _WORDS_PER_CALL):
            decoded = [
                word.decode() if len(word) <= self._chunk_chars else ""
                for word in batch
            ]
            encoding = self.tokenizer.encode(
                decoded, is_pretokenized=True, add_special_tokens=False
            )
            tokens += split_tokens(
                np.array(encoding.ids),
                np.searchsorted(encoding.word_ids, np.arange(len(decoded) + 1)),
            )
        for index, word in enumerate(words):
            if len(word) > self._chunk_chars:
                tokens[index] = b"".join(
                    np.array(ids, TOKEN).tobytes()
                    for ids in self.spliced(word.decode())
                )
        return tokens

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts that fit in one chunk need no splicing or offsets."""
        is_oversized = pc.greater(pc.utf8_length(texts), self._chunk_chars)
        counts = self.words.count(pc.if_else(is_oversized, "", texts))
        for row in pc.indices_nonzero(is_oversized).to_pylist():
            counts[row] = sum(map(len, self.spliced(texts[row].as_py())))
        return counts


def shared_encoder(
    spark: SparkSession, tokenizer_file: str, *encoder_args: int
) -> Callable[[], ChunkedEncoder]:
    """Return a getter for a per-worker ``ChunkedEncoder`` with the given tokenizer file, chunk size and overlap."""
    return cache_per_worker(
        spark,
        ChunkedEncoder,
        Path(tokenizer_file).read_text(encoding="utf-8"),
        *encoder_args,
    )


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text, using the tokenizer in a ``tokenizer.json`` file.

    No special tokens are added, and a special token already in the text counts as one token. No shuffle is needed.
    Null and empty texts count as 0, duplicate rows get the same counts, and empty input gives empty output. Other
    columns pass through unchanged, including nulls; existing columns named like an output column are overwritten.
    """
    get_encoder = shared_encoder(
        documents.sparkSession, tokenizer_file, chunk_chars, overlap_chars
    )
    count_udf = sub_batch_udf(
        lambda texts: pa.array(get_encoder().count(texts)), "bigint"
    )
    text = text_or_empty(text_column)
    return documents.withColumns(
        {"n_bytes": octet_length(text).cast("bigint"), "n_tokens": count_udf(text)}
    )
