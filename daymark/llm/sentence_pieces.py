"""Encode texts to SentencePiece ids and decode them back.

A suffix array over a batch's uncached words yields every occurrence of every piece. These form the edges of a lattice,
which is relaxed from left to right. A BPE model has no path score to maximise: its encoding is the unique path on
which every pair of adjacent pieces is unchanged when re-encoded in isolation (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). An edge is therefore selected if it is compatible with the selected piece that
ends at its start.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from daymark.llm.batches import (
    byte_sizes,
    from_bytes,
    lengths_to_offsets,
    cache_per_worker,
    sub_batch_udf,
    text_or_empty,
    to_bytes,
)
from daymark.llm.suffix_array import SEPARATOR, Patterns
from daymark.llm.word_memo import CachedWordEncoder, split_tokens, word_offsets

_SPACE_MARK = "▁"
_DECISION_CACHE_SLOTS = 1_048_573
_PROBE_TEXT = "  It's 12,345.6 km,   isn't it?\n\nDéjà vu:\tnaïve ﬁligree; unbelievably preprocessed 東京 \U0001f9ff "
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def _build_merge_tables(
    ids: dict[str, int], scores: list[float]
) -> dict[str, np.ndarray]:
    """Build lookup tables for each piece's BPE merge sequence and for the pairs of pieces that can merge.

    For each piece and step, ``step_scores`` holds the score of the next merge, and ``heads`` and ``tails`` hold the
    first and last symbol before it. ``formed`` lists the pieces reachable by their own merges, sorted by length.
    """
    shape = len(scores), max(map(len, ids))
    step_scores, (heads, tails) = np.full(shape, -np.inf, np.float32), np.zeros(
        (2, *shape), np.int32
    )
    piece_scores = {piece: scores[index] for piece, index in ids.items()}
    reachable_ids = []
    pair_scores = {}
    for piece, index in sorted(ids.items(), key=lambda item: len(item[0].encode())):
        symbols = list(piece)
        for step in range(len(piece)):
            heads[index, step], tails[index, step] = ids[symbols[0]], ids[symbols[-1]]
            merge_scores = [
                piece_scores.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                break
            pos, step_scores[index, step] = merge_scores.index(best_score), best_score
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        if len(symbols) == 1:
            reachable_ids.append(index)
        for pos in range(1, len(piece)):
            if piece[:pos] in ids and piece[pos:] in ids:
                pair_scores[ids[piece[:pos]] * len(scores) + ids[piece[pos:]]] = scores[
                    index
                ]
    pairs = sorted(pair_scores)
    return {
        "step_scores": step_scores,
        "heads": heads,
        "tails": tails,
        "formed": np.array(reachable_ids),
        "pairs": np.array(pairs),
        "pair_scores": np.array([pair_scores[pair] for pair in pairs], np.float32),
    }


class PieceCodec:
    """Executor-side SentencePiece encoder and decoder. ``read_model`` supplies the constructor arguments."""

    def __init__(
        self, surfaces: list[bytes], byte_ids: np.ndarray, unknown_id: int, merges: dict
    ) -> None:
        self._byte_ids = byte_ids
        self._unknown_id = unknown_id
        self._merges = merges
        self._size = len(surfaces)
        self._lengths = np.array([len(surface) for surface in surfaces])
        self._patterns = Patterns([surfaces[index] for index in merges["formed"]])
        literal_ids = {unknown_id, *byte_ids.tolist()}
        initial_surfaces = [
            surface if index in literal_ids else surface.removeprefix(b" ")
            for index, surface in enumerate(surfaces)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self._verdicts = np.full(_DECISION_CACHE_SLOTS, -1)
        self._words = CachedWordEncoder(self._encode_words)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and return True where no merge across their boundary takes priority."""
        merges = self._merges
        is_compatible = np.ones(len(left), bool)
        rows = np.arange(len(left))
        left_step = np.zeros_like(left)
        right_step = np.zeros_like(right)
        while len(rows):
            left_score = merges["step_scores"][left, left_step]
            right_score = merges["step_scores"][right, right_step]
            pair_key = (
                merges["tails"][left, left_step].astype(np.int64) * self._size
                + merges["heads"][right, right_step]
            )
            pair_index = (
                merges["pairs"]
                .searchsorted(pair_key)
                .clip(max=len(merges["pairs"]) - 1)
            )
            cross_score = np.where(
                merges["pairs"][pair_index] == pair_key,
                merges["pair_scores"][pair_index],
                -np.inf,
            )
            # Break score ties in favour of the leftmost merge.
            is_merged = (cross_score > left_score) & (cross_score >= right_score)
            is_compatible[rows[is_merged]] = False
            is_active = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            state = (
                rows,
                left,
                right,
                left_step + (left_score >= right_score),
                right_step + (left_score < right_score),
            )
            rows, left, right, left_step, right_step = (
                values[is_active] for values in state
            )
        return is_compatible

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Memoise ``_stay_apart`` in a fixed-size cache. Each entry packs a pair key with its result in the low bit."""
        pair_keys = left * self._size + right
        entries = self._verdicts[pair_keys % _DECISION_CACHE_SLOTS]
        is_miss = entries >> 1 != pair_keys
        if is_miss.any():
            new_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
            new_entries = new_keys << 1 | self._stay_apart(
                *np.divmod(new_keys, self._size)
            )
            self._verdicts[new_keys % _DECISION_CACHE_SLOTS], entries[is_miss] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1

    def _relax(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the last piece of each prefix's encoding, and a mask of the positions that no edge crosses.

        Segments between these boundaries are independent, so they are all processed in lockstep.
        """
        patterns, starts = self._patterns.occurrences(text)
        pieces = self._merges["formed"][patterns]
        ends = starts + self._patterns.lengths[patterns]
        positions = np.arange(len(text) + 1)
        max_ends = np.zeros(len(text) + 1, np.int64)
        np.maximum.at(max_ends, starts + 1, ends)
        is_boundary = np.maximum.accumulate(max_ends) <= positions
        depths = positions - np.maximum.accumulate(positions * is_boundary)
        depths = depths.astype(np.min_scalar_type(depths.max()))[starts]
        edge_order = np.argsort(depths, kind="stable")
        last_pieces = np.concatenate(
            [[0], self._byte_ids[np.frombuffer(text, np.uint8)]]
        )
        for depth, (start, stop) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(depths)).tolist())
        ):
            edges = edge_order[start:stop]
            if depth:
                edges = edges[
                    self._may_follow(last_pieces[starts[edges]], pieces[edges])
                ]
            last_pieces[ends[edges]] = pieces[edges]
        return last_pieces, is_boundary

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        last_pieces, is_boundary = self._relax(SEPARATOR.join([*words, b""]))
        on_path = np.zeros_like(is_boundary)
        ends = np.flatnonzero(is_boundary)[1:]
        while len(ends):
            on_path[ends] = True
            ends = ends - self._lengths[last_pieces[ends]]
            ends = ends[~is_boundary[ends]]
        ids = last_pieces[on_path]
        word_ends = np.flatnonzero(ids == self._byte_ids[ord(SEPARATOR)])
        return split_tokens(
            np.delete(ids, word_ends), np.append(0, word_ends - np.arange(len(words)))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        prefixed_texts = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        ids, offsets = self._words.encode(
            pc.if_else(pc.equal(texts, ""), texts, prefixed_texts)
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = encoded.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id)
        offsets = lengths_to_offsets(byte_sizes(encoded) // ids.itemsize)
        # Strip the space prepended during encoding from each text's first non-empty piece.
        nonempty_positions = np.append(
            np.flatnonzero((self._lengths > 0)[ids]), len(ids)
        )
        first_positions = nonempty_positions[
            nonempty_positions.searchsorted(offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += self._size
        data, byte_offsets = to_bytes(self._surfaces.take(ids))
        texts = from_bytes(data, byte_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [_INVALID_BYTE_PATTERN.sub("�", text) for text in escaped], pa.string()
            )


def read_model(model_file: str) -> tuple:
    """Load the ``PieceCodec`` arguments from a model, which must be BPE with byte fallback and no normalisation."""
    model = SentencePieceProcessor(model_file=model_file)
    all_ids = list(range(model.vocab_size()))
    byte_ids = np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])
    special_checks = model.is_control, model.is_unknown, model.is_byte, model.is_unused
    normal_ids = np.flatnonzero(
        ~np.any([is_special(all_ids) for is_special in special_checks], axis=0)
    ).tolist()
    ids = {
        piece.replace(_SPACE_MARK, " "): index
        for piece, index in zip(model.id_to_piece(normal_ids), normal_ids)
    }
    surface_by_id = {index: piece.encode() for piece, index in ids.items()}
    surface_by_id |= {
        index: bytes([byte]) for byte, index in enumerate(byte_ids.tolist())
    }
    surface_by_id[model.unk_id()] = model.decode([model.unk_id()]).encode()
    respects_word_boundaries = (
        len(word_offsets(*to_bytes(pa.array(list(ids))))) == len(ids) + 1
    )
    if (
        respects_word_boundaries
        and model.unk_id() not in byte_ids
        and set("".join(ids)) <= ids.keys()
    ):
        surfaces = [surface_by_id.get(index, b"") for index in all_ids]
        codec_args = (
            surfaces,
            byte_ids,
            model.unk_id(),
            _build_merge_tables(ids, model.get_score(all_ids)),
        )
        if PieceCodec(*codec_args).encode(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() == model.encode(_PROBE_TEXT):
            return codec_args
    raise ValueError(
        f"{model_file} is not a byte-pair model with byte fallback that leaves text unnormalised"
    )


class SentencePieces:
    """A SentencePiece model, applied to DataFrames row by row and without a shuffle.

    Texts are never truncated, duplicate rows get identical results, and empty input gives empty output.
    Other columns pass through, including nulls; an existing column with an output column's name is overwritten.
    """

    def __init__(self, spark: SparkSession, model_file: str) -> None:
        self._codec: Callable[[], PieceCodec] = cache_per_worker(
            spark, PieceCodec, *read_model(model_file)
        )

    def encode(
        self,
        documents: DataFrame,
        text_column: str = "text",
        ids_column: str = "piece_ids",
    ) -> DataFrame:
        """Add a column of piece ids identical to ``sentencepiece`` output. Null or empty texts get an empty list."""
        get_codec = self._codec
        encode_udf = sub_batch_udf(
            lambda texts: get_codec().encode(texts), "array<int>"
        )
        return documents.withColumn(ids_column, encode_udf(text_or_empty(text_column)))

    def encode_checked(
        self, documents: DataFrame, text_column: str = "text"
    ) -> DataFrame:
        """Add ``piece_ids`` and ``round_trip`` (whether they decode back to the text), using one Python worker."""
        get_codec = self._codec

        def encode_and_verify(texts: pa.Array) -> pa.StructArray:
            ids = get_codec().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, pc.equal(get_codec().decode(ids), texts)], ["ids", "same"]
            )

        result = sub_batch_udf(
            encode_and_verify, "struct<ids: array<int>, same: boolean>"
        )(text_or_empty(text_column))
        encoded_df = documents.withColumn("piece_ids", result)
        return encoded_df.withColumns(
            {"piece_ids": col("piece_ids.ids"), "round_trip": col("piece_ids.same")}
        )

    def decode(
        self, df: DataFrame, ids_column: str = "piece_ids", text_column: str = "text"
    ) -> DataFrame:
        """Add a column of decoded text, which matches the original except that U+2581 becomes a space.

        Null lists and control ids decode to an empty string, null or out-of-range ids to the unknown piece, and
        invalid UTF-8 bytes to U+FFFD.
        """
        get_codec = self._codec
        decode_udf = sub_batch_udf(
            lambda encoded: get_codec().decode(encoded), "string"
        )
        return df.withColumn(
            text_column, decode_udf(col(ids_column).cast("array<int>"))
        )
