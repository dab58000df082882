"""Group near-duplicate embeddings by cosine similarity.

Learned binary codes are split into one key per Hamming table and a suffix. Only the suffix is indexed under each key.
Vectors with a close suffix in the same bucket are joined to their full codes. Those whose full codes are also close
become candidates, which are verified on the original vectors. Only candidate vectors are shuffled for comparison.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from daymark.frames import empty_df
from daymark.llm.batches import from_bytes, sub_batch_udf, to_matrix
from daymark.llm.binary_codes import (
    KEY_DTYPE,
    SUFFIX_BYTES,
    BinaryEncoder,
    fit_binary_encoder,
    hamming_distance,
)
from daymark.llm.components import Nodes, connected_components
from daymark.llm.tiles import (
    first_shared_band_pairs,
    map_tiles,
    with_buckets,
    with_tiles,
)
from daymark.llm.vectors import (
    count_by_dimension,
    l2_normalize,
    id_and_vector,
    is_valid_vector,
    sample_vectors,
)
from daymark.scratch import ScratchSpace, store

BLOCK_VECTORS = 512
_PAIR_BATCH_SIZE = 1 << 14


def _local_connected_components(
    count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each of ``count`` rows with the smallest row index in its connected component."""
    roots = np.arange(count)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


@dataclass(frozen=True)
class _Matcher:
    """Encoding, candidate filtering and verification steps that run on executors."""

    coder: BinaryEncoder
    threshold: float

    def codes(self, vectors: pa.Array) -> pa.Array:
        codes = self.coder.codes(to_matrix(vectors, np.float64))
        return from_bytes(codes, np.arange(len(codes) + 1) * codes[0].nbytes).cast(
            pa.binary()
        )

    def probed(self, tile: pa.RecordBatch) -> pa.RecordBatch | None:
        """Return the rows of a tile that have a neighbour within the suffix Hamming radius."""
        side = tile["side"].to_numpy()
        words = to_matrix(tile["suffix"], np.uint64).T
        left = np.flatnonzero(side <= 0)
        right = np.flatnonzero(side >= 0)
        distances = sum(
            np.bitwise_count(word[left, None] ^ word[right]) for word in words
        )
        is_near = (distances <= self.coder.suffix_radius) & (left[:, None] != right)
        return (
            tile.take(np.union1d(left[is_near.any(axis=1)], right[is_near.any(axis=0)]))
            if is_near.any()
            else None
        )

    def candidates(self, tile: pa.RecordBatch) -> pa.RecordBatch | None:
        """Return the rows of a tile that have a neighbour within the full-code Hamming radius."""
        codes = to_matrix(tile["code"], KEY_DTYPE)
        is_candidate = np.zeros(len(tile), bool)
        pairs = np.array(first_shared_band_pairs(tile, codes))
        for start in range(0, pairs.shape[1], _PAIR_BATCH_SIZE):
            batch = pairs[:, start : start + _PAIR_BATCH_SIZE]
            batch = batch[:, ~is_candidate[batch].all(axis=0)]
            is_candidate[
                batch[:, hamming_distance(*codes[batch]) <= self.coder.radius]
            ] = True
        return tile.filter(is_candidate) if is_candidate.any() else None

    def links(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Return each row with a verified match in the tile, with its match count and local component ``root``."""
        src, dst = first_shared_band_pairs(tile, to_matrix(tile["code"], KEY_DTYPE))
        unit_vectors = l2_normalize(to_matrix(tile["vector"], np.float64))
        copies = tile["copies"].to_numpy()
        is_match = (unit_vectors @ unit_vectors.T)[src, dst] >= self.threshold
        src, dst = src[is_match], dst[is_match]
        degree = np.bincount(src, copies[dst], len(tile)) + np.bincount(
            dst, copies[src], len(tile)
        )
        ids = tile["id"].to_numpy()
        labels = _local_connected_components(len(tile), src, dst)
        roots = ids.copy()
        np.minimum.at(roots, labels, ids)
        return pa.record_batch(
            {"id": ids, "root": roots[labels], "links": degree.astype(np.int64)}
        ).filter(degree > 0)


def _find_duplicate_edges(
    nodes: DataFrame, matcher: _Matcher, block_vectors: int, scratch: ScratchSpace
) -> DataFrame:
    postings = with_buckets(
        nodes, "code", matcher.coder.tables, KEY_DTYPE.itemsize, "scope"
    )
    postings = postings.select(
        "bucket",
        "band",
        "id",
        substring("code", -SUFFIX_BYTES, SUFFIX_BYTES).alias("suffix"),
    )
    shared_buckets = scratch.keep(
        postings.groupBy("bucket").count().filter(col("count") > 1)
    )
    n_blocks = ceil(col("count") / block_vectors)
    tiles = with_tiles(
        postings.join(shared_buckets, "bucket"),
        pmod(xxhash64("id"), n_blocks),
        n_blocks,
        n_blocks,
    )
    tiles = tiles.select("tile", "side", "band", "id", "suffix")
    suffix_hits = (
        map_tiles(tiles, matcher.probed, tiles.schema)
        .drop("suffix")
        .join(nodes.select("id", "code"), "id")
    )
    candidates = map_tiles(suffix_hits, matcher.candidates, suffix_hits.schema)
    candidates = candidates.join(nodes.select("id", "vector", "copies"), "id")
    return scratch.keep(
        map_tiles(candidates, matcher.links, "id bigint, root bigint, links bigint")
    )


def _vector_digest() -> Column:
    return struct(
        *[
            xxhash64(lit(half), "scope", "vector").alias(half)
            for half in ("high", "low")
        ]
    )


def _cluster_vectors(
    df: DataFrame, matcher: _Matcher, block_vectors: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``component`` and ``n_links`` for each distinct ``digest``. All vectors must have the same dimension."""
    deduplicated = df.groupBy("scope", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    code = sub_batch_udf(matcher.codes, "binary")("vector")
    nodes = Nodes(
        scratch.keep(
            deduplicated.withColumns({"digest": _vector_digest(), "code": code})
        ),
        scratch,
    )
    edges = _find_duplicate_edges(nodes.rows, matcher, block_vectors, scratch)
    return (
        nodes.placed_in(connected_components(edges.select("id", "root"), scratch))
        .join(edges.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .select(
            "digest",
            "component",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )


def find_embedding_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = 0.93,
    scope_column: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.995,
    sample_size: int = 4096,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return each row's integer id, ``n_links``, ``component_id`` (the smallest id in its group) and ``kept`` flag.

    Rows with the same ``scope_column`` value match if their cosine similarity is at least ``threshold``. There are no
    false positives. Pairs exactly at the threshold are found with probability ``recall``, more similar pairs with
    higher probability, and exact duplicates always. The encoder is fitted on ``sample_size`` vectors and applied to all.

    A row is kept without matching if its id or scope is null, or if its vector is null, empty, all zeros, or contains
    a null, NaN or infinity. Cosine similarity is undefined across dimensions, so each dimension gets its own encoder.
    Duplicate rows count as additional copies, and rows with the same id are each matched on their own vector. Empty
    input returns an empty result. Other columns are ignored regardless of their names.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    scope = col(scope_column) if scope_column else lit(0)
    df = embeddings.select(
        *id_and_vector(id_column, vector_column), scope.alias("scope")
    )
    in_scope = col("scope").isNotNull()
    component = coalesce("component", "id")
    with ScratchSpace(embeddings.sparkSession, "codes") as scratch:
        groups = [
            empty_df(
                df.sparkSession,
                "digest struct<high: long, low: long>, component long, n_links long",
            )
        ]
        max_scope_size = (
            df.filter(in_scope).groupBy("scope").count().agg(F.max("count")).first()[0]
        )
        for dimension, count in count_by_dimension(df.filter(in_scope)).items():
            valid_df = df.filter(in_scope & is_valid_vector(dimension))
            _, sample = sample_vectors(valid_df, count, sample_size)
            encoder = fit_binary_encoder(
                sample, min(count, max_scope_size), threshold, recall
            )
            groups.append(
                _cluster_vectors(
                    valid_df, _Matcher(encoder, threshold), block_vectors, scratch
                )
            )
        digests = df.select(
            "id", when(in_scope & is_valid_vector(), _vector_digest()).alias("digest")
        )
        report = digests.join(reduce(DataFrame.union, groups), "digest", "left").select(
            col("id").alias(id_column),
            coalesce("n_links", lit(0)).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(col("id")).alias("kept"),
        )
        return store(report, "embedding-duplicates")
