"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

SetSketch registers are banded into LSH buckets. Pairs in a bucket get a likelihood-based similarity estimate, and
candidates that may meet the threshold are verified on their full shingle sets. The cost scales with the number of
documents rather than the number of pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each is verified only against its most similar bucket leader, which connects most of any large duplicate cluster.
3. Buckets that still span several components are searched in tiles, skipping pairs that are already connected.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    col,
    count,
    max_by,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from daymark.llm.batches import (
    byte_sizes,
    lengths_to_offsets,
    sub_batch_udf,
    iter_sub_batch_slices,
    runs,
    text_or_empty,
    to_matrix,
)
from daymark.llm.components import (
    Nodes,
    connected_components,
    filter_multi_component_buckets,
    merge_components,
)
from daymark.llm.set_sketch import (
    REGISTER_DTYPE,
    NUM_REGISTERS,
    band_keys,
    band_width,
    filter_candidate_pairs,
    sketch,
)
from daymark.llm.shingles import hashed_shingles, numbered_shingles
from daymark.llm.tiles import (
    first_shared_band_pairs,
    map_tiles,
    with_buckets,
    with_tiles,
)
from daymark.scratch import ScratchSpace, store

# Target text size per block. Each document counts an extra 4 KB, which caps a block at about a thousand documents.
BLOCK_BYTES = 4 << 20
_DOCUMENT_BYTES = 4 << 10


@dataclass(frozen=True)
class _Matcher:
    """Sketching, estimation and verification steps that run on the executors."""

    shingle_words: int
    threshold: Fraction
    band_width: int

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        shingle_sets = hashed_shingles(texts, self.shingle_words)
        columns = {
            "size": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets]
            ),
            "registers": pa.array(
                [sketch(hashes).tobytes() for hashes in shingle_sets]
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def estimates(
        self,
        registers: pa.Array,
        sizes: pa.Array,
        other_registers: pa.Array,
        other_sizes: pa.Array,
    ) -> pa.Array:
        """Return each pair's estimated similarity, or null if the estimate rules out meeting the threshold."""
        stacked = to_matrix(
            pa.concat_arrays([registers, other_registers]), REGISTER_DTYPE
        ), np.concatenate([sizes, other_sizes])
        rows = np.arange(len(sizes))
        estimates = np.full(len(sizes), np.nan)
        candidates, similarities = filter_candidate_pairs(
            *stacked, rows, rows + len(rows), float(self.threshold)
        )
        estimates[candidates] = similarities
        return pa.array(estimates, from_pandas=True)

    def _reaches_threshold(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )

    def linked(self, texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        """Return whether the exact Jaccard similarity of each pair of texts meets the threshold."""
        matches = []
        for sub_batch in iter_sub_batch_slices(
            byte_sizes(texts) + byte_sizes(other_texts)
        ):
            encoded = pa.concat_arrays(
                [texts[sub_batch], other_texts[sub_batch]]
            ).dictionary_encode()
            shingle_sets = numbered_shingles(encoded.dictionary, self.shingle_words)
            for left, right in encoded.indices.to_numpy().reshape(2, -1).T:
                overlap = len(
                    np.intersect1d(
                        shingle_sets[left], shingle_sets[right], assume_unique=True
                    )
                )
                matches.append(
                    self._reaches_threshold(
                        overlap, len(shingle_sets[left]), len(shingle_sets[right])
                    )
                )
        return pa.array(matches, pa.bool_())

    def _open_pairs(self, tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        registers = to_matrix(tile["registers"], REGISTER_DTYPE)
        components = tile["component"].to_numpy()
        left, right = first_shared_band_pairs(
            tile, band_keys(registers, self.band_width)
        )
        is_cross_component = components[left] != components[right]
        left = left[is_cross_component]
        right = right[is_cross_component]
        candidates, _ = filter_candidate_pairs(
            registers, tile["size"].to_numpy(), left, right, float(self.threshold)
        )
        return left[candidates], right[candidates]

    def in_open_pairs(self, tile: pa.RecordBatch) -> pa.RecordBatch | None:
        """Return the tile rows that are in a candidate pair and so need their text for verification."""
        left, right = self._open_pairs(tile)
        return tile.take(np.union1d(left, right)) if len(left) else None

    def merged_components(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Verify the tile's candidate pairs and map each merged component to its new, smaller component id."""
        (left, right), shingle_sets = self._open_pairs(tile), numbered_shingles(
            tile["text"], self.shingle_words
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        old_labels = tile["component"].to_numpy()
        shingle_mask = np.zeros(np.concatenate(shingle_sets).max(initial=0) + 1, bool)
        labels = old_labels.copy()
        for run in runs(left):
            row = left[run.start]
            candidates = right[run][labels[right[run]] != labels[row]]
            if len(candidates):
                shingle_mask[shingle_sets[row]] = True
                cumulative_hits = lengths_to_offsets(
                    shingle_mask[np.concatenate([shingle_sets[i] for i in candidates])]
                )
                shingle_mask[shingle_sets[row]] = False
                overlap = np.diff(
                    cumulative_hits[lengths_to_offsets(sizes[candidates])]
                )
                to_merge = labels[
                    [
                        row,
                        *candidates[
                            self._reaches_threshold(
                                overlap, sizes[row], sizes[candidates]
                            )
                        ],
                    ]
                ]
                labels[np.isin(labels, to_merge)] = to_merge.min()
        relabelled = np.unique(
            np.array([old_labels, labels])[:, old_labels != labels], axis=1
        )
        return pa.record_batch({"id": relabelled[0], "component": relabelled[1]})


def _find_leader_edges(
    members: DataFrame, contents: DataFrame, matcher: _Matcher
) -> DataFrame:
    """Return an edge from each member to its bucket leader with the highest estimate, if the pair passes verification."""
    leaders = contents.select(
        *[
            col(name).alias(f"leader_{name}")
            for name in ("id", "registers", "size", "text")
        ]
    )
    estimate_udf = arrow_udf(matcher.estimates, "double").asNondeterministic()
    best_leaders = (
        members.where(col("id") != col("leader_id"))
        .select("id", "leader_id")
        .distinct()
        .join(contents, "id")
        .join(leaders, "leader_id")
        .select(
            "id",
            "leader_id",
            estimate_udf("registers", "size", "leader_registers", "leader_size").alias(
                "estimate"
            ),
        )
        .where(col("estimate").isNotNull())
        .groupBy("id")
        .agg(max_by("leader_id", "estimate").alias("leader_id"))
    )
    verify_udf = arrow_udf(matcher.linked, "boolean").asNondeterministic()
    pairs = best_leaders.join(contents, "id").join(leaders, "leader_id")
    return pairs.where(verify_udf("text", "leader_text")).select("id", "leader_id")


def _find_cross_component_edges(
    bucket_members: DataFrame, contents: DataFrame, matcher: _Matcher, block_bytes: int
) -> DataFrame:
    """Find edges between components that share a bucket. Rows flagged ``outsider`` go in the leading blocks."""
    outside_blocks, inside_blocks = (
        ceil(col(weight_column) / block_bytes)
        for weight_column in ("outside", "inside")
    )
    id_hash = xxhash64("id")
    block = when(col("outsider"), pmod(id_hash, outside_blocks)).otherwise(
        outside_blocks + pmod(id_hash, inside_blocks)
    )
    member_sketches = bucket_members.join(
        contents.select("id", "size", "registers"), "id"
    )
    tiles = with_tiles(
        member_sketches, block, outside_blocks + inside_blocks, outside_blocks
    )
    tiles = tiles.select("tile", "side", "band", "id", "component", "size", "registers")
    candidates = map_tiles(tiles, matcher.in_open_pairs, tiles.schema).join(
        contents.select("id", "text"), "id"
    )
    return map_tiles(
        candidates, matcher.merged_components, "id bigint, component bigint"
    )


def _compute_components(
    sketches: DataFrame,
    texts: DataFrame,
    matcher: _Matcher,
    block_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    bucketed = with_buckets(
        sketches,
        "registers",
        NUM_REGISTERS // matcher.band_width,
        matcher.band_width * REGISTER_DTYPE.itemsize,
    )
    buckets = bucketed.groupBy("bucket").agg(
        F.min("id").alias("leader_id"), count("*").alias("members")
    )
    shared_buckets = scratch.keep(buckets.where(col("members") > 1).drop("members"))
    members = scratch.keep(
        bucketed.select("bucket", "band", "id", "given_id", "weight").join(
            shared_buckets, "bucket"
        )
    )
    member_texts = texts.join(
        members.select(col("given_id").alias("id")).distinct(), "id", "left_semi"
    )
    unique_texts = member_texts.groupBy(col("id").alias("given_id"), "version").agg(
        F.max("text").alias("text")
    )
    join_keys = ["given_id", "version"]
    contents = scratch.keep(
        unique_texts.join(
            sketches.select(*join_keys, "id", "size", "registers"), join_keys
        ).drop(*join_keys)
    )
    components = connected_components(
        scratch.keep(_find_leader_edges(members, contents, matcher)), scratch
    )
    unresolved = filter_multi_component_buckets(
        members, components, col("weight"), scratch
    )
    return merge_components(
        components,
        scratch.keep(
            _find_cross_component_edges(unresolved, contents, matcher, block_bytes)
        ),
        scratch,
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id`` (smallest connected id) and ``kept`` flag.

    Documents match if the Jaccard similarity of their full-text shingles is at least ``threshold``. There are no
    false positives, and the false negative rate right at the threshold is about one in a million.

    A text shorter than ``shingle_words`` is a single shingle. A text that is null or has no words has no shingles and
    never matches. A row with a null id never matches either, and is kept. Rows that share an id are each matched on
    their own text, so duplicate rows get the same result. Empty input gives empty output, and other columns are
    ignored regardless of their names.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    matcher = _Matcher(
        shingle_words,
        Fraction(threshold).limit_denominator(10**6),
        band_width(threshold),
    )
    texts = documents.select(
        col(id_column).cast("bigint").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    texts = texts.withColumn("version", xxhash64("text"))
    sketch_expr = sub_batch_udf(
        matcher.sketches, "struct<size: bigint, digest: binary, registers: binary>"
    )("text")
    weight = octet_length("text").cast("bigint") + _DOCUMENT_BYTES
    is_matchable = (col("size") > 0) & col("id").isNotNull()
    with ScratchSpace(documents.sparkSession, "sketches") as scratch:
        sketches = texts.select(
            "id", "version", weight.alias("weight"), sketch_expr.alias("sketch")
        )
        sketches = scratch.keep(sketches.select("id", "version", "weight", "sketch.*"))
        first_row = F.min(struct("id", "version", "size", "weight", "registers")).alias(
            "first"
        )
        unique_sketches = scratch.keep(
            sketches.where(is_matchable)
            .groupBy("digest")
            .agg(first_row)
            .select("digest", "first.*")
        )
        nodes = Nodes(unique_sketches, scratch)
        components = nodes.placed_in(
            _compute_components(nodes.rows, texts, matcher, block_bytes, scratch)
        )
        component_id = when(is_matchable, col("component")).otherwise(col("id"))
        groups = sketches.join(
            components.select("digest", "component"), "digest", "left"
        ).select(
            col("id").alias(id_column),
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )
        return store(groups, "near-duplicates")


def deduplicate_by_group(
    df: DataFrame, groups: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return the rows that ``groups`` marks as ``kept``, unchanged. Rows that share an id all stay if any is kept.

    The dropped ids are stored first, so that Spark knows their size and shuffles ``df`` only if there are many.
    """
    keep_flags = groups.groupBy(id_column).agg(bool_or("kept").alias("kept"))
    dropped_ids = store(keep_flags.where(~col("kept")).select(id_column), "dropped-ids")
    return df.join(dropped_ids, df[id_column] == dropped_ids[id_column], "left_anti")
