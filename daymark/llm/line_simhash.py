"""Find near-duplicate lines by matching blocks of several independently seeded SimHashes (Charikar, 2002).

Each SimHash bit is a majority vote over the hashes of a line's distinct words. Two fingerprints whose Hamming distance
is less than their block count must share a whole block, so an equi-join on blocks finds them (Manku, Jain and Das
Sarma, 2007). With dense projections, however, one edit in twenty words flips a tenth of all bits, and only blocks far
too short for a large corpus still match. This module uses sparse projections instead: each seed assigns a word to one
64-bit block, and the word affects only that block. An edit then changes at most two blocks, regardless of their width.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    ln,
    log2,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from daymark.frames import with_computed
from daymark.llm.components import connected_components
from daymark.llm.line_edits import with_other_prefix, may_be_similar
from daymark.operators.skew import join_lookup
from daymark.scratch import ScratchSpace

# Each line gets enough SimHashes to reach this many blocks.
BLOCKS_PER_LINE = 16
# A block is used as a join key if at least _QUORUM words (or half of a short line's words) hash to it.
# Up to _SEATS of those hashes take part in the majority vote.
_QUORUM, _SEATS = 4, 7
# Blocks seen at least _CROWDED times in a 1-in-_SAMPLING sample are salted across all tasks. Results are unaffected.
_SAMPLING, _CROWDED = 64, 4
_SIGNATURE_COLUMNS = ("id", "n_words", "parity")


def _threshold_bit_votes(count: int, votes: Sequence[Column]) -> Column:
    """Return a mask of the bits set in at least ``count`` of the ``votes``."""
    first, *rest = votes
    with_first = (
        first.bitwiseAND(_threshold_bit_votes(count - 1, rest)) if count > 1 else first
    )
    return (
        with_first.bitwiseOR(_threshold_bit_votes(count, rest))
        if count <= len(rest)
        else with_first
    )


def simhash_blocks(variants: DataFrame, max_edit_ratio: Fraction) -> DataFrame:
    """Return one (``id``, ``block``) row per SimHash block of each variant, computed from its hashed ``words``.

    A SimHash has 2 ** ``level`` blocks, as many as possible while leaving enough words per block. A line near the
    boundary between two levels uses both, so lines of similar length share a level.
    """
    level = col("level")
    seed = col("seed")
    hashes = col("ballots")
    position = col("at")
    tolerance = math.sqrt(1 - max_edit_ratio)

    def get_level(n_words: Column) -> Column:
        return greatest(floor(log2(n_words / _QUORUM)).cast("int"), lit(1))

    def is_same_block(offset: Column | int) -> Column:
        """Check whether the hash at ``offset`` from the current one belongs to the same block.

        The leading bits of a hash identify its block, so each block's hashes are contiguous once sorted.
        """
        differing_bits = get(hashes, position + offset).bitwiseXOR(col("ballot"))
        return coalesce(
            call_function("shiftrightunsigned", differing_bits, 64 - level) == 0,
            lit(False),
        )

    n_seeds = greatest(call_function("shiftright", lit(BLOCKS_PER_LINE), level), lit(1))
    min_votes = least(shiftright(size(hashes) + 1, 1), lit(_QUORUM))
    # Pad unused slots with alternating all-zero and all-one masks, which cancel out in the majority vote.
    vote_columns = {
        f"seat{n}": when(is_same_block(n), get(hashes, position + n)).otherwise(
            -(n % 2)
        )
        for n in range(_SEATS)
    }
    return (
        with_computed(variants, voters=array_distinct("words"))
        .withColumn(
            "level",
            explode(
                sequence(
                    *(
                        get_level(size("voters") * scale)
                        for scale in (tolerance, 1 / tolerance)
                    )
                )
            ),
        )
        .withColumn(
            "seed",
            explode(
                sequence(level * BLOCKS_PER_LINE + 1, level * BLOCKS_PER_LINE + n_seeds)
            ),
        )
        .select(
            "id",
            "level",
            transform("voters", lambda word: xxhash64(word.bitwiseXOR(seed))).alias(
                "unsorted"
            ),
        )
        .transform(with_computed, ballots=sort_array("unsorted"))
        .select("id", "level", "ballots", posexplode(hashes).alias("at", "ballot"))
        .filter(~is_same_block(-1) & is_same_block(min_votes - 1))
        .withColumns(vote_columns)
        .select(
            "id",
            _threshold_bit_votes(_SEATS // 2 + 1, list(map(col, vote_columns))).alias(
                "block"
            ),
        )
    )


def _find_shared_blocks(variants: DataFrame, max_edit_ratio: Fraction) -> DataFrame:
    """Return the variants in each shared block, with each variant's number of shared blocks as ``company``."""
    sample = simhash_blocks(
        variants.filter(pmod(xxhash64("id"), lit(_SAMPLING)) == 0), max_edit_ratio
    )
    hot_blocks = (
        sample.groupBy("block")
        .agg((F.count("*") >= _CROWDED).alias("crowded"))
        .filter("crowded")
    )
    # Applying the XOR salt twice restores the block. A single numeric key also lets Spark use radix sort.
    salted_block = col("block").bitwiseXOR(
        when(col("crowded"), xxhash64("id")).otherwise(0)
    )
    return (
        join_lookup(
            simhash_blocks(variants, max_edit_ratio),
            hot_blocks,
            ["block"],
            ["id"],
            "left",
        )
        .withColumn("block", salted_block)
        .withColumn("holders", F.count("*").over(Window.partitionBy("block")))
        .filter((col("holders") > 1) | col("crowded"))
        .withColumn("block", salted_block)
        .join(
            variants.select(*_SIGNATURE_COLUMNS, xxhash64("first").alias("lot")), "id"
        )
        .select(
            "block",
            *_SIGNATURE_COLUMNS,
            "lot",
            F.count("*").over(Window.partitionBy("id")).alias("company"),
        )
    )


def _pair_with_leaders(
    members: DataFrame, keys: list[str], scratch: ScratchSpace
) -> DataFrame:
    """Pair each member with its group's leader, returned in the ``other_`` columns.

    The leader is the member with the most shared blocks, and therefore likely the original.
    """
    priority = shiftleft("company", 40) + shiftrightunsigned("lot", 24)
    leaders = members.groupBy(*keys).agg(
        *[max_by(name, priority).alias(name) for name in _SIGNATURE_COLUMNS]
    )
    return members.join(
        scratch.keep(with_other_prefix(leaders, *_SIGNATURE_COLUMNS)), keys
    ).filter(col("id") != col("other_id"))


def group_by_simhash(
    variants: DataFrame,
    max_edit_ratio: Fraction,
    verify_pairs: Callable[[DataFrame], DataFrame],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the connected ``component`` of each variant for which SimHash finds a near-duplicate.

    Each member of a block is paired with the block's leader, so cost is linear in the number of members. Members that
    cannot be similar to the leader are split into overlapping length bands and paired with each band's leader.
    """
    is_candidate = may_be_similar(max_edit_ratio)
    band = floor(ln("n_words") * 2 / -math.log(1 - max_edit_ratio))
    ordered_ids = least("id", "other_id").alias("id"), greatest("id", "other_id").alias(
        "other_id"
    )
    with ScratchSpace(variants.sparkSession, "line-blocks") as block_scratch:
        members = block_scratch.keep(_find_shared_blocks(variants, max_edit_ratio))
        leader_pairs = _pair_with_leaders(members, ["block"], block_scratch)
        unmatched = leader_pairs.filter(~is_candidate).select(
            *members.columns, explode(array(band, band + 1)).alias("band")
        )
        pairs = leader_pairs.union(
            _pair_with_leaders(
                block_scratch.keep(unmatched), ["block", "band"], block_scratch
            ).select(*leader_pairs.columns)
        )
        edges = verify_pairs(pairs.filter(is_candidate).select(*ordered_ids).distinct())
    return connected_components(edges, scratch)
