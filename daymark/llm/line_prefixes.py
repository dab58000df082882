"""Exhaustive line similarity search that uses prefix filtering to merge components an approximate search left separate.

One edit changes at most three of a line's word trigrams, which bounds how many can be missing from a similar line.
If all lines sort their n-grams in the same global order, similar lines must share an n-gram in prefixes just longer
than that bound (Chaudhuri, Ganti and Kaushik, 2006). Any order finds every match; rare n-grams come first to reduce
the number of candidate pairs.

Lines that share a passage or repeat a few words inevitably have frequent n-grams, which create hot buckets. Since one
edit changes only one word, these buckets are split further using much shorter prefixes of each line's rarest words.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from daymark.frames import with_computed
from daymark.llm.components import (
    filter_multi_component_buckets,
    merge_components,
    with_component,
)
from daymark.llm.line_edits import (
    WIDE_PARTS,
    with_other_prefix,
    may_be_similar,
    occurrences,
    floor_fraction,
    wide_parity,
)
from daymark.operators.skew import tiled_join
from daymark.scratch import ScratchSpace
from daymark.session import shuffle_partitions

_GRAM_WORDS = 3
_GRAM_BITS = 48
# Approximate number of n-grams sampled to estimate frequencies, and the size of the frequency table in bytes.
_SAMPLED_GRAMS = 4_000_000
_COMMONNESS_SLOTS = 1 << 19
# Extend the prefix by one n-gram per this many words, so one shared phrase does not make long lines a candidate pair.
_WORDS_PER_SPARE = 20
_POSTINGS_PER_TASK = 400_000
# Join large sets of postings in several passes to limit peak disk usage.
_POSTINGS_PER_PASS, _MAX_PASSES = 2_000_000, 6
# A bucket is hot if it has at least _CROWDED members in a 1-in-_SAMPLING sample. This affects only the search
# strategy, not the results.
_SAMPLING, _CROWDED = 16, 6
_CELL_VARIANTS = 4
_TILE_VARIANTS = 4096
# With up to this many members outside a bucket's largest component, direct comparison is cheaper than splitting it.
_FEW_OUTSIDERS = 512


def _hash_ngrams(size: int) -> Column:
    """Hash each n-gram of length ``size`` in ``words``, including the partial n-grams at both ends."""

    def hash_ngram(start: Column) -> Column:
        words = [
            get("words", start + offset if offset else start) for offset in range(size)
        ]
        return shiftrightunsigned(xxhash64(*words), 64 - _GRAM_BITS)

    return transform(sequence(lit(1 - size), col("n_words") - 1), hash_ngram)


def _estimate_ngram_log_frequencies(
    variants: DataFrame, size: int, total_words: int
) -> bytes:
    """Return, per hash slot, log2 of the number of sampled variants containing the slot's most frequent n-gram."""
    sampled = variants.filter(
        pmod(F.hash("first"), lit(1 + total_words // _SAMPLED_GRAMS)) == 0
    )
    ngrams = sampled.select(explode(array_distinct(_hash_ngrams(size))).alias("gram"))
    counts = ngrams.groupBy("gram").count().filter(col("count") > 1)
    slots = counts.groupBy((col("gram") % _COMMONNESS_SLOTS).alias("slot"))
    log_frequencies = slots.agg(floor(log2(F.max("count"))).alias("level")).toArrow()
    frequency_table = np.zeros(_COMMONNESS_SLOTS, np.uint8)
    frequency_table[log_frequencies["slot"].to_numpy()] = log_frequencies[
        "level"
    ].to_numpy()
    return frequency_table.tobytes()


def _with_ranked_ngrams(variants: DataFrame, size: int) -> DataFrame:
    """Add ``ranked``: each variant's n-grams encoded as sort keys that put rarer n-grams first."""
    frequency_table = lit(
        _estimate_ngram_log_frequencies(
            variants, size, variants.agg(F.sum("n_words")).first()[0] or 0
        )
    )

    def to_sort_key(ngram: Column) -> Column:
        log_frequency = F.ascii(
            substring(
                frequency_table, (ngram % _COMMONNESS_SLOTS).cast("int") + 1, 1
            ).cast("string")
        )
        return shiftleft(log_frequency.cast("bigint"), _GRAM_BITS) + ngram

    return with_computed(variants, ranked=transform(_hash_ngrams(size), to_sort_key))


def _build_prefixes(variants: DataFrame, max_edit_ratio: Fraction) -> DataFrame:
    """Select each variant's rarest n-grams as its ``buckets``.

    Two similar variants share at least as many buckets as the smaller of their ``needed`` values.
    """
    size = min(
        _GRAM_WORDS, max_edit_ratio.denominator // max(max_edit_ratio.numerator, 1)
    )
    n_words = col("n_words")
    max_changed = floor_fraction(n_words, size * max_edit_ratio)
    n_extra = floor_fraction(n_words, Fraction(1, _WORDS_PER_SPARE))
    sorted_ngrams = sort_array(array_distinct("ranked"))
    return (
        _with_ranked_ngrams(variants, size)
        .transform(
            with_computed, buckets=F.slice(sorted_ngrams, 1, max_changed + 1 + n_extra)
        )
        .select(
            "id",
            "n_words",
            "parity",
            "buckets",
            greatest(F.size("buckets") - max_changed, lit(1)).alias("needed"),
        )
    )


def _build_postings(prefixes: DataFrame) -> DataFrame:
    return prefixes.select(
        explode("buckets").alias("bucket"), "id", "n_words", "parity", "needed"
    )


def _find_hot_buckets(prefixes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the hot buckets and the number of ``cells`` (salted sub-buckets) to split each into."""
    sampled = prefixes.filter(pmod(xxhash64("id"), lit(_SAMPLING)) == 0)
    counts = (
        _build_postings(sampled)
        .groupBy("bucket")
        .count()
        .filter(col("count") >= _CROWDED)
    )
    return scratch.keep(
        counts.select(
            "bucket", (col("count") * (_SAMPLING // _CELL_VARIANTS)).alias("cells")
        )
    )


def _find_candidates_in_cells(
    prefixes: DataFrame,
    hot_buckets: DataFrame,
    max_edit_ratio: Fraction,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return candidate pairs that pass the parity filter and share enough buckets or a cell of a hot bucket."""
    n_postings = prefixes.agg(F.sum(F.size("buckets"))).first()[0] or 0
    n_passes = min(1 + n_postings // _POSTINGS_PER_PASS, _MAX_PASSES)
    # Cells are small and the partition count scales with the row count, so each task's hash table stays small.
    n_partitions = (
        max(shuffle_partitions(prefixes.sparkSession), n_postings // _POSTINGS_PER_TASK)
        // n_passes
        + 1
    )
    is_unsalted = col("cells").isNull()
    salted_bucket = xxhash64("bucket", pmod(xxhash64("bucket", "id"), col("cells")))
    cell_columns = {
        "bucket": when(is_unsalted, col("bucket")).otherwise(salted_bucket),
        "needed": when(is_unsalted, col("needed")).otherwise(1),
    }

    def self_join_postings(pass_index: int) -> DataFrame:
        postings = _build_postings(prefixes).filter(
            col("bucket") % n_passes == pass_index
        )
        cells = (
            postings.join(hot_buckets, "bucket", "left")
            .withColumns(cell_columns)
            .drop("cells")
            .repartition(n_partitions, "bucket")
        )
        candidates = cells.join(
            with_other_prefix(cells, "id", "n_words", "parity", "needed").hint(
                "shuffle_hash"
            ),
            "bucket",
        )
        candidates = candidates.filter(
            (col("id") < col("other_id")) & may_be_similar(max_edit_ratio)
        )
        return scratch.keep(
            candidates.select(
                "id", "other_id", least("needed", "other_needed").alias("needed")
            )
        )

    pairs = reduce(DataFrame.union, map(self_join_postings, range(n_passes))).groupBy(
        "id", "other_id"
    )
    return (
        pairs.agg((count("*") >= F.min("needed")).alias("enough"))
        .filter("enough")
        .drop("enough")
    )


def _split_by_rare_words(
    mixed_buckets: DataFrame,
    lines: DataFrame,
    max_edit_ratio: Fraction,
    scratch: ScratchSpace,
) -> DataFrame:
    """Split multi-component buckets into smaller ones such that similar members still share a ``bucket``.

    If a line allows k edits, a similar line contains at least one of any k + 1 of its words. Each line uses the words
    that are rarest among these lines, favouring its own over those of a shared passage. Buckets from the same passage
    usually have the same minimum member id, so they are grouped by that id (``crowd``).
    """
    min_ids = scratch.keep(
        mixed_buckets.groupBy("bucket").agg(F.min("id").alias("crowd"))
    )
    bucket_groups = (
        mixed_buckets.join(min_ids, "bucket")
        .groupBy("id")
        .agg(collect_set("crowd").alias("crowds"))
    )
    ranked = _with_ranked_ngrams(
        scratch.keep(lines.drop(*WIDE_PARTS).join(bucket_groups, "id")), 1
    )
    rarest_words = array_distinct(
        F.slice(
            sort_array("ranked"), 1, floor_fraction(col("n_words"), max_edit_ratio) + 1
        )
    )
    return (
        scratch.keep(ranked.select("id", "crowds", rarest_words.alias("rarest")))
        .withColumn("word", explode("rarest"))
        .withColumn("crowd", explode("crowds"))
        .select(xxhash64("crowd", "word").alias("bucket"), "id")
    )


def _with_wide_parity(variants: DataFrame) -> DataFrame:
    """Add the wide parity columns, numbering occurrences first so words with an even count do not cancel out."""
    hashes = transform(occurrences(col("words")), lambda word: F.hash(word))
    return (
        with_computed(variants, hashes=hashes)
        .withColumns(wide_parity(col("hashes")))
        .drop("hashes")
    )


def _find_cross_component_candidates(
    mixed_buckets: DataFrame, lines: DataFrame, max_edit_ratio: Fraction
) -> DataFrame:
    """Return candidate pairs in multi-component buckets that pass the parity filter and are not yet connected."""
    member_columns = "id", "n_words", *WIDE_PARTS, "component", "outsider"
    members = mixed_buckets.join(lines, "id").select(
        "bucket",
        *member_columns,
        ceil(col("outside") / _TILE_VARIANTS).alias("left_tiles"),
        ceil((col("outside") + col("inside")) / _TILE_VARIANTS).alias("right_tiles"),
    )
    candidates = tiled_join(
        members.filter("outsider"),
        with_other_prefix(members, *member_columns),
        ["bucket"],
        "id",
        "other_id",
    )
    is_canonical_pair = ~col("other_outsider") | (
        col("component") < col("other_component")
    )
    return (
        candidates.filter(
            is_canonical_pair & may_be_similar(max_edit_ratio, WIDE_PARTS)
        )
        .select("id", "other_id")
        .distinct()
    )


def _filter_unconnected_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Drop pairs already in the same component, since verifying them cannot change the result."""
    with_components = with_component(pairs, components).join(
        with_other_prefix(components, "id", "component"), "other_id", "left"
    )
    return with_components.filter(
        col("component") != coalesce("other_component", "other_id")
    ).select("id", "other_id")


def _explode_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("id", "other_id")).alias("id"))


def _filter_by_word_overlap(
    pairs: DataFrame, lines: DataFrame, max_edit_ratio: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Keep pairs that share enough word hashes. Words are joined only to pairs that pass the wide parity filter."""
    if pairs.isEmpty():
        return pairs
    signatures = lines.select("id", "n_words", *WIDE_PARTS)
    n_partitions = shuffle_partitions(pairs.sparkSession)
    candidates = pairs.join(signatures, "id").join(
        with_other_prefix(signatures, *signatures.columns), "other_id"
    )
    candidates = scratch.keep(
        candidates.filter(may_be_similar(max_edit_ratio, WIDE_PARTS)).select(
            "id", "other_id"
        )
    )
    candidate_lines = lines.join(
        scratch.keep(_explode_pair_ids(candidates).distinct()), "id", "left_semi"
    )
    words = scratch.keep(
        candidate_lines.select("id", occurrences(col("words")).alias("words"))
    )
    with_words = (
        candidates.join(words, "id")
        .repartition(n_partitions, "other_id")
        .join(with_other_prefix(words, "id", "words"), "other_id")
    )
    max_length = greatest(F.size("words"), F.size("other_words"))
    n_unmatched = max_length - F.size(array_intersect("words", "other_words"))
    return with_words.filter(
        n_unmatched <= floor_fraction(max_length, max_edit_ratio)
    ).select("id", "other_id")


def merge_components_by_prefix(
    variants: DataFrame,
    components: DataFrame,
    max_edit_ratio: Fraction,
    verify_pairs: Callable[[DataFrame], DataFrame],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the ``component`` of every variant with a near-duplicate, starting from the existing ``components``.

    Pairs within small cells already connect most of a large near-duplicate cluster. Only members left outside a hot
    bucket's largest component are then compared with the whole bucket, using a tiled join. If there are many such
    members, the bucket is first split by rare words.
    """

    def find_edges(pairs: DataFrame, lines: DataFrame) -> DataFrame:
        with ScratchSpace(variants.sparkSession, "line-pairs") as pair_scratch:
            return verify_pairs(
                _filter_by_word_overlap(pairs, lines, max_edit_ratio, pair_scratch)
            )

    # The prefixes are about as large as the texts, so free their disk space before shuffling any words.
    with ScratchSpace(variants.sparkSession, "line-prefixes") as prefix_scratch:
        prefixes = prefix_scratch.keep(_build_prefixes(variants, max_edit_ratio))
        hot_buckets = _find_hot_buckets(prefixes, prefix_scratch)
        pairs = scratch.keep(
            _filter_unconnected_pairs(
                _find_candidates_in_cells(
                    prefixes, hot_buckets, max_edit_ratio, prefix_scratch
                ),
                components,
            )
        )
        members = scratch.keep(
            _build_postings(prefixes).join(hot_buckets, "bucket").select("bucket", "id")
        )
    if pairs.isEmpty() and members.isEmpty():
        return components
    candidate_ids = scratch.keep(
        _explode_pair_ids(pairs).union(members.select("id")).distinct()
    )
    lines = scratch.keep(
        _with_wide_parity(variants.join(candidate_ids, "id", "left_semi"))
    )
    components = merge_components(components, find_edges(pairs, lines), scratch)
    if members.isEmpty():
        return components
    with ScratchSpace(variants.sparkSession, "line-crowds") as bucket_scratch:
        mixed_buckets = bucket_scratch.keep(
            filter_multi_component_buckets(members, components, lit(1), bucket_scratch)
        )
        skip_split = col("outside") <= _FEW_OUTSIDERS
        if not (large_buckets := mixed_buckets.filter(~skip_split)).isEmpty():
            sub_buckets = _split_by_rare_words(
                large_buckets, lines, max_edit_ratio, bucket_scratch
            )
            mixed_buckets = mixed_buckets.filter(skip_split).unionByName(
                bucket_scratch.keep(
                    filter_multi_component_buckets(
                        sub_buckets, components, lit(1), bucket_scratch
                    )
                )
            )
        pairs = scratch.keep(
            _find_cross_component_candidates(mixed_buckets, lines, max_edit_ratio)
        )
    return merge_components(components, find_edges(pairs, lines), scratch)
