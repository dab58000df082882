"""Find series within a job whose outliers occur on the same days, which suggests a common cause.

This is an exact set-similarity join with prefix filtering (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008). Phi never exceeds the cosine similarity of two day sets, so a pair that reaches the
threshold t shares at least a fraction t of the smaller set and t squared of the larger. With each set sorted by
ascending day frequency within its job, the prefixes of such a pair must overlap, so only prefix days are used as
join keys. Days with widespread incidents therefore generate very few candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from daymark.frames import with_computed
from daymark.operators.skew import join_lookup, tiled_join
from daymark.session import materialize, shuffle_partitions

_PATTERN_KEYS = ["job_idx", "days"]


def phi(overlap: Column, a: Column, b: Column, days: Column) -> Column:
    """Return the phi coefficient of two flags set on ``a`` and ``b`` of ``days``, with ``overlap`` days in common."""
    days = days.cast("double")
    return coalesce(
        try_divide(days * overlap - a * b, sqrt((days - a) * a * (days - b) * b)),
        lit(0.0),
    )


def _rank_tokens_by_frequency(patterns: DataFrame, job_days: DataFrame) -> DataFrame:
    """Convert each pattern's days to ``tokens`` sorted by ascending ``load``, the number of patterns with that day."""
    pattern_days = patterns.select("job_idx", "pattern", explode("days").alias("day"))
    frequencies = (
        pattern_days.groupBy("job_idx", "day")
        .agg(count("*").alias("load"))
        .join(job_days, "job_idx")
    )
    return (
        join_lookup(
            pattern_days,
            frequencies,
            ["job_idx", "day"],
            spread_by=["pattern"],
            salts=4,
        )
        .groupBy("job_idx", "job_days", "pattern")
        .agg(sort_array(collect_list(struct("load", "day"))).alias("tokens"))
    )


def _explode_prefixes(
    ranked: DataFrame, side: str, min_overlap_ratio: float, tile_size: int
) -> DataFrame:
    """Return one row per pattern and prefix day. Any match reaching ``min_overlap_ratio`` contains a prefix day."""
    size = F.size("tokens")
    prefix_length = size - ceil(size * min_overlap_ratio - 1e-9).cast("int") + 1
    num_tiles = ceil(col("token.load") / tile_size)
    return ranked.select(
        "*", posexplode(F.slice("tokens", 1, prefix_length)).alias("at", "token")
    ).select(
        "job_idx",
        "job_days",
        "token.day",
        num_tiles.alias("left_tiles"),
        num_tiles.alias("right_tiles"),
        col("pattern").alias(side),
        size.cast("bigint").alias(f"{side}_size"),
        col("at").alias(f"{side}_at"),
        col("tokens.day").alias(f"{side}_days"),
    )


def _find_similar_patterns(
    ranked: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return the distinct pattern pairs whose phi reaches the threshold, including self-pairs."""
    small_size = col("small_size")
    large_size = col("large_size")
    job_days = col("job_days")
    small_pos = col("small_at")
    large_pos = col("large_at")
    candidates = tiled_join(
        _explode_prefixes(ranked, "large", threshold**2, tile_size),
        _explode_prefixes(ranked, "small", threshold, tile_size),
        ["job_idx", "job_days", "day"],
        "large",
        "small",
    ).filter(
        (
            (small_size < large_size)
            | ((small_size == large_size) & (col("small") <= col("large")))
        )
        & (
            phi(
                least(small_size - small_pos, large_size - large_pos),
                small_size,
                large_size,
                job_days,
            )
            >= threshold
        )
    )
    intersection = col("shared")
    return (
        with_computed(candidates, shared=array_intersect("small_days", "large_days"))
        .withColumn("shared_days", F.size(intersection).cast("bigint"))
        .withColumn("phi", phi(col("shared_days"), small_size, large_size, job_days))
        .filter((get(intersection, 0) == col("day")) & (col("phi") >= threshold))
        .select(
            "job_idx", "small", "large", small_size, large_size, "shared_days", "phi"
        )
    )


def find_correlated_pairs(
    day_sets: DataFrame,
    job_days: DataFrame,
    threshold: float = 0.5,
    tile_size: int = 500,
) -> DataFrame:
    """Return all pairs of series within a job whose outlier flags have a phi of at least ``threshold``.

    Series with identical outlier days are deduplicated into one pattern and compared once. Each join key has about
    ``tile_size`` patterns or series per side, regardless of input size.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    series = materialize(day_sets.filter(F.size("days") > 0))
    patterns = series.groupBy(*_PATTERN_KEYS).agg(
        F.min("metric_id").alias("pattern"), count("*").alias("copies")
    )
    buckets = (
        join_lookup(series, patterns, _PATTERN_KEYS, spread_by=["metric_id"], salts=4)
        .groupBy(
            "job_idx",
            "pattern",
            pmod(xxhash64("metric_id"), ceil(col("copies") / tile_size)),
        )
        .agg(sort_array(collect_list("metric_id")).alias("members"))
    )

    pairs = _find_similar_patterns(
        materialize(_rank_tokens_by_frequency(patterns, job_days)), threshold, tile_size
    )
    for side, other_side in (("small", "large"), ("large", "small")):
        members = buckets.select(
            "job_idx",
            col("pattern").alias(side),
            col("members").alias(f"{side}_members"),
        )
        pairs = join_lookup(
            pairs, members, ["job_idx", side], spread_by=[other_side], salts=4
        )

    small_id = col("small_id")
    large_id = col("large_id")
    is_ordered = small_id < large_id
    return (
        pairs.repartition(
            shuffle_partitions(pairs.sparkSession),
            "job_idx",
            "small_members",
            "large_members",
        )
        .withColumn("small_id", explode("small_members"))
        .withColumn("large_id", explode("large_members"))
        .filter(is_ordered | (col("small") != col("large")))
        .select(
            "job_idx",
            least(small_id, large_id).alias("metric_id_a"),
            greatest(small_id, large_id).alias("metric_id_b"),
            when(is_ordered, col("small_size"))
            .otherwise(col("large_size"))
            .alias("outliers_a"),
            when(is_ordered, col("large_size"))
            .otherwise(col("small_size"))
            .alias("outliers_b"),
            "shared_days",
            "phi",
        )
    )
