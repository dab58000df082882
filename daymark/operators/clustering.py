"""Cluster each job's series by their outlier days, using exact average linkage on the distance 1 - |phi|.

Two optimizations avoid an all-pairs comparison. Series with identical outlier days merge first, so they are
collapsed into one weighted initial cluster (an atom). Series without outliers are at the maximum distance from all
others, so they merge last: a job with enough of them to fill all but one cluster needs no distance computation,
which is the usual case for a large job.

The remaining atoms are merged iteratively. A job's clusters are partitioned into blocks of bounded size, and its
matrix of summed similarities is stored as one tile per pair of blocks. Each block reads only its diagonal tile and each
cluster's highest cross-block similarity, and applies the merges that are provably correct. Tiles are then aggregated
and repartitioned, so group size stays bounded regardless of job size.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from daymark.models.linkage import (
    BLOCK_RESULT_SCHEMA,
    PIECE_SCHEMA,
    correlate_tile,
    fold_tile,
    link_block,
)
from daymark.operators.skew import (
    top_n_per_key,
    max_per_key,
    join_lookup,
    with_row_number,
)
from daymark.scratch import ScratchSpace
from daymark.session import materialize, shuffle_partitions

MAX_CLUSTERS = 5
# Approximate number of matrix cells held in memory per task (64 MB).
BLOCK_CELLS = 8_000_000

_CLUSTER_KEYS = ["job_idx", "cluster"]
_TILE_KEYS = ["job_idx", "block", "other_block"]


def _plan_job_clusters(series: DataFrame, max_clusters: int) -> DataFrame:
    """Return each eligible job's number of ``clusters``, the ``target`` number for series with outliers, and ``alone``.

    The series in ``alone`` start as singleton atoms, so that identical series can still fill all clusters.
    """
    flagged = series.select("job_idx", "metric_id", (size("days") == 0).alias("quiet"))
    count = col("series")
    quiet = col("quiet")
    clusters = col("clusters")
    target = col("target")
    first_series = (
        top_n_per_key(flagged, ["job_idx", "quiet"], ["metric_id"], max_clusters)
        .groupBy("job_idx")
        .agg(collect_list(struct("metric_id", quiet, "position")).alias("first"))
    )
    singletons = F.filter(
        "first",
        lambda x: x["position"] < when(x["quiet"], clusters - target).otherwise(target),
    )
    return (
        flagged.groupBy("job_idx")
        .agg(F.count("*").alias("series"), count_if(quiet).alias("quiet"))
        .where((count >= 2) & (quiet < count))
        .withColumn("clusters", least(floor(count / 2), lit(max_clusters)).cast("int"))
        .withColumn("target", greatest(clusters - quiet, lit(1)))
        .join(first_series, "job_idx")
        .select("job_idx", clusters, target, singletons["metric_id"].alias("alone"))
    )


def _assign_blocks(ranks: DataFrame, block_cells: int) -> DataFrame:
    """Assign each cluster to a block (``own_block``) in ``rank`` order and add its job's number of ``blocks``."""
    block_size = max(math.isqrt(block_cells), 2)
    block_counts = ranks.groupBy("job_idx").agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    joined = join_lookup(ranks, block_counts, ["job_idx"], ["cluster"], salts=4)
    return joined.select(
        *_CLUSTER_KEYS,
        floor((col("rank") - 1) / block_size).alias("own_block"),
        "blocks",
    )


def _group_for_cogroup(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group by ``keys``, re-aliasing columns to disambiguate cogroup sides that share lineage."""
    return (
        df.toDF(*df.columns)
        .repartition(shuffle_partitions(df.sparkSession), *keys)
        .groupBy(*keys)
    )


def _group_by_tile(members: DataFrame) -> GroupedData:
    """Replicate each member to every tile in its block's row or column, and group by tile."""
    block_pair = col("own_block"), col("partner")
    tiles = [
        struct(a.alias("block"), b.alias("other_block"))
        for a, b in (block_pair, block_pair[::-1])
    ]
    paired = members.withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
    return _group_for_cogroup(
        paired.select(*members.columns, inline(array_distinct(array(*tiles)))),
        *_TILE_KEYS,
    )


def _run_merge_pass(members: DataFrame, pieces: DataFrame) -> DataFrame:
    """Run one merge pass. From off-diagonal tiles, read only each cluster's nearest neighbor, not the sums."""
    is_diagonal = col("block") == col("other_block")
    links = pieces.where(~is_diagonal).select(
        "job_idx", inline(arrays_zip("clusters", "nearest", "similarity"))
    )
    neighbors = max_per_key(
        links.withColumnRenamed("clusters", "cluster"),
        _CLUSTER_KEYS,
        ["similarity", "nearest"],
    )
    defaults = {
        "similarity": coalesce("similarity", lit(-math.inf)),
        "nearest": coalesce("nearest", "cluster"),
    }
    blocks = _group_for_cogroup(
        members.join(neighbors, _CLUSTER_KEYS, "left").withColumns(defaults),
        "job_idx",
        "own_block",
    )
    return blocks.cogroup(
        _group_for_cogroup(pieces.where(is_diagonal), "job_idx", "block")
    ).applyInPandas(link_block, BLOCK_RESULT_SCHEMA)


def _rank_by_similarity(pass_result: DataFrame) -> DataFrame:
    """Rank the remaining clusters by their highest similarity, so that merge candidates share a block.

    A job's most similar pair ranks first. This guarantees progress: a pass either merges clusters or refreshes the
    nearest-neighbor links so that the next pass does.
    """
    owners = pass_result.select(
        "job_idx", col("cluster").alias("nearest"), col("owner").alias("other")
    )
    links = join_lookup(
        pass_result.where("remains"),
        owners,
        ["job_idx", "nearest"],
        ["cluster"],
        salts=4,
    )
    endpoints = sort_array(array("cluster", "other"))
    symmetric = links.select(
        "job_idx",
        "similarity",
        endpoints.alias("ends"),
        explode(endpoints).alias("cluster"),
    )
    best_links = max_per_key(symmetric, _CLUSTER_KEYS, ["similarity", "ends"])
    return with_row_number(
        best_links, ["job_idx"], [desc("similarity"), desc("ends"), "cluster"], "rank"
    )


def _build_dendrogram(
    atoms: DataFrame, block_cells: int, scratch: ScratchSpace
) -> DataFrame:
    """Merge until each job has one cluster, and return every merge's ``cluster``, ``merged_into`` and ``height``."""
    atoms = atoms.withColumnRenamed("atom", "cluster")
    ranks = with_row_number(
        atoms.select(*_CLUSTER_KEYS, "days"), ["job_idx"], ["days", "cluster"], "rank"
    )
    members = atoms.join(_assign_blocks(ranks, block_cells), _CLUSTER_KEYS).withColumn(
        "height", lit(1.0)
    )
    merges = []
    pieces = scratch.keep(
        _group_by_tile(members).applyInPandas(correlate_tile, PIECE_SCHEMA)
    )
    while True:
        pass_result = scratch.keep(_run_merge_pass(members.drop("days"), pieces))
        merges.append(pass_result.where(col("merged_into") != col("cluster")))
        if pass_result.where("remains").isEmpty():
            return reduce(DataFrame.unionByName, merges)
        assigned = _assign_blocks(_rank_by_similarity(pass_result), block_cells)
        members = pass_result.select(*_CLUSTER_KEYS, "target", "weight", "height").join(
            assigned, _CLUSTER_KEYS
        )
        block_map = assigned.select(
            "job_idx",
            col("cluster").alias("owner"),
            col("own_block").alias("next_block"),
        )
        tiles = _group_by_tile(
            pass_result.join(block_map, ["job_idx", "owner"])
        ).cogroup(_group_for_cogroup(pieces, *_TILE_KEYS))
        pieces = scratch.keep(tiles.applyInPandas(fold_tile, PIECE_SCHEMA))


def _cut_dendrogram(
    merges: DataFrame, max_clusters: int, scratch: ScratchSpace
) -> DataFrame:
    """Drop each job's weakest merges to leave ``target`` clusters, and map each merged ``atom`` to its ``cluster``."""
    weakest = top_n_per_key(
        merges, ["job_idx"], ["height", desc("weight"), "cluster"], max_clusters
    )
    retained_merges = merges.join(
        weakest.where(col("position") < col("target")), _CLUSTER_KEYS, "left_anti"
    )
    assigned = retained_merges.select(
        "job_idx", col("cluster").alias("atom"), col("merged_into").alias("cluster")
    )
    while True:
        parents = assigned.select(
            "job_idx", col("atom").alias("cluster"), col("cluster").alias("onward")
        )
        assigned = scratch.keep(assigned.join(parents, _CLUSTER_KEYS, "left"))
        if assigned.dropna(subset="onward").isEmpty():
            return assigned.drop("onward")
        assigned = assigned.select(
            "job_idx", "atom", coalesce("onward", "cluster").alias("cluster")
        )


def cluster_by_outliers(
    day_sets: DataFrame,
    job_days: DataFrame,
    max_clusters: int = MAX_CLUSTERS,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Split each job's n series into min(``max_clusters``, n / 2) clusters, identified by their lowest ``metric_id``.

    Jobs with a single series or no outliers are skipped.
    """
    series = materialize(day_sets)
    days = col("days")
    has_outliers = size("days") > 0
    group_key = struct(
        (has_outliers & (col("clusters") > 1)).alias("has_outliers"),
        when(has_outliers & (col("target") > 1), days).alias("days"),
        when(array_contains("alone", col("metric_id")), col("metric_id")).alias(
            "alone"
        ),
    )
    plans = _plan_job_clusters(series, max_clusters).join(job_days, "job_idx")
    members = materialize(
        join_lookup(series, plans, ["job_idx"], ["metric_id"]).withColumn(
            "group", group_key
        )
    )
    atom_aggs = F.min("metric_id").alias("atom"), F.count("*").alias("weight")
    atoms = materialize(
        members.groupBy("job_idx", "job_days", "target", "group").agg(*atom_aggs)
    )

    atoms_to_merge = (
        atoms.withColumn("days", col("group.days"))
        .where(days.isNotNull())
        .drop("group")
    )
    with ScratchSpace(day_sets.sparkSession, "linkage") as scratch:
        merged = _cut_dendrogram(
            _build_dendrogram(atoms_to_merge, block_cells, scratch),
            max_clusters,
            scratch,
        )
        assigned = atoms.join(merged, ["job_idx", "atom"], "left").withColumn(
            "cluster", coalesce("cluster", "atom")
        )
        assigned = materialize(assigned.select("job_idx", "group", "weight", "cluster"))
    sizes = assigned.groupBy(*_CLUSTER_KEYS).agg(F.sum("weight").alias("cluster_size"))
    cluster_lookup = join_lookup(assigned, sizes, _CLUSTER_KEYS, ["group"], salts=4)
    return join_lookup(
        members, cluster_lookup, ["job_idx", "group"], ["metric_id"], salts=4
    ).select(
        "job_idx",
        "metric_id",
        size(days).cast("bigint").alias("outliers"),
        "clusters",
        col("cluster").alias("cluster_id"),
        "cluster_size",
    )


def cluster_summary(clustered: DataFrame) -> DataFrame:
    """Count each cluster's series, series with outliers and outlier days, and find the series with most outliers."""
    noisiest_id = F.min(struct(-col("outliers"), "metric_id"))["metric_id"]
    return clustered.groupBy("job_idx", "cluster_id").agg(
        F.count("*").alias("series"),
        count_if(col("outliers") > 0).alias("series_with_outliers"),
        F.sum("outliers").alias("outliers"),
        noisiest_id.alias("noisiest_metric_id"),
    )
