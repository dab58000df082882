"""Average-linkage clustering of outlier day sets, one bounded tile of a job's similarity matrix at a time.

A merged cluster is never more similar to a third cluster than the closer of its two children was. Reciprocal nearest
neighbours can therefore be merged immediately, independently of other merges (Dhulipala et al., "TeraHAC", 2023).
A tile is the submatrix of similarities between the clusters of two blocks, or within a single block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd

# Similarities within this tolerance are ties; rounding error from summation order is far smaller.
_TIE_TOLERANCE = 1e-12
_PIECE_CELLS = 1 << 15

# A piece is a submatrix of a tile: its similarity sums, and each cluster's nearest neighbour among ``others``.
PIECE_SCHEMA = """job_idx bigint, block bigint, other_block bigint, clusters array<bigint>, others array<bigint>, sums binary,
    nearest array<bigint>, similarity array<double>"""
BLOCK_RESULT_SCHEMA = """job_idx bigint, target int, cluster bigint, own_block bigint, blocks bigint, owner bigint,
    merged_into bigint, weight bigint, height double, nearest bigint, similarity double, remains boolean"""


def _build_outlier_matrix(
    day_sets: Sequence[np.ndarray], days: np.ndarray
) -> np.ndarray:
    flags = np.zeros((len(day_sets), len(days)), dtype=np.float32)
    row_idx = np.repeat(
        np.arange(len(day_sets)), [len(day_set) for day_set in day_sets]
    )
    outlier_days = np.concatenate(day_sets)
    in_days = np.isin(outlier_days, days)
    flags[row_idx[in_days], np.searchsorted(days, outlier_days[in_days])] = 1
    return flags


def _correlations(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray], job_days: int
) -> np.ndarray:
    """Return the absolute correlation between the outlier flags of every pair of left and right day sets."""
    days = np.unique(np.concatenate(left))
    left_sizes, right_sizes = (
        np.array([len(day_set) for day_set in side], dtype=float)
        for side in (left, right)
    )
    similarity = (
        _build_outlier_matrix(left, days) @ _build_outlier_matrix(right, days).T
    ).astype(float)
    # Convert shared-day counts to correlations in place, row by row, to avoid allocating a second matrix.
    for row, size in zip(similarity, left_sizes):
        row[:] = np.abs(job_days * row - size * right_sizes) / np.sqrt(
            size * (job_days - size) * right_sizes * (job_days - right_sizes)
        )
    return similarity


def _split_tile_members(
    tile: tuple[int, int, int], members: pd.DataFrame
) -> list[pd.DataFrame]:
    return [
        members[members["own_block"] == block].sort_values("cluster")
        for block in tile[1:]
    ]


def _assemble_sums(
    pieces: pd.DataFrame, rows: pd.DataFrame, columns: pd.DataFrame
) -> np.ndarray:
    sums = np.empty((len(rows), len(columns)))
    for row_ids, col_ids, packed_sums in zip(
        pieces["clusters"], pieces["others"], pieces["sums"]
    ):
        indices = np.ix_(
            rows["cluster"].searchsorted(row_ids),
            columns["cluster"].searchsorted(col_ids),
        )
        sums[indices] = np.frombuffer(packed_sums).reshape(len(row_ids), -1)
    return sums


def _split_into_pieces(
    job_idx: int,
    sums: np.ndarray,
    rows: pd.DataFrame,
    columns: pd.DataFrame,
    block: str,
) -> pd.DataFrame:
    """Partition ``sums`` into tile pieces, grouping both sides by the column named by ``block``."""
    (row_ids, row_weights), (col_ids, col_weights) = (
        side[["cluster", "weight"]].to_numpy().T for side in (rows, columns)
    )
    row_blocks = rows.groupby(block).indices
    col_blocks = columns.groupby(block).indices
    pieces = []
    for (row_block, row_idx), (col_block, col_idx) in product(
        row_blocks.items(), col_blocks.items()
    ):
        for piece_rows in np.array_split(
            row_idx,
            min(math.ceil(len(row_idx) * len(col_idx) / _PIECE_CELLS), len(row_idx)),
        ):
            piece = sums[np.ix_(piece_rows, col_idx)]
            means = piece / col_weights[col_idx] / row_weights[piece_rows, None]
            nearest = col_ids[col_idx][means.argmax(axis=1)], means.max(axis=1)
            pieces.append(
                (
                    job_idx,
                    row_block,
                    col_block,
                    row_ids[piece_rows],
                    col_ids[col_idx],
                    piece.tobytes(),
                    *nearest,
                )
            )
    return pd.DataFrame(pieces)


def correlate_tile(tile: tuple[int, int, int], members: pd.DataFrame) -> pd.DataFrame:
    """Compute a tile's similarity sums from the day sets of its two blocks' members, and return them as pieces."""
    rows, columns = _split_tile_members(tile, members)
    sums = _correlations(
        list(rows["days"]), list(columns["days"]), rows["job_days"].iat[0]
    )
    sums *= np.outer(rows["weight"], columns["weight"])
    return _split_into_pieces(tile[0], sums, rows, columns, "own_block")


def fold_tile(
    tile: tuple[int, int, int], members: pd.DataFrame, pieces: pd.DataFrame
) -> pd.DataFrame:
    """Sum a tile's rows and columns by ``owner``, then partition the result into pieces by ``next_block``."""
    if members.empty:
        return pd.DataFrame()
    sums = _assemble_sums(pieces, *(sides := _split_tile_members(tile, members)))
    for side in sides:
        sums = pd.DataFrame(sums).groupby(side["owner"].to_numpy()).sum().to_numpy().T
    return _split_into_pieces(
        tile[0],
        sums,
        *[side[side["cluster"] == side["owner"]] for side in sides],
        "next_block",
    )


def link_block(block: pd.DataFrame, pieces: pd.DataFrame) -> pd.DataFrame:
    """Perform every merge within a block that average linkage is guaranteed to make, breaking ties by lowest id.

    Each input cluster has its ``nearest`` neighbour outside the block and their ``similarity``. For a merged cluster,
    that similarity is at most the weighted mean of its children's.

    Returns one row per input cluster. If it was ``merged_into`` a lower id, ``weight`` and ``height`` are the size and
    similarity of that merge. Otherwise it ``remains`` with an estimated ``nearest``, unless it is the last cluster.
    """
    block = block.sort_values("cluster")
    ids = block["cluster"].to_numpy()
    rows = np.arange(len(block))
    sums = _assemble_sums(pieces, block, block)
    weights, heights, external_sim = (
        np.array(block[name], float) for name in ("weight", "height", "similarity")
    )
    owners = rows.copy()
    parents = rows.copy()
    external_nearest = np.array(block["nearest"])
    sums[rows, rows] = -np.inf

    def get_mean_similarities(row: int) -> np.ndarray:
        return sums[row] / weights / weights[row]

    # A merge never raises a cluster's best similarity, so a cached upper bound is rechecked only when it ranks first.
    upper_bounds = np.array([get_mean_similarities(row).max() for row in rows])
    while upper_bounds[first := upper_bounds.argmax()] > -np.inf:
        best_sim = (similarities := get_mean_similarities(first))[
            second := similarities.argmax()
        ]
        if best_sim < upper_bounds[first]:
            upper_bounds[first] = best_sim
        elif best_sim + _TIE_TOLERANCE < max(
            external_sim[first],
            external_sim[second],
            get_mean_similarities(second).max(),
        ):
            upper_bounds[first] = -np.inf
        else:
            dst, src = pair = sorted((first, second))
            sums[dst] += sums[src]
            sums[:, dst] += sums[:, src]
            sums[src] = sums[:, src] = -np.inf
            weighted_sim = external_sim[pair] * weights[pair]
            weights[pair] = weights[pair].sum()
            heights[pair] = min(best_sim, *heights[pair])
            external_sim[dst], external_nearest[dst] = (
                weighted_sim.sum() / weights[dst],
                external_nearest[pair[weighted_sim.argmax()]],
            )
            (
                upper_bounds[dst],
                upper_bounds[src],
                parents[src],
                owners[owners == src],
            ) = (best_sim, -np.inf, dst, dst)

    nearest_idx = np.array([get_mean_similarities(row).argmax() for row in rows])
    internal_sim = sums[rows, nearest_idx] / weights[nearest_idx] / weights
    return block[["job_idx", "target", "cluster", "own_block", "blocks"]].assign(
        owner=ids[owners],
        merged_into=ids[parents],
        weight=weights.astype(np.int64),
        height=heights,
        nearest=np.where(
            internal_sim >= external_sim, ids[nearest_idx], external_nearest
        ),
        similarity=np.maximum(internal_sim, external_sim),
        remains=(owners == rows) & (np.maximum(internal_sim, external_sim) > -np.inf),
    )
