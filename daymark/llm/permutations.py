"""Permutation index (Amato and Savino, 2008): vectors that rank the pivots in a similar order are near each other."""

from __future__ import annotations

import math

import numpy as np

from daymark.llm.batches import lengths_to_offsets, concat_ranges
from daymark.llm.vectors import l2_normalize

PIVOT_DTYPE = np.dtype("<u2")
_VECTOR_BATCH_SIZE = 512


def _order_by_proximity(unit_vectors: np.ndarray) -> np.ndarray:
    """Order unit vectors by greedy nearest-neighbour traversal, so that nearby pivots share shards."""
    order = [0]
    unvisited = np.ones(len(unit_vectors), bool)
    for _ in range(len(unit_vectors) - 1):
        unvisited[order[-1]] = False
        order.append(
            np.where(
                unvisited, unit_vectors @ unit_vectors[order[-1]], -np.inf
            ).argmax()
        )
    return unit_vectors[order]


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select unit-length pivots by farthest-point sampling, so that a cluster of duplicates gets a single pivot."""
    unit_vectors = l2_normalize(sample).astype(np.float32)
    selected = [0]
    max_similarity = np.full(len(unit_vectors), -np.inf)
    for _ in range(min(count, len(unit_vectors)) - 1):
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[selected[-1]]
        )
        max_similarity[selected[-1]] = np.inf
        selected.append(max_similarity.argmin())
    return _order_by_proximity(unit_vectors[selected]).astype(np.float64)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices of each vector's ``depth`` nearest pivots, nearest first."""
    depth, permutations = min(depth, len(pivots)), []
    for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
        distances = -(
            l2_normalize(vectors[start : start + _VECTOR_BATCH_SIZE]) @ pivots.T
        )
        nearest = np.argpartition(distances, depth - 1, axis=1)[:, :depth]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
        permutations.append(
            np.take_along_axis(nearest, order, axis=1).astype(PIVOT_DTYPE)
        )
    return np.concatenate(permutations)


class InvertedFiles:
    """Inverted index for one shard, with a posting list of vector rows and ranks for each pivot."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        permutations: np.ndarray,
        n_pivots: int,
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._depth = permutations.shape[1]
        self._homes = permutations[:, 0].astype(np.int64)
        self._squares = np.square(vectors / np.abs(vectors).max()).sum(axis=1)
        rows, ranks = np.divmod(
            np.argsort(permutations.ravel(), kind="stable"), self._depth
        )
        self._lengths = np.bincount(permutations.ravel(), minlength=n_pivots)
        offsets = lengths_to_offsets(self._lengths)[1:-1]
        self._rows = np.split(rows, offsets)
        self._ranks = np.split(ranks.astype(PIVOT_DTYPE), offsets)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return Spearman's footrule distance to every vector, ranking unlisted pivots just after the listed ones.

        Only the posting lists of the query's pivots are read: each shared pivot subtracts from the maximum distance.
        """
        rows = np.concatenate([self._rows[pivot] for pivot in permutation.tolist()])
        ranks = np.concatenate([self._ranks[pivot] for pivot in permutation.tolist()])
        max_ranks = np.maximum(
            ranks,
            np.repeat(
                np.arange(self._depth, dtype=PIVOT_DTYPE), self._lengths[permutation]
            ),
        )
        return self._depth * (self._depth + 1) - 2 * np.bincount(
            rows, self._depth - max_ranks, len(self._ids)
        )

    def promise(self, query_id: int, permutation: np.ndarray) -> np.ndarray:
        """Return approximate scores that favour a small footrule distance and a large norm.

        The query's own row scores lowest. The overlap of two permutations grows roughly with the square of their
        vectors' cosine similarity, so it is weighted by the squared norm.
        """
        overlap = self._depth * (self._depth + 2) - self.footrule(permutation)
        return np.where(self._ids == query_id, -1, overlap * self._squares)

    def best(
        self, query_id: int, query: np.ndarray, rows: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``count`` of ``rows`` by inner product and their scores, excluding the query's own row."""
        rows = rows[self._ids[rows] != query_id]
        scores = np.einsum("ij,j->i", self._vectors[rows], query)
        if len(rows) > count:
            meets_cutoff = scores >= np.partition(scores, -count)[-count]
            rows = rows[meets_cutoff]
            scores = scores[meets_cutoff]
        order = np.lexsort((self._ids[rows], -scores))[:count]
        return rows[order], scores[order]

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        permutation: np.ndarray,
        count: int,
        share: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rerank the shard's top ``share`` by approximate score, including ties, and return the best ids and scores."""
        approx_scores = self.promise(query_id, permutation)
        n_candidates = min(
            len(approx_scores), max(4 * count, math.ceil(share * len(approx_scores)))
        )
        rows = np.flatnonzero(
            approx_scores >= np.partition(approx_scores, -n_candidates)[-n_candidates]
        )
        rows, scores = self.best(query_id, query, rows, count)
        return self._ids[rows], scores

    def truth(
        self, query_id: int, query: np.ndarray, permutation: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Find the exact top ``count`` neighbours by brute force.

        Returns their ids, scores, nearest pivots and the rerank ``share`` needed to retrieve each.
        """
        approx_scores = self.promise(query_id, permutation)
        rows, scores = self.best(query_id, query, np.arange(len(self._ids)), count)
        return (
            self._ids[rows],
            scores,
            self._homes[rows],
            (approx_scores >= approx_scores[rows, None]).mean(axis=1),
        )


class ShardLayout:
    """Layout of vectors ordered by nearest pivot and split into shards. A hot pivot spans several shards."""

    def __init__(self, pivots: np.ndarray, sizes: np.ndarray, shard_rows: int) -> None:
        self._pivots = pivots
        self._sizes = sizes
        self._starts = lengths_to_offsets(sizes)[:-1]
        self._shard_rows = shard_rows

    def shard_of(self, pivot_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return each vector's shard, given its nearest pivot and a hash."""
        return (
            self._starts[pivot_ids] + hashes % self._sizes[pivot_ids]
        ) // self._shard_rows

    def vectors_before(self, query: np.ndarray) -> np.ndarray:
        """Return, for each pivot, the number of vectors assigned to pivots that are nearer to the query."""
        order = np.argsort(
            -(self._pivots @ l2_normalize(query[None])[0]), kind="stable"
        )
        return lengths_to_offsets(self._sizes[order])[order.argsort()]

    def shards_near(self, query: np.ndarray, scan_budget: int) -> np.ndarray:
        """Return the shards of the query's nearest pivots, taking enough pivots to exceed ``scan_budget`` vectors."""
        probed_pivots = np.flatnonzero(
            (self.vectors_before(query) <= scan_budget) & (self._sizes > 0)
        )
        first_shards, last_shards = (
            self.shard_of(probed_pivots, np.array(position)) for position in (0, -1)
        )
        return np.unique(concat_ranges(first_shards, last_shards - first_shards + 1))
