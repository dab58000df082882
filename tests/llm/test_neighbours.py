"""Tests for nearest neighbour search, validated against brute-force pairwise inner products."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from daymark.llm import queries
from daymark.llm.neighbours import IndexSettings, PermutationIndex, nearest_neighbours
from daymark.llm.permutations import InvertedFiles, choose_pivots, nearest_pivots
from tests.llm.corpus import EDGE_CASE_VECTORS, embeddings, with_extra_columns


def compute_recall(neighbours_df, vectors):
    """Validate scores and ranks, then return recall@20. Assumes every 20th vector was used as a query."""
    vectors, rows = (
        vectors.astype(np.float32).astype(float),
        neighbours_df.orderBy("query_id", "rank").collect(),
    )
    assert [(row.query_id, row.rank) for row in rows] == [
        (q, r + 1) for q in range(0, len(vectors), 20) for r in range(20)
    ]
    scores = vectors @ vectors.T - np.diag(np.full(len(vectors), np.inf))
    assert [row.score for row in rows] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in rows], rel=1e-12
    )
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    return np.mean(
        [row.vec_id in np.argsort(-scores[row.query_id])[:20] for row in rows]
    )


def test_inverted_files_compute_footrule_distance():
    vectors = np.random.default_rng(0).normal(size=(60, 8))
    permutations = nearest_pivots(vectors, choose_pivots(vectors, 20), 5)
    ranks = np.full((60, 20), 5)
    np.put_along_axis(ranks, permutations.astype(int), np.arange(5), axis=1)
    inverted_files = InvertedFiles(np.arange(60), vectors, permutations, 20)
    assert (
        inverted_files.footrule(permutations[7]).tolist()
        == np.abs(ranks - ranks[7]).sum(axis=1).tolist()
    )


@pytest.mark.parametrize("spread_of_lengths", [0, 1])
def test_recall_across_multiple_shards_and_blocks(spark, spread_of_lengths):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 64)) * rng.lognormal(
        0, spread_of_lengths, (4000, 1)
    )
    df = embeddings(spark, vectors)
    settings = IndexSettings(shard_rows=1500, block_queries=80)
    assert (
        compute_recall(
            nearest_neighbours(df, df.filter(col("vec_id") % 20 == 0), 20, settings),
            vectors,
        )
        > 0.95
    )


def test_queries_on_clustered_data_probe_few_shards_as_index_grows(spark):
    rng = np.random.default_rng(3)
    settings = IndexSettings(shard_rows=100)
    probe_counts = []
    for size in (1000, 5000):
        vectors = rng.permutation(
            rng.normal(size=(size // 50, 64)).repeat(50, axis=0)
            + rng.normal(0, 0.4, (size, 64))
        )
        df = embeddings(spark, vectors)
        vectors_df = df.selectExpr("vec_id AS id", "embedding AS vector")
        index = PermutationIndex(vectors_df, size, settings)
        queries_df = vectors_df.filter("id % 20 = 0")
        probe_counts.append(
            index.visits(
                queries_df, index.effort(queries_df, size // 20, 20)[0]
            ).count()
        )
    assert probe_counts[1] < 10 * probe_counts[0] and probe_counts[1] < 0.3 * 250 * 50
    assert (
        compute_recall(
            nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 20, settings), vectors
        )
        > 0.95
    )


def test_ties_among_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors = [*np.random.default_rng(2).normal(size=(200, 64)), *[[2.0] * 64] * 400]
    df = embeddings(spark, vectors)
    neighbours_df = nearest_neighbours(
        df, df.filter("vec_id = 202"), 4, IndexSettings(shard_rows=250)
    ).orderBy("rank")
    assert [(row.vec_id, row.score) for row in neighbours_df.collect()] == [
        (200, 256),
        (201, 256),
        (203, 256),
        (204, 256),
    ]


def test_handles_edge_cases_duplicate_rows_and_column_name_collisions(spark):
    vectors = [
        [1.0] * 64,
        [-1.0] * 64,
        [0.5] * 64,
        [0.5] * 64,
        [9.0] * 64,
        *EDGE_CASE_VECTORS,
    ]
    df = embeddings(spark, vectors, ids=[0, 1, 2, 2, None, *range(10, 17)])
    df = with_extra_columns(df, "id vector shard block score rank query_id position")
    assert sorted(map(tuple, nearest_neighbours(df, df).collect())) == [
        (0, 1, 2, 32),
        (0, 2, 1, -64),
        (1, 1, 2, -32),
        (1, 2, 0, -64),
        (2, 1, 0, 32),
        (2, 2, 1, -32),
    ]
    single_row_df = df.filter("vec_id = 0")
    for vectors_df, queries_df in (
        (df, df.limit(0)),
        (df.limit(0), df),
        (single_row_df, single_row_df),
    ):
        neighbours_df = nearest_neighbours(vectors_df, queries_df)
        assert (
            neighbours_df.columns == ["query_id", "rank", "vec_id", "score"]
            and neighbours_df.collect() == []
        )


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    df = embeddings(spark, [[1.0] * 8, [2.0] * 8, [3.0] * 8, [1.0, 2.0], [3.0, 4.0]])
    neighbours_df = nearest_neighbours(df, df.filter("vec_id IN (0, 3)"))
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 2, 24),
        (0, 2, 1, 16),
        (3, 1, 4, 11),
    ]


def test_queries_on_sample_embeddings(spark, sample_folder):
    table = pq.read_table(f"{sample_folder}/embeddings.parquet").sort_by("vec_id")
    assert (
        compute_recall(
            queries.neighbour_search(spark, sample_folder),
            np.array(table["embedding"].to_pylist()),
        )
        > 0.93
    )
    assert queries.embedding_duplicates(spark, sample_folder).count() == len(table)
