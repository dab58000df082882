"""Tests for embedding deduplication, validated against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from daymark.llm import queries
from daymark.llm.binary_codes import (
    fit_binary_encoder,
    hamming_distance,
    learn_rotation,
)
from daymark.llm.embedding_duplicates import find_embedding_duplicate_groups
from daymark.llm.vectors import l2_normalize
from tests.llm.corpus import (
    EDGE_CASE_VECTORS,
    embeddings,
    reference_connected_components,
    with_extra_columns,
)


def build_adjacency_matrix(vectors, labels):
    normalized = l2_normalize(vectors.astype(np.float32).astype(float))
    return (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )


def test_learned_rotation_balances_bits_and_reduces_quantization_loss():
    rng = np.random.default_rng(0)
    centred = rng.normal(size=(2000, 16)) * np.geomspace(1, 0.05, 16)
    untrained, learned = (
        learn_rotation(centred, np.random.default_rng(1), steps) for steps in (0, 15)
    )
    assert learned.T @ learned == pytest.approx(np.eye(16), abs=1e-9)
    assert np.abs(centred @ learned).sum() > np.abs(centred @ untrained).sum()
    assert (centred @ learned > 0).mean(axis=0) == pytest.approx(0.5, abs=0.05)


@pytest.mark.parametrize(
    ("dimension", "offset"), [(3, 0), (64, 0), (64, 2.5), (200, 0)]
)
def test_pairs_at_threshold_share_lsh_key_across_distributions(dimension, offset):
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.normal(size=(1500, dimension)) + offset)
    perturbed = l2_normalize(
        vectors + rng.normal(size=vectors.shape) * 0.38 / np.sqrt(dimension)
    )
    encoder = fit_binary_encoder(vectors[:500], 1500, 0.93, 0.995)
    shares_key = (encoder.keys(vectors) == encoder.keys(perturbed)).any(axis=1)
    assert shares_key[(vectors * perturbed).sum(axis=1) >= 0.93].mean() > 0.98


@pytest.mark.parametrize(
    ("rows", "most_tables"), [(50_000, 25), (10**6, 40), (10**8, 100)]
)
def test_encoder_has_high_recall_and_low_false_positive_rate_with_few_tables(
    rows, most_tables
):
    rng = np.random.default_rng(6)
    vectors, orthogonal, sample = (
        l2_normalize(rng.normal(size=(4000, 64))) for _ in range(3)
    )
    orthogonal = l2_normalize(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    encoder = fit_binary_encoder(sample, rows, 0.93, 0.995)
    codes, similar_codes, random_codes = map(
        encoder.codes,
        (vectors, 0.93 * vectors + np.sqrt(1 - 0.93**2) * orthogonal, sample),
    )
    keys = np.s_[:, : encoder.tables]
    suffix = np.s_[:, encoder.tables :]
    within_radius = (
        hamming_distance(codes[suffix], similar_codes[suffix]) <= encoder.suffix_radius
    ) & (hamming_distance(codes, similar_codes) <= encoder.radius)
    assert (
        encoder.tables <= most_tables
        and (within_radius & (codes == similar_codes)[keys].any(axis=1)).mean() > 0.99
    )
    assert (
        hamming_distance(codes[suffix], random_codes[suffix]) <= encoder.suffix_radius
    ).mean() < 0.001


def test_link_counts_are_exact_in_dense_clusters_and_recall_is_high_near_threshold(
    spark,
):
    rng = np.random.default_rng(3)
    scattered = rng.normal(size=(400, 64))
    centroid = rng.normal(size=64)
    cluster = np.vstack(
        [centroid + 0.05 * rng.normal(size=(200, 64)), np.tile(centroid, (200, 1))]
    )
    vectors = np.vstack(
        [cluster, scattered, scattered + 0.38 * rng.normal(size=scattered.shape)]
    )
    labels = np.arange(len(vectors)) % 2
    adjacency = build_adjacency_matrix(vectors, labels)
    df = embeddings(spark, vectors, labels)
    rows = (
        find_embedding_duplicate_groups(df, scope_column="label", block_vectors=40)
        .orderBy("vec_id")
        .collect()
    )
    link_counts = np.array([row.n_links for row in rows])
    component_ids = reference_connected_components(
        range(len(rows)), np.argwhere(adjacency)
    )
    assert (link_counts[:400] == 199).all() and (
        link_counts <= adjacency.sum(axis=1)
    ).all()
    assert 300 < 0.98 * adjacency[400:].sum() <= link_counts[400:].sum() < 780
    assert all(
        row.component_id == (component_ids[row.vec_id] if row.n_links else row.vec_id)
        for row in rows
    )
    assert all(row.kept == (row.component_id == row.vec_id) for row in rows)


def test_handles_edge_cases_duplicate_rows_and_column_name_collisions(spark):
    ones = [1.0] * 64
    edge_cases = EDGE_CASE_VECTORS * 2
    vectors = [
        ones,
        ones,
        [1e30] * 64,
        [1e-30] * 64,
        [-1.0] * 64,
        ones,
        ones,
        ones,
        ones,
        *edge_cases,
    ]
    labels = [1, 1, 1, 1, 1, 2, None, None, 1, *[1] * len(edge_cases)]
    ids = [5, 5, 3, 7, 8, 9, 10, 11, None, *range(20, 34)]
    df = with_extra_columns(
        embeddings(spark, vectors, labels, ids),
        "id vector scope code n_links component_id kept",
    )
    expected = [(vec_id, 3, 3, vec_id == 3) for vec_id in ids[:4]] + [
        (vec_id, 0, vec_id, True) for vec_id in ids[4:]
    ]
    # The two identical 3-dimensional vectors match each other, but no vector of a higher dimension.
    expected = [
        (row[0], 1, 26, row[0] == 26) if row[0] in (26, 33) else row for row in expected
    ]
    actual = find_embedding_duplicate_groups(df, scope_column="label").collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert list(
        map(tuple, find_embedding_duplicate_groups(embeddings(spark, [None])).collect())
    ) == [(0, 0, 0, True)]
    assert find_embedding_duplicate_groups(embeddings(spark, [])).collect() == []


def test_vectors_with_same_id_are_matched_independently(spark):
    rng = np.random.default_rng(4)
    first, second, unique = rng.normal(size=(3, 64))
    vectors = [first, 2 * first, second, unique, 2 * second, first]
    df = embeddings(spark, vectors, labels=[0, 0, 0, 0, 0, 1], ids=[-1, 5, 5, 5, 7, 7])
    assert sorted(
        map(tuple, find_embedding_duplicate_groups(df, scope_column="label").collect())
    ) == [
        (-1, 1, -1, True),
        (5, 0, 5, True),
        (5, 1, -1, False),
        (5, 1, 5, True),
        (7, 0, 7, True),
        (7, 1, 5, False),
    ]


def test_vectors_match_within_same_dimension_and_threshold_is_inclusive(spark):
    df = embeddings(
        spark, [[1, 0, 0, 0], [1, 1, 1, 1], [-1, 1, 1, -1], [1, 2, 3], [2, 4, 6]]
    )
    actual = (
        find_embedding_duplicate_groups(df, threshold=0.5).orderBy("vec_id").collect()
    )
    assert [(row.n_links, row.component_id) for row in actual] == [
        (1, 0),
        (1, 0),
        (0, 2),
        (1, 3),
        (1, 3),
    ]


def test_query_matches_brute_force_on_sample_data_with_near_duplicates(
    spark, sample_folder, tmp_path
):
    table = pq.read_table(f"{sample_folder}/embeddings.parquet")
    vectors = np.array(table["embedding"].to_pylist())
    labels = table["label"].to_numpy()
    # The sample data has almost no similar pairs, so add synthetic near-duplicates, half with a different label.
    near_duplicates = vectors[:100] + np.random.default_rng(5).normal(
        0, 0.2 * vectors.std(), vectors[:100].shape
    )
    vectors = np.vstack([vectors, near_duplicates])
    labels = np.concatenate([labels, labels[:100] + np.arange(100) % 2])
    embeddings(spark, vectors, labels).write.parquet(f"{tmp_path}/embeddings.parquet")
    adjacency = build_adjacency_matrix(vectors, labels)
    component_ids = reference_connected_components(
        range(len(adjacency)), np.argwhere(adjacency)
    )
    expected = [
        (vec_id, n_links, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, n_links in enumerate(adjacency.sum(axis=1))
    ]
    assert (
        adjacency.sum() >= 100
        and sorted(queries.embedding_duplicates(spark, str(tmp_path)).collect())
        == expected
    )
