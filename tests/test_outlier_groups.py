"""Test correlated pair detection and outlier clustering against brute-force reference implementations."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from daymark.operators.clustering import cluster_by_outliers
from daymark.operators.cooccurrence import find_correlated_pairs
from tests.builders import make_df, collect_tuples

JOB_DAYS = 97


def _generate_day_sets(count, seed, quiet=0):
    """Generate outlier day sets of widely varying size from a few shared incidents.

    Every third set duplicates the first, and the last `quiet` sets are empty.
    """
    rng = np.random.default_rng(seed)
    incidents = [
        rng.choice(JOB_DAYS, size, replace=False) for size in (1, 3, 6, 12, 20, 30)
    ]
    day_sets = []
    for i in range(count - quiet):
        incident = incidents[rng.integers(len(incidents))]
        days = {
            *incident[rng.random(len(incident)) < 0.7],
            *rng.choice(JOB_DAYS, rng.integers(1, 6)),
        }
        day_sets.append(day_sets[0] if i % 3 == 2 else sorted(map(int, days)))
    return day_sets + [[]] * quiet


def _create_input_dfs(spark, jobs, job_days=JOB_DAYS):
    rows = [
        (job, metric_id, days)
        for job, day_sets in jobs.items()
        for metric_id, days in enumerate(day_sets)
    ]
    day_counts_df = make_df(
        spark, "job_idx bigint, job_days bigint", [(job, job_days) for job in jobs]
    )
    return (
        make_df(spark, "job_idx bigint, metric_id bigint, days array<int>", rows),
        day_counts_df,
    )


def _phi_coefficient(days_a, days_b):
    a = len(days_a)
    b = len(days_b)
    overlap = len({*days_a} & {*days_b})
    return (
        (JOB_DAYS * overlap - a * b) / (a * (JOB_DAYS - a) * b * (JOB_DAYS - b)) ** 0.5
        if a and b
        else 0.0
    )


@pytest.mark.parametrize(
    ("threshold", "tile"), [(0.5, 500), (0.5, 7), (0.2, 20), (1.0, 7)]
)
def test_correlated_pairs_match_brute_force(spark, many_partitions, threshold, tile):
    jobs = {
        1: _generate_day_sets(150, 1, quiet=5),
        2: _generate_day_sets(30, 2),
        3: [[4], [4, 5, 6], [4, 5, 6, 7]],
    }
    expected = [
        (
            job,
            a,
            b,
            len(day_sets[a]),
            len(day_sets[b]),
            len({*day_sets[a]} & {*day_sets[b]}),
            pytest.approx(_phi_coefficient(day_sets[a], day_sets[b])),
        )
        for job, day_sets in jobs.items()
        for a, b in combinations(range(len(day_sets)), 2)
        if _phi_coefficient(day_sets[a], day_sets[b]) >= threshold
    ]
    assert (
        collect_tuples(
            find_correlated_pairs(*_create_input_dfs(spark, jobs), threshold, tile)
        )
        == expected
    )


def _assert_average_linkage(day_sets, labels):
    """Replay average-linkage merges, asserting that each step has a closest pair within one of the given clusters."""
    distances = np.array(
        [
            [1 - abs(_phi_coefficient(days_a, days_b)) for days_b in day_sets]
            for days_a in day_sets
        ]
    )
    clusters = [[i] for i in range(len(day_sets))]
    while len(clusters) > len(set(labels)):
        mean_distances = {
            pair: distances[np.ix_(*map(clusters.__getitem__, pair))].mean()
            for pair in combinations(range(len(clusters)), 2)
        }
        same_label_pairs = [
            (a, b)
            for a, b in mean_distances
            if labels[clusters[a][0]] == labels[clusters[b][0]]
        ]
        a, b = min(same_label_pairs, key=mean_distances.get)
        assert mean_distances[a, b] <= min(mean_distances.values()) + 1e-9
        clusters[a] += clusters.pop(b)


@pytest.mark.parametrize("block_cells", [4_000_000, 256])
def test_clusters_match_average_linkage(spark, block_cells):
    """The small block size forces multiple blocks and passes for the first two jobs."""
    jobs = {
        1: _generate_day_sets(50, 3),
        2: _generate_day_sets(36, 4, quiet=2),
        3: _generate_day_sets(40, 5, quiet=9),
        4: _generate_day_sets(7, 6, quiet=1),
    }
    jobs |= {5: [[1, 2]] * 12, 6: [[1], [], [2]], 7: [[]] * 11 + [[3]]}
    skipped_jobs = {8: [[1]], 9: [[], []]}
    clusters_pdf = cluster_by_outliers(
        *_create_input_dfs(spark, jobs | skipped_jobs), block_cells=block_cells
    ).toPandas()
    assert set(clusters_pdf["job_idx"]) == set(jobs)
    for job, group in clusters_pdf.sort_values("metric_id").groupby("job_idx"):
        day_sets, labels = jobs[job], list(group["cluster_id"])
        assert list(group["outliers"]) == [len(days) for days in day_sets]
        assert (
            set(group["clusters"]) == {len(set(labels))} == {min(5, len(day_sets) // 2)}
        )
        assert labels == [labels.index(label) for label in labels]
        assert list(group["cluster_size"]) == [
            Counter(labels)[label] for label in labels
        ]
        _assert_average_linkage(day_sets, labels)


def test_clusters_are_independent_of_block_size_without_ties(spark):
    """Large sets of distinct sizes make tied distances, and so arbitrary tie-breaking, very unlikely."""
    rng = np.random.default_rng(8)
    day_sets = [
        sorted(map(int, rng.choice(5000, size, replace=False)))
        for size in range(200, 800, 2)
    ]
    inputs = _create_input_dfs(spark, {1: day_sets}, job_days=5000)
    assert collect_tuples(
        cluster_by_outliers(*inputs, block_cells=120**2)
    ) == collect_tuples(cluster_by_outliers(*inputs))


def test_cluster_outlier_counts_match_outlier_days(result_of):
    day_counts = Counter(
        (row["job_idx"], row["metric_id"])
        for row in result_of("outlier_days", "small").to_pylist()
    )
    rows = result_of("outlier_clusters", "small").to_pylist()
    assert rows and all(
        row["outliers"] == day_counts[row["job_idx"], row["metric_id"]] for row in rows
    )


def test_cluster_summary_aggregates_members(result_of):
    members_pdf = (
        result_of("outlier_clusters", "odd")
        .to_pandas()
        .sort_values("metric_id")
        .set_index("metric_id")
    )
    expected = [
        (*key, len(outliers), (outliers > 0).sum(), outliers.sum(), outliers.idxmax())
        for key, outliers in members_pdf.groupby(["job_idx", "cluster_id"])["outliers"]
    ]
    assert (
        sorted(
            tuple(row.values())
            for row in result_of("outlier_cluster_summary", "odd").to_pylist()
        )
        == expected
    )
