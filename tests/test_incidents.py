"""Tests for incident days, on which several of a job's series have outliers. The injected spikes are synthetic."""

import math
from collections import Counter
from datetime import date

import pytest

from daymark.operators.outliers import detect_incident_days
from tests.builders import make_df

HISTORIES_SCHEMA = (
    "job_idx bigint, metric_id bigint, days array<int>, values array<double>"
)


def _series(job_idx, metric_id, spikes, days=range(100)):
    """Build a history row with the given spikes. Other values alternate 10 and 12, giving IQR fences of 7 and 15."""
    return (
        job_idx,
        metric_id,
        list(days),
        [float(spikes.get(day, 10 + day % 2 * 2)) for day in days],
    )


def test_detects_same_day_outliers_as_incident_and_ignores_isolated_outliers(spark):
    histories = [
        _series(1, 1, {41: 20}),
        _series(1, 2, {41: -30, 60: 0}),
        _series(1, 3, {41: 40}),
        _series(1, 4, {71: 99}),
        _series(1, 5, {}),
        _series(1, 6, {81: 99}, days=range(50, 100)),
        _series(2, 1, {41: 20}),
        _series(3, 1, {41: 20}, days=range(5000)),
    ]
    expected_probability = math.exp(2.95) / 60**3
    assert [
        tuple(row)
        for row in detect_incident_days(
            make_df(spark, HISTORIES_SCHEMA, histories)
        ).collect()
    ] == [
        (
            1,
            date(1970, 2, 11),
            3,
            2,
            2,
            pytest.approx(0.05),
            pytest.approx(expected_probability),
        )
    ]


def test_background_outliers_in_large_job_are_not_incidents(spark):
    histories = [
        _series(
            1, metric_id, {metric_id % 100: 99} | ({7: 50} if metric_id < 30 else {})
        )
        for metric_id in range(300)
    ]
    incidents_df = detect_incident_days(
        make_df(spark, HISTORIES_SCHEMA, histories)
    ).select("day", "outliers", "furthest_metric_id")
    assert [tuple(row) for row in incidents_df.collect()] == [
        (date(1970, 1, 8), 32, 107)
    ]
    assert detect_incident_days(make_df(spark, HISTORIES_SCHEMA, [])).collect() == []


@pytest.mark.parametrize("data", ["medium", "odd"])
def test_incident_outlier_counts_match_outlier_days(result_of, data):
    outlier_counts = Counter(
        (row["job_idx"], row["day"])
        for row in result_of("outlier_days", data).to_pylist()
    )
    rows = result_of("outlier_incidents", data).to_pylist()
    assert rows or data == "odd"
    assert all(
        row["outliers"] == outlier_counts[row["job_idx"], row["day"]] for row in rows
    )
