"""Test missing series counts by date, by job and in total, including resubmissions and jobs with no data."""

from datetime import date

from daymark.operators.completeness import EXPECTED_METRIC
from daymark.plans.report import report_shortfall
from tests.builders import sample, collect_tuples


def test_shortfall_rollup_matches_hand_computed_values(job_context):
    expected_counts = {"shop": 2, "mute": 1.5, "off": 0}
    samples = [
        sample("03-01", count, EXPECTED_METRIC, job=job)
        for job, count in expected_counts.items()
    ]
    samples += [
        sample("03-17", job="shop", biz_date=day)
        for day in ("16/03/2026", "16/3/2026", "17/03/2026", "soon")
    ]
    samples += [
        sample("03-17", 1, "refunds", job="shop", biz_date="17/03/2026"),
        sample("03-17", biz_date="soon"),
    ]
    result = report_shortfall(job_context(store_samples=samples), lookback_days=3)
    monday = date(2026, 3, 16)
    tuesday = date(2026, 3, 17)
    assert collect_tuples(result.rows) == [
        ("date", None, None, 1, 1, 0, 0, 0),
        ("date", "mute", monday, 0, 0, 1, 1, 1.5),
        ("date", "mute", tuesday, 0, 0, 1, 1, 1.5),
        ("date", "shop", None, 1, 1, 0, 0, 0),
        ("date", "shop", monday, 2, 1, 1, 1, 1),
        ("date", "shop", tuesday, 2, 2, 1, 0, 0),
        ("job", None, None, 1, 1, 0, 0, 0),
        ("job", "mute", None, 0, 0, 2, 2, 3),
        ("job", "shop", None, 5, 2, 2, 1, 1),
        ("total", None, None, 6, 3, 4, 3, 4),
    ]


def test_empty_store_returns_zero_total_row(job_context):
    assert collect_tuples(report_shortfall(job_context(store_samples=[])).rows) == [
        ("total", None, None, 0, 0, 0, 0, 0)
    ]
