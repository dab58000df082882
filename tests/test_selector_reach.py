"""Test that extraction prefilters samples by selector before any shuffle, without changing the results."""

import re

import pytest

from daymark.operators import extraction, selectors
from daymark.plans.extract_series import extract_series
from tests.builders import (
    NOW,
    at,
    entry,
    make_df,
    sample,
    make_selector_run,
    collect_tuples,
)

STORED_SAMPLES = [
    sample(ts, 1, job=job)
    for job in ("shop", "bank", "farm")
    for ts in ("03-02", "03-18 07:00", "03-18 07:30")
]


def _collect_series_points(spark, samples, resume_times):
    rows = [
        (run_id, "hourly", selector, at(start))
        for run_id, (selector, start) in enumerate(resume_times.items())
    ]
    runs_df = make_df(
        spark,
        "run_id bigint, job_id string, selection_value string, resume_from timestamp",
        rows,
    )
    series_df = extraction.extract_selector_series(
        make_df(spark, "store_samples", samples),
        selectors.parse_selectors(runs_df),
        NOW,
    )
    return collect_tuples(
        series_df.selectExpr("run_id", "job", "metric_name", "labels", "inline(points)")
    )


def test_lagging_selector_joins_only_its_own_historical_samples(spark, monkeypatch):
    join_input_rows = []
    join_lookup = extraction.join_lookup

    def join_spy(df, *args, **kwargs):
        join_input_rows.extend(collect_tuples(df, "ts"))
        return join_lookup(df, *args, **kwargs)

    monkeypatch.setattr(extraction, "join_lookup", join_spy)
    assert (
        len(
            _collect_series_points(
                spark,
                STORED_SAMPLES,
                {'{job="shop"}': "03-01", '{job="bank"}': "03-18 08:00"},
            )
        )
        == 4
    )
    assert join_input_rows == [
        (at(ts),) for ts in ("03-02", "03-18 07:00", "03-18 07:30", "03-18 07:30")
    ]


@pytest.mark.parametrize(
    "limits", [{}, {"_SUMMARY_BUCKETS": 2}, {"_SUMMARY_SHAPES": 1}]
)
def test_prefilter_preserves_results_for_edge_case_samples(
    spark, monkeypatch, many_partitions, limits
):
    samples = STORED_SAMPLES * 2 + [
        sample("03-03", 2, None, job="shop"),
        sample("03-03", 3, "stock"),
        sample("03-04", 4, "fees"),
    ]
    samples += [
        ("stock", None, at("03-06"), 5.0),
        ("stock", [("job", None)], at("03-06"), None),
    ]
    samples += [
        ("sales", [("job", "shop")], None, 6.0),
        sample("03-03", 7, "stock", job="farm", __name__="other"),
    ]
    resume_times = {
        '{job=~"sh.*|bank"}': "03-01",
        "stock": "03-03",
        '{job=""}': "03-05",
    }
    resume_times |= {'{job=~".*m"}': "03-18", "{": "03-01"}
    for name, value in limits.items():
        monkeypatch.setattr(selectors, name, value)
    filtered = _collect_series_points(spark, samples, resume_times)
    monkeypatch.setattr(extraction, "within_reach", lambda df, *_: df)
    assert filtered == _collect_series_points(spark, samples, resume_times) and {
        point[0] for point in filtered
    } == {0, 1, 2, 3}


def test_existing_points_join_is_salted_but_name_lookup_is_not(
    job_context, many_partitions
):
    context = job_context(
        store_samples=[
            sample(ts, 7, job="shop") for ts in ("03-18 07:30", "03-18 08:30")
        ]
        * 2,
        selector_runs=[make_selector_run(1, "sales", "03-18 08:00")],
        metric_catalog=[entry(1, 1), entry(1, 2)],
        metric_points=[(1, 2, NOW, 1.0, 1)],
    )
    result_df = extract_series(context).rows
    assert sorted((row.job, row.replaced) for row in result_df.collect()) == [
        ("shop", False),
        ("shop", True),
    ]
    max_salts = re.findall(
        r"explode\(sequence\(0, (\d+)",
        result_df._jdf.queryExecution().analyzed().toString(),
    )
    assert max_salts == ["7", "0"]
