"""Tests that ingest timestamps values within their business day and reruns without duplicates or data loss."""

from datetime import date

import pytest

from daymark.clock import DAY
from daymark.operators import submissions
from daymark.plans import ingest
from daymark.sources.write_requests import requests_to_submissions
from tests.builders import (
    NOW,
    at,
    make_df,
    ms,
    make_line_rows,
    make_request,
    make_request_series,
    collect_tuples,
)

DAY_LABELS = {"job": "shop", "biz_date": "10/03/2026"}
FIRST_REQUEST = make_request(
    1,
    make_request_series((1.0, ms("03-11")), **DAY_LABELS),
    make_request_series((9.0, ms("03-11")), job="shop"),
)


def fail(*_):
    raise OSError("made-up failure")


@pytest.mark.parametrize(
    ("submitted", "staleness_days", "placed"),
    [
        ("05-01", 365, "05-01"),
        ("2027-05-01", 365, "05-02"),
        ("2027-05-01", 0, "05-02"),
        ("05-16", 30, "05-01 12:00"),
        ("05-31 00:00:00.001", 30, None),
        ("04-30 23:59:59.999", 365, None),
    ],
)
def test_staleness_window_is_scaled_to_business_day(
    spark, submitted, staleness_days, placed
):
    requests_df = make_df(
        spark,
        "write_requests",
        [
            make_request(
                1,
                make_request_series(
                    (1.0, ms(submitted)), job="shop", biz_date="1/5/2026"
                ),
            )
        ],
    )
    validated_df = submissions.validate(
        requests_to_submissions(requests_df), staleness_days
    )
    assert collect_tuples(validated_df, "metric_ms", "reason") == [
        (ms(placed), None) if placed else (None, "out of allowed window")
    ]


def test_incremental_load_ingests_only_new_requests(job_context):
    first_run = ingest.ingest_requests(job_context(write_requests=[FIRST_REQUEST]))
    assert first_run.counters() == {
        "accepted": 1,
        "rejected": 1,
        "forwarded": True,
        "status": "partial_success",
    }

    correction = make_request_series(
        (2.0, ms("03-12")), (0.0, ms("03-10")), job="shop", biz_date="10/3/2026"
    )
    context = job_context(
        NOW + DAY,
        write_requests=[
            make_request(
                2,
                correction,
                make_request_series((5.0, ms("03-11")), name="a", **DAY_LABELS),
            )
        ],
    )
    second_run = ingest.ingest_requests(context)
    assert collect_tuples(
        second_run.rows,
        "metric_name",
        "value",
        "accepted_samples",
        "created_at",
        "updated_at",
    ) == [
        ("a", 5.0, 1, NOW + DAY, NOW + DAY),
        ("sales", 2.0, 3, NOW, NOW + DAY),
    ]
    assert collect_tuples(
        context.warehouse.read(ingest.SERIES_DICTIONARY),
        "metric_id",
        "first_seen_labels",
    ) == [
        (1, '{"__name__":"sales","biz_date":"10/03/2026","job":"shop"}'),
        (2, '{"__name__":"a","biz_date":"10/03/2026","job":"shop"}'),
    ]
    assert collect_tuples(context.warehouse.read(ingest.QUARANTINE), "reason") == [
        ("missing biz_date label",)
    ]
    assert context.warehouse.read(ingest.FORWARDED).count() == 4


def test_interrupted_load_is_fully_reprocessed(job_context, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(submissions, "submission_span", fail)
        ingest.ingest_requests(job_context(write_requests=[FIRST_REQUEST]))
    context = job_context()
    assert context.warehouse.read(ingest.QUARANTINE).isEmpty()
    assert collect_tuples(
        ingest.ingest_requests(context).rows, "value", "accepted_samples"
    ) == [(1.0, 1)]
    assert context.warehouse.read(ingest.QUARANTINE).count() == 1


def test_failed_forwarding_keeps_ingested_rows_and_is_retried(job_context, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(submissions, "forward_lines", fail)
        result = ingest.ingest_requests(job_context(write_requests=[FIRST_REQUEST]))
    assert not result.counters()["forwarded"] and collect_tuples(
        result.rows, "value"
    ) == [(1.0,)]

    context = job_context()
    assert ingest.ingest_requests(context).counters()["accepted"] == 0
    expected_line = (
        f'sales{{__name__="sales",job="shop"}} 1.0 {ms("03-10") + 86_400_000 // 365}'
    )
    assert collect_tuples(context.warehouse.read(ingest.FORWARDED)) == [
        (expected_line,)
    ]


def test_invalid_lines_are_quarantined_with_reason(job_context):
    lines = [
        'sales{job="shop",biz_date="18/03/2026"} 4',
        "sales{job=",
        "sales 1",
        "# a comment",
    ]
    context = job_context(exposition_lines=make_line_rows(lines))
    assert collect_tuples(
        ingest.ingest_lines(context).rows,
        "biz_date",
        "value",
        "submission_ts",
        "metric_ts",
    ) == [(date(2026, 3, 18), 4.0, NOW, at("03-18 00:01:28.767"))]
    assert collect_tuples(
        context.warehouse.read(ingest.QUARANTINE),
        "request_id",
        "reason",
        "malformed_line",
    ) == [
        (2, "malformed line", "sales{job="),
        (3, "missing job label", None),
    ]


@pytest.mark.parametrize("data", ["small", "odd"])
def test_forwarded_lines_contain_series_value_and_timestamp(result_of, data):
    for row in result_of("ingest_forward_lines", data).to_pylist():
        series, value, timestamp = row["line"].rsplit(" ", 2)
        assert (series, repr(float(value)), int(timestamp)) == (
            row["series_text"],
            repr(row["value"]),
            row["timestamp_ms"],
        )
        assert "\n" not in row["line"]
