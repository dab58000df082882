"""Tests that the converter, extractor and collector jobs resume from their watermarks."""

from datetime import date
from decimal import Decimal

import pytest

from daymark.clock import HOUR
from daymark.operators.collection import CollectionPolicy, build_fetch_plan
from daymark.plans import extract_days as day_job
from daymark.plans import extract_series as series_job
from daymark.plans.collect import (
    COLLECTED,
    COLLECTED_LINES,
    FEED_DAYS,
    FEED_REPORTS,
    collect_feeds,
)
from daymark.plans.context import WATERMARKS
from daymark.plans.convert import convert_exports
from tests.builders import (
    NAN,
    NOW,
    at,
    entry,
    make_export_line,
    make_feed_response,
    make_df,
    make_extraction_log_row,
    ms,
    make_line_rows,
    sample,
    make_selector_run,
    collect_tuples,
)


def fail(*_):
    raise OSError("made-up failure")


def test_converter_advances_watermarks_and_is_idempotent(job_context):
    labels = {"job": "shop", "biz_date": "17/03/2026"}
    lines = [
        make_export_line((1, ms("03-17 20:00")), unit="a", **labels),
        make_export_line((2, ms("03-17 19:00")), unit="b", **labels),
    ]
    lines += [
        '{"metric":',
        make_export_line((3, ms("03-17")), job="shop", biz_date="today"),
    ]
    lines += [make_export_line((4, ms("03-17")), job="bank", biz_date="17/03/2026")]
    context = job_context(export_lines=make_line_rows(lines), store_samples=[])
    first_run = convert_exports(context, jobs=["shop"])
    assert collect_tuples(first_run.rows, "ts", "job", "value") == [
        (at("03-17 00:00:00"), "shop_converted", 2.0),
        (at("03-17 00:00:01"), "shop_converted", 1.0),
    ]
    assert first_run.counters() == {
        "bad_lines": 1,
        "failed_count": 1,
        "metrics_converted": 2,
        "stalled_jobs": 0,
        "status": "partial_success",
    }
    assert collect_tuples(
        context.warehouse.read(WATERMARKS), "metric_name", "value"
    ) == [
        ("converter_day_wm", ms("03-17 00:00:01") / 1000),
        ("converter_source_wm", ms("03-17 20:00")),
    ]

    assert convert_exports(job_context(), jobs=["shop"]).rows.isEmpty()
    correction = make_line_rows(
        [make_export_line((5, ms("03-18")), unit="b", **labels)], first=10
    )
    correction_run = convert_exports(
        job_context(NOW + HOUR, export_lines=correction), jobs=["shop"]
    )
    assert collect_tuples(correction_run.rows, "ts", "value") == [
        (at("03-17 00:00:02"), 5.0)
    ]


def test_converter_reports_jobs_stalled_by_future_watermark(job_context):
    watermarks = {
        "shop": ms("03-17"),
        "bank": 1000 * ms("03-17"),
        "mill": 1e30,
        "unasked": 1e30,
    }
    lines = [
        make_export_line((1, ms("03-17 20:00")), job=job, biz_date="17/03/2026")
        for job in watermarks
    ]
    samples = [
        sample("03-17", watermark, "converter_source_wm", job=job)
        for job, watermark in watermarks.items()
    ]
    context = job_context(export_lines=make_line_rows(lines), store_samples=samples)
    result = convert_exports(context, jobs=["shop", "bank", "mill"])
    assert collect_tuples(result.rows, "job", "value") == [("shop_converted", 1.0)]
    assert result.counters()["stalled_jobs"] == 2


def _make_audit_sample(ts, value, day, auid="A"):
    return sample(ts, value, job="shop", biz_date=f"{day}/03/2026", auid=auid)


def test_day_extractor_reprocesses_only_stale_days(job_context):
    samples = [
        _make_audit_sample("03-16 20:00", 1.000000005, 16),
        _make_audit_sample("03-13 20:00", 2, 13),
    ]
    samples += [
        _make_audit_sample("03-17 20:00", 3, 17),
        _make_audit_sample("03-17 20:00", NAN, 17, "B"),
    ]
    context = job_context(
        store_samples=samples,
        extraction_log=[
            make_extraction_log_row("shop", "03-13", "03-14", "03-13 20:00")
        ],
    )
    first_run = day_job.extract_days(context)
    assert collect_tuples(first_run.rows, "biz_date", "value") == [
        (date(2026, 3, 16), Decimal("1.00000001"))
    ]
    assert first_run.counters() == {
        "days_extracted": 1,
        "days_failed": 1,
        "metrics_saved_count": 1,
        "status": "partial_success",
    }

    context = job_context(
        NOW + HOUR, store_samples=[_make_audit_sample("03-18 09:30", 4, 17, "B")]
    )
    assert collect_tuples(day_job.extract_days(context).rows, "auid", "value") == [
        ("A", 3),
        ("B", 4),
    ]
    assert (
        day_job.extract_days(job_context(NOW + 2 * HOUR)).counters()["days_extracted"]
        == 0
    )
    log_df = context.extraction_log().filter("biz_date = DATE '2026-03-17'")
    assert collect_tuples(
        log_df, "execution_timestamp", "records_processed", "max_data_timestamp"
    ) == [
        (NOW, 0, None),
        (NOW + HOUR, 2, at("03-18 09:30")),
    ]


def test_extracted_rows_are_not_visible_until_log_row_is_written(
    job_context, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(day_job, "_log_rows", fail)
        day_job.extract_days(
            job_context(store_samples=[_make_audit_sample("03-16 20:00", 1, 16)]),
            jobs=["shop"],
        )
    context = job_context()
    assert context.warehouse.read(day_job.EXTRACTED).isEmpty()
    day_job.extract_days(context, jobs=["shop"])
    assert collect_tuples(
        context.warehouse.read(day_job.EXTRACTED), "value", "execution_timestamp"
    ) == [(1, NOW)]


def test_series_extractor_resumes_and_tolerates_invalid_selector(job_context):
    context = job_context(
        store_samples=[
            sample("03-18 06:10", 1, job="shop"),
            sample("03-18 06:20", 2, job="shop"),
            sample("03-18 08:00", 3),
        ],
        selector_runs=[
            make_selector_run(1, "sales", "03-18 05:30"),
            make_selector_run(2, "{job="),
            make_selector_run(3, "unseen"),
        ],
        metric_catalog=[entry(1, 1)],
        metric_points=[(1, 1, at("03-18 06:30"), 0.0, 1), (1, 1, at("03-01"), 9.0, 1)],
    )
    first_run = series_job.extract_series(context)
    assert collect_tuples(
        first_run.rows, "job", "metric_timestamp", "metric_value", "replaced"
    ) == [
        ("hourly", at("03-18 08:30"), 3.0, False),
        ("shop", at("03-18 06:30"), 2.0, True),
    ]
    assert first_run.counters()["status"] == "partial_success"
    runs_df = context.run_log().runs().filter("run_id > 3 AND duration_seconds > 0")
    assert collect_tuples(
        runs_df, "run_id", "selection_value", "status", "series_count", "last_timestamp"
    ) == [
        (4, "sales", "completed", 2, at("03-18 08:30")),
        (5, "unseen", "completed", 0, NOW),
        (6, "{job=", "failed", 0, None),
    ]

    context = job_context(
        NOW + HOUR, store_samples=[sample("03-18 09:15", 4, job="shop")]
    )
    series_job.extract_series(context)
    assert collect_tuples(context.facts().points().drop("response_id")) == [
        (1, 1, at("03-01"), 9.0, 1),
        (1, 1, at("03-18 06:30"), 2.0, 4),
        (1, 1, at("03-18 09:30"), 4.0, 7),
        (2, 1, at("03-18 08:30"), 3.0, 7),
    ]


def test_failed_series_extraction_is_logged_and_does_not_advance_watermark(
    job_context, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(series_job, "_outcomes", fail)
        series_job.extract_series(
            job_context(store_samples=[sample("03-01 08:30", 1)]), selectors=["sales"]
        )
    context = job_context()
    assert collect_tuples(context.run_log().runs(), "status", "error_message") == [
        ("failed", "made-up failure")
    ]
    assert context.facts().points().isEmpty() and context.facts().catalog().isEmpty()
    assert collect_tuples(
        series_job.extract_series(context).rows, "metric_timestamp"
    ) == [(at("03-01 09:00"),)]


def test_selector_evaluation_error_fails_only_its_own_run(job_context):
    samples = [
        sample("03-18 08:00", 1, "paths", p="ab/" * 100_000),
        sample("03-18 08:00", 2, "paths", p="a"),
    ]
    context = job_context(store_samples=[*samples, sample("03-18 08:00", 3, p="x")])
    result = series_job.extract_series(context, selectors=['{p=~"(a|b|/)*"}', "sales"])
    assert collect_tuples(result.rows, "metric_value") == [(3.0,)]
    assert collect_tuples(
        context.run_log().runs(), "status", "series_count", "last_timestamp"
    ) == [
        ("completed", 1, at("03-18 08:00")),
        ("failed", 0, None),
    ]


def test_days_over_limit_are_counted_as_skipped_and_can_be_backfilled(job_context):
    responses = [
        make_feed_response(day, "rates", f"03-{day:02d}", {"n": day})
        for day in range(3, 18)
    ]
    watermark = sample("03-01", ms("02-27") / 1000, "collector_watermark", job="rates")
    context = job_context(
        source_responses=[*responses, make_feed_response(1, "silent", "03-02", None)],
        store_samples=[watermark],
    )
    assert collect_feeds(context).counters()["skipped_days"] == 7 + 10
    assert collect_tuples(
        context.warehouse.read(FEED_REPORTS).drop("run_timestamp")
    ) == [
        ("rates", date(2026, 2, 27), 7, 5, 0, 5, 100.0, "success", date(2026, 3, 17)),
        ("silent", None, 10, 0, 5, 0, 0.0, "error", None),
    ]
    context = job_context()
    fetched_df = collect_feeds(context, retry_missed=True).rows
    assert [value for value, in collect_tuples(fetched_df, "value")] == [
        3,
        4,
        5,
        6,
        9,
        10,
        17,
    ]
    missed_df = context.warehouse.read(FEED_DAYS).filter(
        "feed = 'rates' AND outcome != 'collected'"
    )
    assert collect_tuples(missed_df, "day", "outcome") == [(date(2026, 3, 2), "failed")]


def test_collector_applies_per_feed_lag_and_labels(job_context):
    feed_days = [
        (feed, day) for feed in ("quick", "slow") for day in ("03-13", "03-17")
    ]
    context = job_context(
        source_responses=[
            make_feed_response(i, *feed_day, {"n": i})
            for i, feed_day in enumerate(feed_days)
        ],
        store_samples=[],
    )
    collected_df = collect_feeds(
        context, 1, feed_lag_days={"slow": 3}, feed_labels={"slow": {"source": "post"}}
    ).rows
    assert collect_tuples(collected_df, "value", "labels") == [
        (1.0, '{"business_date":"2026-03-17","job":"quick","source":"rest"}'),
        (2.0, '{"business_date":"2026-03-13","job":"slow","source":"post"}'),
    ]


def test_collector_watermark_stops_before_failed_day(job_context):
    responses = [
        make_feed_response(i, "rates", day, {"n": i})
        for i, day in enumerate(["03-12", "03-13", "03-17"])
    ]
    watermark = sample("03-13", ms("03-12") / 1000, "collector_watermark", job="rates")
    context = job_context(source_responses=responses, store_samples=[watermark])
    first_run = collect_feeds(context, labels={"source": "desk", "env": "prod"})
    assert first_run.counters()["success_rate"] == pytest.approx(200 / 3)
    assert collect_tuples(
        context.warehouse.read(FEED_REPORTS),
        "processed_days",
        "failed_days",
        "status",
        "new_watermark",
    ) == [(2, 1, "partial_success", date(2026, 3, 13))]
    assert collect_tuples(context.warehouse.read(COLLECTED_LINES))[0] == (
        f'feed_data_n{{business_date="2026-03-13",env="prod",job="rates",source="desk"}} 1.0 {ms("03-13")}',
    )

    second_run = collect_feeds(
        job_context(
            source_responses=[make_feed_response(9, "rates", "03-16", {"n": 9})]
        )
    )
    assert collect_tuples(second_run.rows, "business_date") == [
        (date(2026, 3, 16),),
        (date(2026, 3, 17),),
    ]
    assert collect_tuples(collect_feeds(job_context()).rows, "business_date") == [
        (date(2026, 3, 17),)
    ]
    assert collect_tuples(job_context().warehouse.read(COLLECTED), "value") == [
        (1.0,),
        (2.0,),
        (9.0,),
    ]


@pytest.mark.parametrize(
    ("policy", "days"),
    [
        (CollectionPolicy(day_limit=2), [16, 17]),
        (CollectionPolicy(day_limit=2, lag_days=3), [12, 13]),
        (
            CollectionPolicy(
                day_limit=2, oldest_first=True, backfill_from=date(2026, 3, 7)
            ),
            [9, 10],
        ),
        (CollectionPolicy(day_limit=1, reprocess_days=4), [13, 16, 17]),
    ],
)
def test_collection_policies(spark, policy, days):
    feeds_df = make_df(spark, "feed string", [("rates",)])
    watermarks_df = make_df(spark, "feed string, watermark date", [])
    assert [
        day.day
        for day, in collect_tuples(
            build_fetch_plan(feeds_df, watermarks_df, date(2026, 3, 18), policy), "day"
        )
    ] == days
