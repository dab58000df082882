"""Tests that streaming results are unaffected by a restart, or by a crash that makes Spark replay a micro-batch."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from daymark.plans import ingest
from daymark.plans.convert import CONVERTED_SAMPLES
from daymark.storage.facts import FactStore
from daymark.storage.files import HadoopFiles
from daymark.streaming import activity, submissions
from daymark.streaming.conversion import convert_continuously
from daymark.streaming.points import load_continuously
from daymark.streaming.replay import create_replay_context
from daymark.streaming.runner import StreamContext
from tests.builders import (
    make_response_series,
    at,
    make_export_line,
    ms,
    make_line_rows,
    pair,
    make_request,
    make_response,
    sample,
    make_request_series,
    collect_tuples,
    write_file,
)

DAY_LABELS = {"job": "shop", "biz_date": "10/03/2026"}
NEWER_REQUEST = make_request(
    2, make_request_series((2.0, ms("03-12")), (0.0, ms("03-09")), **DAY_LABELS)
)
OLDER_REQUEST = make_request(
    1,
    make_request_series((1.0, ms("03-11")), **DAY_LABELS),
    make_request_series((5.0, ms("03-11")), name="a", **DAY_LABELS),
)
ALL_INVALID_REQUEST = make_request(
    3,
    make_request_series((3.0, ms("03-11"))),
    make_request_series((3.0, ms("2028-01-01")), **DAY_LABELS),
)


@pytest.fixture
def run_with_crash(spark, tmp_path, monkeypatch):
    """Return a runner that crashes a job right after it commits the first file, then restarts it with the rest."""
    original_publish = HadoopFiles.publish_text

    def publish_and_crash(*args):
        original_publish(*args)
        raise OSError("made-up crash")

    def run(job, table, first_batch, *later_batches):
        def create_context():
            folders = [
                str(tmp_path / name) for name in ("landing", "output", "checkpoint")
            ]
            return StreamContext(spark, *folders, files_per_batch=1, compact_every=1)

        write_file(tmp_path / "landing", table, first_batch)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(HadoopFiles, "publish_text", publish_and_crash)
            job(create_context()).awaitTermination()
        for rows in later_batches:
            write_file(tmp_path / "landing", table, rows)
        query = job(create_context())
        query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == list(
            range(1 + len(later_batches))
        )
        return create_context().warehouse

    return run


def test_ingest_counts_every_sample_exactly_once(run_with_crash):
    warehouse = run_with_crash(
        submissions.ingest_continuously,
        "write_requests",
        [NEWER_REQUEST],
        [OLDER_REQUEST],
        [ALL_INVALID_REQUEST],
    )
    values = collect_tuples(
        ingest.read_current_values(warehouse),
        "metric_name",
        "value",
        "accepted_samples",
    )
    assert values == [("a", 5.0, 1), ("sales", 2.0, 2)]
    assert collect_tuples(
        warehouse.read(ingest.SERIES_DICTIONARY), "metric_id", "metric_name"
    ) == [(1, "sales"), (2, "a")]
    assert (
        warehouse.read(ingest.QUARANTINE).count(),
        warehouse.read(ingest.FORWARDED).count(),
    ) == (3, 3)


def test_late_sample_updates_original_value_but_not_current_value(run_with_crash):
    warehouse = run_with_crash(
        submissions.track_revisions, "write_requests", [NEWER_REQUEST], [OLDER_REQUEST]
    )
    revisions = collect_tuples(
        warehouse.read(submissions.REVISIONS),
        "metric_name",
        "original_value",
        "current_value",
        "revised",
    )
    assert revisions == [("a", 5.0, 5.0, False), ("sales", 1.0, 2.0, True)]


def test_lateness_audit_accounts_for_every_sample(run_with_crash):
    warehouse = run_with_crash(
        submissions.audit_lateness,
        "write_requests",
        [NEWER_REQUEST],
        [OLDER_REQUEST, ALL_INVALID_REQUEST],
    )
    assert collect_tuples(warehouse.read(submissions.LATENESS_AUDIT)) == [
        ("", date(2026, 3, 17), 0, 0, 0, 1, None),
        ("shop", date(2026, 3, 17), 3, 1, 1, 0, 2 * 86_400_000),
    ]
    assert warehouse.read(ingest.QUARANTINE).count() == 3


def test_out_of_order_response_does_not_overwrite_newer_points(run_with_crash):
    newer_response = make_response(
        2, make_response_series(pair("03-17", 2), job="shop")
    )
    older_response = make_response(
        1,
        make_response_series(pair("03-17", 1), pair("03-16", 1), job="shop"),
        make_response_series(pair("03-17", 7), job="bank"),
    )
    facts = FactStore(
        run_with_crash(
            load_continuously, "range_responses", [newer_response], [older_response]
        )
    )
    assert collect_tuples(
        facts.with_names(facts.points()),
        "job_idx",
        "job",
        "metric_timestamp",
        "metric_value",
        "run_id",
    ) == [
        (1, "shop", at("03-16"), 1.0, 101),
        (1, "shop", at("03-17"), 2.0, 102),
        (2, "bank", at("03-17"), 7.0, 101),
    ]


def test_conversion_resumes_daily_timestamp_offsets_and_skips_reread_samples(
    run_with_crash,
):
    lines = [
        make_export_line((value, ms(ts)), **DAY_LABELS)
        for value, ts in enumerate(["03-12", "03-12", "03-11", "03-13"])
    ]
    warehouse = run_with_crash(
        convert_continuously,
        "export_lines",
        make_line_rows(lines[:1]),
        make_line_rows(lines[1:], first=2),
    )
    assert collect_tuples(warehouse.read(CONVERTED_SAMPLES), "line_id", "ts") == [
        (1, at("03-10")),
        (4, at("03-10 00:00:01")),
    ]


def _create_samples(*times):
    return [sample(f"03-10 {time}", **DAY_LABELS) for time in times]


def test_late_sample_is_counted_in_its_event_time_step(run_with_crash):
    warehouse = run_with_crash(
        activity.count_steps,
        "store_samples",
        _create_samples("10:05", "23:00:01"),
        _create_samples("10:01"),
    )
    assert collect_tuples(
        warehouse.read(activity.STEP_COUNTS), "step", "samples", "latest_ts"
    ) == [
        (at("03-10 10:05"), 2, at("03-10 10:05")),
        (at("03-10 23:05"), 1, at("03-10 23:00:01")),
    ]


def test_late_sample_merges_two_attempt_sessions(run_with_crash):
    initial_samples = _create_samples("10:00", "10:01", "10:02", "10:04", "10:06")
    late_samples = _create_samples("10:00:30", "10:03")
    warehouse = run_with_crash(
        activity.detect_attempts, "store_samples", initial_samples, late_samples
    )
    assert collect_tuples(
        warehouse.read(activity.ATTEMPTS), "first_step", "last_step", "samples"
    ) == [
        (at("03-10 10:00"), at("03-10 10:04"), 6),
        (at("03-10 10:06"), at("03-10 10:06"), 1),
    ]


@pytest.mark.parametrize("batches", [2, 5])
def test_replay_produces_requested_number_of_batches(
    spark, folders, result_of, batches
):
    context = create_replay_context(spark, folders["small"], "store_samples", batches)
    query = activity.detect_attempts(context)
    query.awaitTermination()
    assert len(query.recentProgress) == batches
    assert (
        context.warehouse.read(activity.ATTEMPTS).count()
        == result_of("stream_attempt_sessions", "small").num_rows
    )
