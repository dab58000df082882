"""Closed attempts are emitted exactly once, state holds only open attempts, and every sample is accounted for."""

import pytest
from pyspark.errors import StreamingQueryException

from daymark.storage.files import HadoopFiles
from daymark.streaming.closed_attempts import (
    CLOSED_ATTEMPTS,
    UNTIMELY_SAMPLES,
    announce_attempts,
)
from daymark.streaming.runner import StreamContext
from tests.builders import (
    at,
    ms,
    make_request,
    make_request_series,
    collect_tuples,
    write_file,
)


def _make_request(request_id, received, *times, job="shop"):
    timestamps = [
        ms(f"03-17 {time}") if isinstance(time, str) else time for time in times
    ]
    series = make_request_series(
        *[(1.0, timestamp) for timestamp in timestamps], job=job, biz_date="17/3/2026"
    )
    return make_request(request_id, series, received=f"03-17 {received}")


@pytest.fixture
def restart(spark, tmp_path):
    """Return a function that writes one landing file per batch and restarts the streaming query.

    The function returns the closed attempts, the quarantined samples and the number of open attempts.
    """

    def run(*batches, **options):
        for requests in batches:
            write_file(tmp_path / "landing", "write_requests", requests)
        context = StreamContext(
            spark,
            *[str(tmp_path / name) for name in ("landing", "output", "checkpoint")],
            1,
        )
        (query := announce_attempts(context, **options)).awaitTermination()
        closed = collect_tuples(
            context.warehouse.read(CLOSED_ATTEMPTS),
            "first_minute",
            "last_minute",
            "samples",
        )
        quarantined = collect_tuples(
            context.warehouse.read(UNTIMELY_SAMPLES),
            "request_id",
            "sample_pos",
            "outcome",
        )
        return closed, quarantined, query.lastProgress.stateOperators[0].numRowsTotal

    return run


def test_attempt_accumulates_across_restarts_and_closes_after_exactly_62_minutes(
    restart, monkeypatch
):
    original_publish = HadoopFiles.publish_text

    def publish_and_crash(*args):
        original_publish(*args)
        raise OSError("made-up crash")

    first_request = _make_request(
        1,
        "10:01",
        "10:00",
        "10:00:00.001",
        "10:01:00.001",
        "09:00:59.999",
        2**63 - 1,
        -(2**63),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(HadoopFiles, "publish_text", publish_and_crash)
        restart([first_request])
    quarantined = [(1, 2, "ahead"), (1, 3, "late"), (1, 4, "ahead"), (1, 5, "late")]
    assert restart(
        [
            _make_request(2, "11:02", "10:02"),
            _make_request(3, "11:03", "11:03", job="bank"),
        ]
    ) == ([], quarantined, 2)
    closed = [(at("03-17 10:00"), at("03-17 10:02"), 3)]
    assert restart([_make_request(4, "11:04", "11:03:00.001", job="bank")]) == (
        closed,
        quarantined,
        1,
    )


def test_out_of_order_samples_are_counted_or_quarantined(restart):
    batches = [
        [_make_request(1, "10:00", "10:00"), _make_request(2, "10:30", "10:30")],
        [_make_request(3, "10:01", "10:01")],
        [_make_request(4, "10:25", "10:23", "10:24")],
    ]
    closed, quarantined, open_count = restart(*batches, lateness_minutes=5)
    assert closed == [(at("03-17 10:00"), at("03-17 10:01"), 2)]
    assert (quarantined, open_count) == ([(4, 0, "overtaken")], 2)
    closed, _, _ = restart([_make_request(5, "12:00", "12:00")], lateness_minutes=5)
    assert closed[1:] == [
        (at(f"03-17 {minute}"), at(f"03-17 {minute}"), 1)
        for minute in ("10:24", "10:30")
    ]
