"""Tests that deletion and retention remove only the targeted data and are idempotent."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from daymark.functions.calendar import utc_day
from daymark.plans import maintenance, report
from daymark.sources.tables import SCHEMAS
from daymark.storage.day_folders import DayPartitions
from tests.builders import execution, make_df, ms, sample, collect_tuples

STORE_ROWS = [
    sample("03-10 22:15:07.5", 1, job="shop", biz_date="01/03/2026"),
    sample("01-01", 2, biz_date="01/03/2026", job="shop"),
    sample("03-10", 3, job="shop", biz_date="02/03/2026"),
    sample("03-10", 3, job="shop", biz_date="02/03/2026"),
    sample("03-10 22:15:07", 4, None, job="shop"),
    sample("03-10 22:15:07", 5, job="bank", biz_date="01/03/2026"),
    sample("03-10 22:15:07", 6, "refunds", job="shop", biz_date="soon"),
    sample("01-01", 7, job="shop", biz_date="01/01/2026"),
    sample("03-10", 8),
]
THRESHOLD = date(2026, 3, 2)
SECOND = ms("03-10 22:15:07") // 1000


def _collect_remaining_values(context):
    return [value for value, in collect_tuples(context.cleaned_store(), "value")]


@pytest.mark.parametrize(
    ("comparison", "matched"), [("lt", 1), ("le", 2), ("eq", 1), ("ge", 1), ("gt", 0)]
)
def test_deletion_is_a_dry_run_by_default(job_context, comparison, matched):
    context = job_context(store_samples=STORE_ROWS)
    counters = maintenance.delete_by_biz_date(
        context, "shop", comparison, THRESHOLD
    ).counters()
    assert counters == {
        "matched": matched,
        "skipped_no_biz_date": 1,
        "skipped_unparseable": 1,
        "deleted": 0,
    }
    assert not Path(context.output_folder).exists()


@pytest.mark.parametrize(
    ("comparison", "threshold"), [("before", THRESHOLD), ("lt", "02/03/2026")]
)
def test_invalid_comparison_or_threshold_raises(job_context, comparison, threshold):
    with pytest.raises(ValueError):
        maintenance.delete_by_biz_date(
            job_context(store_samples=STORE_ROWS),
            "shop",
            comparison,
            threshold,
            apply=True,
        )


def test_delete_by_biz_date_removes_entire_series_and_is_idempotent(job_context):
    context = job_context(store_samples=STORE_ROWS)
    assert (
        maintenance.delete_by_biz_date(
            context, "shop", "lt", THRESHOLD, apply=True
        ).counters()["deleted"]
        == 1
    )
    rerun_context = job_context()
    assert _collect_remaining_values(rerun_context) == [3, 3, 4, 5, 6, 7, 8]
    assert (
        maintenance.delete_by_biz_date(
            rerun_context, "shop", "lt", THRESHOLD, apply=True
        ).counters()["deleted"]
        == 0
    )


def test_delete_by_second_respects_metric_filter(job_context):
    context = job_context(store_samples=STORE_ROWS)
    assert maintenance.delete_by_second(context, "shop", SECOND).counters() == {
        "matched": 2,
        "deleted": 0,
    }
    assert (
        maintenance.delete_by_second(
            context, "shop", SECOND, "sales", apply=True
        ).counters()["deleted"]
        == 1
    )
    rerun_context = job_context()
    assert _collect_remaining_values(rerun_context) == [3, 3, 4, 5, 6, 7, 8]
    assert (
        maintenance.delete_by_second(
            rerun_context, "shop", SECOND, "sales", apply=True
        ).counters()["deleted"]
        == 0
    )
    maintenance.delete_by_second(rerun_context, "bank", SECOND, apply=True)
    assert _collect_remaining_values(rerun_context) == [3, 3, 4, 6, 7, 8]
    assert rerun_context.table("store_samples").count() == len(STORE_ROWS)


def test_retention_archives_only_expired_partitions(spark, job_context, tmp_path):
    context = job_context(
        store_samples=[
            sample("03-03 23:59:59.999"),
            sample("03-04"),
            sample("01-01"),
            sample("04-01"),
        ]
    )
    archive_dir = str(tmp_path / "archive")
    live_dir = Path(context.output_folder) / "samples_by_day"
    assert maintenance.retain_samples(
        context, archive_folder=archive_dir
    ).counters() == {"days_removed": 2}

    non_partition_dirs = [
        live_dir / "year=2026/month=02/day=30",
        live_dir / "year=2020/month=1/day=1",
        live_dir / "notes/old/drafts",
    ]
    for path in non_partition_dirs:
        path.mkdir(parents=True)
    DayPartitions(spark, str(live_dir)).append(
        make_df(spark, "store_samples", [sample("03-03 12:00")]), utc_day(col("ts"))
    )
    for expected_removed in (1, 0):
        result = maintenance.retain_samples(job_context(), archive_folder=archive_dir)
        assert result.counters() == {"days_removed": expected_removed}
        assert collect_tuples(result.rows, "day", "location", "samples") == [
            (date(2026, 1, 1), "archive", 1),
            (date(2026, 3, 3), "archive", 2),
            (date(2026, 3, 4), "live", 1),
            (date(2026, 4, 1), "live", 1),
        ]
    assert all(path.exists() for path in non_partition_dirs)


def test_retention_stores_new_samples_exactly_once(job_context, tmp_path):
    archive_dir = str(tmp_path / "archive")
    old_sample = sample("03-01", a="1", b="2")
    recent_sample = sample("03-10", float("nan"))
    maintenance.retain_samples(
        job_context(store_samples=[old_sample, recent_sample]),
        archive_folder=archive_dir,
    )
    job_context(
        store_samples=[sample("03-01", b="2", a="1"), recent_sample, sample("03-18")]
    )
    for _ in range(2):
        partitions_df = maintenance.retain_samples(
            job_context(), archive_folder=archive_dir
        ).rows
        assert collect_tuples(partitions_df, "day", "location", "samples") == [
            (date(2026, 3, 1), "archive", 2),
            (date(2026, 3, 10), "live", 2),
            (date(2026, 3, 18), "live", 1),
        ]


def test_expired_partitions_are_dropped_without_archive(spark, tmp_path):
    live_partitions = DayPartitions(spark, str(tmp_path))
    live_partitions.append(
        make_df(spark, "store_samples", [sample("03-03", 1), sample("03-04", 2)]),
        utc_day(col("ts")),
    )
    assert [
        maintenance.expire_days(spark, live_partitions.root, date(2026, 3, 18))
        for _ in range(2)
    ] == [1, 0]
    assert collect_tuples(live_partitions.read(SCHEMAS["store_samples"]), "value") == [
        (2.0,)
    ]


def test_report_rerun_does_not_modify_other_days(job_context):
    samples = [
        sample(f"03-17 10:0{minute}", job="shop", biz_date="17/03/2026")
        for minute in (0, 1, 3)
    ]
    context = job_context(store_samples=samples, extraction_log=[])
    for day in (17, 18):
        report.report_completeness(context, date(2026, 3, day))
    report.report_completeness(
        job_context(
            store_samples=[sample("03-17 10:01:30", job="shop", biz_date="17/03/2026")]
        )
    )

    counts = [
        collect_tuples(
            report.read_latest_report(context.warehouse, date(2026, 3, day)),
            "actual_count",
        )
        for day in (17, 18)
    ]
    assert counts == [[(1,), (2,)], [(4,)]]
    assert report.read_latest_report(context.warehouse, date(2026, 3, 16)) is None
    summary_path = Path(
        context.output_folder,
        "reports/year=2026/month=03/day=17/run=000001/summary.json",
    )
    assert json.loads(summary_path.read_text())["rows_total"] == 2


def test_telemetry_lines_include_job_id(job_context):
    context = job_context(
        job_executions=[
            execution(1, "converter", {"metrics_converted": 3}),
            execution(2, "report", "{"),
        ]
    )
    assert report.publish_telemetry(context).counters() == {
        "metrics_published": 7,
        "refused_results": 1,
    }
    expected_line = f'job_processed{{job="scheduler",job_id="converter_job"}} 3 {ms("03-17 07:00:02.5")}'
    assert (expected_line,) in collect_tuples(
        context.warehouse.read(report.TELEMETRY_LINES)
    )
    assert report.publish_telemetry(job_context()).counters() == {
        "metrics_published": 0,
        "refused_results": 0,
    }
