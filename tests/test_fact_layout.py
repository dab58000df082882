"""Reads and upserts of the fact table touch only the buckets and months that they need."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daymark.storage.facts import CHUNKS, RECENT
from tests.builders import at, make_daily_points, entry, make_df, collect_tuples
from tests.plans import executed_plan, sum_scan_metric

JOBS, SERIES, DAYS = range(1, 7), range(1, 5), 30


@pytest.fixture
def facts(job_context):
    points = [
        point
        for job in JOBS
        for metric_id in SERIES
        for point in make_daily_points(metric_id, range(DAYS), job_idx=job)
    ]
    catalog = [
        entry(job, metric_id, f"job{job}", unit=str(metric_id))
        for job in JOBS
        for metric_id in SERIES
    ]
    return job_context(metric_points=points, metric_catalog=catalog).facts()


def test_single_job_read_prunes_to_one_bucket(facts):
    facts.reorganize(date(2026, 1, 1))
    points_df = facts.points_of(facts.catalog().filter("job_id = 'job3'"))
    assert len(points_df.collect()) == len(SERIES) * DAYS
    assert (
        sum_scan_metric(points_df, "numFiles") == 2 < len(facts.points().inputFiles())
    )
    assert facts.points_of(facts.catalog().filter("job_id = 'unknown'")).isEmpty()


def test_catalog_join_does_not_shuffle_bucketed_points(
    spark, facts, job_context, many_partitions
):
    facts.reorganize(date(2026, 1, 1), series_buckets=3)
    facts.upsert(make_df(spark, "metric_points", make_daily_points(1, [-1])))
    facts.compact()
    for path in Path(facts.warehouse.root).glob("point_chunks/*/*/*/*.parquet"):
        rows = pq.ParquetFile(path).read().to_pylist()
        sort_keys = [
            (row["job_idx"], row["metric_id"], -row["metric_timestamp"].timestamp())
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)

    # Simulate a new Spark session, whose catalog has no registered tables.
    for table in spark.sql("SHOW TABLES LIKE 'daymark_points_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    facts = job_context().facts()
    points_df = facts.points_of(facts.catalog())
    rows = points_df.collect()
    assert (
        len(rows) == len(JOBS) * len(SERIES) * DAYS
        and min(row.metric_value for row in rows) == -1
    )
    assert all(row.job_id == f"job{row.job_idx}" for row in rows)
    plan = executed_plan(points_df)
    assert plan.count("Bucketed: true") == 2 and "Broadcast" not in plan
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan) == ["3"]


def test_upsert_rewrites_only_months_with_updated_points(spark, facts):
    facts.reorganize(date(2026, 1, 1))
    february, march = chunks = facts.warehouse.folders(CHUNKS)
    for value in (7, 8):
        facts.upsert(
            make_df(spark, "metric_points", [(1, 1, at("02-20 12:00"), value, 2)])
        )
        assert facts.warehouse.folders(CHUNKS) == chunks
    facts.upsert(
        make_df(
            spark,
            "metric_points",
            [(1, 1, at("03-17"), 9, 2), (1, 1, at("03-18"), 10, 2)],
        )
    )
    assert february in facts.warehouse.folders(
        CHUNKS
    ) and march not in facts.warehouse.folders(CHUNKS)
    assert collect_tuples(facts.warehouse.read(RECENT), "metric_value") == [(8,)]
    assert collect_tuples(facts.points().filter("run_id = 2"), "metric_value") == [
        (8,),
        (9,),
        (10,),
    ]
    assert facts.points().count() == len(JOBS) * len(SERIES) * DAYS + 2
    assert "Join" not in executed_plan(facts.points())
