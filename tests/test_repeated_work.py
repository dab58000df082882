"""Test that daily jobs avoid redundant reads and recomputation."""

from datetime import date

import pytest
from pyspark.sql.functions import udf

from daymark.operators import watermarks
from daymark.plans.context import JobContext
from daymark.plans.convert import convert_exports
from daymark.plans.extract_series import extract_series
from daymark.storage import facts
from tests.builders import (
    NOW,
    at,
    make_daily_points,
    entry,
    make_export_line,
    make_df,
    ms,
    make_line_rows,
    sample,
    make_selector_run,
    collect_tuples,
)


def test_upsert_passes_precomputed_key_counts_to_joins(spark, monkeypatch, job_context):
    counts, filter_by_keys = [], facts._filter_by_keys

    def filter_spy(points, incoming_df, how, key_count=None, *args):
        counts.append((key_count, incoming_df.count()))
        return filter_by_keys(points, incoming_df, how, key_count, *args)

    store = job_context(
        metric_points=make_daily_points(1, [1] * 5), metric_catalog=[entry(1, 1)]
    ).facts()
    store.upsert(make_df(spark, "metric_points", make_daily_points(2, [1] * 30)))
    monkeypatch.setattr(facts, "_filter_by_keys", filter_spy)
    store.upsert(
        make_df(
            spark,
            "metric_points",
            make_daily_points(1, [2] * 2) + make_daily_points(2, [2] * 20),
        )
    )
    store.upsert(
        make_df(
            spark, "metric_points", make_daily_points(2, [3], last=date(2026, 2, 16))
        )
    )
    store.upsert(make_df(spark, "metric_points", []))
    assert counts == [(22, 22), (22, 22), (19, 19), (1, 1), (1, 1), (0, 0)]
    value_counts_df = store.points().groupBy("metric_id", "metric_value").count()
    assert collect_tuples(value_counts_df) == [
        (1, 1, 3),
        (1, 2, 2),
        (2, 1, 9),
        (2, 2, 20),
        (2, 3, 1),
    ]


def test_convert_exports_reads_watermarks_once(spark, monkeypatch, job_context):
    source_metric = watermarks.SOURCE_WATERMARK
    day_metric = watermarks.DAY_WATERMARK
    day_start = ms("03-16") // 1000
    samples = [sample("03-17", ms("03-16 12:00"), source_metric, job="shop")] * 2 + [
        sample("03-17", 1, source_metric)
    ]
    samples += [
        sample("03-17", day_start + 4, day_metric, job="shop", biz_date="2026-03-16"),
        (day_metric, None, at("03-17"), None),
    ]
    samples += [
        sample("03-17", 1, None, job="shop"),
        sample("01-01", ms("03-19"), source_metric, job="bank"),
    ]
    lines = [
        make_export_line((1, ms(ts)), name=ts, job="shop", biz_date="16/03/2026")
        for ts in ("03-16", "03-17")
    ]
    rows_read = spark.sparkContext.accumulator(0)
    read_watermarks = JobContext.watermarks
    counting_udf = udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()
    monkeypatch.setattr(
        JobContext,
        "watermarks",
        lambda context: read_watermarks(context).filter(counting_udf()),
    )

    result = convert_exports(
        job_context(store_samples=samples, export_lines=make_line_rows(lines))
    )
    assert result.counters()["stalled_jobs"] == 0
    assert collect_tuples(result.rows, "metric_name", "ts") == [
        ("03-17", at("03-16 00:00:05"))
    ]
    assert rows_read.value == len(samples)


def test_extract_series_resolves_point_names_lazily(monkeypatch, job_context):
    context = job_context(
        store_samples=[sample("03-18 08:30", 7, job="shop")],
        selector_runs=[make_selector_run(1, "sales", "03-18 08:00")],
        metric_catalog=[entry(1, 1)],
        metric_points=[(1, 1, NOW, 1.0, 1)],
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            facts.FactStore,
            "with_replaced",
            lambda *_, **__: pytest.fail("the points were named"),
        )
        result = extract_series(context)
        assert result.counters()["metrics_saved_count"] == 1
    assert result.rows is result.rows and collect_tuples(result.rows) == [
        ("shop", "sales", "{}", NOW, 7, True)
    ]
