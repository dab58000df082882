"""Tests that grouping steps scale their partition count with the number of points to keep per-task memory constant."""

import re

import pytest
from pyspark.sql.functions import array_repeat, col, lit, sequence

from daymark.operators import backtest, classification, daily, forecasting
from daymark.session import materialize
from daymark.storage import facts
from tests.builders import make_daily_points, entry, make_df, collect_tuples
from tests.plans import executed_plan


def _get_shuffle_partition_counts(df):
    """Return the partition count of each shuffle that Spark is not allowed to coalesce."""
    return [
        int(count)
        for count in re.findall(r", (\d+)\), REPARTITION_BY_NUM", executed_plan(df))
    ]


@pytest.mark.parametrize("step", [daily.histories, daily.observed_days])
@pytest.mark.parametrize(("series", "tasks"), [(10, 11), (30, 31)])
def test_daily_aggregation_partitions_scale_without_changing_results(
    spark, monkeypatch, step, series, tasks
):
    points_df = make_df(
        spark,
        "metric_points",
        [
            point
            for metric_id in range(series)
            for point in make_daily_points(metric_id, range(70))
        ],
    )
    expected = collect_tuples(step(points_df))
    monkeypatch.setattr(daily, "_POINTS_PER_TASK", 70)
    assert (
        _get_shuffle_partition_counts(step(points_df)) == [tasks, tasks]
        and collect_tuples(step(points_df)) == expected
    )


def _get_scaled_join_partition_count(spark, monkeypatch, transform):
    points_df = make_df(
        spark,
        "metric_points",
        [
            point
            for metric_id in range(12)
            for point in make_daily_points(metric_id, range(140))
        ],
    )
    expected = collect_tuples(transform(materialize(daily.histories(points_df))))
    monkeypatch.setattr(daily, "_POINTS_PER_TASK", 140)
    result_df = transform(materialize(daily.histories(points_df)))
    assert expected and collect_tuples(result_df) == expected
    return result_df.rdd.getNumPartitions()


def test_classification_join_partitions_scale_with_input_size(
    spark, monkeypatch, many_partitions
):
    def classify_histories(histories_df):
        return classification.select_model_parameters(histories_df).select(
            "job_idx", "metric_id", "category", "values"
        )

    assert (
        _get_scaled_join_partition_count(spark, monkeypatch, classify_histories) == 13
    )


def test_backtest_partitions_scale_with_input_size(spark, monkeypatch, many_partitions):
    def run_backtest(histories_df):
        return backtest.fold_predictions(histories_df).select(
            "job_idx", "metric_id", "model", "fold", "day", "actual"
        )

    assert _get_scaled_join_partition_count(spark, monkeypatch, run_backtest) == 13


def test_forecast_point_deduplication_partitions_scale_with_input_size(
    spark, monkeypatch
):
    monkeypatch.setattr(daily, "_POINTS_PER_TASK", 10)
    source_id, one = col("id"), lit(1)
    series_df = spark.range(20).withColumns(
        {
            "job_idx": one,
            "metric_id": source_id % 2,
            "source_job_idx": one,
            "source_metric_id": source_id,
            "run_id": one,
            "future": sequence(one, lit(10)),
            "forecast": array_repeat(source_id.cast("double"), 10),
        }
    )
    points_df = forecasting.build_forecast_points(series_df)
    assert _get_shuffle_partition_counts(points_df) == [21]
    assert (
        collect_tuples(points_df, "metric_id", "metric_value")
        == [(0, 18)] * 10 + [(1, 19)] * 10
    )


def _get_join_shuffle_partition_counts(df):
    """Return the distinct partition counts of the shuffles feeding the joins of an already collected DataFrame."""
    return {
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", executed_plan(df)
        )
    }


def test_upsert_join_partitions_scale_with_input_size(
    spark, monkeypatch, job_context, many_partitions
):
    join_stats = []
    filter_by_keys = facts._filter_by_keys

    def filter_and_record_stats(*args):
        filtered_df = filter_by_keys(*args)
        join_stats.append(
            (
                len(filtered_df.collect()),
                _get_join_shuffle_partition_counts(filtered_df),
            )
        )
        return filtered_df

    store = job_context(
        metric_points=make_daily_points(1, [1] * 100), metric_catalog=[entry(1, 1)]
    ).facts()
    store.upsert(make_df(spark, "metric_points", make_daily_points(2, [1] * 100)))
    monkeypatch.setattr(daily, "_POINTS_PER_TASK", 10)
    monkeypatch.setattr(facts, "_filter_by_keys", filter_and_record_stats)
    store.upsert(
        make_df(
            spark,
            "metric_points",
            make_daily_points(1, [2] * 100) + make_daily_points(2, [2] * 50),
        )
    )
    # The third join rewrites the monthly partitions and depends on the second, so its plan has both partition counts.
    assert join_stats == [(150, {36}), (50, {26}), (0, {26, 31})]
    assert collect_tuples(
        store.points().groupBy("metric_id", "metric_value").count()
    ) == [(1, 2, 100), (2, 1, 50), (2, 2, 50)]


def test_broadcastable_upsert_does_not_shuffle_stored_points(job_context):
    stored_df = job_context(metric_points=make_daily_points(1, range(100))).table(
        "metric_points"
    )
    unmatched_df = facts._filter_by_keys(
        stored_df, stored_df.filter("metric_value < 10"), "left_anti"
    )
    assert len(unmatched_df.collect()) == 90 and not _get_join_shuffle_partition_counts(
        unmatched_df
    )


def test_adaptive_fit_partitions_scale_with_input_size(
    spark, monkeypatch, many_partitions
):
    def fit_models(histories_df):
        fits_df = forecasting.fit_adaptive_models(
            classification.select_model_parameters(histories_df), horizon=2
        )
        return fits_df.select("job_idx", "metric_id", "category", "fit.yhat")

    assert _get_scaled_join_partition_count(spark, monkeypatch, fit_models) == 13
