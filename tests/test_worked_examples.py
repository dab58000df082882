"""Small test cases with hand-calculated expected results."""

from datetime import date

import pytest

from daymark.operators.classification import classify
from daymark.queries import query_functions
from tests.builders import (
    INF,
    NAN,
    at,
    make_daily_points,
    entry,
    execution,
    make_df,
    make_extraction_log_row,
    ms,
    sample,
    make_selector_run,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: query_functions()[query_name](
        spark, write_tables(tmp_path, **tables)
    )


def test_missing_business_day_is_linearly_interpolated(run):
    points = make_daily_points(1, [10, None, 99, None, 30], last=date(2026, 3, 16))
    assert collect_tuples(
        run("business_day_training_frame", metric_points=points), "day", "y"
    ) == [
        (date(2026, 3, 12), 10),
        (date(2026, 3, 13), 20),
        (date(2026, 3, 16), 30),
    ]


def test_rolling_variance_requires_full_centered_window(run):
    rows = collect_tuples(
        run("rolling_variance", metric_points=make_daily_points(1, range(40))),
        "day",
        "width",
        "variance",
    )
    assert [row[1:] for row in rows] == [(10, None)] * 5 + [
        (10, pytest.approx(82.5 / 9))
    ] * 31 + [(10, None)] * 4


def test_computes_basic_stats_entropy_and_turning_points(run):
    stats_df = run(
        "series_basic_stats",
        metric_points=make_daily_points(1, [2, 4, 5, 4, 9, 4, 7, 5, NAN]),
    )
    assert collect_tuples(stats_df, "n", "mean", "std", "value_range", "cv") == [
        pytest.approx((8, 5, 2, 7, 0.4))
    ]
    assert collect_tuples(run("series_entropy"), "distinct_values", "entropy_bits") == [
        pytest.approx((5, 2.1556391))
    ]
    assert collect_tuples(run("turning_points")) == [(1, 1, 0, 3, 2, 0)]


def test_classifier_assigns_expected_rule_and_category(spark):
    defaults = {
        "data_points": 100,
        "has_infinite": False,
        "varies": True,
        "persistence": 3,
        "changepoint_count": 0,
    }
    feature_columns = "mean iqr stability acf1 acf7 acf30 acf90 skewness kurtosis zero_crossings outlier_ratio".split()
    noisy = {"skewness": -2.1, "kurtosis": 5.1}
    stable = {"acf1": 0.21, "stability": 0.51}
    cases = [
        ({"data_points": 59}, "gate", "Not Suitable"),
        ({"has_infinite": True}, "gate", "Not Suitable"),
        ({"varies": False}, "constant", "Not Suitable"),
        ({"outlier_ratio": 0.21}, "outliers", "Not Suitable"),
        ({"changepoint_count": 6}, "changepoints", "Not Suitable"),
        ({"acf1": 0.31, "acf90": -0.31, "kurtosis": 5.1}, "seasonal", "Predictable"),
        ({"acf1": 0.51, "stability": 0.71}, "strong", "Predictable"),
        ({"acf1": 0.51, "stability": 0.71, **noisy}, "strong", "Low Predictability"),
        ({**stable, "persistence": 11}, "moderate", "Predictable"),
        ({**stable, "persistence": 10}, "moderate", "Low Predictability"),
        ({"acf1": 0.19, "acf7": 0.9}, "low_autocorrelation", "Low Predictability"),
        ({"acf1": 0.9, "acf7": 0.9, **noisy}, "weak_seasonal", "Low Predictability"),
        (
            {"acf1": 0.2, "outlier_ratio": 0.2, "changepoint_count": 5},
            "weak",
            "Low Predictability",
        ),
    ]
    schema = "n int, data_points int, has_infinite boolean, varies boolean, persistence int, changepoint_count int"
    rows = [
        dict.fromkeys(feature_columns, 0.0) | defaults | case[0] | {"n": n}
        for n, case in enumerate(cases)
    ]
    classified_df = classify(
        make_df(
            spark,
            ", ".join([schema, *[f"{name} double" for name in feature_columns]]),
            rows,
        )
    )
    assert collect_tuples(classified_df, "n", "rule", "category") == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]


def test_minute_without_samples_splits_attempts(run):
    times = ["10:00:00", "10:00:01", "10:01:00", "10:02:01"]
    samples = [
        sample(f"03-17 {time}", job="shop", biz_date="03/16/2026") for time in times
    ]
    samples += [
        sample("03-01", count, "expected_number_of_metrics_count", job="shop")
        for count in (4, 5)
    ]
    report_df = run(
        "completeness_report",
        store_samples=samples,
        extraction_log=[make_extraction_log_row("shop", "03-13", "03-14")],
    )
    assert collect_tuples(report_df) == [
        (
            "shop",
            "03/16/2026",
            attempt,
            count,
            5.0,
            "mmdd",
            date(2026, 3, 16),
            date(2026, 3, 13),
        )
        for attempt, count in ((1, 3), (2, 1))
    ]


def test_execution_status_uses_exit_code_then_counters(run):
    executions = [
        execution(1, "converter", {"metrics_converted": 3.9, "failed_count": 1}),
        execution(2, "forecast", {"series_processed": "7", "failed_series": 2}),
        execution(
            3,
            "collector",
            {"total_number_published_metrics": None, "data_collected": 1e2},
        ),
        execution(
            4, "extractor", {"metrics_saved_count": 5, "failed_count": 9}, exit_code=1
        ),
    ]
    assert collect_tuples(
        run("execution_status", job_executions=executions).drop("job_type")
    ) == [
        (1, 3, 1, "partial_success", 75),
        (2, 0, 2, "error", 0),
        (3, 100, 0, "success", 100),
        (4, 5, 0, "failure", 100),
    ]


def test_missing_days_are_imputed_by_four_methods_but_excluded_from_z_scores(run):
    filled_df = run(
        "regularize_daily",
        metric_points=make_daily_points(1, [1, None, NAN, 7, 4])
        + make_daily_points(2, [3]),
    )
    assert [row[3:] for row in collect_tuples(filled_df)] == [
        (True, 1, 1, 1, 1),
        (False, 1, 7, pytest.approx(3), 4),
        (False, 1, 7, pytest.approx(5), 4),
        (True, 7, 7, 7, 7),
        (True, 4, 4, 4, 4),
        (True, 3, 3, 3, 3),
    ]
    z_scores = collect_tuples(run("series_zscores"), "metric_id", "value", "z")
    assert z_scores == [
        pytest.approx(row) for row in [(1, 1, -1), (1, 4, 0), (1, 7, 1), (2, 3, 0)]
    ]


def test_changepoint_reports_level_shift_date_and_previous_observed_day(run):
    points = make_daily_points(
        1, [0] * 183 + [None] * 2 + [9] * 15
    ) + make_daily_points(2, [4] * 200)
    changepoints_df = run("changepoint_dates", metric_points=points)
    assert collect_tuples(
        changepoints_df, "metric_id", "changepoint", "previous_day"
    ) == [(1, date(2026, 3, 3), date(2026, 2, 28))]


def test_series_admission_reports_first_matching_reason(run):
    values_by_metric = {
        2: [NAN, NAN],
        3: [1, NAN, -INF],
        4: [1] * 59 + [NAN],
        5: [1] * 60,
    }
    points = [
        point
        for metric_id, values in values_by_metric.items()
        for point in make_daily_points(metric_id, values)
    ]
    admission_df = run(
        "series_admission",
        metric_points=points,
        metric_catalog=[entry(1, metric_id) for metric_id in range(1, 6)],
    )
    assert collect_tuples(admission_df.drop("job_idx")) == [
        (1, 0, 0, 0, 0, "no_data"),
        (2, 2, 2, 0, 0, "all_nan"),
        (3, 3, 1, 1, 1, "infinite"),
        (4, 60, 1, 0, 59, "too_short"),
        (5, 60, 0, 0, 60, "admitted"),
    ]


def test_five_walk_forward_folds_require_130_days_and_reach_series_end(run):
    folds_df = run(
        "walk_forward_folds",
        metric_points=make_daily_points(1, [1] * 133) + make_daily_points(2, [1] * 129),
    )
    assert collect_tuples(folds_df, "metric_id", "train_days", "test_end") == [
        (1, 60, date(2026, 1, 17)),
        (1, 74, date(2026, 1, 31)),
        (1, 89, date(2026, 2, 15)),
        (1, 104, date(2026, 3, 2)),
        (1, 119, date(2026, 3, 17)),
    ]


def test_selector_resumes_from_last_recorded_watermark_even_if_older_one_is_higher(run):
    runs = [
        make_selector_run(1, "a", "03-16"),
        make_selector_run(2, "a", "03-10"),
        make_selector_run(3, "a", status="failed"),
    ]
    assert collect_tuples(
        run(
            "extract_resume_points",
            selector_runs=[*runs, make_selector_run(4, "a", job_id="other")],
        )
    ) == [
        ("hourly", "a", 3, "failed", 2, at("03-10")),
        ("other", "a", 4, None, None, at("02-16 09:00")),
    ]


def test_failures_are_ranked_newest_first_and_include_empty_error_messages(run):
    messages = {
        ("03-10", "03-11"): "old",
        ("03-11", "03-14"): "",
        ("03-12", "03-14"): "tie",
        ("03-13", "03-15"): None,
    }
    log_rows = [
        make_extraction_log_row("shop", *days, error_message=message)
        for days, message in messages.items()
    ]
    failures_df = run("failed_extractions", extraction_log=log_rows)
    assert collect_tuples(failures_df, "position", "error_message") == [
        (1, "tie"),
        (2, ""),
        (3, "old"),
    ]


def test_freshness_groups_by_raw_biz_date_within_30_day_lookback(run):
    biz_dates_by_time = {
        "02-16 09:00": "old",
        "03-17": "1/3/2026",
        "03-18 09:00": "01/03/2026",
        "03-18 09:01": "1/3/2026",
    }
    samples = [
        sample(time, job="shop", biz_date=raw_biz_date)
        for time, raw_biz_date in biz_dates_by_time.items()
    ]
    assert collect_tuples(
        run("latest_submission_by_biz_date", store_samples=samples)
    ) == [
        ("shop", "01/03/2026", ms("03-18 09:00")),
        ("shop", "1/3/2026", ms("03-17")),
    ]
