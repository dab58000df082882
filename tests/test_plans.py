"""Test the physical plan properties that queries need to scale to large inputs."""

import re

import pytest

from daymark.queries import query_functions


@pytest.fixture
def plan_of(spark, folders, capsys):
    def explain(name):
        query_functions()[name](spark, folders["small"]).explain("formatted")
        return capsys.readouterr().out

    return explain


def _count_operators(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("weekly_samples_by_job", "ts"),
        ("expected_vs_actual", "ts"),
        ("days_to_refresh", "ts"),
        ("find_points_by_label", "metric_timestamp"),
        ("classify_predictability", "metric_timestamp"),
    ],
)
def test_time_range_filters_are_pushed_down(plan_of, name, column):
    assert re.search(
        rf"PushedFilters: .*GreaterThan(OrEqual)?\({column},", plan_of(name)
    )


def test_classification_scans_and_shuffles_points_once(plan_of):
    """Later shuffles carry monthly arrays, then the result, as Spark loses the partitioning at the Python UDF."""
    plan = plan_of("classify_predictability")
    before_udf, after_udf = re.split(
        r"^\(\d+\) ArrowEvalPython", plan, flags=re.MULTILINE
    )
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput.*", before_udf, re.MULTILINE)
    assert _count_operators(before_udf, "Scan") == 1 and [
        "metric_timestamp" in columns for columns in exchanges
    ] == [True, False]
    assert "day#" not in exchanges[1]
    assert re.findall(r"\) (\w*Aggregate|Exchange|Window|Sort)\b", after_udf) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert "run_id" not in plan


@pytest.mark.parametrize(
    "name", ["parse_export_lines", "parse_range_responses", "unpivot_source_records"]
)
def test_documents_are_parsed_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count('{"documents":[') == 1 and "Python" not in plan


def test_recommended_parameters_skip_arima_fitting(plan_of):
    plan = plan_of("class_recommended_parameters")
    assert "seasons" in plan and "horizon" not in plan


@pytest.mark.parametrize(
    "name", ["recent_runs", "compare_run_parameters", "class_examples"]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["match_config_selectors", "resolve_forecast_configs", "outlier_cooccurrence"],
)
def test_queries_need_no_cartesian_or_broadcast_joins(plan_of, many_partitions, name):
    assert not re.search("Cartesian|Broadcast", plan_of(name))


def test_points_are_filtered_to_selected_series_before_shuffle(plan_of):
    tree = plan_of("resolve_forecast_configs").partition("\n\n")[0]
    assert re.search(
        r"Exchange.*\n.*HashAggregate.*\n(.*Project.*\n)?.*BroadcastHashJoin LeftSemi",
        tree,
    )
    assert "Exchange" not in tree.partition("LeftSemi")[2].partition("Scan parquet")[0]
