"""Tests that large or duplicate-key JSON is parsed and invalid JSON is rejected. All payloads are synthetic."""

import json
from datetime import date

from pyspark.sql.functions import concat, lit, repeat

from daymark.functions.json_values import MAX_DEPTH, MAX_KEY_CHARS
from daymark.operators.executions import (
    execution_calendar,
    flatten_masked_settings,
    compute_outcomes,
)
from daymark.plans import report
from daymark.plans.collect import collect_feeds
from daymark.sources.exposition import parse_exposition_samples
from daymark.sources.range_responses import parse_response_series, explode_series_points
from daymark.sources.rest_feeds import parse_feed_metrics
from tests.builders import (
    at,
    execution,
    make_feed_response,
    make_df,
    make_response,
    collect_tuples,
)


def _collect_feed_metrics(spark, *bodies):
    responses_df = make_df(
        spark,
        "source_responses",
        [
            make_feed_response(i, "rates", "03-17", body)
            for i, body in enumerate(bodies)
        ],
    )
    return collect_tuples(
        parse_feed_metrics(responses_df, prefix=""),
        "response_id",
        "record_pos",
        "metric_name",
        "value",
    )


def test_duplicate_key_uses_last_value_at_any_depth(spark):
    body = '[{"a":1}, {"b":2,"note":"x","note":"y"}, {"c":"3","c":3,"d":4,"d":null,"e":{"f":1,"f":2}}, "{\\"g\\":5}"]'
    assert _collect_feed_metrics(spark, body) == [
        (0, 0, "a", 1.0),
        (0, 1, "b", 2.0),
        (0, 2, "c", 3.0),
    ]


def test_json_with_trailing_content_yields_no_rows(spark):
    suffixes = [
        '],"x":[1',
        '],"documents":[{"b":2}',
        "]}} rest",
        ']},"x":{"y":[1',
        ',{"b":2}',
        " x",
        '"',
    ]
    assert _collect_feed_metrics(
        spark,
        *['{"a":1}' + suffix for suffix in suffixes],
        ' {"a" : 1, "b" : "\\":"}\n',
    ) == [(7, 0, "a", 1)]


def test_parses_all_records_from_very_large_body(spark):
    record = concat(lit('{"n":1,"filler":"'), repeat("feed", 1_000_000), lit('"},'))
    body = concat(lit("["), repeat(record, 140), lit('{"n":2}]'))
    responses_df = make_df(
        spark, "source_responses", [make_feed_response(1, "x", "03-17", None)]
    ).repartition(1)
    assert collect_tuples(
        parse_feed_metrics(responses_df.withColumn("body", body))
        .groupBy("value")
        .count()
    ) == [(1.0, 140), (2.0, 1)]


def test_bodies_are_parsed_within_limits_and_counted_as_rejected_otherwise(
    spark, job_context
):
    nested_bodies = [
        '{"a":1,"b":' + "[" * (depth - 1) + "]" * (depth - 1) + "}"
        for depth in (MAX_DEPTH, MAX_DEPTH + 1)
    ]
    long_key_bodies = [
        json.dumps({"a": 1, "k" * length: "["})
        for length in (MAX_KEY_CHARS, MAX_KEY_CHARS + 1)
    ]
    bodies = [*nested_bodies, *long_key_bodies, "null", None, '{"a":"' + "[" * 2000]
    assert _collect_feed_metrics(spark, *bodies) == [(0, 0, "a", 1.0), (2, 0, "a", 1.0)]

    responses = [
        make_feed_response(i, f"feed{i}", "03-17", body)
        for i, body in enumerate(bodies)
    ]
    empty_tables = (
        "range_responses",
        "job_executions",
        "selector_runs",
        "forecast_configs",
        "store_samples",
    )
    context = job_context(source_responses=responses, **dict.fromkeys(empty_tables, []))
    rejected = collect_tuples(report.audit_documents(context).rows, "id", "reason")
    assert rejected == [(1, "too_deep"), (3, "key_too_long"), (6, "malformed")]
    assert collect_feeds(context).counters()["refused_bodies"] == 3


def test_malformed_series_does_not_affect_rest_of_range_response(spark):
    duplicate_key_series = '{"metric":{"__name__":"a","env":"dev","env":"prod"},"values":[[1,"1"],["2","2"],[3,3],"[4,\\"4\\"]"]}'
    valid_series = '{"metric":{"__name__":"b"},"values":[[5,"5"]]}'
    body = f'{{"status":"success","data":{{"result":[{duplicate_key_series}, 7, {valid_series}]}}}}'
    points_df = explode_series_points(
        parse_response_series(
            make_df(spark, "range_responses", [make_response(1, body=body)])
        )
    )
    assert collect_tuples(points_df, "series_pos", "labels", "value") == [
        (0, '{"env":"prod"}', 1.0),
        (2, "{}", 5.0),
    ]


def test_parses_execution_counters_and_settings_with_duplicate_keys(spark):
    result = '{"failed_count":5,"n":1,"n":2}'
    config = '{"cutoff_hour":3,"cutoff_hour":8,"pin":"12345"}'
    executions_df = make_df(
        spark, "job_executions", [execution(1, "converter", result, config)]
    )
    assert collect_tuples(compute_outcomes(executions_df), "failed", "status") == [
        (5, "error")
    ]
    assert collect_tuples(execution_calendar(executions_df), "business_date") == [
        (date(2026, 3, 16),)
    ]
    assert collect_tuples(
        flatten_masked_settings(executions_df, ["PIN"]), "path", "value"
    ) == [("cutoff_hour", "8"), ("pin", "12*45")]


def test_job_status_samples_match_expected_values(job_context):
    config = '{"env":"dev","env":"prod","labels":{"team":"a\\n\\"b","job_id":"own","2nd":"x","n":3,"t":"x","t":null}}'
    context = job_context(
        job_executions=[
            execution(1, "converter", {"metrics_converted": 3}, config),
            execution(
                2,
                "forecast",
                {"series_processed": 1, "failed_series": 1},
                {"env": 7, "labels": "x"},
            ),
            execution(3, "collector", "{", '{"env":"cut"', exit_code=None),
            execution(4, "report"),
        ]
    )
    status_df = report.publish_status(context).rows
    samples = collect_tuples(
        status_df, "execution_id", "metric_name", "value", "labels"
    )
    assert [(*row[:3], json.loads(row[3])) for row in samples] == [
        (
            1,
            "converter_job_status",
            1,
            {"env": "prod", "job_id": "own", "status": "success", "team": 'a\n"b'},
        ),
        (
            2,
            "forecast_job_status",
            0,
            {"env": "default", "job_id": "forecast_job", "status": "partial_success"},
        ),
        (
            3,
            "collector_job_status",
            0,
            {"env": "default", "job_id": "collector_job", "status": "failure"},
        ),
    ]
    parsed_df = parse_exposition_samples(
        context.warehouse.read(report.JOB_STATUS_LINES).withColumn("line_id", lit(0))
    )
    assert collect_tuples(parsed_df.filter("value = 1"), "labels.team", "ts") == [
        ('a\n"b', at("03-17 07:00:02"))
    ]
    assert report.publish_status(job_context()).counters()["samples_published"] == 0
