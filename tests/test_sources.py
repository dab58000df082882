"""Test text format round trips and synthetic input generation."""

import json
from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from daymark.functions.labels import label_json, metric_line, series_text
from daymark.operators.executions import flatten_masked_settings
from daymark.plans.text_files import import_lines
from daymark.sources.exports import parse_export_series
from daymark.sources.exposition import parse_exposition_samples
from daymark.sources.sample_grid import (
    as_exposition_lines,
    as_write_requests,
    generate_sample_grid,
)
from daymark.sources.tables import read_table
from daymark.sources.write_requests import requests_to_submissions
from tests.builders import NOW, execution, make_df, collect_tuples

label_sets = st.dictionaries(
    st.from_regex(r"[a-zA-Z_][a-z0-9_]{0,3}", fullmatch=True),
    st.text('\\"n\n,{}= aé🚚\t\r', max_size=8),
    max_size=4,
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(label_sets, st.floats()), min_size=40, max_size=60))
def test_metric_lines_round_trip(spark, samples):
    rows = [
        (line_id, list(labels.items()), value)
        for line_id, (labels, value) in enumerate(samples)
    ]
    line = metric_line(series_text(lit("sales"), col("labels")), col("value"), lit(7))
    lines_df = make_df(
        spark, "line_id bigint, labels map<string, string>, value double", rows
    ).select("line_id", line.alias("line"))
    parsed_df = parse_exposition_samples(lines_df).withColumn(
        "labels", label_json(col("labels"))
    )
    assert [
        (labels, repr(value))
        for _, labels, value in collect_tuples(parsed_df, "line_id", "labels", "value")
    ] == [
        (
            json.dumps(
                labels, sort_keys=True, separators=(",", ":"), ensure_ascii=False
            ),
            repr(value),
        )
        for labels, value in samples
    ]


def test_duplicate_export_label_keeps_last_value(spark):
    line = '{"metric":{"__name__":"x","a":"1","a":"2"},"values":[1],"timestamps":[1773400000000000001]}'
    (row,) = parse_export_series(make_df(spark, "export_lines", [(1, line)])).collect()
    assert (row.labels, row.samples[0].timestamp_ms) == (
        {"a": "2"},
        1773400000000000001,
    )


def test_flattened_settings_preserve_number_formatting_and_mask_secrets(spark):
    # Dummy secrets for testing only.
    config = '{"rate": 1.50, "big": 1E3, "key": 1.0, "db": {"Password": "hunter22", "\\ud800": 1}}'
    settings_df = flatten_masked_settings(
        make_df(spark, "job_executions", [execution(1, "report", None, config)])
    )
    assert collect_tuples(settings_df, "path", "value") == [
        ("big", "1E3"),
        ("db.?", "1"),
        ("db.Password", "hu****22"),
        ("key", "<float>"),
        ("rate", "1.50"),
    ]


def test_line_ids_follow_file_order_and_continue_across_imports(
    spark, tmp_path, many_partitions
):
    (tmp_path / "drop").mkdir()
    for name, count in (("a", 3), ("b", 400)):
        (tmp_path / "drop" / name).write_text(
            "".join(f"{name}{i}\n" for i in range(count))
        )
    for _ in range(2):
        assert (
            import_lines(spark, str(tmp_path / "drop"), str(tmp_path), "export_lines")
            == 403
        )
    source_lines = [f"a{i}" for i in range(3)] + [f"b{i}" for i in range(400)]
    assert collect_tuples(read_table(spark, str(tmp_path), "export_lines")) == list(
        enumerate(source_lines * 2, 1)
    )


def test_sample_grid_has_every_combination_once(spark):
    days = [date(2025, 2, 18), date(2025, 2, 17)]
    grid_df = generate_sample_grid(
        spark,
        ["X"],
        days,
        ["a", "b"],
        NOW,
        2,
        ["1h", "2h", "3h"],
        timedelta(minutes=2),
        {"env": "t"},
    )
    lines = [line for _, line in collect_tuples(as_exposition_lines(grid_df))]
    assert len({line.split()[0] for line in lines}) == len(lines) == 24
    assert (
        lines[0]
        == 'a{biz_date="18/02/2025",env="t",job="X",market_hour="1h",series_id="0"} 100.0 1773824400'
    )
    assert (
        lines[-1]
        == 'b{biz_date="17/02/2025",env="t",job="X",market_hour="3h",series_id="1"} 123.0 1773824285'
    )

    submissions_df = requests_to_submissions(
        as_write_requests(grid_df, series_per_request=10)
    )
    assert collect_tuples(submissions_df.groupBy("request_id").count()) == [
        (1, 10),
        (2, 10),
        (3, 4),
    ]
    assert collect_tuples(submissions_df, "metric_name", "value") == collect_tuples(
        grid_df, "metric_name", "value"
    )
