"""Test that selectors match the expected series, both through the index and individually."""

import pytest
from pyspark.sql.functions import col, lit, size, udf

from daymark.functions.labels import selector_text
from daymark.operators import selectors as matching
from daymark.operators.selectors import (
    match_selectors,
    parse_selectors,
    select_series,
    build_selector_index,
)
from tests.builders import make_df, collect_tuples
from tests.odd_tables import EDGE_CASE_TEXTS

SERIES = {
    1: {"__name__": "sales", "job": "cards_eu", "env": "prod"},
    2: {"__name__": "sales", "job": "cards", "env": "dev"},
    3: {"__name__": "refunds", "job": "card"},
    4: {},
}
EXPECTED_MATCHES = {
    "sales": [1, 2],
    " sales { env = 'prod' } ": [1],
    '{job=~"cards_.*"}': [1],
    '{job=~"cards"}': [2],
    '{job=~"cards?"}': [2, 3],
    '{job=~"cardx{0}"}': [3],
    '{job=~"zzz|card"}': [3],
    '{job=~"cards\\w+"}': [1],
    '{job=~"(?:cards|cards_.*|card)"}': [1, 2, 3],
    '{job=~"(x|card)s"}': [2],
    '{job=~"(?i:CARD|x)"}': [3],
    '{job=~"x[|]|card"}': [3],
    '{job=~"x|"}': [4],
    '{env!="dev"}': [1, 3, 4],
    '{env=""}': [3, 4],
    '{env!~"prod|"}': [2],
    '{job=~".*"}': [1, 2, 3, 4],
    '{job=~"("}': [],
    '{job=~"a)|(.*"}': [],
    '{job="cards"': [],
    "sales{}": [],
    "": [],
}


def _series(spark, label_sets):
    rows = [
        (series_id, list(labels.items())) for series_id, labels in label_sets.items()
    ]
    return make_df(spark, "id int, labels map<string, string>", rows)


def test_selectors_match_expected_series(spark, many_partitions):
    selectors_df = parse_selectors(
        make_df(spark, "selection_value string", zip(EXPECTED_MATCHES))
    )
    matches = collect_tuples(
        match_selectors(_series(spark, SERIES), selectors_df, ["id"]),
        "selection_value",
        "id",
    )
    assert matches == sorted(
        (selector, series_id)
        for selector, series_ids in EXPECTED_MATCHES.items()
        for series_id in series_ids
    )


def test_rendered_selector_matches_only_its_source_series(spark):
    series_df = _series(
        spark,
        {series_id: {"note": text} for series_id, text in enumerate(EDGE_CASE_TEXTS)},
    )
    rendered_df = series_df.select(
        col("id").alias("own"),
        selector_text(lit(""), col("labels")).alias("selection_value"),
    )
    matches = collect_tuples(
        match_selectors(series_df, parse_selectors(rendered_df), ["id"]), "own", "id"
    )
    assert matches == [
        (series_id, series_id) for series_id in range(len(EDGE_CASE_TEXTS))
    ]


def test_select_series_filters_rows_and_rejects_malformed_selector(spark):
    assert collect_tuples(
        select_series(_series(spark, SERIES), '{job=~"cards.*",env!="dev"}'), "id"
    ) == [(1,)]
    with pytest.raises(ValueError, match="malformed"):
        select_series(_series(spark, SERIES), "{job=")


def _collect_matches(spark, label_sets, *selectors):
    parsed_df = parse_selectors(
        make_df(spark, "number int, selection_value string", enumerate(selectors))
    )
    return collect_tuples(
        match_selectors(_series(spark, label_sets), parsed_df, ["id"]),
        "number",
        "id",
        "decided",
    )


def test_quoted_backslashes_are_unescaped_for_all_operators(spark):
    series = {1: {"p": r"a\b"}, 2: {"p": r"a\\b"}, 3: {"p": "c:\\"}}
    selectors = (
        r'{p="a\\b"}',
        r'{p="a\b"}',
        r'{p=~"a\\\\b"}',
        r'{p="c:\\"}',
        r'{p="c:\"}',
    )
    assert _collect_matches(spark, series, *selectors) == [
        (0, 1, True),
        (1, 1, True),
        (2, 1, True),
        (3, 3, True),
    ]


def test_all_regex_alternatives_are_indexed(spark):
    index_df = build_selector_index(
        parse_selectors(
            make_df(
                spark, "selection_value string", [('{job=~"cards|loans_.*|loans"}',)]
            )
        )
    )
    assert collect_tuples(index_df, "_shape.label", "_start") == [
        ("job", "cards"),
        ("job", "loans"),
    ]


def test_regex_stack_overflow_marks_only_affected_match_undecided(spark):
    series = {1: {"p": "ab/" * 100_000, "q": "x"}, 2: {"p": "ab/"}}
    assert _collect_matches(
        spark, series, '{p=~"(a|b|/)*"}', '{p=~"[ab/]*"}', '{p=~"(a|b|/)*",q=""}'
    ) == [
        (0, 1, False),
        (0, 2, True),
        (1, 1, True),
        (1, 2, True),
        (2, 2, True),
    ]


def test_regex_without_literal_prefix_is_evaluated_once_per_distinct_value(
    spark, monkeypatch
):
    call_count = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def counting_udf(value):
        call_count.add(1)
        return value.endswith("_eu")

    # A Python UDF cannot run inside the per-series predicate, so its stub only checks that no matchers remain.
    monkeypatch.setattr(matching, "_holds", lambda _, value: counting_udf(value))
    monkeypatch.setattr(matching, "_picks", lambda _: size("matchers") == 0)
    series = {
        series_id: {"job": ("a_eu", "b_us", "c_eu")[series_id % 3]}
        for series_id in range(300)
    }
    matches = _collect_matches(spark, series, '{job=~".*_eu"}', "{job =~ '.*_eu'}")
    assert matches == [
        (selector, series_id, True)
        for selector in (0, 1)
        for series_id in series
        if series_id % 3 != 1
    ]
    assert call_count.value == 3


def test_selector_without_literal_prefix_applies_remaining_matchers(spark):
    assert _collect_matches(
        spark, SERIES, '{job=~".*d.*",env!="dev",__name__!~".*nds"}', '{job=~".*x"}'
    ) == [(0, 1, True)]
