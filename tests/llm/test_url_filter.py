"""Test URL rules on hand-computed cases and the classifier on held-out URLs. All URLs are synthetic."""

import re
import struct

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import crc32

from daymark.llm import queries
from daymark.llm.starter_labels import starter_urls
from daymark.llm.url_filter import classify_urls, train_url_model
from tests.llm.corpus import physical_plan, with_extra_columns

LONG_PATH = "/library" * 30_000
CASES = [
    (
        "https://A.Example.NET/en/Page?x=/de/#y",
        "a.example.net",
        "/en/Page",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("https://net/", "net", "/", "net/", "block"),
    ("https://library.net?to=/", "library.net", "", None, "allow"),
    ("https://planet/news", "planet", "/news", None, "allow"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    (
        "http://www.example.com/de/1#top",
        "www.example.com",
        "/de/1",
        "example.com/de/",
        "block",
    ),
    (
        "http://casino.example.org/fr/poker",
        "casino.example.org",
        "/fr/poker",
        "org/fr/",
        "allow",
    ),
    (
        "http://casino.example.org/es/poker",
        "casino.example.org",
        "/es/poker",
        None,
        "block",
    ),
    ("x://ÉCOLE.test/a\nb://c", "École.test", "/a\nb://c", None, "allow"),
    (f"http://wiki.test{LONG_PATH}", "wiki.test", LONG_PATH, None, "allow"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_classify_urls_handles_edge_cases_and_column_name_collisions(spark):
    pages_df = spark.createDataFrame([case[:1] for case in CASES], "url string")
    pages_df = with_extra_columns(
        pages_df, "host path rule verdict block_score blocked"
    )
    model = train_url_model(starter_urls(spark))
    result_df = classify_urls(pages_df, model, queries.URL_RULES).select(
        "url", "host", "path", "rule", "verdict", "blocked"
    )
    assert list(map(tuple, result_df.collect())) == [
        (*case, "blocked") for case in CASES
    ]
    assert classify_urls(pages_df.limit(0), model).collect() == []


@pytest.mark.parametrize("large", [False, True])
def test_large_rule_table_gives_same_verdicts_as_small_rule_set(spark, request, large):
    if large:
        request.getfixturevalue("many_partitions")
    rule_rows = [
        *queries.URL_RULES.items(),
        (None, None),
        ("Both.test", "allow"),
        ("Both.test", "block"),
    ]
    rule_rows += [("a.tie.test/", "allow"), ("tie.test/ab", "block")]
    rule_rows += [
        (rule, "block")
        for n in range(2000)
        for rule in (f"site{n}.test/", f"videos.test/watch/{n}")
    ]
    cases = [
        *CASES,
        ("http://www.site7.test/x", "www.site7.test", "/x", "site7.test/", "block"),
        (
            "http://videos.test/watch/12345",
            "videos.test",
            "/watch/12345",
            "videos.test/watch/1234",
            "block",
        ),
        ("http://both.test", "both.test", "", "Both.test", "block"),
        ("http://a.tie.test/abc", "a.tie.test", "/abc", "a.tie.test/", "allow"),
    ]
    pages_df = spark.createDataFrame([case[:1] for case in cases], "url string")
    pages_df = with_extra_columns(pages_df, "host path rule verdict block_score domain")
    rules_df = spark.createDataFrame(rule_rows, "rule string, verdict string")
    model = train_url_model(starter_urls(spark))
    result_df = classify_urls(pages_df, model, rules_df).select(
        "url", "host", "path", "rule", "verdict", "domain"
    )
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        [(*case, "domain") for case in cases], key=repr
    )


def test_accepts_empty_rule_table_and_rejects_invalid_verdicts(spark):
    model = train_url_model(spark.createDataFrame([], "url string, blocked boolean"))
    pages_df = spark.createDataFrame([("http://a.test/",)], "url string")
    rules_df = spark.createDataFrame([("test/", None)], "rule string, verdict string")
    assert classify_urls(pages_df, model, rules_df.limit(0)).select(
        "rule", "verdict"
    ).collect() == [(None, "allow")]
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(pages_df, model, rules_df)


def test_classifier_accuracy_on_held_out_urls(spark):
    labelled_df = starter_urls(spark)
    is_held_out = crc32("url") % 4 == 0
    predictions = classify_urls(
        labelled_df.filter(is_held_out),
        train_url_model(labelled_df.filter(~is_held_out)),
    ).collect()
    assert (
        np.mean([(row.verdict == "block") == row.blocked for row in predictions]) > 0.93
    )


def test_model_without_labels_gives_neutral_score_and_allows_url(spark):
    model = train_url_model(
        spark.createDataFrame(
            [(None, True), ("http://a/", None)], "url string, blocked boolean"
        )
    )
    row = classify_urls(
        spark.createDataFrame([("http://casino.test/",)], "url string"), model
    ).first()
    assert (row.block_score, row.verdict) == (0.5, "allow")
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(starter_urls(spark), model, {"test/": "ignore"})


def test_rule_host_is_case_insensitive_and_path_is_case_sensitive(spark):
    model = train_url_model(spark.createDataFrame([], "url string, blocked boolean"))
    pages_df = spark.createDataFrame(
        [("http://www.shop.test/Ads/1",), ("http://www.shop.test/ads/1",)], "url string"
    )
    result_df = classify_urls(pages_df, model, {"Shop.TEST/Ads/": "block"}).select(
        "rule", "verdict"
    )
    assert list(map(tuple, result_df.collect())) == [
        ("Shop.TEST/Ads/", "block"),
        (None, "allow"),
    ]


def test_query_prunes_columns_and_avoids_shuffles_and_python_udfs(spark, sample_folder):
    result_df = queries.url_verdicts(spark, sample_folder)
    plan = physical_plan(result_df)
    assert not any(word in plan for word in ("Python", "Exchange", "html"))
    assert {(row.rule is None, row.verdict) for row in result_df.collect()} == {
        (is_unmatched, verdict)
        for is_unmatched in (True, False)
        for verdict in ("allow", "block")
    }


def spark_hash(text, seed):
    """Compute Spark's 32-bit MurmurHash3 of a string, mixing each byte after the last 4-byte block as its own block."""

    def rotate_left(value, bits):
        return (value % 2**32 << bits | value % 2**32 >> 32 - bits) % 2**32

    data = text.encode()
    for block in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
        seed = (
            rotate_left(seed ^ rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593, 13) * 5
            + 0xE6546B64
        )
    seed = (seed ^ len(data)) % 2**32
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        seed = (seed ^ seed >> shift) * factor % 2**32
    return seed - 2**32 * (seed >> 31)


def reference_verdict(url, model):
    host, path = (
        match.groups()
        if (match := re.search(r"://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host, buckets = host.encode().lower().decode(), set()
    for part, text in (("host", f"^{host.lower()}$"), ("path", f"^{path.lower()}$")):
        ngrams = [
            text[start : start + size]
            for size in (3, 4, 5)
            for start in range(len(text) - size + 1)
        ]
        buckets |= {
            spark_hash(ngram, spark_hash(part, 42)) % len(model.weights)
            for ngram in ngrams
        }
    logit = (
        model.intercept
        + sum(model.weights[bucket] for bucket in buckets) / (len(buckets) or 1) ** 0.5
    )
    rules = [rule.partition("/") for rule in queries.URL_RULES]
    matching_rules = [
        "".join(rule)
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(f"/{rule[2]}")
    ]
    rule = max(matching_rules, key=len, default=None)
    verdict = queries.URL_RULES.get(rule, "block" if logit > 0 else "allow")
    return host, path, rule, verdict, pytest.approx(1 / (1 + np.exp(-logit)))


def test_query_matches_reference_implementation(spark, sample_folder):
    model = train_url_model(starter_urls(spark))
    pages = pq.read_table(f"{sample_folder}/pages.parquet").to_pylist()
    expected = {
        page["page_id"]: reference_verdict(page["url"], model) for page in pages
    }
    assert {
        row[0]: row[1:] for row in queries.url_verdicts(spark, sample_folder).collect()
    } == expected
