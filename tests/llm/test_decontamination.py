"""Test benchmark decontamination against a brute-force n-gram matching reference."""

import hashlib
import random
from collections import defaultdict

import pytest

from daymark.llm import decontamination, queries
from daymark.llm.decontamination import find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_words,
    physical_plan,
    reference_tokenize,
    with_extra_columns,
)


def benchmark(spark, items):
    df = documents(
        spark, [text for _, text in items], [item_id for item_id, _ in items]
    )
    return df.withColumnRenamed("doc_id", "item_id")


def reference_decontaminate(rows, items, window_words=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tuple(reference_tokenize(text))
        for pos in range(max(len(words) - window_words + 1, bool(words))):
            ngram_index[words[pos : pos + window_words]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tuple(reference_tokenize(text))
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for pos in range(len(words) - length + 1):
                if (ngram := words[pos : pos + length]) in ngram_index:
                    hit_positions.update(range(pos, pos + length))
                    matched_ids |= ngram_index[ngram]
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids - {None})


def assert_matches_reference(result, rows, items, window_words=10):
    actual = []
    for row in result.collect():
        hit_positions = [
            pos for span in row.spans for pos in range(span.start, span.end)
        ]
        assert (row.n_hit, row.contaminated) == (
            len(hit_positions),
            bool(hit_positions),
        )
        actual.append((row.doc_id, row.n_words, hit_positions, row.item_ids))
    assert sorted(actual, key=repr) == sorted(
        reference_decontaminate(rows, items, window_words), key=repr
    )


def test_merges_overlapping_and_adjacent_matches_into_one_span(spark):
    items = [(10, "A b c d"), (9, "c, d; e"), (8, "x")]
    result = find_contamination(
        documents(spark, ["a B-c d e x y x a b"]),
        benchmark(spark, items),
        window_words=3,
    )
    assert result.select("n_words", "spans", "n_hit", "item_ids").collect() == [
        (10, [(0, 6), (7, 8)], 7, [8, 9, 10])
    ]
    assert "Python" not in physical_plan(result) and "Arrow" not in physical_plan(
        result
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_verification_rejects_false_positives_from_small_vocabulary(
    spark, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("many_partitions")
    rng = random.Random(0)
    items = list(
        enumerate(
            " ".join(rng.choices("abc", k=length))
            for length in (3, 4, 5, 7, 8, 9, 30, 200)
        )
    )
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(200)]
    result = find_contamination(
        documents(spark, texts),
        benchmark(spark, items),
        window_words=8,
        shingle_words=4,
    )
    assert_matches_reference(result, enumerate(texts), items, 8)


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    original_token = decontamination._token
    monkeypatch.setattr(
        decontamination, "_token", lambda size: original_token(size) % 2
    )
    words = make_random_words(random.Random(1), 40)
    items = [(1, " ".join(words[:20]))]
    texts = [" ".join(words[start:]) for start in (0, 10, 11, 35)]
    result = find_contamination(documents(spark, texts), benchmark(spark, items))
    assert_matches_reference(result, enumerate(texts), items)


def test_lower_containment_threshold_tolerates_word_substitution(spark):
    item = "a b c d e f g h i j"
    texts = ["z a b c d X f g h i j", "a b X d e f X h i j", "X b c d e f g h i X"]
    result = find_contamination(
        documents(spark, texts), benchmark(spark, [(1, item)]), 10, 2, containment=0.75
    )
    assert [row.spans for row in result.orderBy("doc_id").collect()] == [
        [(1, 11)],
        [],
        [(0, 10)],
    ]


def test_handles_edge_cases_long_texts_duplicates_and_column_name_collisions(spark):
    words = make_random_words(random.Random(2), 100_000)
    suffix = " ".join(words[-12:])
    items = [
        (1, suffix.upper()),
        (1, "a"),
        *[(2, suffix)] * 2,
        (None, "line two"),
        (3, None),
        (4, "?!"),
        (5, "ΟΔΟΣ"),
    ]
    items += [(6, "οδος"), (7, "again " * 10), (8, "i̇stanbul")]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, " ".join(words)),
        (21, "Again! " * 30_000),
        (None, suffix),
        *[(22, suffix)] * 2,
    ]
    rows += [(22, "same id, clean text")]
    names = "document words token position window item_id spans item_ids n_words n_hit"
    df = with_extra_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]),
        names,
    )
    result = find_contamination(
        df, with_extra_columns(benchmark(spark, items), "words window start")
    )
    assert_matches_reference(result, rows, items)
    assert result.select("blank", *names.split()[:6]).distinct().collect() == [
        (None, *names.split()[:6])
    ]


def test_handles_empty_tables(spark):
    assert_matches_reference(
        find_contamination(documents(spark, ["a b"]), benchmark(spark, [])),
        [(0, "a b")],
        [],
    )
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )


def test_query_matches_reference_on_sample_data(
    spark, sample_folder, sample_texts, sample_items
):
    expected = []
    for doc_id, n_words, hit_positions, matched_ids in reference_decontaminate(
        sample_texts.items(), sample_items.items()
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert sorted(
        queries.benchmark_contamination(spark, sample_folder).collect()
    ) == sorted(expected)
