"""Tests for near-duplicate document grouping, validated against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from daymark.llm import queries
from daymark.llm.near_duplicates import deduplicate_by_group, find_near_duplicate_groups
from daymark.llm.set_sketch import JointEstimate, filter_candidate_pairs, sketch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_random_words,
    reference_connected_components,
    with_extra_columns,
)


def reference_near_duplicates(texts, shingle_size, percent):
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingles[doc_id] = {
            b" ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingles.items(), 2)
        if a
        and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b))
        and (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in reference_connected_components(
            shingles, edges
        ).items()
    )


def test_sketches_merge_and_estimate_similarity_without_bias():
    elements = np.random.default_rng(0).integers(
        1 << 63, size=(300, 1500), dtype=np.uint64
    )
    left, right = (
        np.array([sketch(row[part]) for row in elements])
        for part in (slice(1300), slice(100, None))
    )
    assert (np.maximum(left, right) == [sketch(row) for row in elements]).all()
    sizes = np.repeat([1300, 1400], 300)
    estimates = JointEstimate(left, right, sizes[:300], sizes[300:]).likeliest()
    assert (
        estimates.mean() == pytest.approx(0.8, abs=0.01)
        and estimates.std() < (left == right).mean(axis=1).std()
    )
    pairs = np.vstack([left, right]), sizes, np.arange(300), np.arange(300, 600)
    assert (
        len(filter_candidate_pairs(*pairs, 0.8)[0]) == 300
        and len(filter_candidate_pairs(*pairs, 0.925)[0]) < 100
    )


def test_groups_match_brute_force_for_near_threshold_cluster_and_transitive_chain(
    spark,
):
    rng = random.Random(0)
    base = make_random_words(rng, 120)
    passage = make_random_words(rng, 80)
    chain = [make_random_words(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    word_lists = [
        apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(300)
    ] + chain
    word_lists += [
        passage + make_random_words(rng, rng.randint(3, 40)) for _ in range(100)
    ] + [chain[3]] * 150
    texts = dict(
        enumerate(" ".join(words) for words in rng.sample(word_lists, len(word_lists)))
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, list(texts.values())), 3, 0.85, block_bytes=200_000
    )
    assert sorted(map(tuple, groups_df.collect())) == reference_near_duplicates(
        texts, 3, 85
    )


def test_handles_edge_cases_duplicate_rows_and_column_name_collisions(spark):
    rng = random.Random(1)
    long_doc, at_threshold, below_threshold = (
        make_random_words(rng, count) for count in (100_000, 104, 104)
    )
    word_lists = [
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        long_doc[:50_000] + make_random_words(rng, 50_000),
        at_threshold,
        at_threshold[:84],
        below_threshold,
        below_threshold[:83],
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\x0bwords ",
        "É",
        "é",
        "two\u00a0words",
    ]
    expected = reference_near_duplicates(dict(enumerate(texts)), 5, 80)
    assert [row[2] for row in expected[:7]] == [0, 0, 2, 3, 3, 5, 6]
    df = documents(
        spark, [*texts, texts[3], texts[4], texts[3]], [*range(len(texts)), 3, 4, None]
    )
    df = with_extra_columns(df, "id size digest component component_id kept n_shingles")
    groups_df = find_near_duplicate_groups(df)
    expected += [expected[3], expected[4], (None, 100, None, True)]
    assert sorted(map(tuple, groups_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    deduped_df = deduplicate_by_group(df, groups_df)
    assert deduped_df.columns == df.columns and deduped_df.count() == sum(
        row[3] for row in expected
    )
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_texts_with_same_id_are_matched_independently(spark):
    rng = random.Random(2)
    first, second, unique = (make_random_words(rng, 200) for _ in range(3))
    word_lists = [
        first,
        [*first, "more"],
        second,
        unique,
        [*second, "more"],
        [*first, "else"],
        [*second, "else"],
    ]
    df = documents(
        spark, [" ".join(words) for words in word_lists], [-1, 5, 5, 5, 7, 9, 9]
    )
    groups_df = find_near_duplicate_groups(df)
    assert sorted(map(tuple, groups_df.collect())) == [
        (-1, 196, -1, True),
        (5, 196, 5, True),
        (5, 196, 5, True),
        (5, 197, -1, False),
        (7, 197, 5, False),
        (9, 197, -1, False),
        (9, 197, 5, False),
    ]
    assert sorted(
        row.doc_id for row in deduplicate_by_group(df, groups_df).collect()
    ) == [-1, 5, 5, 5]


def test_query_matches_brute_force_on_sample_data(spark, sample_folder, sample_texts):
    actual = sorted(map(tuple, queries.near_duplicates(spark, sample_folder).collect()))
    assert actual == reference_near_duplicates(sample_texts, 3, 85)
