"""Tests for importance resampling, validated against a reference that builds every n-gram and sorts all documents."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from daymark.llm import importance, queries
from daymark.llm.importance import (
    HashedNgrams,
    ImportanceModel,
    sample_documents,
    resample,
    add_importance_weights,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_words,
    reference_tokenize,
    with_extra_columns,
)


def hash_ngrams(text, features):
    words = reference_tokenize(text)
    sizes = range(features.shortest, features.longest + 1)
    ngrams = [
        " ".join(words[i : i + size])
        for size in sizes
        for i in range(len(words) - size + 1)
    ]
    return [zlib.crc32(ngram.encode()) % features.buckets for ngram in ngrams]


def reference_importance_sample(
    rows, targets, features, percent=10, min_words=20, seed=2024
):
    raw_counts = Counter(
        bucket for _, text in rows for bucket in hash_ngrams(text, features)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in hash_ngrams(text, features)
    )
    raw_total = raw_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    scored = []
    for doc_id, text in rows:
        ratios = [
            (target_counts[bucket] + 1)
            * raw_total
            / ((raw_counts[bucket] + 1) * target_total)
            for bucket in hash_ngrams(text, features)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // (
            len(ratios) or 1
        )
        id_hash = int(
            hashlib.sha256(
                f"{seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append([doc_id, len(ratios), weight, weight + gumbel_noise, None])
    eligible = [
        row
        for row, (_, text) in zip(scored, rows)
        if len(reference_tokenize(text)) >= min_words
    ]
    eligible.sort(key=lambda row: (-row[3], -math.inf if row[0] is None else row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, scored), key=repr)


def collect_results(sampled_df):
    return sorted(
        map(
            tuple,
            sampled_df.select(
                "doc_id", "n_features", "weight", "score", "rank"
            ).collect(),
        ),
        key=repr,
    )


@pytest.mark.parametrize(
    "features", [HashedNgrams(1, 1), HashedNgrams(1, 2, 97), HashedNgrams(3, 5)]
)
@pytest.mark.parametrize("stretch_bytes", [1, 9, 1 << 20])
def test_incremental_ngram_hashes_match_reference_for_any_chunk_size(
    features, stretch_bytes, monkeypatch
):
    monkeypatch.setattr(importance, "_STRETCH_BYTES", stretch_bytes)
    for text in [*filter(None, EDGE_CASE_TEXTS), "".join(map(chr, range(300)))]:
        counts = Counter()
        assert features.count(text.encode(), counts) == len(reference_tokenize(text))
        assert counts == Counter(hash_ngrams(text, features))


def test_handles_edge_cases_duplicate_rows_and_column_name_collisions(
    spark, many_partitions
):
    rng = random.Random(0)
    features = HashedNgrams(1, 2, 50)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(make_random_words(rng, 200_000)),
        "no id here",
        *["stored twice"] * 2,
        "same id",
    ]
    rows = list(zip([*range(len(EDGE_CASE_TEXTS) + 1), None, 50, 50, 50], texts))
    targets = [None, "", "Stored twice. A"]
    df = with_extra_columns(
        documents(spark, texts, [doc_id for doc_id, _ in rows]),
        "given id eligible weight rank score",
    )
    weighted_df = add_importance_weights(
        df, ImportanceModel.fit(df, documents(spark, targets), features)
    )
    sampled_df = sample_documents(weighted_df, percent=75, min_words=2, seed=2024)
    assert collect_results(sampled_df) == reference_importance_sample(
        rows, targets, features, 75, 2
    )
    assert sampled_df.select(
        "blank", "given", "id", "eligible"
    ).distinct().collect() == [(None, "given", "id", "eligible")]


def test_ties_at_cutoff_are_broken_by_smallest_id(spark):
    df = spark.range(10).select(
        col("id").alias("doc_id"), lit(20).alias("n_words"), lit(0).alias("weight")
    )
    tied_df = sample_documents(df).withColumn("weight", -col("score"))
    rows = sample_documents(tied_df, percent=39).orderBy("doc_id").collect()
    assert [(row.score, row.rank) for row in rows] == [(0, 1), (0, 2), (0, 3)] + [
        (0, None)
    ] * 7


def test_resample_favours_target_distribution_and_handles_empty_inputs(spark):
    rng = random.Random(1)
    rare_words = make_random_words(rng, 30)
    common_words = make_random_words(rng, 30)
    corpus_df = documents(
        spark,
        [
            " ".join(rng.choices(common_words if doc_id % 5 else rare_words, k=200))
            for doc_id in range(200)
        ],
    )
    target_df = documents(spark, [" ".join(rng.choices(rare_words, k=40_000))])
    empty_df = documents(spark, [])
    sampled_rows = resample(corpus_df, target_df).collect()
    assert (
        len(sampled_rows) == 20
        and sum(row.text.split()[0] in rare_words for row in sampled_rows) >= 18
    )
    assert (
        resample(empty_df, target_df).collect() == []
        and resample(corpus_df, empty_df).count() == 20
    )


def test_query_matches_brute_force_on_sample_data(
    spark, sample_folder, sample_texts, sample_items
):
    expected = reference_importance_sample(
        list(sample_texts.items()), sample_items.values(), HashedNgrams(1, 1)
    )
    assert (
        collect_results(queries.importance_resampling(spark, sample_folder)) == expected
    )
