"""Tests for line deduplication, validated against brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    raise_error,
    sequence,
    struct,
    transform,
    xxhash64,
)

from daymark.frames import empty_df
from daymark.llm import line_dedup, line_edits, line_prefixes, queries
from daymark.llm.line_dedup import deduplicate_lines
from daymark.llm.line_simhash import simhash_blocks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_random_words,
    make_threshold_lines,
    reference_connected_components,
    with_extra_columns,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_similar_pairs(lines, percent):
    """Yield index pairs of lines whose word-level edit similarity is at least `percent`.

    Each word of the longer line missing from the other costs an edit, so word overlap prunes most pairs up front.
    """
    postings = defaultdict(list)
    sizes = np.array([len(line) for line in lines])
    for index, line in enumerate(lines):
        overlaps = np.zeros(index, int)
        max_sizes = np.maximum(sizes[:index], len(line))
        for word, count in Counter(line).items():
            for occurrence in range(count):
                overlaps[postings[word, occurrence]] += 1
                postings[word, occurrence].append(index)
        for candidate in np.flatnonzero(100 * overlaps >= percent * max_sizes):
            if (
                100 * edit_distance(line, lines[candidate])
                <= (100 - percent) * max_sizes[candidate]
            ):
                yield index, candidate


def reference_dedup_lines(texts, percent=80):
    """Return {doc_id: (deduplicated text, lines removed)} and the number of variants merged into an earlier one."""
    lines = {
        (doc_id, i): line
        for doc_id, text in sorted(texts.items())
        for i, line in enumerate(text.split("\n"))
    }
    words = {
        line_id: tuple(regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower()))
        for line_id, line in lines.items()
    }
    variant_ids = list(
        {
            words[line_id]: line_id for line_id in reversed(lines) if words[line_id]
        }.values()
    )
    edges = [
        (variant_ids[a], variant_ids[b])
        for a, b in reference_similar_pairs(
            [words[line_id] for line_id in variant_ids], percent
        )
    ]
    canonical_ids = set(reference_connected_components(variant_ids, edges).values())
    retained_lines = {doc_id: [] for doc_id in texts}
    for line_id, line in lines.items():
        if line_id in canonical_ids or not words[line_id]:
            retained_lines[line_id[0]].append(line)
    results = {
        doc_id: ("\n".join(doc_lines), texts[doc_id].count("\n") + 1 - len(doc_lines))
        for doc_id, doc_lines in retained_lines.items()
    }
    return results, len(variant_ids) - len(canonical_ids)


def collect_results(deduped_df):
    return {row.doc_id: (row.text, row.n_lines_removed) for row in deduped_df.collect()}


@pytest.mark.parametrize("percent", [80, 60, 30, 100])
def test_lines_at_threshold_match_regardless_of_edit_position(spark, percent):
    rng, lines = random.Random(0), []
    for size in [*range(1, 42), 57, 100]:
        max_edits = size * (100 - percent) // 100
        for edits in (1, max_edits, max_edits + 1):
            edit_positions = {
                (2 * step + 1) * size // (2 * edits) for step in range(edits)
            }
            first, second, third = (make_random_words(rng, size) for _ in range(3))
            repetitive = rng.choices(make_random_words(rng, 2), k=size)
            lines += [
                first,
                [word + "x" * (i in edit_positions) for i, word in enumerate(first)],
            ]
            lines += [
                second,
                [word for i, word in enumerate(second) if i not in edit_positions],
                third,
                third[edits:],
            ]
            lines += [
                repetitive,
                apply_random_edits(rng, repetitive, min(edits, size - 1)),
            ]
    texts = dict(enumerate(map(" ".join, lines)))
    deduped_df = deduplicate_lines(
        documents(spark, list(texts.values())), percent / 100, exhaustive=True
    )
    assert collect_results(deduped_df) == reference_dedup_lines(texts, percent)[0]


def make_shifted_pairs(sizes):
    """Yield synthetic line pairs near the threshold, dropping the first word of one line to force an alignment."""
    rng = random.Random(9)
    for size in sizes:
        for line in (
            make_random_words(rng, size),
            rng.choices(make_random_words(rng, 6), k=size),
        ):
            for edits in (size // 5 - 1, size // 5):
                yield line, [
                    word + "x" * (i >= size - 1 - edits)
                    for i, word in enumerate(line[1:])
                ]
                yield apply_random_edits(rng, line[1:], edits), line


def assert_matches_edit_distance(spark, pairs):
    rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    df = spark.createDataFrame(
        rows, "id int, words array<string>, other_words array<string>"
    )
    expected = {
        pair_id
        for pair_id, left, right in rows
        if 5 * edit_distance(left, right) <= max(len(left), len(right))
    }
    assert 0 < len(expected) < len(rows)
    assert {
        row.id for row in line_edits.filter_similar_pairs(df, Fraction(1, 5)).collect()
    } == expected


def test_short_lines_are_aligned_without_sorting_words(spark, monkeypatch):
    monkeypatch.setattr(
        line_edits,
        "_spelling",
        lambda _: raise_error("words were sorted").cast("string"),
    )
    assert_matches_edit_distance(
        spark, make_shifted_pairs([10, 11, 39, 40, 127, 128, 129, 200])
    )


def test_alignment_is_exact_around_short_line_limit(spark):
    assert_matches_edit_distance(spark, make_shifted_pairs([254, 255, 256, 257, 300]))


def test_finds_all_matches_in_large_clusters_of_similar_and_reordered_lines(
    spark, monkeypatch
):
    monkeypatch.setattr(line_prefixes, "_TILE_VARIANTS", 100)
    monkeypatch.setattr(line_prefixes, "_POSTINGS_PER_PASS", 3000)
    rng = random.Random(1)
    base_line = make_random_words(rng, 30)
    words_to_shuffle = make_random_words(rng, 10)
    lines = [apply_random_edits(rng, base_line, 1) for _ in range(250)] + [
        rng.sample(words_to_shuffle, 10) for _ in range(200)
    ]
    lines += [[*line, line[0]] for line in lines[-30:]] + [
        make_random_words(rng, 12) for _ in range(120)
    ]
    rng.shuffle(lines)
    texts = {
        doc_id: "\n".join(" ".join(line) for line in lines[doc_id::200])
        for doc_id in range(200)
    }
    expected, n_merged = reference_dedup_lines(texts)
    assert n_merged > 100
    assert (
        collect_results(
            deduplicate_lines(documents(spark, list(texts.values())), exhaustive=True)
        )
        == expected
    )


@pytest.mark.parametrize("kind", ["passage", "stutter"])
def test_finds_all_matches_among_partially_similar_lines_without_all_pairs_comparison(
    spark, monkeypatch, kind
):
    candidate_counts = []
    tiled_join = line_prefixes.tiled_join

    def tiled_join_spy(*args):
        candidate_counts.append((candidates_df := tiled_join(*args)).count())
        return candidates_df

    monkeypatch.setattr(line_prefixes, "tiled_join", tiled_join_spy)
    monkeypatch.setattr(
        line_dedup,
        "group_by_simhash",
        lambda *_: empty_df(spark, "id bigint, component bigint"),
    )
    # The synthetic lines either share a passage, or share one word and repeat every word eight times.
    rng = random.Random(8)
    n_shared = 28 if kind == "passage" else 1
    n_unique = 12 if kind == "passage" else 4
    shared_words = make_random_words(rng, n_shared)
    lines = [
        [*shared_words, *(f"{word}{i}" for word in make_random_words(rng, n_unique))]
        for i in range(600)
    ]
    lines = (
        lines
        if kind == "passage"
        else [[word for word in line for _ in range(8)] for line in lines]
    )
    # Eight edits is the maximum allowed, and these change every word trigram after the first 28 words.
    lines += [
        [word + "x" * (i >= 28 and i % 3 != 2) for i, word in enumerate(line)]
        for line in lines[:20]
    ]
    texts = dict(enumerate(map(" ".join, lines)))
    expected, n_merged = reference_dedup_lines(texts)
    assert (
        collect_results(deduplicate_lines(documents(spark, list(texts.values()))))
        == expected
    )
    assert n_merged == 20 and sum(candidate_counts) < 10 * len(lines)


def test_query_finds_all_pairs_exactly_at_threshold(spark, tmp_path):
    texts = make_threshold_lines(random.Random(7))
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = {
        doc_id: ("", 1) if doc_id % 2 else (text, 0)
        for doc_id, text in enumerate(texts)
    }
    assert collect_results(queries.line_dedup(spark, str(tmp_path))) == expected


def test_simhash_block_is_bitwise_majority_of_word_hashes(spark):
    line_df = spark.range(1).withColumn("words", sequence(lit(1), lit(24)))
    hashes_col = transform("words", lambda word: xxhash64(word.bitwiseXOR(col("seed"))))
    expected = set()
    for (word_hashes,) in (
        line_df.withColumn("seed", explode(sequence(lit(33), lit(36))))
        .select(hashes_col)
        .collect()
    ):
        for _, bucket in groupby(
            sorted(word_hashes), lambda word_hash: word_hash >> 62
        ):
            if len(block_hashes := list(bucket)[:7]) >= 4:
                majority_bits = [
                    2 * sum(word_hash >> bit & 1 for word_hash in block_hashes)
                    > len(block_hashes)
                    for bit in range(64)
                ]
                expected.add(sum(bit << i for i, bit in enumerate(majority_bits)))
    assert len(expected) > 8
    assert {
        row.block % 2**64 for row in simhash_blocks(line_df, Fraction(1, 5)).collect()
    } == expected


def test_simhash_has_90_percent_recall_per_line_kind_and_no_false_positives(
    spark, many_partitions
):
    rng = random.Random(5)
    lines_by_kind = defaultdict(list)
    for size in [*range(5, 130)] * 3:
        line = make_random_words(rng, size)
        lines_by_kind["short" if size < 40 else "long"] += [
            line,
            apply_random_edits(rng, line, rng.randint(1, size // 4)),
        ]
    base_line = make_random_words(rng, 30)
    lines_by_kind["crowd"] = [
        apply_random_edits(rng, base_line, rng.randint(1, 3)) for _ in range(300)
    ]
    lines_by_kind["repetitive"] = [["ha"] * size for size in range(20, 90, 2)]
    labelled_lines = [
        (kind, " ".join(line))
        for kind, lines in lines_by_kind.items()
        for line in lines
    ]
    expected, _ = reference_dedup_lines(
        {doc_id: line for doc_id, (_, line) in enumerate(labelled_lines)}
    )
    actual = collect_results(
        deduplicate_lines(documents(spark, [line for _, line in labelled_lines]))
    )
    duplicate_ids, detected_ids = (
        {doc_id for doc_id, (_, n_removed) in results.items() if n_removed}
        for results in (expected, actual)
    )
    detected_counts = Counter(labelled_lines[doc_id][0] for doc_id in detected_ids)
    assert detected_ids <= duplicate_ids and all(
        detected_counts[kind] >= 0.9 * n
        for kind, n in Counter(
            labelled_lines[doc_id][0] for doc_id in duplicate_ids
        ).items()
    )


@pytest.mark.parametrize("exhaustive", [False, True])
def test_handles_partial_hash_collisions_and_long_near_duplicates(spark, exhaustive):
    long_line = make_random_words(random.Random(6), 80_000)
    # The hashes of w4458 and w5072 collide in their low 20 bits.
    lines = [
        "one two three w4458 today",
        "one two three w5072 tomorrow",
        " ".join(long_line),
    ]
    lines += [
        " ".join([*long_line[:500], "added", *long_line[500:]]),
        " ".join(["other", *long_line[1:-1], "ends"]),
    ]
    deduped_df = deduplicate_lines(documents(spark, lines), exhaustive=exhaustive)
    assert [
        n_removed for _, (_, n_removed) in sorted(collect_results(deduped_df).items())
    ] == [0, 0, 0, 1, 1]


def test_handles_edge_cases_duplicate_rows_and_column_name_collisions(spark):
    rng = random.Random(2)
    long_line = " ".join(make_random_words(rng, 70_000))
    repeated_lines = "\n".join(["Again and again."] * 20_000)
    rows = [
        (None, "No id.", "No id.", 0),
        (
            20,
            "Accept cookies\n\n---\nOwn words\nACCEPT, cookies!",
            "Accept cookies\n\n---\nOwn words",
            1,
        ),
        (21, "no ID\n---\n  accept\tcookies\n", "---\n", 2),
        (22, "own words", "", 1),
        (23, long_line, long_line, 0),
        (24, f"{repeated_lines}\n{long_line.upper()}", "Again and again.", 20_000),
        *[(25, "Stored twice\nOwn words", "Stored twice", 1)] * 2,
        (25, "Same id, other text", "Same id, other text", 0),
        *[(doc_id, text, text, 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    ]
    extra_columns = (
        "document positions key version id position line words n_lines_removed"
    )
    df = with_extra_columns(
        documents(spark, [row[1] for row in rows], [row[0] for row in rows]),
        extra_columns,
    )
    deduped_df = deduplicate_lines(df)
    assert deduped_df.columns == df.columns
    expected = [
        (doc_id, text, None, *extra_columns.split()[:-1], n_removed)
        for doc_id, _, text, n_removed in rows
    ]
    assert sorted(map(tuple, deduped_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert deduplicate_lines(documents(spark, [])).collect() == []


def test_variant_extraction_handles_very_long_lines_and_heavily_duplicated_rows(spark):
    long_line = make_random_words(random.Random(3), 200_000)
    short_line = make_random_words(random.Random(4), 9)
    df = documents(
        spark,
        [" ".join(long_line), *[" ".join(short_line)] * 40_000],
        [0] + [1] * 40_000,
    )
    df = df.select(
        struct(col("doc_id").alias("key"), lit(0).alias("version")).alias("document"),
        "text",
    )
    variants = line_dedup.extract_line_variants(df).orderBy("first").collect()
    hashes = (
        documents(spark, long_line + short_line)
        .orderBy("doc_id")
        .select(F.hash("text"))
        .toArrow()[0]
        .to_pylist()
    )
    assert [row.words for row in variants] == [
        hashes[: len(long_line)],
        hashes[len(long_line) :],
    ]


@pytest.fixture(scope="module")
def sample_outcomes(sample_texts):
    return reference_dedup_lines(sample_texts)


def test_exhaustive_search_matches_brute_force_on_sample_data(
    spark, sample_folder, sample_outcomes
):
    expected, n_merged = sample_outcomes
    deduped_df = deduplicate_lines(
        spark.read.parquet(f"{sample_folder}/documents.parquet"), exhaustive=True
    )
    assert n_merged and collect_results(deduped_df) == expected


def test_query_has_high_recall_and_no_false_positives_on_sample_data(
    spark, sample_folder, sample_outcomes
):
    expected, n_merged = sample_outcomes
    actual = collect_results(queries.line_dedup(spark, sample_folder))
    assert actual.keys() == expected.keys()
    for doc_id, (text, _) in expected.items():
        assert Counter(text.splitlines()) <= Counter(actual[doc_id][0].splitlines())
    assert (
        sum(
            n_removed - actual[doc_id][1] for doc_id, (_, n_removed) in expected.items()
        )
        <= 0.02 * n_merged
    )
