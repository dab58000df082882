"""Tests that sequence packing preserves all tokens in order and chooses minimum-cost splits."""

import random
import zlib
from collections import Counter
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from daymark.llm import queries
from daymark.llm.packing import (
    PackingSettings,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from daymark.llm.tables import tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_extra_columns


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def run_packing(df, settings=PackingSettings(), **options):
    return pack_documents(
        df, tokenizer_path(queries.PACKING_TOKENIZER), 2, settings, **options
    )


def sort_and_check_pieces(pieces_df, window):
    """Return the pieces sorted by sequence and offset, asserting each sequence is contiguous and fits the window."""
    rows = sorted(pieces_df.collect(), key=lambda row: (row.sequence_id, row.offset))
    sequence_lengths = Counter()
    for row in rows:
        assert row.offset == sequence_lengths[row.sequence_id] and row.length > 0
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= window
    return rows


def test_optimal_splits_match_brute_force_cost():
    rng, window = random.Random(0), 10
    for _ in range(200):
        positions = list(
            accumulate([0, *rng.choices(range(1, window + 1), k=rng.randint(1, 9))])
        )
        penalties = {position: rng.choice([0, 1, 4, 25]) for position in positions}

        def compute_cost(splits):
            lengths = [end - start for start, end in pairwise(splits)]
            return (
                sum(window - n for n in lengths)
                + sum(map(penalties.get, splits[1:]))
                + 1e9 * (max(lengths) > window)
            )

        interior_splits = (
            splits
            for size in range(len(positions))
            for splits in combinations(positions[1:-1], size)
        )
        optimal_splits = find_optimal_splits(
            positions, list(penalties.values()), window
        )
        assert compute_cost(optimal_splits) == min(
            compute_cost([0, *splits, positions[-1]]) for splits in interior_splits
        )


def test_splits_prefer_document_then_sentence_boundaries(spark):
    texts = ["a b c. d e", "f g h i j. k l m n o", "p"]
    pieces_df = run_packing(
        documents(spark, texts),
        PackingSettings(window=10, sentence_penalty=2, truncation_penalty=8, stride=1),
    )
    assert [
        (row.sequence_id, row.doc_id, row.start, row.length)
        for row in sort_and_check_pieces(pieces_df, 10)
    ] == [
        (0, 0, 0, 7),
        (1, 1, 0, 6),
        (2, 1, 6, 6),
        (2, 2, 0, 2),
    ]
    sequences = (
        assemble_sequences(pieces_df, 10, pad_id=7).orderBy("sequence_id").collect()
    )
    assert [
        (row.n_tokens, np.frombuffer(row.ids, "<u4")[row.n_tokens - 1 :].tolist())
        for row in sequences
    ] == [
        (7, [2, 7, 7, 7]),
        (6, [269, 7, 7, 7, 7]),
        (8, [2]),
    ]


def test_handles_edge_cases_duplicate_rows_and_column_name_collisions(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        "no full stop " * 30_000,
        "z" * 70_000,
        "twice",
        "twice",
        "b",
        "a",
        "no id",
    ]
    ids = [*range(len(texts) - 5), 50, 50, 60, 60, None]
    df = with_extra_columns(
        documents(spark, texts, ids),
        "id shard size start length offset ids sequence_id",
    )
    expected = sorted(
        zip(ids, texts), key=lambda row: (-1 if row[0] is None else row[0], row[1])
    )
    token_bytes = b"".join(
        row.ids for row in sort_and_check_pieces(run_packing(df), 4096)
    )
    assert np.frombuffer(token_bytes, "<u4").tolist() == [
        token for _, text in expected for token in ids_of(text)
    ]
    assert run_packing(documents(spark, [])).collect() == []


def test_shards_preserve_sparse_id_order_regardless_of_partitioning(
    spark, sample_texts
):
    ids = [random.Random(seed).getrandbits(63) - (1 << 62) for seed in range(300)]
    df = documents(spark, list(sample_texts.values())[:300], ids)
    baseline, repartitioned = (
        sort_and_check_pieces(
            run_packing(input_df, PackingSettings(512), shard_bytes=40_000), 512
        )
        for input_df in (df, df.repartition(5))
    )
    assert baseline == repartitioned
    assert [(row.doc_id, row.start) for row in baseline] == sorted(
        (row.doc_id, row.start) for row in baseline
    )
    assert len({row.sequence_id >> 36 for row in baseline}) > 4


def test_query_packs_all_sample_tokens_with_low_padding_overhead(
    spark, sample_folder, sample_texts, ids_of
):
    rows = sort_and_check_pieces(queries.packed_sequences(spark, sample_folder), 4096)
    packed_counts = Counter()
    tokens = {
        doc_id: np.array(ids_of(text), "<u4") for doc_id, text in sample_texts.items()
    }
    for row in rows:
        assert (row.start, row.doc_tokens) == (
            packed_counts[row.doc_id],
            len(tokens[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            tokens[row.doc_id][row.start : row.start + row.length]
        )
        packed_counts[row.doc_id] += row.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens.items()
    }
    assert packed_counts.total() > 0.985 * 4096 * len({row.sequence_id for row in rows})


def test_cost_ties_are_broken_by_later_split():
    assert find_optimal_splits([0, 2, 3, 4, 6], [0] * 5, window=4) == [0, 4, 6]
