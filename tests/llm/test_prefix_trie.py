"""Test the conversation trie against brute-force prefix enumeration. All chat turns are synthetic."""

import hashlib
import random

import pytest

from daymark.llm import prefix_trie
from daymark.llm.digests import compute_id_list_digests
from daymark.llm.prefix_trie import build_prefix_trie
from daymark.llm.queries import prefix_trie_report
from tests.builders import make_df, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    group_conversation_turns,
    reference_trie,
    with_extra_columns,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def test_trie_matches_hand_computed_example(spark):
    convs = {
        1: ["hello", "hi", "bye"],
        2: ["hello", "hi"],
        3: ["hello", "yo"],
        4: ["hi"],
    }
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [
            (conv_id, i, "user", text)
            for conv_id in convs
            for i, text in enumerate(convs[conv_id])
        ],
    )
    trie = build_prefix_trie(
        turns_df, make_df(spark, "conv_id bigint", [(0,), (1,), (None,)])
    )
    assert collect_tuples(trie.nodes, *COLUMNS) == [
        (0, 0, None, 5, 2, 3, 12),
        (1, 1, 0, 3, 2, 2, 12),
        (1, 2, 1, 2, 1, 1, 2),
        (1, 3, 1, 1, 0, 1, 0),
        (3, 2, 1, 1, 0, 1, 0),
        (4, 1, 0, 1, 0, 1, 0),
    ]
    assert collect_tuples(trie.endings()) == [
        (0, 0, 0),
        (1, 1, 3),
        (2, 1, 2),
        (3, 3, 2),
        (4, 4, 1),
    ]
    assert collect_tuples(trie.shared_turns(turns_df), "depth", "text", "n_convs") == [
        (1, "hello", 3),
        (2, "hi", 2),
    ]


@pytest.mark.parametrize(("band_height", "length"), [(2, 8), (4, 70)])
def test_totals_aggregate_across_bands_and_blocks(
    spark, many_partitions, monkeypatch, band_height, length
):
    monkeypatch.setattr(prefix_trie, "_BLOCK_TURNS", 3)
    rng = random.Random(0)
    convs = [rng.choices(["a", "bb"], k=length)]
    for _ in range(80):
        convs.append(
            (
                rng.choice(convs)[: rng.randrange(length)]
                + rng.choices(["a", "bb"], k=rng.randrange(9))
            )[:length]
        )
    rows = [
        (conv_id, 2 * i, "user", text)
        for conv_id, texts in enumerate(convs[::-1])
        for i, text in enumerate(texts)
    ]
    trie = build_prefix_trie(
        make_df(spark, TURNS_SCHEMA, rows), band_height=band_height
    )
    assert collect_tuples(trie.nodes, *COLUMNS) == [
        node[:-1] for node in reference_trie(group_conversation_turns(rows))
    ]


def test_report_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = "😀" * 300_000
    rows = [(conv_id, 0, "user", text) for conv_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, None, None, "first"),
        (20, -5, "user", None),
        (21, 0, "", "first"),
        (21, 1, "user", ""),
    ]
    rows += [
        (22, 0, "user", "b"),
        (22, 0, "user", "a"),
        (22, 0, "bot", "z"),
        *[(22, 1, "user", "twice")] * 2,
    ]
    rows += [
        (23, 1, "bot", "z"),
        (23, 2, "user", "a"),
        (23, 3, "user", "b"),
        (23, 4, "user", "twice"),
    ]
    rows += [
        (24, 0, "a:", "b"),
        (25, 0, "a", ":b"),
        (-26, 0, "u", long_text),
        (27, 0, "u", long_text),
        (28, 0, "u", long_text + "!"),
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, [*rows, (None, 0, "user", "nobody's")])
    report_df = prefix_trie_report(
        with_extra_columns(turns_df, "depth digest order place n_chars salt")
    )
    assert collect_tuples(report_df) == reference_trie(group_conversation_turns(rows))


def test_empty_input_produces_no_root_node(spark):
    assert prefix_trie_report(make_df(spark, TURNS_SCHEMA, [])).collect() == []


def test_long_id_list_is_hashed_in_numeric_order(spark):
    ids_df = spark.range(-3000, 30_000).selectExpr("id % 7 = 0 AS key", "id * 3 AS id")
    ids_by_key = {
        key: [str(3 * i) for i in range(-3000, 30_000) if (i % 7 == 0) == key]
        for key in (False, True)
    }
    expected = [
        (key, hashlib.sha256(",".join(ids).encode()).hexdigest())
        for key, ids in ids_by_key.items()
    ]
    assert (
        collect_tuples(compute_id_list_digests(ids_df, ["key"], "id", "digest"))
        == expected
    )
