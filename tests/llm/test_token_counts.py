"""Test that token counts match those from tokenizing each text without chunking."""

import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daymark.llm import queries, word_memo
from daymark.llm.tables import tokenizer_path
from daymark.llm.token_counts import ChunkedEncoder, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    physical_plan,
    with_extra_columns,
)

TOKENIZER_FILES = [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
FRAGMENTS = [
    *" \n\t\u00a0\u2003'.,!aAé\u0301İ1東😀",
    "  ",
    "'ll",
    "'s",
    "the",
    "aaaaaaaaaaaaaaaaaaaaaaaa",
    "<|endoftext|>",
]


@cache
def whole(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@cache
def in_tiny_chunks(name):
    return ChunkedEncoder(
        Path(tokenizer_path(name)).read_text(), chunk_chars=23, overlap_chars=9
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=40, max_size=160).map("".join))
def test_chunked_and_memoized_encoding_match_full_text_encoding(name, text):
    encoder = in_tiny_chunks(name)
    assert sum(encoder.spliced(text), []) == whole(name)(text)
    assert encoder.words.encode(pa.array([text]))[0].tolist() == whole(name)(text)


def test_overlap_inside_long_word_expands_to_include_word_boundary():
    text = "some words first " * 9 + "ab" * 2000 + " and then more words" * 1000
    chunks = list(in_tiny_chunks(TOKENIZER_FILES[0]).spliced(text))
    assert sum(chunks, []) == whole(TOKENIZER_FILES[0])(text)
    assert len(chunks) > 2 and max(map(len, chunks)) >= len(
        whole(TOKENIZER_FILES[0])("ab" * 1999)
    )


def test_counts_stay_correct_when_full_word_cache_resets(monkeypatch):
    monkeypatch.setattr(word_memo, "MEMO_BYTES", 0)
    for text in filter(None, EDGE_CASE_TEXTS):
        assert in_tiny_chunks(TOKENIZER_FILES[0]).words.count(
            pa.array([text])
        ).tolist() == [len(whole(TOKENIZER_FILES[0])(text))]


def test_rejects_tokenizer_that_cannot_encode_words_independently():
    tokenizer_config = json.loads(Path(tokenizer_path(TOKENIZER_FILES[0])).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="split its input"):
        ChunkedEncoder(json.dumps(tokenizer_config))


def test_count_tokens_handles_edge_case_texts_and_column_name_collisions(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A long text, isn't it?\n" * 20_000,
        "x" * 100_000,
        " " * 70_000,
    ]
    df = with_extra_columns(
        documents(spark, texts, [None] * len(texts)), "n_tokens n_bytes count"
    )
    counts_df = count_tokens(df, tokenizer_path(TOKENIZER_FILES[0]))
    assert "Exchange" not in physical_plan(counts_df)
    assert [
        (row.n_bytes, row.n_tokens, row["count"], row.blank)
        for row in counts_df.collect()
    ] == [
        (
            len((text or "").encode()),
            len(whole(TOKENIZER_FILES[0])(text)),
            "count",
            None,
        )
        for text in texts
    ]
    assert (
        count_tokens(documents(spark, []), tokenizer_path(TOKENIZER_FILES[0])).collect()
        == []
    )


def test_query_counts_tokens_for_all_sample_documents(
    spark, sample_folder, sample_texts
):
    counts = {
        doc_id: len(whole(TOKENIZER_FILES[0])(text))
        for doc_id, text in sample_texts.items()
    }
    expected = [
        (doc_id, len(sample_texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in counts.items()
    ]
    assert sorted(
        map(tuple, queries.token_counts(spark, sample_folder).collect())
    ) == sorted(expected)
