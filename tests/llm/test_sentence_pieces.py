"""Test that piece IDs match the sentencepiece library and decode back to the input text."""

import random
from functools import cache

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from daymark.llm import queries
from daymark.llm.sentence_pieces import PieceCodec, SentencePieces, read_model
from daymark.llm.suffix_array import SEPARATOR, Patterns
from daymark.llm.tables import tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_extra_columns

FRAGMENTS = [
    *" \n\t▁.,-=*aeé1東😀",
    "   ",
    "-----",
    "aaaaaaa",
    "the",
    "tion",
    "inter",
    "national",
    "представ",
    "<s>",
    "<0x41>",
]


@cache
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_MODEL))


@cache
def codec():
    return PieceCodec(*read_model(tokenizer_path(queries.PIECE_MODEL)))


def test_suffix_array_search_matches_linear_scan():
    rng = random.Random(0)
    words = [
        bytes(rng.choices(b"aaaaaab\x00", k=rng.randint(1, 40))) for _ in range(300)
    ]
    patterns = sorted(
        {word[: rng.randint(1, 30)] for word in words}
        | {b"c", b"a" * 8, b"a" * 16, b"a" * 45}
    )
    text = SEPARATOR.join([*words, b""])
    matches = sorted(
        zip(*(column.tolist() for column in Patterns(patterns).occurrences(text)))
    )
    assert matches == [
        (index, start)
        for index, pattern in enumerate(patterns)
        for start in range(len(text))
        if text.startswith(pattern, start)
    ]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
        min_size=1,
        max_size=20,
    )
)
def test_encoding_matches_library_and_round_trips(texts):
    encoded = codec().encode(pa.array(texts))
    assert encoded.to_pylist() == library().encode(texts)
    assert codec().decode(encoded).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_codec_matches_library_on_random_piece_sequences():
    rng = random.Random(1)
    id_lists = [
        [
            rng.randrange(rng.choice([300, 3000, 32_000]))
            for _ in range(rng.randint(1, 9))
        ]
        for _ in range(5000)
    ]
    texts = library().decode(id_lists)
    assert codec().decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == texts
    assert codec().encode(pa.array(texts)).to_pylist() == library().encode(texts)


def test_model_handles_edge_case_texts_and_column_name_collisions(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A long text.\n" * 50_000,
        "a" * 20_001,
        " " * 301,
    ]
    model = SentencePieces(spark, tokenizer_path(queries.PIECE_MODEL))
    df = with_extra_columns(
        documents(spark, texts, [None] * len(texts)), "piece_ids again ids"
    )
    result = model.decode(model.encode(df), text_column="again").collect()
    assert [row.piece_ids for row in result] == [
        library().encode(text or "") for text in texts
    ]
    assert [(row.again, row.ids, row.blank) for row in result] == [
        (text or "", "ids", None) for text in texts
    ]
    assert model.decode(model.encode(documents(spark, []))).collect() == []
    ids_df = spark.createDataFrame(
        [(None,), ([1, 2],), ([None],), ([-1, 99_999],)], "piece_ids array<int>"
    ).coalesce(1)
    assert [row.text for row in model.decode(ids_df).collect()] == [
        "",
        "",
        " ⁇ ",
        " ⁇  ⁇ ",
    ]


def test_query_encodes_all_sample_documents(spark, sample_folder, sample_texts):
    rows = queries.sentence_pieces(spark, sample_folder).toArrow().to_pylist()
    assert {row["doc_id"]: row["piece_ids"] for row in rows} == {
        doc_id: library().encode(text) for doc_id, text in sample_texts.items()
    }
    assert all(
        row["round_trip"] and row["n_pieces"] == len(row["piece_ids"]) for row in rows
    )
