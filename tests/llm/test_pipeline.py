"""Tests for chaining pipeline stages and resuming a failed run. The credential is synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_random_words,
    make_threshold_lines,
    with_extra_columns,
)


def write_documents(spark, folder, texts, ids=None):
    columns = {
        "lang": when(col("doc_id") != 2, "en"),
        "source": lit(None).cast("string"),
        "n_chars": lit(0),
    }
    df = with_extra_columns(
        documents(spark, texts, ids).withColumns(columns),
        "score kept n_lines_removed secrets id",
    )
    df.write.parquet(f"{folder}/documents.parquet")
    return df.columns


def test_pipeline_applies_all_stages_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    words = make_random_words(rng, 200)
    long_text = " ".join(make_random_words(rng, 30_000))
    original = " ".join(words) + "\nAll rights reserved."
    edited_words = apply_random_edits(rng, words, 1)
    near_duplicate = " ".join(edited_words[:100]) + "\n" + " ".join(edited_words[100:])
    texts = [
        original,
        original,
        "Own text, password=hunter22\nall rights reserved",
        near_duplicate,
        None,
        "",
        "12 34",
    ]
    columns = write_documents(
        spark,
        tmp_path,
        [*texts, long_text, "twice", "twice", "no id"],
        [*range(9), 8, None],
    )
    output = f"{tmp_path}/output"
    stages = corpus_pipeline.STAGES

    def failing_stage(*_):
        return spark.range(1).select(raise_error("stopped").cast("string"))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:3], (stages[3][0], failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), output)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*[(name, failing_stage) for name, _ in stages[:3]], *stages[3:]],
    )
    packed_rows = corpus_pipeline.run(spark, str(tmp_path), output).collect()

    stage_rows = [
        spark.read.parquet(f"{output}/{name}.parquet").orderBy("doc_id").collect()
        for name, _ in stages[:-1]
    ]
    assert [[row.doc_id for row in rows] for rows in stage_rows] == [
        [None, 0, 1, 2, 3, 7, 8, 8],
        [None, 0, 2, 3, 7, 8, 8],
        [None, 0, 2, 7, 8, 8],
        [None, 0, 2, 7, 8, 8],
    ]
    assert all(list(rows[0].asDict()) == columns for rows in stage_rows)
    assert stage_rows[-1][1].text == original
    assert tuple(stage_rows[-1][2])[1:] == (
        "Own text, password=[REDACTED]",
        None,
        None,
        29,
        None,
        *columns[-5:],
    )
    assert {row.doc_id for row in packed_rows} == {None, 0, 2, 7, 8}


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [None, 2, 2, 3, 4]),
        ("line_dedup", [None, 0, 1, 2, 2, 4]),
        ("near_dedup", [None, 0, 1, 2, 2, 4]),
        ("secret_scan", [None, 0, 1, 2, 2, 3, 4]),
        ("packing", [None, 0, 1, 2, 2, 3, 4, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, expected
):
    texts = ["no id", None, "", "the same", "the same", "the same", "word " * 6000]
    columns = write_documents(spark, tmp_path, texts, [None, 0, 1, 2, 2, 3, 4])
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), "unused"
    )
    assert [row.doc_id for row in result_df.orderBy("doc_id").collect()] == expected
    assert name == "packing" or result_df.columns == columns


def test_line_dedup_removes_all_duplicates_at_threshold(spark):
    texts = make_threshold_lines(random.Random(2))
    deduped_df = corpus_pipeline.dedup_lines(spark, documents(spark, texts), "unused")
    assert [row.text for row in deduped_df.orderBy("doc_id").collect()] == texts[::2]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_documents(spark, tmp_path, [])
    with pytest.warns(UserWarning, match="no document has a language"):
        assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_language_filter_warns_and_keeps_unlabelled_corpus(spark):
    unlabelled_df = documents(spark, ["some text", None]).withColumn(
        "lang", lit(None).cast("string")
    )
    with pytest.warns(UserWarning, match="no document has a language"):
        assert (
            corpus_pipeline.filter_languages(spark, unlabelled_df, "unused").collect()
            == unlabelled_df.collect()
        )


def test_dedup_on_original_text_removes_near_duplicate_shortened_by_line_dedup(
    spark, tmp_path
):
    rng = random.Random(1)
    original = "\n".join(" ".join(make_random_words(rng, 40)) for _ in range(5))
    write_documents(
        spark, tmp_path, [original, f"{original}\nA line of its own", "Another text"]
    )
    line_deduped_df = documents(spark, [original, "A line of its own", "Another text"])
    deduped_df = corpus_pipeline.dedup_documents(
        spark, line_deduped_df, str(tmp_path), as_written=True
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2]
