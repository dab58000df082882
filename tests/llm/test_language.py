"""Tests for training the byte-level language classifier and predicting over whole documents."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from daymark.llm import queries
from daymark.llm.byte_network import ByteNetwork, NetworkSettings
from daymark.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import documents, physical_plan, with_extra_columns

ENGLISH = (
    "The weather was fine, so they walked through the town with their neighbours. "
)
GERMAN = "Das Wetter war schön, und sie gingen mit ihren Nachbarn durch die Straßen. "


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, ENGLISH * 9, "en"),
        (None, GERMAN * 9, "de"),
        (3, None, "fr"),
        (4, "123", "es"),
        (5, GERMAN, None),
    ]
    labelled_df = spark.createDataFrame(
        rows * 2, "doc_id bigint, text string, lang string"
    )
    return train_language_model(
        with_extra_columns(labelled_df, "lot language position"),
        NetworkSettings(steps=80),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, NetworkSettings(window=12, filters_per_width=2))
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    windows = rng.integers(256, size=(5, 12))
    classes = rng.integers(3, size=5)
    for name, gradient in network.gradients(windows, classes).items():
        direction = rng.normal(size=gradient.shape) * (gradient != 0)
        losses = []
        for step in (1e-6, -2e-6):
            network.weights[name] += step * direction
            losses.append(
                -np.log(
                    network.window_probabilities(windows)[np.arange(5), classes]
                ).mean()
            )
        assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def reference_probabilities(network, text):
    """Compute class probabilities with a naive forward pass that loops over windows, filters and positions."""
    settings = network.settings
    weights = network.weights
    data = text.encode().lower()
    max_width, total = max(settings.widths), 0
    for start in range(0, len(data), settings.window - max_width + 1):
        window = data[start : start + settings.window]
        embedded, pooled = (
            weights["embedding"][list(window.ljust(settings.window, b"\xff"))],
            [],
        )
        for kernel, width in zip(
            weights["filters"].T, np.repeat(settings.widths, settings.filters_per_width)
        ):
            patches = [
                embedded[i : i + width].ravel()
                for i in range(settings.window - max_width + 1)
            ]
            pooled.append(max(patch @ kernel[: len(patch)] for patch in patches))
        hidden = np.maximum(pooled + weights["filter_bias"], 0)
        exp_logits = np.exp(
            (hidden @ weights["output"] + weights["output_bias"]).astype(float)
        )
        total += len(window) * exp_logits / exp_logits.sum()
    return total / total.sum()


def test_predictions_match_reference_forward_pass(model):
    texts = [
        "a",
        "die Town",
        ENGLISH * 3 + GERMAN * 2,
        GERMAN * 4 + "東京 " * 30,
        "x" * 125,
        "x" * 126,
    ]
    for text, prediction in zip(texts, model.predict(pa.array(texts)).to_pylist()):
        probs = reference_probabilities(model.network, text)
        assert prediction == {
            "lang_pred": model.languages[probs.argmax()],
            "score": pytest.approx(probs.max(), abs=1e-4),
        }


def test_language_ties_are_broken_alphabetically():
    network = ByteNetwork(2, NetworkSettings())
    network.weights["output"][:] = 0
    assert LanguageModel(("de", "en"), network).predict(pa.array(["a"]))[0].as_py() == {
        "lang_pred": "de",
        "score": 0.5,
    }


def test_training_covers_end_of_long_documents(spark):
    rows = [
        (doc_id, "0" * 700_000 + text * 2000, lang)
        for doc_id, text, lang in [(1, ENGLISH, "en"), (2, GERMAN, "de")]
    ]
    labelled_df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    predictions = train_language_model(labelled_df, NetworkSettings(steps=150)).predict(
        pa.array([ENGLISH, GERMAN])
    )
    assert (
        predictions.field("lang_pred").to_pylist() == ["en", "de"]
        and min(predictions.field("score").to_pylist()) > 0.9
    )


def test_handles_edge_cases_duplicate_rows_and_column_name_collisions(spark, model):
    mostly_german = ENGLISH * 300 + GERMAN * 6000
    texts = [
        None,
        "",
        " \n",
        "12 + 34 = 46 😀",
        ENGLISH,
        ENGLISH,
        ENGLISH.upper(),
        "ihren Nachbarn",
        mostly_german,
    ]
    df = with_extra_columns(
        documents(spark, texts, [None] * len(texts)), "lang lang_pred score"
    )
    predictions_df = identify_languages(df, model)
    result = predictions_df.collect()
    assert model.languages == ("de", "en")
    assert (
        "Exchange" not in physical_plan(predictions_df)
        and physical_plan(predictions_df).count("in_portions") == 1
    )
    assert [row.lang_pred for row in result] == ["und"] * 4 + ["en"] * 3 + ["de"] * 2
    assert [row.score for row in result[:4]] == [0] * 4 and all(
        0.5 < row.score <= 1 for row in result[4:]
    )
    assert (
        result[-1].score == pytest.approx(6000 / 6300, abs=0.01)
        and result[0].lang == "lang"
    )
    assert filter_by_language(df, model).collect() == df.collect()[4:]
    assert filter_by_language(df, model, ("en",)).collect() == df.collect()[4:7]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, []).withColumn("lang", lit("en"))
    untrained_model = train_language_model(empty_df)
    assert identify_languages(empty_df, untrained_model).collect() == []
    assert tuple(
        identify_languages(documents(spark, [ENGLISH]), untrained_model).first()
    )[2:] == ("und", 0.0)


def test_accuracy_is_high_on_held_out_sample_documents(spark, sample_folder):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    }
    rows = queries.language_id(spark, sample_folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            doc_id,
            *(
                (GERMAN, "de")
                if zlib.crc32(b"%d" % doc_id) % 4 == 2
                else (ENGLISH, "en")
            ),
        )
        for doc_id in range(20)
    ]
    spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.lang_pred for row in queries.language_id(spark, str(tmp_path)).collect()
    } == {"en"}
