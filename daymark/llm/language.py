"""Document-level language identification with a byte-level CNN trained on labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from daymark.llm.batches import sub_batch_udf, text_or_empty, to_bytes
from daymark.llm.byte_network import ByteNetwork, NetworkSettings
from daymark.operators.skew import top_n_per_key, join_lookup

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_PASSAGES = 8


@dataclass(frozen=True)
class LanguageModel:
    """A classifier network and the language label of each class. Case-insensitive for ASCII letters."""

    languages: tuple[str, ...]
    network: ByteNetwork

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability, breaking ties alphabetically."""
        is_classifiable = pc.and_(
            pc.match_substring_regex(texts, _LETTER), bool(self.languages)
        )
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        probs[np.array(is_classifiable), 1:] = self.network.probabilities(
            *to_bytes(pc.ascii_lower(texts.filter(is_classifiable)))
        )
        labels = pa.array([UNDETERMINED, *self.languages]).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, pa.array(probs.max(axis=1))], ["lang_pred", "score"]
        )


def _stratified_excerpt(max_chars: int) -> Column:
    """Return ``text`` if it fits in ``max_chars``, otherwise concatenate evenly spaced passages from it."""
    passage_chars = max(max_chars // _PASSAGES, 1)
    stride = floor(length("text") / _PASSAGES)
    offset = pmod("lot", greatest(stride - passage_chars + 1, lit(1)))
    passages = [
        substring("text", (i * stride + offset + 1).cast("int"), passage_chars)
        for i in range(_PASSAGES)
    ]
    return when(length("text") > max_chars, concat_ws(" ", *passages)).otherwise(
        col("text")
    )


def train_language_model(
    labelled: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    max_per_language: int = 500,
    max_documents: int = 50_000,
    excerpt_chars: int = 1024,
) -> LanguageModel:
    """Train on a sample of up to ``max_per_language`` documents per language and ``max_documents`` in total.

    Documents are sampled by a hash of their id. Long documents are reduced to evenly spaced passages totalling
    ``excerpt_chars`` characters. Rows with no language label or no letters are ignored. If no rows remain, the
    returned model has no languages.
    """
    examples = labelled.select(
        xxhash64(id_column).alias("lot"),
        text_or_empty(text_column).alias("text"),
        col(language_column).cast("string").alias("language"),
    )
    # Downsample to about twice the required documents, regardless of how many tasks read each language.
    with_counts = join_lookup(
        examples, examples.groupBy("language").count(), ["language"], spread_by=["lot"]
    )
    candidates = with_counts.filter(
        (pmod("lot", "count") < 2 * max_per_language) & col("text").rlike(_LETTER)
    )
    excerpts = candidates.withColumn("text", _stratified_excerpt(excerpt_chars))
    ranked = top_n_per_key(excerpts, ["language"], ["lot", "text"], max_per_language)
    sample = ranked.orderBy("position", "language").limit(max_documents).toArrow()
    languages, class_ids = np.unique(sample["language"].to_numpy(), return_inverse=True)
    network = ByteNetwork(len(languages), settings)
    if len(languages):
        network.fit(
            *to_bytes(pc.ascii_lower(sample["text"].combine_chunks())), class_ids
        )
    return LanguageModel(tuple(languages), network)


def _predict_language(model: LanguageModel, text_column: str) -> Column:
    return sub_batch_udf(model.predict, "struct<lang_pred: string, score: double>")(
        text_or_empty(text_column)
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), predicted from the text alone using all of its windows.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Requires no shuffle. Duplicate rows get the same result, and empty input gives empty output. Other columns
    pass through unchanged, including nulls; existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    predicted = documents.drop("lang_pred", "score").withColumn(
        "lang_pred", _predict_language(model, text_column)
    )
    return predicted.withColumns(
        {name: col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: tuple[str, ...] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter to rows classified as one of ``languages`` (default: all trained) with a score >= ``min_score``."""
    allowed_languages = pa.array(
        model.languages if languages is None else languages, pa.string()
    )

    def matches_language(texts: pa.Array) -> pa.Array:
        labels, scores = model.predict(texts).flatten()
        return pc.and_(
            pc.is_in(labels, allowed_languages), pc.greater_equal(scores, min_score)
        )

    return documents.filter(
        sub_batch_udf(matches_language, "boolean")(text_or_empty(text_column))
    )
