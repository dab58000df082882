"""Sample raw documents that resemble a target corpus (Xie et al., "Data Selection via Importance Resampling").

Both corpora are modelled as distributions over hashed word n-grams. A document's weight measures how much more likely
its n-grams are under the target. Adding Gumbel noise makes top-k selection equivalent to sampling without replacement.
Weights and scores are integers in thousandths of a nat, so results do not depend on the order of summation.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from operator import mod
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    desc,
    floor,
    lit,
    ln,
    sha2,
    struct,
    substring,
    when,
)

from daymark.llm.batches import sub_batch_udf, text_or_empty
from daymark.operators.skew import with_row_number
from daymark.scratch import store

_PER_NAT = 1000
_STRETCH_BYTES = 1 << 20
# Translation table that lowercases A-Z and maps non-alphanumeric ASCII to spaces. Non-ASCII bytes stay part of words.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def _iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield words in chunks of about 1 MB of text, since a word list uses ten times the memory of its source text."""
    text, start = text.translate(_WORD_BYTES), 0
    while (end := text.find(b" ", start + _STRETCH_BYTES)) >= 0:
        yield text[start:end].split()
        start = end
    yield text[start:].split()


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that buckets space-joined n-grams of ``shortest`` to ``longest`` words by their CRC-32."""

    shortest: int = 1
    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not 1 <= self.shortest <= self.longest or self.buckets < 1:
            raise ValueError(
                "n-grams need 1 <= shortest <= longest, and at least one bucket"
            )

    def count(self, text: bytes, counts: Counter[int]) -> int:
        """Update ``counts`` with the n-gram buckets of a UTF-8 text and return its word count.

        Each n-gram's checksum seeds the checksum of the (n+1)-gram, so n-gram strings are never built.
        """
        n_words, overlap = 0, []
        for chunk in _iter_word_chunks(text):
            words = overlap + chunk
            n_words = n_words + len(chunk)
            checksums = list(map(crc32, words))
            for size in range(1, self.longest + 1):
                if size > 1:
                    checksums = list(
                        map(
                            crc32,
                            words[size - 1 :],
                            map(crc32, repeat(b" "), checksums),
                        )
                    )
                if size >= self.shortest:
                    counts.update(
                        map(
                            mod,
                            checksums[max(len(overlap) - size + 1, 0) :],
                            repeat(self.buckets),
                        )
                    )
            overlap = words[max(len(words) - self.longest + 1, 0) :]
        return n_words


def _to_utf8_bytes(text_column: str) -> Column:
    return text_or_empty(text_column).cast("binary")


def bucket_counts(
    texts: DataFrame, features: HashedNgrams, text_column: str = "text"
) -> DataFrame:
    """Return the n-gram ``count`` for each non-empty ``bucket``. Each task shuffles at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                features.count(text.as_py(), counts)
        columns = [
            pa.array(list(values), pa.int64())
            for values in (counts.keys(), counts.values())
        ]
        yield pa.record_batch(columns, names=["bucket", "count"])

    partial_counts = texts.select(_to_utf8_bytes(text_column).alias("text")).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    return partial_counts.groupBy("bucket").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of target probability to raw corpus probability, floored to thousandths of a nat."""

    features: HashedNgrams
    gains: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        target: DataFrame,
        features: HashedNgrams = HashedNgrams(),
        text_column: str = "text",
    ) -> ImportanceModel:
        """Fit on the full text of every row in both tables, including duplicates, with add-one smoothing.

        Null and empty texts contribute no counts, so an empty table yields the uniform distribution.
        """

        def compute_smoothed_counts(texts: DataFrame) -> list[float]:
            counts = dict(bucket_counts(texts, features, text_column).collect())
            return [counts.get(bucket, 0) + 1.0 for bucket in range(features.buckets)]

        raw_counts = compute_smoothed_counts(raw)
        target_counts = compute_smoothed_counts(target)
        raw_total = sum(raw_counts)
        target_total = sum(target_counts)
        ratios = (
            n_target * raw_total / (n_raw * target_total)
            for n_raw, n_target in zip(raw_counts, target_counts)
        )
        return cls(
            features, tuple(math.floor(_PER_NAT * math.log(ratio)) for ratio in ratios)
        )

    def weigh(self, text: bytes) -> tuple[int, int, int]:
        """Return a text's word count, feature count and weight (the floored mean log ratio of its features)."""
        counts: Counter[int] = Counter()
        n_words = self.features.count(text, counts)
        n_features = counts.total()
        log_ratio_sum = math.sumprod(
            map(self.gains.__getitem__, counts), counts.values()
        )
        return n_words, n_features, log_ratio_sum // n_features if n_features else 0


def add_importance_weights(
    documents: DataFrame, model: ImportanceModel, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` without a shuffle. All three are 0 for null or empty text.

    Long texts are not truncated, duplicate rows get the same values, and empty input returns an empty result. Other
    columns pass through, including nulls, unless an output column of the same name overwrites them.
    """
    output_columns = ["n_words", "n_features", "weight"]
    result_type = pa.struct([(name, pa.int64()) for name in output_columns])

    def compute_weights(texts: pa.Array) -> pa.Array:
        return pa.array([model.weigh(text) for text in texts.to_pylist()], result_type)

    result = sub_batch_udf(
        compute_weights, "struct<n_words: bigint, n_features: bigint, weight: bigint>"
    )(_to_utf8_bytes(text_column))
    packed = documents.drop(*output_columns).withColumn(output_columns[0], result)
    return packed.withColumns(
        {name: col(output_columns[0])[name] for name in output_columns}
    )


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Derive deterministic Gumbel noise from the seed and id, so retried tasks sample the same documents."""
    digest = sha2(
        concat(lit(f"{seed}:"), coalesce(doc_id.cast("string"), lit(""))), 256
    )
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / 2**32
    return floor(-_PER_NAT * ln(-ln(uniform)))


def _compute_score_cutoff(scores: DataFrame, percent: int) -> tuple[int, int | None]:
    """Return the sample size and the lowest score in the top ``percent`` of rows.

    The histogram is safe to collect: scores are logarithms in thousandths, so there are fewer than 200,000 distinct
    values regardless of corpus size.
    """
    histogram = sorted(scores.groupBy("score").count().collect(), reverse=True)
    remaining = sample_size = percent * sum(count for _, count in histogram) // 100
    for score, count in histogram:
        if (remaining := remaining - count) <= 0:
            return sample_size, score
    return 0, None


def sample_documents(
    weighted_df: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add a noisy ``score`` to every weighted row and a one-based ``rank`` to the sampled top ``percent``.

    Only rows with at least ``min_words`` words are eligible and count towards the sample size, which is rounded down.
    Ties go to the smaller id. A null id gets the same noise as an empty string and sorts first; duplicate rows get
    consecutive ranks. Empty input returns an empty result. Other columns pass through and are materialized once, so
    drop any you do not need. Existing ``score`` and ``rank`` columns are overwritten. Only rows at or above the score
    cutoff are sorted, using range partitioning.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    doc_id = col(id_column)
    scored = weighted_df.drop("score", "rank").select(
        struct("*").alias("given"),
        doc_id.alias("id"),
        (col("weight") + _gumbel_noise(doc_id, seed)).alias("score"),
        (col("n_words") >= min_words).alias("eligible"),
    )
    scored = store(scored, "importance")
    sample_size, cutoff = _compute_score_cutoff(scored.filter("eligible"), percent)
    is_candidate = (
        col("eligible") & (col("score") >= cutoff) if sample_size else lit(False)
    )
    ranked = with_row_number(
        scored.filter(is_candidate), [], [desc("score"), "id"], "rank"
    )
    all_rows = ranked.unionByName(
        scored.filter(~is_candidate), allowMissingColumns=True
    )
    return all_rows.select(
        "given.*", "score", when(col("rank") <= sample_size, col("rank")).alias("rank")
    )


def resample(
    documents: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    percent: int = 10,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Apply ``add_importance_weights`` and ``sample_documents``, and return the sampled rows with all their columns."""
    weighted_df = add_importance_weights(
        documents, ImportanceModel.fit(documents, target, features)
    )
    return sample_documents(weighted_df, percent, min_words, seed).filter(
        col("rank").isNotNull()
    )
