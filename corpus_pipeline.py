"""Convert raw documents into packed training sequences in five stages, each reading the previous stage's output.

Every stage processes long texts without truncation, treats duplicate rows identically, breaks ties by the smaller id,
and returns empty output for empty input. All but the last preserve arbitrary input columns, including null values.
"""

from __future__ import annotations

import argparse
import uuid
import warnings
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from daymark.frames import ensure_parallelism
from daymark.llm.language import LanguageModel, filter_by_language, train_language_model
from daymark.llm.line_dedup import deduplicate_lines
from daymark.llm.near_duplicates import deduplicate_by_group, find_near_duplicate_groups
from daymark.llm.packing import pack_documents
from daymark.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from daymark.llm.secret_scan import redact_secrets, starter_grammar
from daymark.llm.tables import read_corpus_table, tokenizer_path
from daymark.session import build_session, new_temp_path
from daymark.storage.files import HadoopFiles


def _recompute_n_chars(edited_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` for the edited documents and select the columns of ``docs``."""
    return edited_df.withColumn("n_chars", length("text").cast("bigint")).select(
        *[f"`{name}`" for name in docs.columns]
    )


def filter_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Keep texts that are over 50% likely to be in a language known to ``model``, trained on ``docs`` by default.

    Null texts, empty texts and texts without letters are dropped. Rows with a null ``lang`` are excluded from training
    but still classified. If the model has no languages, all rows are kept and a warning is emitted.
    """
    model = model or train_language_model(docs)
    if not model.languages:
        warnings.warn(
            "no document has a language to learn from, so none is dropped for its language",
            stacklevel=2,
        )
        return docs
    return filter_by_language(docs, model)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, and drop documents left blank as a result.

    Null and empty texts are unchanged. Lines in rows with a null id are treated as first occurrences.
    """
    removed_count_col = f"removed_{uuid.uuid4().hex}"
    deduped_df = deduplicate_lines(docs, count_column=removed_count_col)
    return _recompute_n_chars(
        deduped_df.filter((col(removed_count_col) == 0) | col("text").rlike(r"\S")),
        docs,
    )


def dedup_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str, as_written: bool = False
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first in each group.

    After line deduplication, the remainder of a near duplicate no longer matches its group. Set ``as_written`` to
    compare the remaining documents by their original texts in ``sf_dir``, so these fragments are dropped too. Rows
    with a null or empty text, or a null id, are never grouped and are always kept.
    """
    comparison_df = (
        read_corpus_table(spark, sf_dir, "documents").join(docs, "doc_id", "left_semi")
        if as_written
        else docs
    )
    return deduplicate_by_group(docs, find_near_duplicate_groups(comparison_df))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. All rows are kept, and null or empty texts are unchanged."""
    return _recompute_n_chars(redact_secrets(docs, starter_grammar()), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into segments packed into 4,096-token sequences.

    A null or empty text produces only the end-of-document token. Rows with a null id sort first.
    """
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", filter_languages),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    options: Mapping[str, Mapping] | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    Each stage is written atomically to ``output``, which defaults to a new directory in shared storage. Rerunning
    with the output directory of an interrupted run skips the completed stages. ``options`` maps stage names to
    extra keyword arguments.
    """
    output = output or new_temp_path(spark, "corpus")
    fs = HadoopFiles(spark)
    docs = ensure_parallelism(read_corpus_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        path = f"{output}/{name}.parquet"
        if not fs.exists(path):
            staging_path = fs.draft_beside(path)
            stage(spark, docs, sf_dir, **(options or {}).get(name, {})).write.parquet(
                staging_path
            )
            fs.move(staging_path, path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="the folder for the stages' tables; the pieces end up in packing.parquet",
    )
    parser.add_argument(
        "--drop-scraps",
        action="store_true",
        help="find near duplicates by the texts as written",
    )
    arguments = parser.parse_args()
    run(
        build_session(),
        arguments.input,
        arguments.output,
        {"near_dedup": {"as_written": arguments.drop_scraps}},
    )
