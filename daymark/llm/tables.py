"""Read corpus tables and resolve tokenizer file paths.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``embeddings`` has ``vec_id``, an array
``embedding`` and a ``label``; ``pages`` has ``page_id``, ``url`` and ``html``; ``benchmark`` has ``item_id`` and
``text``; ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from daymark.sources.tables import table_path


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table with all the columns in its Parquet files."""
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``). Only the driver needs it."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
