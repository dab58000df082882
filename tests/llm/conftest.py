"""Sample corpus fixtures shared by the corpus operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_folder(folders):
    return folders["medium"]


@pytest.fixture(scope="session")
def sample_texts(sample_folder):
    """Map each sample document id to its text."""
    table = pq.read_table(f"{sample_folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_items(sample_folder):
    """Map each sample benchmark item id to its text."""
    table = pq.read_table(f"{sample_folder}/benchmark.parquet")
    return dict(zip(table["item_id"].to_pylist(), table["text"].to_pylist()))
