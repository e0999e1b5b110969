"""Fixtures for the sample document corpus."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the sample documents as ``(doc_id, text)`` pairs."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
