"""Fixtures for small synthetic document DataFrames and the sample corpora."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from wattshed.runtime import create_small_dataframe


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from texts (with ids starting at 0) or (id, text) pairs."""

    def make_documents_df(rows):
        pairs = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        return create_small_dataframe(spark, pairs, "doc_id bigint, text string")

    return make_documents_df


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    columns = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))
