"""Shared input fixtures for the corpus operator tests."""

import os

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, write_corpus


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus_dir(request, tmp_path_factory):
    """Directory of the sample, edge-case (nulls, duplicates, extreme texts) or empty corpus."""
    if request.param == "sample":
        return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    if request.param == "odd":
        return write_corpus(
            tmp_path_factory.mktemp("odd"),
            EDGE_CASE_ROWS,
            [(6, 1), (6, 1), (7, 0), (7, 1), (8, None)],
        )
    return write_corpus(tmp_path_factory.mktemp("no_documents"), [])


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """The documents in `corpus_dir` as dicts."""
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
