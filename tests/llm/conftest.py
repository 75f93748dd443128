import os

import pytest

from tapeworks.session import scoped_settings
from tests.llm.corpora import (
    create_edge_case_documents,
    documents,
    write_edge_case_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_edge_case_corpus(tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="session")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of vocabulary files")


@pytest.fixture
def awkward(spark):
    return create_edge_case_documents(spark)


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture
def small_batches(spark):
    """Use tiny Arrow batches so that duplicates rarely share a batch before the shuffle."""
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield
