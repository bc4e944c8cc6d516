import pyarrow.parquet as pq
import pytest

from seriesflow.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from seriesflow.llm.tokenizing import BroadcastTokenizer, resolve_tokenizer_path
from seriesflow.session import default_settings
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, write_documents


@pytest.fixture(scope="session")
def sample_docs(samples):
    return [
        Doc(**row) for row in pq.read_table(samples / "documents.parquet").to_pylist()
    ]


@pytest.fixture(scope="session")
def docs(sample_docs):
    """Return the smallest sample corpus plus the handwritten edge-case documents."""
    return sample_docs + EDGE_CASE_DOCS


@pytest.fixture(scope="session")
def corpus_dir(spark, docs, tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("corpus"), docs)


@pytest.fixture(scope="session")
def byte_tokenizer(spark):
    return BroadcastTokenizer(spark, resolve_tokenizer_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def word_tokenizer(spark):
    return BroadcastTokenizer(spark, resolve_tokenizer_path(WORD_VOCABULARY))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles use all partitions, like large ones."""
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
