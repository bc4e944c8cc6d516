import pickle
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seriesflow.errors import TableStateError
from seriesflow.llm import queries, token_files
from seriesflow.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import as_tuples
from tests.llm.corpus import EDGE_CASE_DOCS, NON_UNIQUE_ID_DOCS, create_docs_df


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_VOCABULARY))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.usefixtures("many_partitions")
def test_documents_round_trip_in_id_order_across_files(spark, docs, corpus_dir, encode):
    expected, offset = [], 0
    for doc in sorted(docs):
        ids = np.array(encode(doc.text), "<u4")
        expected.append((doc.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert as_tuples(queries.stored_token_ids(spark, corpus_dir)) == expected


def test_random_access_to_sequences_is_zero_copy(
    spark, tmp_path, byte_tokenizer, encode
):
    manifest = token_files.write_token_files(
        create_docs_df(spark, EDGE_CASE_DOCS),
        str(tmp_path),
        byte_tokenizer,
        end_id=0,
        sequence_length=7,
    )
    all_tokens = [token for doc in sorted(EDGE_CASE_DOCS) for token in encode(doc.text)]
    for entry in manifest.collect():
        allocated_before = pa.total_allocated_bytes()
        sequences = token_files.TokenFile(str(tmp_path / entry.file))
        file_tokens = all_tokens[entry.first_token :][: entry.n_tokens]
        assert len(sequences) == entry.n_sequences
        for index in {0, len(sequences) // 2, len(sequences) - 1}:
            ids, mask = sequences[index]
            assert len(ids) == len(mask) == 7 and not ids.flags.owndata
            assert pa.total_allocated_bytes() <= allocated_before
            assert (
                ids[mask.to_pylist()].tolist() == file_tokens[7 * index : 7 * index + 7]
            )
    stored = token_files.read_documents(spark, str(tmp_path)).orderBy("start").collect()
    assert (
        np.frombuffer(b"".join(row.ids for row in stored), "<u4").tolist() == all_tokens
    )


@pytest.mark.usefixtures("many_partitions")
def test_corpus_indexes_across_files_and_rejects_overwrite(
    spark, tmp_path, byte_tokenizer, encode
):
    def write_corpus(docs):
        return token_files.write_token_files(
            create_docs_df(spark, docs),
            str(tmp_path),
            byte_tokenizer,
            end_id=0,
            sequence_length=50,
        )

    assert write_corpus(EDGE_CASE_DOCS).count() > 1
    with pytest.raises(TableStateError):
        write_corpus(NON_UNIQUE_ID_DOCS)
    corpus = pickle.loads(pickle.dumps(token_files.TokenCorpus(str(tmp_path))))
    all_tokens = [token for doc in sorted(EDGE_CASE_DOCS) for token in encode(doc.text)]
    assert [
        token for ids, mask in corpus for token in ids[mask.to_pylist()]
    ] == all_tokens
    assert corpus[-1][0].tolist() == corpus[len(corpus) - 1][0].tolist()


def test_writes_rows_with_null_and_duplicate_ids(
    spark, tmp_path, byte_tokenizer, encode
):
    df = create_docs_df(spark, NON_UNIQUE_ID_DOCS, clashing=["file", "n_tokens", "ids"])
    token_files.write_token_files(df, str(tmp_path), byte_tokenizer, end_id=0)
    (tmp_path / "sequences" / "left-by-a-lost-task.arrow").write_bytes(b"ARROW1")
    stored = token_files.read_documents(spark, str(tmp_path)).orderBy("start").collect()
    sorted_docs = sorted(
        NON_UNIQUE_ID_DOCS, key=lambda doc: (doc.doc_id or 0, doc.text or "")
    )
    assert [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored] == [
        (doc.doc_id, encode(doc.text)) for doc in sorted_docs
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("n_texts", [1, 4_000])
def test_skewed_doc_id_is_distributed_across_files(
    spark, tmp_path, byte_tokenizer, n_texts
):
    text_col = (F.col("id") % n_texts).cast("string").alias("text")
    df = spark.range(4_000, numPartitions=16).select(F.lit(7).alias("doc_id"), text_col)
    manifest = token_files.write_token_files(
        df, str(tmp_path), byte_tokenizer, end_id=0
    )
    docs_per_file = [entry.n_documents for entry in manifest.collect()]
    assert sum(docs_per_file) == 4_000 and max(docs_per_file) <= 1_000


def test_end_id_above_uint16_widens_token_dtype(spark, tmp_path, byte_tokenizer):
    df = create_docs_df(spark, EDGE_CASE_DOCS[:1])
    token_files.write_token_files(df, str(tmp_path), byte_tokenizer, end_id=2**20)
    assert token_files.read_documents(spark, str(tmp_path)).first().ids == b"\0\0\x10\0"


def test_empty_input_writes_no_token_files(spark, tmp_path, byte_tokenizer):
    df = create_docs_df(spark, [])
    manifest = token_files.write_token_files(
        df, str(tmp_path), byte_tokenizer, end_id=0
    )
    assert (
        manifest.count()
        == token_files.read_documents(spark, str(tmp_path)).count()
        == 0
    )
