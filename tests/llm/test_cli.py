from collections import Counter

import pytest

from seriesflow.llm import cli, exports, queries
from seriesflow.llm.token_files import TokenCorpus
from tests.comparing import as_tuples
from tests.llm.corpus import EDGE_CASE_DOCS, NON_UNIQUE_ID_DOCS, Doc, write_documents


def run(job, tmp_path, docs):
    output_dir = str(tmp_path / "output")
    assert (
        cli.main(
            argv=[
                job,
                "--data",
                write_documents(tmp_path, docs),
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    return output_dir


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [("chat", "conversations", "conv_id"), ("sketches", "documents", "doc_id")],
)
def test_job_writes_one_row_per_key(spark, samples, tmp_path, job, table, key):
    assert cli.main(argv=[job, "--data", str(samples), "--output", str(tmp_path)]) == 0
    keys_df = spark.read.parquet(f"{samples}/{table}.parquet").select(key).distinct()
    assert spark.read.parquet(str(tmp_path)).count() == keys_df.count()


def test_reports_missing_input_table(spark, tmp_path, capsys):
    assert (
        cli.main(
            argv=["mix", "--data", str(tmp_path), "--output", str(tmp_path / "mix")]
        )
        == 1
    )
    assert "there is no table" in capsys.readouterr().err


def test_does_not_overwrite_non_empty_output_directory(spark, tmp_path, capsys):
    data_dir = write_documents(tmp_path, NON_UNIQUE_ID_DOCS)
    assert cli.main(argv=["redact", "--data", data_dir, "--output", data_dir]) == 1
    assert "is not empty" in capsys.readouterr().err
    assert [path.name for path in tmp_path.iterdir()] == ["documents.parquet"]


def test_redaction_preserves_document_schema(spark, tmp_path):
    # The email address is fictitious.
    output_dir = run(
        "redact", tmp_path, [Doc(1, "to someone@example.org"), Doc(2, None)]
    )
    assert as_tuples(spark.read.parquet(output_dir)) == [
        Doc(1, "to [EMAIL]", n_chars=10),
        Doc(2, None),
    ]


def test_packs_short_documents_into_one_sequence(spark, tmp_path):
    (sequence,) = spark.read.parquet(
        run("sequences", tmp_path, NON_UNIQUE_ID_DOCS)
    ).collect()
    assert Counter(sequence.doc_ids) == Counter(
        doc.doc_id for doc in NON_UNIQUE_ID_DOCS
    )
    assert len(sequence.ids) == 4 * sequence.length


@pytest.mark.parametrize("docs", [NON_UNIQUE_ID_DOCS, []], ids=["unkeyed", "empty"])
def test_exports_one_end_of_text_token_per_document(spark, tmp_path, docs):
    corpus = TokenCorpus(run("export-tokens", tmp_path, docs))
    tokens = [token for ids, mask in corpus for token in ids[mask.to_pylist()]]
    assert tokens.count(exports.END_OF_TEXT_ID) == len(docs)


def test_exported_shards_contain_each_row_exactly_once(spark, tmp_path):
    docs = EDGE_CASE_DOCS + NON_UNIQUE_ID_DOCS
    rows = spark.read.parquet(run("export-shards", tmp_path, docs)).collect()
    assert Counter(row[:5] for row in rows) == Counter(docs)
    assert len({(row.shard, row.slot) for row in rows}) == len(docs)
