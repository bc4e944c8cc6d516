import itertools
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from seriesflow.llm import near_duplicates, queries
from seriesflow.llm.minmax_hash import SimilarityConfig
from tests.comparing import as_tuples
from tests.llm.corpus import (
    NON_UNIQUE_ID_DOCS,
    Doc,
    replace_words,
    create_docs_df,
    generate_text,
    split_words,
    write_documents,
)


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(docs, width):
    shingle_sets = {doc.doc_id: shingles(doc.text, width) for doc in docs}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(shingles_a & shingles_b)
        if shingles_a and 100 * overlap >= 80 * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(ids), doc_id == min(ids))
        for doc_id, ids in clusters.items()
    )


def make_docs(texts, first_id=0):
    ids = random.Random(0).sample(range(first_id, first_id + len(texts)), len(texts))
    return [Doc(doc_id, text) for doc_id, text in zip(ids, texts)]


def test_connected_components_match_brute_force_and_sql(spark, tmp_path, docs):
    chain_words = generate_text("chain", 400).split()
    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    boundary_words = generate_text("edge", 103).split()
    at_and_under_80_percent = [
        " ".join(part)
        for part in (boundary_words, boundary_words[:83], boundary_words[-82:])
    ]
    short_texts = ["Ab c", "aB\n c", "ab", "É", "é", "", ""]
    all_docs = docs + make_docs(
        [*chain_texts, *at_and_under_80_percent, *short_texts], 10_000
    )
    result_df = queries.near_duplicate_components(
        spark, write_documents(tmp_path, all_docs)
    )
    with duckdb.connect() as connection:
        connection.read_parquet(str(tmp_path / "documents.parquet")).create_view(
            "documents"
        )
        sql_rows = sorted(
            connection.sql(queries.NEAR_DUPLICATE_COMPONENTS_SQL).fetchall()
        )
    assert as_tuples(result_df) == brute_force_clusters(all_docs, 4) == sql_rows


@pytest.mark.usefixtures("no_broadcasts")
def test_splitting_groups_into_blocks_preserves_clusters(spark):
    base = generate_text("base", 150)
    passage = generate_text("passage", 100)
    variants = [replace_words(base, n, n % 7) for n in range(120)]
    edited_variants = [
        replace_words(text, -n, 1) for n, text in enumerate(variants[:40])
    ]
    prefixed_texts = [f"{passage} {generate_text(n, 30)}" for n in range(80)]
    docs = make_docs(
        [
            *variants,
            *edited_variants,
            *prefixed_texts,
            *(f"{text} end" for text in prefixed_texts[:9]),
        ]
    )
    result_df = near_duplicates.find_near_duplicates(
        create_docs_df(spark, docs), block_shingles=4_000
    )
    assert as_tuples(result_df) == brute_force_clusters(docs, 5)


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    config = SimilarityConfig()
    texts = [
        text
        for n in range(300)
        for text in (generate_text(n, 60), replace_words(generate_text(n, 60), n, 3))
    ]
    signatures = config.signatures(*config.shingle_sets(pa.array(texts)))
    shingle_sets = [shingles(text, 5) for text in texts]
    exact_jaccard = np.array(
        [len(a & b) / len(a | b) for a, b in zip(shingle_sets[::2], shingle_sets[1::2])]
    )
    errors = (signatures[::2] == signatures[1::2]).mean(axis=1) - exact_jaccard[:, None]
    assert np.abs(errors.mean(axis=0)).max() < 0.01
    assert errors.mean(axis=1).var() < 0.65 * errors[:, 0].var()


def test_handles_null_and_duplicate_ids(spark):
    docs = [
        *NON_UNIQUE_ID_DOCS,
        Doc(3, NON_UNIQUE_ID_DOCS[0].text),
        Doc(None, NON_UNIQUE_ID_DOCS[0].text),
    ]
    df = create_docs_df(spark, docs, clashing=["kept", "root", "keys", "number"])
    deduped_df = near_duplicates.drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert as_tuples(deduped_df, "doc_id", "text")[:2] == [
        (1, docs[0].text),
        (2, min(docs[2:4]).text),
    ]
    assert as_tuples(deduped_df, "doc_id") == [(1,), (2,), (None,), (None,), (None,)]


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicates.find_near_duplicates(create_docs_df(spark, [])).collect() == []
    )


def test_assigns_leaders_to_skewed_and_small_buckets(spark):
    keys_expr = "array(-1, if(id < 4, id div 2, id)) AS keys"
    sketches_df = spark.range(3_000).selectExpr(
        "id AS doc_id", "9L AS n_shingles", keys_expr
    )
    expected = [(-1, doc_id, 0) for doc_id in range(3_000)] + [
        (0, 0, 0),
        (0, 1, 0),
        (1, 2, 2),
        (1, 3, 2),
    ]
    actual = as_tuples(
        near_duplicates._with_bucket_leaders(sketches_df), "key", "doc_id", "leader"
    )
    assert sorted(actual) == expected
