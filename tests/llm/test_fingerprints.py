import re

import pytest
from pyspark.sql import functions as F

from seriesflow.llm.fingerprints import Sketcher
from seriesflow.llm.queries import load_documents
from seriesflow.sources.tables import create_local_df
from tests.comparing import as_tuples
from tests.llm.corpus import (
    NON_UNIQUE_ID_DOCS,
    Doc,
    index_by_id,
    replace_words,
    create_docs_df,
    generate_text,
    split_words,
)

SKETCHER = Sketcher()


def compare(spark, sketcher, pairs):
    df = create_local_df(spark, pairs, "a string, b string")
    df = df.select(*[sketcher.sketch(F.col(name)).alias(name) for name in "ab"])
    a, b = F.col("a"), F.col("b")
    estimates_df = df.select(sketcher.resemblance(a, b), sketcher.containment(a, b))
    return [tuple(row) for row in estimates_df.collect()]


def shingles(text):
    words = split_words((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def test_sketch_contains_all_hashes_up_to_threshold(spark, docs):
    full_sketches = index_by_id(
        Sketcher(scale=1).with_sketch(create_docs_df(spark, docs))
    )
    for doc_id, row in index_by_id(
        SKETCHER.with_sketch(create_docs_df(spark, docs))
    ).items():
        hashes = full_sketches[doc_id].sketch
        assert len(hashes) == len(shingles(row.text))
        assert row.sketch == (
            [h for h in hashes if h <= SKETCHER.threshold] or hashes[:1]
        )


def test_estimates_approximate_exact_similarities(spark):
    base = generate_text("base", 4_000)
    pairs = [(base, replace_words(base, n, n)) for n in (0, 50, 300, 1_500)]
    shingle_sets = [(shingles(a), shingles(b)) for a, b in pairs]
    expected = [(len(a & b) / len(a | b), len(a & b) / len(a)) for a, b in shingle_sets]
    assert compare(spark, Sketcher(scale=1), pairs) == expected
    assert compare(spark, SKETCHER, pairs) == [
        pytest.approx(pair, abs=0.06) for pair in expected
    ]


def test_containment_detects_paragraph_in_long_document(spark):
    paragraph = generate_text("paragraph", 150)
    long_text = f"{generate_text(1, 20_000)} {paragraph} {generate_text(2, 20_000)}"
    contained, unrelated = compare(
        spark, SKETCHER, [(paragraph, long_text), (generate_text(3, 150), long_text)]
    )
    assert contained == (pytest.approx(0, abs=0.01), 1.0) and unrelated == (0.0, 0.0)


def test_distinguishes_short_texts_with_no_hash_below_threshold(spark):
    pairs = [
        ("Good day", "good\nday"),
        ("good day", "good night"),
        (None, " "),
        ("", "word"),
    ]
    assert compare(spark, Sketcher(scale=10**9), pairs) == [
        (1, 1),
        (0, None),
        (1, 1),
        (0, None),
    ]


def test_merged_sketches_match_full_text_sketch(spark):
    words = generate_text("whole", 600).split()
    first = " ".join(words[:304])
    second = " ".join(words[300:])
    sketches = [
        SKETCHER.sketch(F.lit(text)) for text in (first, second, " ".join(words))
    ]
    merged, expected = (
        spark.range(1).select(SKETCHER.merge(*sketches[:2]), sketches[2]).first()
    )
    assert merged == expected
    halves_df = create_docs_df(
        spark, [Doc(1, first, source=None), Doc(2, second, source=None)]
    )
    halves_df = SKETCHER.with_sketch(halves_df)
    assert as_tuples(SKETCHER.merge_groups(halves_df, "source")) == [
        (None, h) for h in expected
    ]


@pytest.mark.parametrize("rows", [NON_UNIQUE_ID_DOCS, []], ids=["unkeyed", "empty"])
def test_adds_sketch_to_every_row(spark, rows):
    sketched = SKETCHER.with_sketch(
        create_docs_df(spark, rows, clashing=["sketch", "hash"])
    ).collect()
    assert [(row.doc_id, bool(row.sketch)) for row in sketched] == [
        (d.doc_id, True) for d in rows
    ]


def test_plan_has_no_python_udf_or_shuffle(spark, corpus_dir, capsys):
    SKETCHER.with_sketch(load_documents(spark, corpus_dir)).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
