import base64
import random
from collections import Counter
from string import ascii_lowercase

import corpus_pipeline
from seriesflow.sources.tables import materialize
from tests.llm.corpus import (
    NON_UNIQUE_ID_DOCS,
    Doc,
    replace_words,
    create_docs_df,
    generate_text,
    write_documents,
)


def test_each_stage_processes_previous_stage_output(spark, sample_docs, corpus_dir):
    original = generate_text("original", 200)
    injected_docs = [
        Doc(-1, original, lang=None),
        Doc(10_001, replace_words(original, 1, 1)),
        Doc(10_002, "12 34 56"),
        Doc(10_003, "это другой язык", lang=None),
        # The email address is fictitious.
        Doc(10_004, f"{generate_text('letter', 50)} someone@example.org"),
        *[
            doc._replace(doc_id=doc.doc_id and doc.doc_id + 20_000)
            for doc in NON_UNIQUE_ID_DOCS
        ],
    ]
    df = create_docs_df(
        spark,
        sample_docs + injected_docs,
        clashing=["score", "kept", "spans", "size", "epoch"],
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, corpus_dir), name)
        stage_outputs.append(df.collect())
    identified, deduped, redacted, mixed, packed = stage_outputs

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert all(
        list(rows[0].asDict()) == corpus_pipeline.COLUMNS for rows in stage_outputs[:-1]
    )
    assert count_ids(sample_docs + injected_docs) - count_ids(identified) == {
        10_002: 1,
        10_003: 1,
        None: 1,
    }
    assert [row.lang for row in identified if row.doc_id == -1] == ["en"]
    assert (
        count_ids(deduped)[-1],
        count_ids(deduped)[10_001],
        count_ids(deduped)[20_001],
    ) == (1, 0, 1)
    assert len({row.text for row in deduped}) == len(deduped) == len(redacted)
    email_doc = next(row for row in redacted if row.doc_id == 10_004)
    assert email_doc.text.endswith(" [EMAIL]") and email_doc.n_chars == len(
        email_doc.text
    )
    assert set(mixed) < set(redacted) and set(count_ids(mixed).values()) == {1, 2, 3}
    assert count_ids(row for row in packed if row.piece == 0) == count_ids(mixed)


def test_language_filter_drops_only_unknown_languages_and_noise(
    spark, sample_docs, corpus_dir
):
    # The passages and the noise are synthetic test data.
    rng = random.Random(0)
    texts = [
        "Ieri sera abbiamo mangiato gli gnocchi in una piazza vicino alla chiesa.",
        "Kemarin kami pergi ke pasar untuk membeli sayur dan buah yang segar bersama keluarga.",
        "Jana tulikwenda sokoni kununua matunda na mboga kwa ajili ya watoto wetu.",
        "Eilen kävimme torilla ostamassa tuoreita vihanneksia ja hedelmiä koko perheelle.",
        "Dün akşam çocuklarla birlikte çarşıya gidip taze sebze ve meyve aldık.",
        base64.b64encode(rng.randbytes(3_000)).decode(),
        " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(2_000)),
    ]
    df = create_docs_df(
        spark, sample_docs + [Doc(-1 - n, text, None) for n, text in enumerate(texts)]
    )
    identified = corpus_pipeline.identify_languages(spark, df, corpus_dir).collect()
    assert Counter(row.doc_id for row in identified) == Counter(
        doc.doc_id for doc in sample_docs
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
