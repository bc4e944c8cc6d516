import zlib
from collections import Counter

import pytest
import regex

from seriesflow.errors import InvalidSettingError
from seriesflow.llm import language_id, queries
from tests.comparing import as_tuples
from tests.llm.corpus import NON_UNIQUE_ID_DOCS, Doc, index_by_id, create_docs_df


def build_ngram_profile(texts, size):
    counts = Counter()
    for word in regex.findall(r"\p{L}+", " ".join(filter(None, texts)).lower()):
        padded = f" {word} "
        counts.update(word)
        counts.update(
            padded[i : i + n] for n in (2, 3) for i in range(len(padded) + 1 - n)
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def is_held_out(doc):
    return zlib.crc32(str(doc.doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def predicted(spark, corpus_dir):
    return index_by_id(queries.predicted_languages(spark, corpus_dir))


def test_predictions_match_reference_out_of_place_distance(docs, predicted):
    train_docs = [doc for doc in docs if doc.lang and not is_held_out(doc)]
    ranks_by_lang = {}
    for lang in {doc.lang for doc in train_docs}:
        ngrams = build_ngram_profile(
            [doc.text for doc in train_docs if doc.lang == lang], 1_000
        )
        ranks_by_lang[lang] = {ngram: rank for rank, ngram in enumerate(ngrams)}

    assert len(predicted) == len(docs)
    for doc in docs:
        ngrams = build_ngram_profile([doc.text], 300)
        distance, lang = min(
            (
                sum(
                    abs(ranks[g] - i) if g in ranks else 1_000
                    for i, g in enumerate(ngrams)
                ),
                lang,
            )
            for lang, ranks in ranks_by_lang.items()
        )
        expected = (
            (lang, pytest.approx(1 - distance / 1_000 / len(ngrams)))
            if ngrams
            else ("und", 0)
        )
        assert predicted[doc.doc_id][1:] == (is_held_out(doc), *expected)


def test_held_out_accuracy_is_at_least_95_percent(sample_docs, predicted):
    matches = [
        predicted[doc.doc_id].lang_pred == doc.lang
        for doc in sample_docs
        if is_held_out(doc)
    ]
    assert sum(matches) >= 0.95 * len(matches)


def test_ties_break_alphabetically_and_unseen_ngrams_score_zero(spark):
    profiles = language_id.fit_profiles(
        create_docs_df(spark, [Doc(1, "abc", "yy"), Doc(2, "abc", "xx")])
    )
    df = create_docs_df(
        spark, [Doc(1, "ABC!"), Doc(2, "жук")], clashing=["score", "fields"]
    )
    result_df = language_id.identify_language(df, profiles)
    assert as_tuples(result_df, "doc_id", "lang_pred", "score", "fields") == [
        (1, "xx", 1.0, "extra"),
        (2, "xx", 0.0, "extra"),
    ]


def test_language_is_undetermined_without_profiles(spark):
    profiles = language_id.fit_profiles(create_docs_df(spark, []))
    result_df = language_id.identify_language(
        create_docs_df(spark, NON_UNIQUE_ID_DOCS), profiles
    )
    assert as_tuples(result_df, "lang_pred", "score") == [("und", 0.0)] * len(
        NON_UNIQUE_ID_DOCS
    )
    assert (
        language_id.identify_language(create_docs_df(spark, []), profiles).collect()
        == []
    )


def test_rejects_profiles_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_PROFILE_ROWS", 5)
    df = create_docs_df(spark, NON_UNIQUE_ID_DOCS)
    with pytest.raises(InvalidSettingError):
        language_id.identify_language(df, language_id.fit_profiles(df))
