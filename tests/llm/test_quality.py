import math
import random
from collections import Counter, defaultdict
from unittest import mock

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from seriesflow.llm import kneser_ney, quality, queries
from tests.comparing import as_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    NON_UNIQUE_ID_DOCS,
    Doc,
    index_by_id,
    replace_words,
    create_docs_df,
    generate_text,
    split_words,
)


class ReferenceKneserNey:
    """Recursive, dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = self.estimate_discounts(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate_discounts(count_freqs):
        if count_freqs[1] and count_freqs[2] and count_freqs[3]:
            y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
            discounts = [
                k - (k + 1) * y * count_freqs[k + 1] / count_freqs[k] for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return discounts
        return [0.5, 1.0, 1.5]

    def grams(self, text):
        data = b"\xff" * (self.order - 1) + (text or "").encode() + b"\xfe"
        return [data[i : i + self.order] for i in range(len(data) - self.order + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        counts = self.following.get(ngram[:-1])
        backoff_prob = self.probability(ngram[1:])
        if not counts:
            return backoff_prob
        discounts = {
            byte: self.discounts[len(ngram)][min(n, 3) - 1]
            for byte, n in counts.items()
        }
        discounted_count = counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (discounted_count + sum(discounts.values()) * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text):
        ngrams = self.grams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    dup_indices = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(dup_indices),
        len(words) < 10 or 100 * len(dup_indices) > 20 * len(words),
    )


@pytest.mark.parametrize("order, broadcast_entries", [(4, 10**6), (6, 0)])
def test_perplexity_matches_reference_model(
    spark, sample_docs, order, broadcast_entries
):
    train_docs = [
        Doc(0, None),
        *(Doc(n % 2, d.text[:400]) for n, d in enumerate(sample_docs[:30])),
    ]
    texts = [*EDGE_CASE_TEXTS[:-2], *(doc.text[:200] for doc in sample_docs[25:35])]
    eval_docs = [Doc(model, text) for model in (0, 1, 7) for text in texts]

    models = kneser_ney.fit(create_docs_df(spark, train_docs), F.col("doc_id"), order)
    df = create_docs_df(
        spark, eval_docs, clashing=["perplexity", "found", "key", "model"]
    )
    scored = kneser_ney.with_perplexity(
        df, models, F.col("doc_id"), broadcast_entries
    ).collect()

    refs = {
        model: ReferenceKneserNey(
            [doc.text for doc in train_docs if doc.doc_id == model], order
        )
        for model in (0, 1, 7)
    }
    assert sum(
        refs[0].probability(b" th" + bytes([n])) for n in range(256)
    ) == pytest.approx(1)
    assert len(scored) == len(eval_docs)
    for row in scored:
        assert row.perplexity == pytest.approx(
            refs[row.doc_id].perplexity(row.text), rel=1e-5
        )


def test_counts_match_reference_and_clean_docs_are_kept(
    spark, docs, sample_docs, corpus_dir
):
    results = index_by_id(queries.quality_verdicts(spark, corpus_dir))
    assert {doc_id: row[1:7] for doc_id, row in results.items()} == {
        doc.doc_id: reference_counts(doc.text) for doc in docs
    }
    assert not any(row.kept for row in results.values() if row.base_failed)
    clean = [
        results[doc.doc_id]
        for doc in sample_docs
        if not set(doc.text) & set("#*$%&|!0123")
    ]
    clean = [row for row in clean if not row.base_failed]
    assert sum(row.kept for row in clean) >= 0.95 * len(clean) > 50


def test_per_language_perplexity_bounds_reject_noise_and_boilerplate(spark):
    def generate_noise(seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("qzxjvkwQZ0189", k=6)) for _ in range(80))

    def generate_boilerplate(seed):
        return " ".join(
            "a" * length for length in random.Random(seed).sample(range(20, 90), 30)
        )

    rows = [
        *[Doc(n, generate_text(n, 200)) for n in range(60)],
        *[Doc(100 + n, generate_noise(n), "noisy") for n in range(60)],
        *[Doc(200 + n, generate_boilerplate(n)) for n in range(8)],
        Doc(300, generate_noise(-1)),
    ]
    results = index_by_id(quality.evaluate_quality(create_docs_df(spark, rows)))
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {
        *range(200, 208),
        300,
    }
    assert results[200].perplexity < results[200].min_perplexity
    assert results[300].perplexity > results[300].max_perplexity


def test_rejects_symbol_heavy_docs_even_when_frequent(spark):
    rows = [
        *[Doc(n, generate_text(n, 200)) for n in range(80)],
        Doc(80, f"{generate_text('price', 100)} 5% of $20 & more"),
        *[
            Doc(100 + n, " | ".join(split_words(generate_text(100 + n, 200))))
            for n in range(10)
        ],
        *[
            Doc(110 + n, "### ".join(split_words(generate_text(110 + n, 200))))
            for n in range(10)
        ],
        *[
            Doc(200 + n, " | ".join(split_words(generate_text(200 + n, 200))), "tables")
            for n in range(10)
        ],
    ]
    results = index_by_id(quality.evaluate_quality(create_docs_df(spark, rows)))
    assert {doc_id for doc_id, row in results.items() if not row.kept} == set(
        range(100, 120)
    )
    assert not any(row.base_failed for row in results.values())


@pytest.mark.parametrize("is_trusted", [False, True], ids=["own", "trusted"])
def test_large_duplicate_cluster_is_weighted_as_one_document(spark, is_trusted):
    # The noise and all duplicates are synthetic.
    rng = random.Random(0)
    noise = " ".join("".join(rng.choices("qzxjvkwQZ0189", k=6)) for _ in range(200))

    def make_near_duplicate(n_words, seed):
        words = split_words(generate_text(f"copied {n_words}", n_words))
        words[seed % n_words] = generate_text(f"word {seed}", 1)
        return " ".join(words)

    clusters = {
        "exact": [generate_text("copied", 200)] * 40,
        "near": [make_near_duplicate(200, n) for n in range(40)],
        "short": [make_near_duplicate(20, n) for n in range(40)],
        "junk": [replace_words(noise, n, 1) for n in range(40)],
    }
    rows = [
        Doc(n, generate_text((lang, n), 200), lang)
        for lang in clusters
        for n in range(80)
    ]
    rows += [
        Doc(None, text, lang) for lang, texts in clusters.items() for text in texts
    ]
    # Control group: the same texts with only one document per duplicate cluster.
    rows += [
        doc._replace(lang=f"{doc.lang} once") for doc in rows[:320] + rows[320::40]
    ]
    docs_df = create_docs_df(spark, rows)
    results = quality.evaluate_quality(
        docs_df, trusted=docs_df if is_trusted else None
    ).collect()

    assert len(results) == len(rows)
    assert Counter((r.doc_id, r.lang) for r in results if not r.kept) == {
        (None, "junk"): 40,
        (None, "junk once"): 1,
    }
    bounds = {row.lang: (row.min_perplexity, row.max_perplexity) for row in results}
    scores = {(row.lang, row.doc_id): row.perplexity for row in results}
    for lang in clusters:
        assert bounds[lang] == pytest.approx(bounds[f"{lang} once"], rel=0.02)
    assert all(
        scores["exact", n] == pytest.approx(scores["exact once", n]) for n in range(80)
    )


def test_rejects_repeated_words_and_sorted_word_lists(spark):
    # Synthetic low-quality documents built from correctly spelled words.
    word_lists = [
        [word for word in split_words(generate_text("doubled", 100)) for _ in range(2)],
        [word for word in split_words(generate_text("tripled", 100)) for _ in range(3)],
        sorted(set(split_words(generate_text("list", 200)))),
        sorted(split_words(generate_text("backwards", 200)), reverse=True),
    ]
    rows = [Doc(n, generate_text(n, 200)) for n in range(60)]
    rows += [Doc(100 + n, " ".join(words)) for n, words in enumerate(word_lists)]
    results = index_by_id(quality.evaluate_quality(create_docs_df(spark, rows)))
    assert {doc_id for doc_id, row in results.items() if not row.kept} == set(
        range(100, 104)
    )
    assert not any(row.base_failed for row in results.values())


def test_rejects_frequent_low_quality_docs_with_trusted_corpus(spark):
    trusted_df = create_docs_df(
        spark, [Doc(n, generate_text(-n, 200)) for n in range(1, 60)]
    )
    rows = [
        Doc(n, generate_text(n, 200).upper() if n < 10 else generate_text(n, 200))
        for n in range(50)
    ]
    results = index_by_id(
        quality.evaluate_quality(create_docs_df(spark, rows), trusted=trusted_df)
    )
    assert {doc_id for doc_id, row in results.items() if not row.kept} == set(range(10))


def test_repeated_word_ratio_at_threshold_passes(spark):
    texts = [f"a b c d e\n{generate_text(n, n)}\na b c d e" for n in (39, 40)]
    counts_df = quality.with_text_counts(
        create_docs_df(spark, [Doc(0, text) for text in texts])
    )
    columns = "n_words", "n_dup_lines", "n_repeat_words", "base_failed"
    assert as_tuples(counts_df, *columns) == [(49, 1, 10, True), (50, 1, 10, False)]


@pytest.mark.parametrize("rows", [NON_UNIQUE_ID_DOCS, []], ids=["unkeyed", "empty"])
def test_returns_one_result_per_input_row(spark, rows):
    results = quality.evaluate_quality(
        create_docs_df(spark, rows, clashing=["kept", "band_lang", "count"])
    )
    assert Counter(as_tuples(results, "doc_id", "kept")) == Counter(
        (doc.doc_id, doc.text is not None) for doc in rows
    )


def test_text_counts_split_once_without_sorting_vocabulary():
    texts = [
        None,
        "a a a b",
        "",
        " a b c d e f g h i j ",
        "\n",
        "j I h G f E d C b A",
        "",
        "é",
    ]
    with (
        mock.patch.object(
            pc, "ascii_split_whitespace", wraps=pc.ascii_split_whitespace
        ) as split,
        mock.patch.object(pc, "rank", wraps=pc.rank) as rank,
    ):
        counts = quality._compute_text_counts(pa.record_batch({"text": texts}))
    assert (split.call_count, rank.call_count) == (1, 0)
    assert counts["n_words"].tolist() == [0, 4, 0, 10, 0, 10, 0, 1]
    assert counts["order_failed"].nonzero()[0].tolist() == [1, 3, 5]


@pytest.mark.parametrize("texts", [[None], ["", " \n"], ["one"]])
def test_text_counts_handle_batch_with_fewer_than_two_words(texts):
    counts = quality._compute_text_counts(
        pa.record_batch({"text": pa.array(texts, pa.string())})
    )
    assert counts["n_words"].tolist() == [len(split_words(text)) for text in texts]
    assert not counts["order_failed"].any()


def test_ngram_counts_are_aggregated_across_batches_up_to_buffer_limit(monkeypatch):
    batches = [pa.record_batch({"model": [-5, 7], "text": ["abab", "ab"]})] * 6

    def collect_counts():
        table = pa.Table.from_batches(kneser_ney._count_ngrams(2, batches))
        return sorted(zip(table["model"].to_pylist(), table["count"].to_pylist()))

    assert collect_counts() == [(-5, 6)] * 3 + [(-5, 12)] + [(7, 6)] * 3
    monkeypatch.setattr(kneser_ney, "_GATHERED_COUNTS", 20)
    assert collect_counts() == [(-5, 3)] * 6 + [(-5, 6)] * 2 + [(7, 3)] * 6
