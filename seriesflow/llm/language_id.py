"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent letter n-grams of a text or language. Documents are compared with
languages by out-of-place distance: the sum of the n-gram rank differences between their profiles.
N-grams have one to three lowercase letters, with spaces marking word boundaries. The code points of
each n-gram are packed into a 64-bit integer.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.errors import InvalidSettingError
from seriesflow.llm.columns import with_struct_fields
from seriesflow.llm.text_arrays import apply_text_udf, slice_batches

UNDETERMINED = "und"
PROFILE_SIZE = 1_000
DOCUMENT_PROFILE_SIZE = 300
MAX_PROFILE_CELLS = 20_000_000
MAX_PROFILE_ROWS = 500_000
_CODE_POINT_BITS = sys.maxunicode.bit_length()
_SPACE = ord(" ")


def fit_profiles(labelled_docs: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Return the `size` most frequent n-grams per `lang` as rows of `lang`, `gram` and `rank`.

    The full `text` of every row is counted, including duplicates. Rows with a null `lang` or no
    letters are ignored. Ties are broken by n-gram. Counts are pre-aggregated map-side, so a
    dominant language does not skew the shuffle.
    """
    counts = (
        labelled_docs.filter(F.col("lang").isNotNull())
        .select("lang", "text")
        .mapInArrow(_count_ngrams_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    top_grams = counts.withColumn("place", row_number).filter(F.col("place") <= size)
    return top_grams.select("lang", "gram", (F.col("place") - 1).alias("rank"))


def identify_language(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `lang_pred`, the language closest to the full `text`, and its `score` from 0 to 1.

    The score is 1 if all n-gram ranks match, and 0 if no n-gram is in the language's profile. Texts
    that are null or have no letters get `und` with score 0, as do all texts if `profiles` is empty.
    Ties are broken by language name. All rows and columns are preserved, except that existing
    `lang_pred` and `score` columns are replaced. No shuffle is required.
    """
    predict = partial(_predict, _collect_profiles(profiles))
    prediction = apply_text_udf(
        predict, "lang_pred string, score double", text=F.col("text")
    )
    return with_struct_fields(docs, prediction)


@dataclass(frozen=True)
class _LanguageProfiles:
    """Language profiles stored as a dense rank matrix.

    `ranks[g, l]` is the rank of `grams[g]` in `languages[l]`. The last row is for unseen n-grams.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    penalty: int

    def nearest(self, doc_profile: np.ndarray) -> tuple[str, float]:
        if not len(doc_profile) or not self.languages:
            return UNDETERMINED, 0.0
        gram_indices = np.searchsorted(self.grams, doc_profile)
        gram_indices[self.grams.take(gram_indices, mode="clip") != doc_profile] = len(
            self.grams
        )
        rank_diffs = np.abs(
            self.ranks[gram_indices] - np.arange(len(gram_indices))[:, None]
        )
        distances = np.minimum(rank_diffs, self.penalty).sum(axis=0)
        best_index = distances.argmin()
        return self.languages[best_index], 1 - distances[best_index] / (
            self.penalty * len(gram_indices)
        )


def _collect_profiles(profiles: DataFrame) -> _LanguageProfiles:
    table = (
        profiles.select("lang", "gram", "rank").limit(MAX_PROFILE_ROWS + 1).toArrow()
    )
    languages, language_indices = np.unique(
        table["lang"].to_numpy(), return_inverse=True
    )
    grams, gram_indices = np.unique(table["gram"].to_numpy(), return_inverse=True)
    if len(table) > MAX_PROFILE_ROWS or len(grams) * len(languages) > MAX_PROFILE_CELLS:
        raise InvalidSettingError(
            "too many languages or too long profiles to send to each task"
        )
    penalty = max(
        int(table["rank"].to_numpy().max(initial=0)) + 1, DOCUMENT_PROFILE_SIZE
    )
    ranks = np.full((len(grams) + 1, len(languages)), -penalty, np.int32)
    ranks[gram_indices, language_indices] = table["rank"].to_numpy()
    return _LanguageProfiles(languages.tolist(), grams, ranks, penalty)


def _count_text_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams in ascending order, along with their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.char.isalpha(code_points.view("<U1"))
    unigrams = np.where(is_letter, code_points, _SPACE).astype(np.int64)
    bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
    within_word_grams = [
        unigrams[is_letter],
        bigrams[is_letter[:-1] | is_letter[1:]],
        trigrams[is_letter[1:-1]],
    ]
    return np.unique(np.concatenate(within_word_grams), return_counts=True)


def _count_ngrams_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in slice_batches(batches):
        for language in rows["lang"].unique():
            texts = rows["text"].filter(pc.equal(rows["lang"], language)).drop_null()
            grams, counts = _count_text_ngrams(" ".join(texts.to_pylist()))
            languages = pa.repeat(language, len(grams))
            yield pa.record_batch({"lang": languages, "gram": grams, "count": counts})


def _predict(profiles: _LanguageProfiles, rows: pa.RecordBatch) -> dict[str, Any]:
    predictions = []
    for text in rows["text"].fill_null("").to_pylist():
        grams, counts = _count_text_ngrams(text)
        top_indices = np.argsort(-counts, kind="stable")[:DOCUMENT_PROFILE_SIZE]
        predictions.append(profiles.nearest(grams[top_indices]))
    languages, scores = zip(*predictions)
    return {"lang_pred": languages, "score": scores}
