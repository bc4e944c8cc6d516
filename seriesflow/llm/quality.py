"""Quality filtering with count-based heuristics and per-language perplexity bounds."""

from __future__ import annotations

import math
import operator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm import kneser_ney
from seriesflow.llm.columns import text_or_empty, with_struct_fields
from seriesflow.llm.joins import join_groups
from seriesflow.llm.minmax_hash import SimilarityConfig
from seriesflow.llm.near_duplicates import find_near_duplicates
from seriesflow.llm.text_arrays import (
    HashedWords,
    dictionary_encode_words,
    count_per_text,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    apply_text_udf,
    mix64,
    hash_word_windows,
)
from seriesflow.session import broadcast_if_small
from seriesflow.sources.tables import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MAX_CONSECUTIVE_REPEAT_PERCENT = 20
# In prose, half of adjacent word pairs are in ascending order. Short texts can be sorted by chance.
MAX_SORTED_PERCENT, MIN_SORTED_STEPS = 90, 9
SYMBOLS = b"#*$%&|<>"
# A text is symbol-heavy above this percentage of its bytes, about one symbol per eight words.
HIGH_SYMBOL_PERCENT = 2
# Looser than for deduplication, where one changed word prevents a match in texts under 49 words.
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, min_percent=50)
_TEXT_COUNTS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "order_failed boolean"
)


def evaluate_quality(
    docs: DataFrame,
    *,
    trusted: DataFrame | None = None,
    iqr_multiplier: float = 3.0,
    min_factor: float = 1.35,
    order: int = kneser_ney.ORDER,
    similarity: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY,
) -> DataFrame:
    """Score each row of `doc_id`, `text` and `lang`, and flag those that pass as `kept`.

    A document is rejected if it fails the rules of `with_text_counts`, or if its `perplexity` is
    outside its language's `min_perplexity` and `max_perplexity`; see `compute_perplexity_bounds`.
    High perplexity indicates noise or another language, and low perplexity indicates boilerplate.

    Exact and near duplicates are clustered by `similarity`. A cluster counts as one document per
    language: one member is used for training, and the cluster mean counts once in the quartiles.
    Clusters are split into two folds, and each row's own text is scored by the Kneser-Ney model of
    its language's other fold, which prevents leakage from the text or its duplicates.
    Clusters with a symbol-heavy text share one fold, so menus and markup cannot lower each other's
    perplexity, however common they are. To reject other common low-quality text, or to filter a
    language where symbols are the norm, train the models on a `trusted` corpus instead.

    Returns one row per input row, regardless of id, and ignores other columns. A null `lang` is
    treated as a separate language. A null or empty text fails the rules. The perplexity bounds are
    inclusive, and are null for a language in which no document passes the rules.
    """
    # Ids may be null or duplicated, so key texts by a content hash.
    text_id = F.xxhash64("lang", text_or_empty()).alias("text_id")
    rows = docs.select("doc_id", "lang", "text", text_id)
    if trusted is None:
        training_docs = rows
        is_symbol_heavy = _has_high_symbol_ratio(F.col("text"))
        texts = rows.withColumn("is_learned", F.lit(True))
    else:
        training_docs = trusted.select("lang", "text", text_id)
        is_symbol_heavy = F.lit(False)
        texts = rows.drop("doc_id").withColumn("is_learned", F.lit(False))
        texts = texts.unionByName(training_docs.withColumn("is_learned", F.lit(True)))
    duplicates = broadcast_if_small(
        _find_duplicate_clusters(
            texts.withColumn("is_heavy", is_symbol_heavy), similarity
        )
    )

    fold = F.pmod(F.coalesce("family", F.xxhash64(text_or_empty())), F.lit(2))
    fold = F.when(F.coalesce("has_heavy", is_symbol_heavy), 0).otherwise(fold)
    representatives = _deduplicate_by_cluster(
        training_docs.join(duplicates, "text_id", "left")
    )
    models = kneser_ney.fit(representatives, F.xxhash64("lang", fold), order)
    rows = rows.join(duplicates, "text_id", "left")
    scored = kneser_ney.with_perplexity(rows, models, F.xxhash64("lang", 1 - fold))
    scored = materialize(
        with_text_counts(scored).drop("text", "has_heavy", "teaches"), "quality"
    )

    passes_rules = ~F.col("base_failed") & ~F.col("order_failed")
    cluster_scores = (
        scored.filter(passes_rules)
        .groupBy("lang", F.coalesce("family", "text_id"))
        .agg(F.exp(F.avg(F.log("perplexity"))).alias("perplexity"))
    )
    bounds = compute_perplexity_bounds(cluster_scores, iqr_multiplier, min_factor)
    bounds = materialize(bounds.withColumnRenamed("lang", "band_lang"), "bands")
    in_bounds = F.col("perplexity").between(
        F.col("min_perplexity"), F.col("max_perplexity")
    )
    return (
        scored.join(
            broadcast_if_small(bounds),
            F.col("lang").eqNullSafe(F.col("band_lang")),
            "left",
        )
        .withColumn("kept", passes_rules & in_bounds)
        .drop("band_lang", "text_id", "family")
    )


def compute_perplexity_bounds(
    scored: DataFrame, iqr_multiplier: float, min_factor: float
) -> DataFrame:
    """Compute `perplexity` bounds per `lang`, using Tukey's fences on a log scale.

    The bounds extend `iqr_multiplier` interquartile ranges beyond each quartile, and by at least a
    factor of `min_factor`, so a very uniform corpus keeps its ordinary short texts. Quartiles come
    from a histogram of all rows with 0.1% bins, which stays small regardless of the row count.
    """
    histogram = scored.groupBy(
        "lang", F.round(F.log("perplexity"), 3).alias("level")
    ).count()
    quartiles = F.percentile("level", [0.25, 0.75], F.col("count"))
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    margin = F.greatest(iqr_multiplier * (q3 - q1), F.lit(math.log(min_factor)))
    return (
        histogram.groupBy("lang")
        .agg(quartiles.alias("quartiles"))
        .select(
            "lang",
            F.exp(q1 - margin).alias("min_perplexity"),
            F.exp(q3 + margin).alias("max_perplexity"),
        )
    )


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add or replace the columns below. Words are split on ASCII whitespace; null text has none.

    n_words          number of words
    word_chars       number of code points in words
    n_symbols        number of characters in `SYMBOLS`
    n_dup_lines      number of non-blank lines that duplicate an earlier line
    n_repeat_words   number of words in a five-word window that occurs more than once
    order_failed     whether over 20% of words repeat the previous word, or over 90% of the other
                     adjacent pairs (given at least nine) are sorted in the same direction; a
                     byte n-gram model detects neither repeated words nor sorted word lists
    base_failed      whether `n_words` is under 10, or `n_repeat_words` exceeds 20% of it
    """
    counted = with_struct_fields(
        docs,
        apply_text_udf(_compute_text_counts, _TEXT_COUNTS_SCHEMA, text=F.col("text")),
    )
    return counted.withColumn(
        "base_failed", _fails_word_rules(F.col("n_words"), F.col("n_repeat_words"))
    )


def _find_duplicate_clusters(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each `text_id` in a multi-row cluster (`family`), with the cluster's `has_heavy` flag.

    `teaches` marks the training text with the smallest id in each cluster and language.
    """
    components = find_near_duplicates(
        texts.select(F.col("text_id").alias("doc_id"), "text"), similarity
    )
    cluster_ids = components.filter(~F.col("kept")).groupBy(
        F.col("doc_id").alias("text_id")
    )
    cluster_ids = cluster_ids.agg(F.min("component_id").alias("family"))
    distinct_texts = texts.groupBy("text_id").agg(
        F.min(F.xxhash64("lang")).alias("lang_id"),
        F.count("*").alias("n_rows"),
        F.bool_or("is_heavy").alias("is_heavy"),
        F.bool_or("is_learned").alias("is_learned"),
    )
    members = distinct_texts.join(cluster_ids, "text_id", "left")
    members = materialize(
        members.withColumn("family", F.coalesce("family", "text_id")), "members"
    )

    clusters = members.groupBy("family").agg(
        F.sum("n_rows").alias("size"), F.bool_or("is_heavy").alias("has_heavy")
    )
    representatives = members.filter("is_learned").groupBy("family", "lang_id")
    representatives = representatives.agg(F.min("text_id").alias("teacher"))
    duplicates = join_groups(members, clusters.filter("size > 1"), ["family"])
    duplicates = join_groups(duplicates, representatives, ["family", "lang_id"], "left")
    is_representative = F.col("text_id").eqNullSafe(F.col("teacher")).alias("teaches")
    return materialize(
        duplicates.select("text_id", "family", "has_heavy", is_representative),
        "families",
    )


def _deduplicate_by_cluster(rows: DataFrame) -> DataFrame:
    """Keep one row per cluster and language. Texts without duplicates are not shuffled."""
    representatives = rows.filter("teaches").dropDuplicates(["text_id"])
    return rows.filter(F.col("family").isNull()).unionByName(representatives)


def _has_high_symbol_ratio(text: Column) -> Column:
    n_symbols = F.regexp_count(text, F.lit(f"[{SYMBOLS.decode()}]"))
    return 100 * n_symbols.cast("long") > HIGH_SYMBOL_PERCENT * F.octet_length(
        text
    ).cast("long")


def _fails_word_rules(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _compute_text_counts(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
    vocabulary, codes, offsets = dictionary_encode_words(rows["text"])
    lengths = pc.utf8_length(vocabulary).to_numpy().take(codes)
    # Dictionary codes identify words within a slice. The shift avoids collisions with row indices.
    hashes = mix64(np.arange(1, len(vocabulary) + 1, dtype=np.uint64) << 32)
    data, byte_offsets = flatten_bytes(rows["text"])
    is_symbol = reduce(operator.or_, (data == symbol for symbol in SYMBOLS))
    return {
        "n_words": np.diff(offsets),
        "word_chars": np.diff(lengths_to_offsets(lengths)[offsets]),
        "n_symbols": count_per_text(is_symbol, byte_offsets),
        "n_dup_lines": _count_duplicate_lines(rows["text"]),
        "n_repeat_words": _count_repeated_words(
            HashedWords(hashes.take(codes), offsets)
        ),
        "order_failed": _is_repetitive_or_sorted(vocabulary, codes, offsets),
    }


def _is_repetitive_or_sorted(
    vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    n_words = np.diff(offsets)
    is_within_text = np.diff(offsets_to_row_indices(offsets)) == 0

    def count_pairs(mask: pa.Array) -> np.ndarray:
        return count_per_text(
            mask.to_numpy(zero_copy_only=False) & is_within_text, offsets
        )

    failed = np.zeros(len(n_words), bool)
    # Word lists may be sorted case-sensitively or case-insensitively.
    for vocabulary_variant in (vocabulary, pc.utf8_lower(vocabulary)):
        words = vocabulary_variant.take(codes)
        left, right = words[:-1], words[1:]
        n_asc = count_pairs(pc.less(left, right))
        n_desc = count_pairs(pc.greater(left, right))
        n_unequal_pairs = n_asc + n_desc
        is_sorted = (
            100 * np.maximum(n_asc, n_desc) > MAX_SORTED_PERCENT * n_unequal_pairs
        )
        failed |= is_sorted & (n_unequal_pairs >= MIN_SORTED_STEPS)
        failed |= (
            100 * (n_words - 1 - n_unequal_pairs)
            > MAX_CONSECUTIVE_REPEAT_PERCENT * n_words
        )
    return failed


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    encoded = lines.flatten().dictionary_encode()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    codes = encoded.indices.to_numpy()
    offsets = lines.offsets.to_numpy()
    is_duplicate = has_word[codes]
    is_duplicate[
        np.unique(offsets_to_row_indices(offsets) << 32 | codes, return_index=True)[1]
    ] = False
    return count_per_text(is_duplicate, offsets)


def _count_repeated_words(words: HashedWords) -> np.ndarray:
    window_hashes, is_complete = hash_word_windows(words, REPEAT_WINDOW)
    salted_hashes = (
        window_hashes + mix64(offsets_to_row_indices(words.offsets).view(np.uint64))
    )[is_complete]
    sorted_hashes = np.sort(salted_hashes)
    repeated_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    is_repeated = pc.is_in(salted_hashes, pa.array(repeated_hashes)).to_numpy(
        zero_copy_only=False
    )
    starts = np.flatnonzero(is_complete)[is_repeated]
    is_covered = np.zeros(len(window_hashes), bool)
    for step in range(REPEAT_WINDOW):
        is_covered[starts + step] = True
    return count_per_text(is_covered, words.offsets)
