"""Byte-level interpolated modified Kneser-Ney language models (Chen and Goodman, 1998).

Bytes need no tokenizer, work for any script, and pack into integers, so Spark can derive contexts
and lower-order n-grams by shifting and masking. Spark counts every n-gram and estimates the weights
without pruning. A table can hold any number of models, each identified by a 64-bit `model` ID.

Weights are stored as sorted arrays of 64-bit hashes with a parallel array of values, and are looked
up by binary search. An n-gram's value is its discounted probability given its context (`share`); a
context's value is its backoff weight (`handed_on`):

    p(byte | context) = share(context + byte) + handed_on(context) * p(byte | shorter context)

The arrays are sharded by model and by the last byte of the context. Computing an n-gram's
probability requires only one shard plus the model's unigrams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.errors import InvalidSettingError
from seriesflow.llm.columns import unique_column_name, text_or_empty, with_struct_fields
from seriesflow.llm.joins import join_groups
from seriesflow.llm.text_arrays import (
    to_binary_array,
    flatten_bytes,
    offsets_to_row_indices,
    apply_text_udf,
    mix64,
    slice_batches,
    sorted_search,
)
from seriesflow.sources.tables import materialize

ORDER = 4
MAX_ORDER = 6
BROADCAST_ENTRIES = 6_000_000
SHARDS = "model long, shard int, n_entries long, hashes binary, weights binary"

# Neither byte occurs in UTF-8, so they can mark the start and end of a text.
_BEGIN, _END = 0xFF, 0xFE
_UNIGRAM_SHARD = 256
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_GRAM_BITS = 8 * MAX_ORDER
_GRAM_MASK = (1 << _GRAM_BITS) - 1
# Approximate number of partial counts (24 bytes each) a task buffers before aggregating them.
_GATHERED_COUNTS = 1_000_000


@dataclass(frozen=True)
class KneserNey:
    """Models of the same order. `shards` has the `SHARDS` schema and can be saved and reloaded."""

    shards: DataFrame
    order: int


def fit(docs: DataFrame, model: Column, order: int = ORDER) -> KneserNey:
    """Fit one model per value of `model` (a non-null long) on the full `text` of every row."""
    if not 2 <= order <= MAX_ORDER:
        raise InvalidSettingError(f"the order must be between 2 and {MAX_ORDER}")
    highest_order_counts = (
        docs.select(model.alias("model"), "text")
        .mapInArrow(partial(_count_ngrams, order), "model long, gram long, count long")
        .groupBy("model", "gram")
        .agg(F.sum("count").alias("count"), F.lit(order).alias("length"))
    )
    counts_by_order = [materialize(highest_order_counts, "ngram-counts")]
    for length in range(order - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND((1 << 8 * length) - 1).alias("gram")
        continuation_aggs = F.count("*").alias("count"), F.lit(length).alias("length")
        counts_by_order.append(
            counts_by_order[-1].groupBy("model", suffix).agg(*continuation_aggs)
        )
    entries = _compute_weights(reduce(DataFrame.unionByName, counts_by_order))
    partitioned = entries.repartitionByRange("model", "shard", "gram")
    shards = partitioned.sortWithinPartitions("model", "shard").mapInArrow(
        _build_shard_arrays, SHARDS
    )
    return KneserNey(materialize(shards, "ngram-model"), order)


def with_perplexity(
    docs: DataFrame,
    models: KneserNey,
    model: Column,
    broadcast_entries: int = BROADCAST_ENTRIES,
) -> DataFrame:
    """Add or replace the per-byte `perplexity` of the full `text` and its end marker under `model`.

    Models with up to `broadcast_entries` entries in total (12 bytes each) are broadcast to avoid a
    shuffle. Larger models stay sharded and the n-grams are shuffled to them, with the same result.
    Null text is treated as empty. A model with no training data is uniform: perplexity 256.
    """
    if (models.shards.agg(F.sum("n_entries")).first()[0] or 0) > broadcast_entries:
        return _with_perplexity_by_shard(docs, models, model)
    arrays = docs.sparkSession.sparkContext.broadcast(
        _merge_shards(models.shards.toArrow())
    )
    score_batch = partial(_compute_perplexities, arrays, models.order)
    return with_struct_fields(
        docs,
        apply_text_udf(
            score_batch, "perplexity double", text=F.col("text"), model=model
        ),
    )


def _compute_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the three discounts per model and n-gram length from the counts of counts 1 to 4."""
    count_of_counts = {k: F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)}
    scale = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    estimates = [
        k - (k + 1) * scale * F.try_divide(count_of_counts[k + 1], count_of_counts[k])
        for k in (1, 2, 3)
    ]
    discounts = counts.groupBy("model", "length").agg(
        F.array(*estimates).alias("discounts")
    )
    is_valid = F.forall("discounts", lambda discount: discount > 0)
    fallback = F.lit(list(_FALLBACK_DISCOUNTS))
    return discounts.withColumn(
        "discounts", F.when(is_valid, F.col("discounts")).otherwise(fallback)
    )


def _compute_weights(counts: DataFrame) -> DataFrame:
    """Compute one discounted probability per n-gram and one backoff weight per context.

    `kind` holds the n-gram length, negated for context entries.
    """
    count = F.col("count")
    length = F.col("length")
    gram = F.col("gram")
    context = F.shiftright(gram, 8)
    discount = F.col("discounts")[F.least(count, F.lit(3)).cast("int") - 1]
    # A context has at most 256 continuations, so frequent contexts cannot skew this window.
    context_window = Window.partitionBy("model", "length", "context")
    context_total = F.sum(count).over(context_window)
    weighted = (
        join_groups(counts, _compute_discounts(counts), ["model", "length"])
        .withColumn("context", context)
        .withColumns(
            {
                "share": (count - discount) / context_total,
                "handed_on": F.sum(discount).over(context_window) / context_total,
                "is_first": gram == F.min(gram).over(context_window),
            }
        )
    )

    def make_entry(kind: Column, key: Column, weight_column: str) -> Column:
        return F.struct(
            kind.alias("kind"), key.alias("gram"), F.col(weight_column).alias("weight")
        )

    gram_entry = make_entry(length, gram, "share")
    context_entry = make_entry(-length, context, "handed_on")
    shard = F.when(length == 1, _UNIGRAM_SHARD).otherwise(_shard_id(gram))
    return weighted.select(
        "model",
        shard.alias("shard"),
        F.inline(
            F.when(F.col("is_first"), F.array(gram_entry, context_entry)).otherwise(
                F.array(gram_entry)
            )
        ),
    )


def _shard_id(gram: Column) -> Column:
    return F.shiftright(gram, 8).bitwiseAND(0xFF).cast("int")


def _with_perplexity_by_shard(
    docs: DataFrame, models: KneserNey, model: Column
) -> DataFrame:
    """Look up each distinct n-gram once in its shard, then join the scores back to the texts."""
    key = F.unhex(F.md5(F.concat_ws(":", model, text_or_empty())))
    texts = docs.select(key.alias("key"), model.alias("model"), "text").dropDuplicates(
        ["key"]
    )
    gram_counts = texts.mapInArrow(
        partial(_count_ngrams_by_text, models.order),
        "key binary, model long, gram long, count long",
    )
    gram_counts = materialize(gram_counts, "ngram-uses")

    queries = gram_counts.select(
        "model", _shard_id(F.col("gram")).alias("shard"), "gram"
    ).distinct()
    target_shards = F.when(
        F.col("shard") == _UNIGRAM_SHARD, F.sequence(F.lit(0), F.lit(0xFF))
    )
    shards = models.shards.withColumn(
        "shard", F.explode(target_shards.otherwise(F.array("shard")))
    )
    log_probs = (
        queries.groupBy("model", "shard")
        .cogroup(shards.groupBy("model", "shard"))
        .applyInArrow(
            _make_shard_lookup(models.order), "model long, gram long, log_p double"
        )
    )
    mean_log_p = F.sum(F.col("count") * F.col("log_p")) / F.sum("count")
    scored = gram_counts.join(log_probs, ["model", "gram"]).groupBy("key")
    scored = scored.agg(F.exp(-mean_log_p).alias("perplexity"))

    join_key_name = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(join_key_name, key).drop("perplexity")
    return join_groups(
        keyed_docs, scored.withColumnRenamed("key", join_key_name), [join_key_name]
    ).drop(join_key_name)


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and each end marker, along with per-text offsets."""
    data, offsets = flatten_bytes(texts)
    markers = np.tile(np.array([_END] + [_BEGIN] * (order - 1), np.uint8), len(texts))
    padded = np.insert(data, np.repeat(offsets[1:], order), markers)
    padded = np.roll(padded, order - 1)
    n_windows = len(padded) - order + 1
    grams = np.zeros(n_windows, np.int64)
    for i in range(order):
        grams <<= 8
        grams |= padded[i : i + n_windows]
    return grams[padded[order - 1 :] != _BEGIN], offsets + np.arange(len(offsets))


def _extract_tagged_ngrams(
    rows: pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct models, n-grams with the model index in the high bits, and offsets."""
    models, model_indices = np.unique(rows["model"].to_numpy(), return_inverse=True)
    grams, offsets = _extract_ngrams(rows["text"], order)
    return (
        models,
        grams | np.repeat(model_indices << _GRAM_BITS, np.diff(offsets)),
        offsets,
    )


def _count_ngrams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts, pre-aggregated map-side because slices share most of their n-grams."""
    buffer = []
    for rows in slice_batches(batches):
        models, tagged_grams, _ = _extract_tagged_ngrams(rows, order)
        tagged_grams, counts = np.unique(tagged_grams, return_counts=True)
        key_columns = {
            "model": models[tagged_grams >> _GRAM_BITS],
            "gram": tagged_grams & _GRAM_MASK,
        }
        buffer.append(pa.record_batch({**key_columns, "count": counts}))
        if sum(map(len, buffer)) >= _GATHERED_COUNTS:
            yield from _sum_partial_counts(buffer)
            buffer = []
    if buffer:
        yield from _sum_partial_counts(buffer)


def _sum_partial_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    grouped = pa.Table.from_batches(counts).group_by(
        ["model", "gram"], use_threads=False
    )
    sums = grouped.aggregate([("count", "sum")]).select(["model", "gram", "count_sum"])
    return sums.rename_columns(["model", "gram", "count"]).to_batches()


def _count_ngrams_by_text(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in slice_batches(batches):
        grams, offsets = _extract_ngrams(rows["text"], order)
        tagged_grams, counts = np.unique(
            grams | offsets_to_row_indices(offsets) << _GRAM_BITS, return_counts=True
        )
        text_keys = rows.select(["key", "model"]).take(tagged_grams >> _GRAM_BITS)
        yield pa.record_batch(
            [*text_keys.columns, tagged_grams & _GRAM_MASK, counts],
            names=["key", "model", "gram", "count"],
        )


def _hashes(
    models: np.ndarray, kinds: np.ndarray | int, grams: np.ndarray
) -> np.ndarray:
    tagged_grams = grams | (np.asarray(kinds, np.int64) + MAX_ORDER) << _GRAM_BITS
    return mix64(mix64(models.view(np.uint64)) + tagged_grams.view(np.uint64))


def _build_shard_arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build sorted hash and weight arrays for each full or partial shard in a batch of entries."""
    for entries in batches:
        models, shards, kinds, grams, weights = (
            column.to_numpy() for column in entries.columns
        )
        hashes = _hashes(models, kinds, grams)
        sort_indices = np.lexsort((hashes, shards, models))
        is_shard_start = (np.diff(models[sort_indices]) != 0) | (
            np.diff(shards[sort_indices]) != 0
        )
        offsets = np.flatnonzero(np.concatenate([[True], is_shard_start, [True]]))
        yield pa.record_batch(
            {
                "model": models[sort_indices[offsets[:-1]]],
                "shard": shards[sort_indices[offsets[:-1]]],
                "n_entries": np.diff(offsets),
                "hashes": to_binary_array(hashes[sort_indices].astype("<u8"), offsets),
                "weights": to_binary_array(
                    weights[sort_indices].astype("<f4"), offsets
                ),
            }
        )


def _merge_shards(shards: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge shards into one pair of hash and weight arrays ending in a zero-weight sentinel."""
    hashes = np.frombuffer(b"".join(shards["hashes"].to_pylist()) + b"\xff" * 8, "<u8")
    weights = np.frombuffer(b"".join(shards["weights"].to_pylist()) + bytes(4), "<f4")
    sort_indices = np.argsort(hashes)
    return hashes[sort_indices], weights[sort_indices]


def _compute_log_probabilities(
    arrays: tuple[np.ndarray, np.ndarray],
    order: int,
    models: np.ndarray,
    tagged_grams: np.ndarray,
) -> np.ndarray:
    hashes, weights = arrays

    def look_up_weights(query_hashes: np.ndarray, default: float) -> np.ndarray:
        indices = sorted_search(hashes, query_hashes)
        return np.where(
            hashes[indices] == query_hashes,
            weights[indices].astype(np.float64),
            default,
        )

    def interpolate(tagged_grams: np.ndarray, length: int) -> np.ndarray:
        if length == 0:
            return np.full(len(tagged_grams), 1 / 256)
        gram_models = models[tagged_grams >> _GRAM_BITS]
        grams = tagged_grams & _GRAM_MASK
        suffixes, suffix_indices = _dictionary_encode(
            tagged_grams & ~(0xFF << 8 * (length - 1))
        )
        discounted_probs = look_up_weights(_hashes(gram_models, length, grams), 0.0)
        backoff_weights = look_up_weights(
            _hashes(gram_models, -length, grams >> 8), 1.0
        )
        return (
            discounted_probs
            + backoff_weights * interpolate(suffixes, length - 1)[suffix_indices]
        )

    return np.log(interpolate(tagged_grams, order))


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _compute_perplexities(
    arrays: Broadcast, order: int, rows: pa.RecordBatch
) -> dict[str, np.ndarray]:
    models, tagged_grams, offsets = _extract_tagged_ngrams(rows, order)
    distinct_grams, indices = _dictionary_encode(tagged_grams)
    log_p = _compute_log_probabilities(arrays.value, order, models, distinct_grams)[
        indices
    ]
    return {
        "perplexity": np.exp(-np.add.reduceat(log_p, offsets[:-1]) / np.diff(offsets))
    }


def _make_shard_lookup(order: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def look_up(queries: pa.Table, shards: pa.Table) -> pa.Table:
        model = queries["model"][:1].to_numpy()
        grams = queries["gram"].to_numpy()
        log_p = _compute_log_probabilities(_merge_shards(shards), order, model, grams)
        return pa.table({"model": queries["model"], "gram": grams, "log_p": log_p})

    return look_up
