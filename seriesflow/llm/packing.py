"""Bulk-synchronous best-fit packing of documents into training sequences.

Each superstep partitions the pending pieces into equal-sized ranges by descending length. Each gap
(the free space in a sequence) is routed to the range of the pieces for which it is the best fit:
the smallest remaining gap that can hold them. Ranges are packed in parallel. Pieces are placed in
rank order, each shrinking its best-fit gap. Gaps and unplaced pieces carry over to the next superstep.

Only a size histogram, with at most two rows per possible length, is collected to the driver.
"""

from __future__ import annotations

import bisect
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.errors import InvalidSettingError
from seriesflow.llm.columns import unique_column_name, unit_hash
from seriesflow.llm.text_arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_batches,
)
from seriesflow.llm.tokenizing import ENCODED_SLICE_BYTES, BroadcastTokenizer
from seriesflow.sources.tables import create_local_df, materialize

CAPACITY = 4_096
PIECES_PER_RANGE = 32_768
# Pending pieces have a null sequence_id, gaps a null piece_key. Placed pieces have both and an offset.
_STATE_SCHEMA = "piece_key long, size long, sequence_id long, offset long"
_ROUTES_SCHEMA = (
    "is_gap boolean, size long, low double, high double, first_rank long, n_ranks long"
)


def split_into_pieces(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    *,
    end_id: int,
    capacity: int = CAPACITY,
    id_type: str = "<u4",
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split only documents longer than `capacity`.

    Output columns are `doc_id`, a zero-based `piece` index, its `start` in the document, `length`,
    and `ids` as bytes of NumPy dtype `id_type`. Null or empty text gives one piece with only `end_id`.
    Each row is a separate document, even if its id is duplicated or null. Other columns are ignored.
    """
    if capacity < 1:
        raise InvalidSettingError("capacity must be at least 1")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_tokenize_and_split, tokenizer, end_id, capacity, id_type),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, range_pieces: int = PIECES_PER_RANGE
) -> DataFrame:
    """Pack rows by `length`, adding or replacing `sequence_id` and `offset` and keeping other columns.

    Each row, including duplicates, is placed once. Pieces in a sequence are contiguous from offset 0.
    Ties in length are broken by read order. Rows whose length is null or below 1 get nulls; a
    length above `capacity` raises `InvalidSettingError`. Empty input gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    key_col = unique_column_name(pieces, "piece_key")
    keyed_pieces = materialize(
        pieces.withColumn(key_col, F.monotonically_increasing_id()), "pieces"
    )
    state = keyed_pieces.filter("length > 0").select(
        F.col(key_col).alias("piece_key"),
        F.col("length").cast("long").alias("size"),
        *[F.lit(None).cast("long").alias(name) for name in ("sequence_id", "offset")],
    )
    placed_dfs = [state.limit(0)]
    while True:
        pending_counts, gap_counts = _count_pieces_and_gaps(state)
        if not pending_counts:
            break
        if max(pending_counts) > capacity:
            raise InvalidSettingError(
                f"a piece of {max(pending_counts)} does not fit into {capacity}"
            )
        n_pending = sum(pending_counts.values())
        range_size = math.ceil(n_pending / math.ceil(n_pending / range_pieces))
        routes, sequence_quotas = _plan_ranges(pending_counts, gap_counts, capacity)
        active = state.filter(F.col("size") >= min(pending_counts))
        routed = _with_range(active, routes, range_size, salt=len(placed_dfs))
        pack_range = _make_range_packer(capacity, range_size, sequence_quotas)
        packed = (
            routed.filter("range IS NOT NULL")
            .groupBy("range")
            .applyInArrow(pack_range, _STATE_SCHEMA)
        )
        state = materialize(
            packed.union(routed.filter("range IS NULL").drop("range")), "packing"
        )
        placed_dfs.append(state.filter("offset IS NOT NULL"))
        state = state.filter("offset IS NULL")
    placements = (
        reduce(DataFrame.union, placed_dfs)
        .drop("size")
        .withColumnRenamed("piece_key", key_col)
    )
    return keyed_pieces.join(placements, key_col, "left").drop(key_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, `ids`, and per-piece `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "length",
        ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


class _Route(NamedTuple):
    """Maps pieces or gaps of one size with a hash in [`low`, `high`) to an interval of ranks."""

    is_gap: bool
    size: int
    low: float
    high: float
    first_rank: int
    n_ranks: int


def _count_pieces_and_gaps(state: DataFrame) -> tuple[dict[int, int], dict[int, int]]:
    """Count pending pieces and gaps by size."""
    counts: dict[bool, dict[int, int]] = {False: {}, True: {}}
    for is_gap, size, count in (
        state.groupBy(F.isnull("piece_key"), "size").count().collect()
    ):
        counts[is_gap][size] = count
    return counts[False], counts[True]


def _with_range(
    state: DataFrame, routes: list[_Route], range_pieces: int, salt: int
) -> DataFrame:
    """Add a `range` column from each row's route; null for gaps not allocated to any piece."""
    hashed_df = state.select(
        "*",
        F.isnull("piece_key").alias("is_gap"),
        unit_hash("piece_key", "sequence_id", F.lit(salt)).alias("hash"),
    )
    # Safe to broadcast: at most three routes per possible length. The hash spreads out skewed sizes.
    routes_df = F.broadcast(create_local_df(state.sparkSession, routes, _ROUTES_SCHEMA))
    join_condition = (hashed_df.is_gap == routes_df.is_gap) & (
        hashed_df.size == routes_df.size
    )
    join_condition &= (hashed_df.hash >= routes_df.low) & (
        hashed_df.hash < routes_df.high
    )
    fraction = (hashed_df.hash - routes_df.low) / (routes_df.high - routes_df.low)
    rank = routes_df.first_rank + F.least(
        F.floor(fraction * routes_df.n_ranks), routes_df.n_ranks - 1
    )
    return hashed_df.join(routes_df, join_condition, "left").select(
        *[hashed_df[name] for name in state.columns],
        F.floor(rank / range_pieces).alias("range"),
    )


class _GapCounts:
    """Gap counts by size, with best-fit lookup."""

    def __init__(self, counts: Mapping[int, int]) -> None:
        self.counts = Counter(counts)
        self._sizes = sorted(counts)

    def add(self, size: int, count: int) -> None:
        if size and count:
            if not self.counts[size]:
                bisect.insort(self._sizes, size)
            self.counts[size] += count

    def remove(self, size: int, count: int) -> None:
        self.counts[size] -= count
        if not self.counts[size]:
            del self._sizes[bisect.bisect_left(self._sizes, size)]

    def successor(self, length: int) -> int | None:
        """Return the smallest gap size that is at least `length`, or None if there is none."""
        index = bisect.bisect_left(self._sizes, length)
        return self._sizes[index] if index < len(self._sizes) else None


def _plan_ranges(
    pending_counts: Mapping[int, int], gap_counts: Mapping[int, int], capacity: int
) -> tuple[list[_Route], list[tuple[int, int]]]:
    """Return routes for pieces and gaps, and the cumulative quota of new sequences by rank.

    Pieces that fit no current gap get no new sequence if the gaps created in this superstep can
    hold them in the next one.
    """
    routes = []
    sequence_quotas = [(0, 0)]
    rank = 0
    n_opened = 0
    current_gaps = _GapCounts(gap_counts)
    future_gaps = _GapCounts({})
    for size, count in sorted(pending_counts.items(), reverse=True):
        routes.append(_Route(False, size, 0.0, 1.0, rank, count))
        while count:
            source = next(
                (pool for pool in (current_gaps, future_gaps) if pool.successor(size)),
                None,
            )
            gap_size = source.successor(size) if source else capacity
            pieces_per_gap = gap_size // size
            n_assigned = (
                min(count, source.counts[gap_size] * pieces_per_gap)
                if source
                else count
            )
            n_filled, remainder = divmod(n_assigned, pieces_per_gap)
            n_used = n_filled + bool(remainder)
            if source is current_gaps:
                low = current_gaps.counts[gap_size] - n_used
                high = current_gaps.counts[gap_size]
                routes.append(
                    _Route(
                        True,
                        gap_size,
                        low / gap_counts[gap_size],
                        high / gap_counts[gap_size],
                        rank,
                        n_assigned,
                    )
                )
            if source:
                source.remove(gap_size, n_used)
            else:
                n_opened += n_used
            future_gaps.add(gap_size % size, n_filled)
            future_gaps.add(gap_size - remainder * size, n_used - n_filled)
            rank = rank + n_assigned
            count = count - n_assigned
            sequence_quotas.append((rank, n_opened))
    return routes, sequence_quotas


def _make_range_packer(
    capacity: int, range_pieces: int, sequence_quotas: list[tuple[int, int]]
) -> Callable[[pa.Table], pa.Table]:
    columns = ["piece_key", "size", "sequence_id", "offset"]
    ranks, cumulative_quotas = np.array(sequence_quotas).T

    def pack_range(table: pa.Table) -> pa.Table:
        first_rank = table["range"][0].as_py() * range_pieces
        n_pieces = len(table) - table["piece_key"].null_count
        range_ranks = np.linspace(
            first_rank, min(first_rank + range_pieces, ranks[-1]), n_pieces + 1
        )
        # A single range need not wait for gaps from other ranges, so every piece may open a sequence.
        is_single_range = ranks[-1] <= range_pieces
        range_quotas = (
            range_ranks
            if is_single_range
            else np.ceil(np.interp(range_ranks, ranks, cumulative_quotas))
        )
        # Nulls sort last, so gaps come before pieces of the same size.
        sort_keys = [
            ("size", "descending"),
            ("sequence_id", "ascending"),
            ("piece_key", "ascending"),
        ]
        sorted_rows = zip(
            *table.sort_by(sort_keys).select(columns[:3]).to_pydict().values()
        )
        results = zip(
            *_pack_best_fit(sorted_rows, capacity, iter(np.diff(range_quotas).tolist()))
        )
        return pa.table(
            [pa.array(column, pa.int64()) for column in results], names=columns
        )

    return pack_range


def _pack_best_fit(
    sorted_rows: Iterable[tuple], capacity: int, quota_increments: Iterator[float]
) -> Iterator[tuple]:
    """Run best-fit packing on gaps and pieces sorted by descending size, yielding the next state.

    Each piece adds the next value of `quota_increments` to the quota of new sequences.
    """
    gaps = _GapCounts({})
    sequences_by_gap = defaultdict(list)
    quota = 0
    for piece_key, size, sequence_id in sorted_rows:
        quota += 0 if piece_key is None else next(quota_increments)
        if piece_key is None:
            free_space = size
        elif gap_size := gaps.successor(size):
            gaps.remove(gap_size, 1)
            sequence_id, free_space = sequences_by_gap[gap_size].pop(), gap_size - size
            yield piece_key, size, sequence_id, capacity - gap_size
        elif quota > 0:
            sequence_id, free_space, quota = piece_key, capacity - size, quota - 1
            yield piece_key, size, sequence_id, 0
        else:
            free_space = 0
            yield piece_key, size, None, None
        if free_space:
            gaps.add(free_space, 1)
            sequences_by_gap[free_space].append(sequence_id)
    for size, sequence_ids in sequences_by_gap.items():
        yield from ((None, size, sequence_id, None) for sequence_id in sequence_ids)


def _tokenize_and_split(
    tokenizer: BroadcastTokenizer,
    end_id: int,
    capacity: int,
    id_type: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, ENCODED_SLICE_BYTES):
        ids, offsets = tokenizer.encoder().encode_documents(batch["text"], end_id)
        piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
        doc_indices = offsets_to_row_indices(piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        bounds = np.append(offsets[doc_indices] + piece_indices * capacity, len(ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(bounds),
                "ids": to_binary_array(ids.astype(id_type, copy=False), bounds),
            }
        )
