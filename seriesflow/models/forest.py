"""Random forest regression, trained level by level from distributed histograms of binned features.

The algorithm and defaults match `RandomForestRegressor`: Poisson bagging, 32 bins, a third of the
features per node, and splits that maximise variance reduction. That estimator stores each row's
weight for every tree. Here weights are derived on demand from a hash of the row's key, so a row
needs only one byte per feature, its label and that hash, regardless of the number of trees.

Trees are independent of each other, and no level depends on deeper levels. Taking the first trees
of a forest and truncating their depth is therefore identical to training with those settings.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.errors import EmptySplitError
from seriesflow.session import (
    cached,
    default_settings,
    pickle_module_by_value,
    eager_shuffle_cleanup,
)

pickle_module_by_value(__name__)

BINS = 32
# Approximate sample size for computing bin edges. All rows are still binned and used for training.
_EDGE_ROWS = 10_000
# Each shard adds a full set of histograms to the shuffle, so the shard count grows with the cube
# root of the row count until shards reach the per-task row limit.
_ONE_SHARD_ROWS = 100_000
_MOST_SHARD_ROWS = 3_000_000
# Minimum work (rows times trees) that justifies the overhead of a task.
_LEAST_TASK_WORK = 1_000_000
# Rows are aggregated in blocks small enough to stay in the CPU cache.
_BLOCK_ROWS = 16_384
_NODES_PER_GROUP = 128
# By default, a union runs all its passes over one shard in a single task.
_SEPARATE_TASKS = {"spark.sql.unionOutputPartitioning": "false"}
# Relative tolerance below which a difference in means is treated as rounding error.
_ROUNDING = 1e-12

# `total` stores the sum of weights as its real part and the weighted label sum as its imaginary
# part, so one addition updates both. Rows whose bin for feature `input` is at most `cut` go to node
# `left` of the next level, and the rest go to `left + 1`. Node 0 of every level is a sentinel for
# rows that have already reached a leaf, so a leaf is a node whose `left` is 0.
NODE = np.dtype(
    [("total", "c16"), ("input", "i8"), ("cut", "u1"), ("left", "i8"), ("gain", "f8")]
)
_SPLIT = np.dtype([("input", "i8"), ("cut", "u1"), ("gain", "f8"), ("sides", "c16", 2)])
_SplitArrays = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Forest:
    """A trained forest: upper bin `edges` per feature, and one `NODE` array per tree level."""

    edges: list[np.ndarray]
    trees: list[list[np.ndarray]]
    seed: int


def train_forest(
    df: DataFrame,
    keys: Sequence[str],
    inputs: Sequence[str],
    label: str,
    trees: int,
    max_depth: int,
    seed: int,
) -> Forest:
    """Train a forest to predict `label` from finite `inputs`. Deterministic across clusters."""
    count = df.count()
    if not count:
        raise EmptySplitError("cannot train a forest without rows")
    features = [F.col(name).cast("double") for name in inputs]
    row_hash = F.xxhash64(F.lit(seed), *keys).alias("draw")
    examples_df = df.select(
        row_hash, F.col(label).cast("double").alias("label"), *features
    )
    edges = _compute_bin_edges(examples_df, inputs, count)

    num_shards = math.ceil(
        max(math.cbrt(count / _ONE_SHARD_ROWS), count / _MOST_SHARD_ROWS)
    )
    # A fixed row order makes the floating-point sums reproducible.
    blocks = (
        examples_df.mapInArrow(
            partial(_bin_features, edges), "draw long, label double, bins binary"
        )
        .repartition(num_shards, "draw")
        .mapInArrow(
            _build_sorted_blocks, "shard int, draws binary, labels binary, bins binary"
        )
    )
    # With fewer shards than cores, parallelise across trees as well.
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_shard = max(
        1,
        min(
            2 * num_cores // num_shards,
            count * trees // num_shards // _LEAST_TASK_WORK,
            trees,
        ),
    )

    tree_levels = [[_make_leaves([0])] for _ in range(trees)]
    with cached(blocks), default_settings(df.sparkSession, _SEPARATE_TASKS):
        for _ in range(max(max_depth, 1)):
            active_trees = {
                tree_id: levels
                for tree_id, levels in enumerate(tree_levels)
                if len(levels[-1]) > 1
            }
            if not active_trees:
                break
            for tree_id, splits in _next_splits(
                blocks, active_trees, tasks_per_shard, len(inputs), seed
            ).items():
                _add_level(tree_levels[tree_id], splits)
    return Forest(edges, tree_levels, seed)


def _compute_bin_edges(
    examples_df: DataFrame, inputs: Sequence[str], count: int
) -> list[np.ndarray]:
    """Compute approximate quantile bin edges per feature, midway between adjacent values."""
    is_sampled = F.pmod(F.xxhash64("draw"), F.lit(max(1, count // _EDGE_ROWS))) == 0
    edges = []
    for column in examples_df.filter(is_sampled).select(*inputs).toArrow().columns:
        values, value_counts = np.unique(column.to_numpy(), return_counts=True)
        lower_indices = np.arange(len(values) - 1)
        if len(values) > BINS:
            ranks = np.arange(1, BINS) * len(column) / BINS
            lower_indices = np.unique(
                np.minimum(value_counts.cumsum().searchsorted(ranks), lower_indices[-1])
            )
        edges.append(values[lower_indices] / 2 + values[lower_indices + 1] / 2)
    return edges


def _bin_features(
    edges: list[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, labels, *columns = batch.columns
        bins = np.empty((len(batch), len(edges)), np.uint8)
        for i, column in enumerate(columns):
            bins[:, i] = (column.to_numpy() > edges[i][:, None]).sum(0, np.uint8)
        packed_bins = pa.Array.from_buffers(
            pa.binary(len(edges)), len(batch), [None, pa.py_buffer(bins)]
        )
        yield pa.record_batch(
            {"draw": hashes, "label": labels, "bins": packed_bins.cast(pa.binary())}
        )


def _build_sorted_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort a shard's rows and pack them into blocks that later passes read without conversion."""
    batches = list(batches)
    if not batches:
        return
    shard = pa.Table.from_batches(batches)
    hashes = shard["draw"].to_numpy()
    labels = shard["label"].to_numpy()
    width = len(shard["bins"][0].as_py())
    bins = np.frombuffer(
        shard["bins"].combine_chunks().buffers()[2], f"V{width}", len(shard)
    )
    order = np.lexsort((labels, hashes))
    columns = {"draws": hashes, "labels": labels, "bins": bins}
    for indices in np.array_split(order, math.ceil(len(order) / _BLOCK_ROWS)):
        block = {name: [column[indices].tobytes()] for name, column in columns.items()}
        yield pa.record_batch(
            {"shard": np.int32([TaskContext.get().partitionId()]), **block}
        )


def _next_splits(
    blocks: DataFrame,
    trees: Mapping[int, list[np.ndarray]],
    shares: int,
    width: int,
    seed: int,
) -> dict[int, np.ndarray]:
    """Find the best split for every node on each tree's last level in one pass over the data."""
    tree_splits = [
        (tree_id, [_get_split_arrays(level) for level in levels])
        for tree_id, levels in trees.items()
    ]
    schema = (
        "tree long, first long, shard long, nodes long, inputs binary, totals binary"
    )
    histogram_dfs = [
        blocks.mapInArrow(
            partial(_compute_histograms, tree_splits[i::shares], width, seed), schema
        )
        for i in range(min(shares, len(tree_splits)))
    ]
    groups = reduce(DataFrame.unionByName, histogram_dfs).groupBy("tree", "first")
    splits_by_tree = {tree_id: [] for tree_id in trees}
    with eager_shuffle_cleanup(blocks.sparkSession):
        best_splits = groups.applyInArrow(
            _find_best_splits, "tree long, first long, splits binary"
        ).collect()
    for tree_id, _, splits in sorted(best_splits):
        splits_by_tree[tree_id].append(np.frombuffer(splits, _SPLIT))
    return {tree_id: np.concatenate(parts) for tree_id, parts in splits_by_tree.items()}


def _get_split_arrays(level: np.ndarray) -> _SplitArrays:
    return level["input"].copy(), level["cut"].copy(), level["left"].copy()


def _compute_histograms(
    trees: list[tuple[int, list[_SplitArrays]]],
    width: int,
    seed: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a shard's histogram for each last-level node and candidate feature."""
    blocks = [block for batch in batches for block in batch.to_pylist()]
    weights = _poisson_weights()
    for tree_id, (*level_splits, last_level) in trees if blocks else []:
        num_nodes = len(last_level[0])
        multiplier = (
            np.random.SeedSequence([seed % 2**64, tree_id]).generate_state(1, np.uint64)
            | 1
        )
        rng = np.random.default_rng([seed % 2**64, tree_id, len(level_splits) + 1])
        features = np.sort(
            rng.random((num_nodes, width)).argsort()[:, : math.ceil(width / 3)]
        )
        candidates = features.T.copy()
        totals = np.zeros((len(candidates), num_nodes * BINS), complex)
        for block in blocks:
            random_bits = (np.frombuffer(block["draws"], np.uint64) * multiplier) >> 48
            _accumulate_histograms(
                totals,
                block,
                weights.take(random_bits.view(np.int64)),
                level_splits,
                candidates,
            )
        totals_by_node = totals.reshape(len(candidates), num_nodes, BINS).swapaxes(0, 1)
        for first_node in range(1, num_nodes, _NODES_PER_GROUP):
            group = slice(first_node, first_node + _NODES_PER_GROUP)
            keys = {
                "tree": [tree_id],
                "first": [first_node],
                "shard": [blocks[0]["shard"]],
            }
            histograms = {
                "inputs": [features[group].tobytes()],
                "totals": [totals_by_node[group].tobytes()],
            }
            yield pa.record_batch(
                {**keys, "nodes": [len(features[group])], **histograms}
            )


def _poisson_weights() -> np.ndarray:
    """Build a lookup table from 16-bit random values to Poisson(1) bootstrap weights."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return cdf.searchsorted((np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


def _accumulate_histograms(
    totals: np.ndarray,
    block: dict,
    weights: np.ndarray,
    level_splits: list[_SplitArrays],
    choices: np.ndarray,
) -> None:
    """Route a block's rows through one tree and add them to their nodes' `totals` in place."""
    in_bag = np.flatnonzero(weights > 0)
    bins = np.frombuffer(block["bins"], np.uint8)
    row_offsets = in_bag * (len(bins) // len(weights))
    node_ids = np.ones(len(in_bag), np.int64)
    for features, thresholds, left_ids in level_splits:
        node_ids = left_ids.take(node_ids) + (
            bins.take(row_offsets + features.take(node_ids)) > thresholds.take(node_ids)
        )
    row_stats = np.empty(len(in_bag), complex)
    row_stats.real = weights.take(in_bag)
    row_stats.imag = row_stats.real * np.frombuffer(block["labels"]).take(in_bag)
    bin_offsets = node_ids * BINS
    for histogram, features in zip(totals, choices):
        np.add.at(
            histogram,
            bin_offsets + bins.take(row_offsets + features.take(node_ids)),
            row_stats,
        )


def _find_best_splits(group: pa.Table) -> pa.Table:
    """Merge the per-shard histograms for a group of nodes and select each node's best split."""
    totals = sum(
        np.frombuffer(part.as_py(), complex)
        for part in group.sort_by("shard")["totals"]
    )
    features = np.frombuffer(group["inputs"][0].as_py(), np.int64)
    totals = totals.reshape(group["nodes"][0].as_py(), -1, BINS)
    left = totals.cumsum(2)[..., :-1]
    right = totals[..., ::-1].cumsum(2)[..., -2::-1]
    with np.errstate(all="ignore"):
        left_mean = left.imag / left.real
        mean_diff = left_mean - right.imag / right.real
        gains = left.real * right.real * (mean_diff / (left.real + right.real)) ** 2
        gains = np.where(np.abs(mean_diff) > _ROUNDING * np.abs(left_mean), gains, 0)
    node_ids = np.arange(len(totals))
    candidate, threshold = np.divmod(
        gains.reshape(len(node_ids), -1).argmax(1), BINS - 1
    )
    splits = np.zeros(len(node_ids), _SPLIT)
    splits["input"], splits["cut"] = (
        features.reshape(len(node_ids), -1)[node_ids, candidate],
        threshold,
    )
    splits["gain"] = gains[node_ids, candidate, threshold]
    splits["sides"] = np.column_stack(
        [left[node_ids, candidate, threshold], right[node_ids, candidate, threshold]]
    )
    return (
        group.select(["tree", "first"])
        .slice(0, 1)
        .append_column("splits", [[splits.tobytes()]])
    )


def _make_leaves(totals: Sequence[complex]) -> np.ndarray:
    level = np.zeros(len(totals) + 1, NODE)
    level["total"][1:], level["cut"] = totals, BINS
    return level


def _add_level(levels: list[np.ndarray], splits: np.ndarray) -> None:
    """Split the last-level nodes with positive gain and append their children as a new level."""
    level = levels[-1][1:]
    if len(levels) == 1:
        level["total"] = splits["sides"].sum()
    has_gain = splits["gain"] > 0
    for field in ("input", "cut", "gain"):
        level[field][has_gain] = splits[field][has_gain]
    level["left"][has_gain] = 1 + 2 * np.arange(has_gain.sum())
    levels.append(_make_leaves(splits["sides"][has_gain].ravel()))
