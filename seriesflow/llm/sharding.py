"""Sharding by vector bin packing with the dot-product heuristic (Panigrahy et al., 2011).

A group's load and a shard's residual capacity are vectors of bytes, tokens and rows, each measured
as a fraction of the corpus. Groups are assigned in descending order of load, each to the shard
whose residual capacity has the highest dot product with that load.

The few large groups are assigned first, on the driver. The rest are hash-partitioned into lanes,
which run in parallel and each pack a proportional share of every shard's remaining capacity.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.errors import InvalidSettingError
from seriesflow.llm.columns import unique_column_name
from seriesflow.llm.outputs import write_new_table
from seriesflow.llm.running_totals import with_exclusive_prefix_sums
from seriesflow.sources.tables import materialize

LOAD_COLUMNS = ("n_bytes", "n_tokens", "n_rows")
# Weight of each load in the dot product. Bytes take priority when not all can be balanced.
LOAD_WEIGHTS = (16.0, 1.0, 1.0)
# Fraction of a shard's bytes that may be traded for better token and row balance.
BYTE_TOLERANCE = 0.005
GROUPS_PER_LANE = 50_000
# A group is large if any load exceeds this fraction of a shard, giving at most 3 * 64 per shard.
LARGE_GROUP_FRACTION = 1 / 64
_ASSIGNMENTS_SCHEMA = "group string, shard int"


def assign_shards(
    df: DataFrame, n_shards: int, lane_groups: int = GROUPS_PER_LANE
) -> DataFrame:
    """Add or replace `shard` and `slot` for rows of `doc_id`, `group`, `n_bytes` and `n_tokens`.

    Rows with the same `group`, a short string such as a digest, share a shard even if they exceed
    its capacity. Slots are consecutive from 0 in each shard, ordered by `doc_id` and then `group`.
    Every row gets its own slot, including duplicates. Null is a valid group, and a null or negative
    load counts as 0. Ties go to the lowest shard id. All other columns are preserved, and empty
    input gives an empty result.
    """
    if n_shards < 1:
        raise InvalidSettingError("n_shards must be at least 1")
    df = materialize(df.drop("shard", "slot"), "unsharded")
    groups = df.groupBy("group").agg(
        *[
            F.sum(F.greatest(F.col(name), F.lit(0))).alias(name)
            for name in LOAD_COLUMNS[:2]
        ],
        F.count("*").alias("n_rows"),
    )
    join_key = unique_column_name(df, "placed_group")
    assignments = _assign_groups(materialize(groups, "groups"), n_shards, lane_groups)
    assignments = assignments.withColumnRenamed("group", join_key)
    sharded = df.join(assignments, F.col("group").eqNullSafe(F.col(join_key))).drop(
        join_key
    )
    return with_exclusive_prefix_sums(
        sharded, {"slot": F.lit(1)}, ["doc_id", "group"], within=["shard"]
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by `shard`, with rows sorted by `slot` across files in name order.

    `path` must be new or empty.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return write_new_table(ordered, path, ["shard"])


def _assign_groups(groups: DataFrame, n_shards: int, lane_groups: int) -> DataFrame:
    n_groups, *totals = groups.agg(F.count("*"), *map(F.sum, LOAD_COLUMNS)).first()
    capacity = np.array([max(total or 0, 1) / n_shards for total in totals])
    load_fractions = [
        F.col(name) / float(limit) for name, limit in zip(LOAD_COLUMNS, capacity)
    ]
    is_large = F.greatest(*load_fractions) > LARGE_GROUP_FRACTION

    large_groups = groups.filter(is_large).toArrow()
    residual = np.tile(
        _compute_target_loads(_normalize_loads(large_groups, capacity), n_shards),
        (n_shards, 1),
    )
    large_groups = _assign_by_dot_product(large_groups, capacity, residual)
    lane = F.pmod(F.xxhash64("group"), F.lit(max(math.ceil(n_groups / lane_groups), 1)))
    small_groups = groups.filter(~is_large).groupBy(lane)
    assignments = small_groups.applyInArrow(
        _make_lane_packer(capacity, residual), _ASSIGNMENTS_SCHEMA
    )
    return assignments.union(
        groups.sparkSession.createDataFrame(large_groups, _ASSIGNMENTS_SCHEMA)
    )


def _compute_target_loads(large_loads: np.ndarray, n_shards: int) -> np.ndarray:
    """Compute the target loads for the shards left after oversized groups take one each."""
    largest = -np.sort(-large_loads, axis=0)[: n_shards - 1]
    remaining_shards = n_shards - np.arange(1, len(largest) + 1)
    return ((n_shards - largest.cumsum(axis=0)) / remaining_shards[:, None]).min(
        axis=0, initial=1.0
    )


def _make_lane_packer(
    capacity: np.ndarray, residual: np.ndarray
) -> Callable[[pa.Table], pa.Table]:
    free_capacity = np.maximum(residual, 0)
    proportions = free_capacity / np.maximum(
        free_capacity.sum(axis=0), np.finfo(float).tiny
    )

    def pack_lane(groups: pa.Table) -> pa.Table:
        return _assign_by_dot_product(
            groups,
            capacity,
            proportions * _normalize_loads(groups, capacity).sum(axis=0),
        )

    return pack_lane


def _normalize_loads(groups: pa.Table, capacity: np.ndarray) -> np.ndarray:
    return (
        np.column_stack([groups[name].to_numpy() for name in LOAD_COLUMNS]) / capacity
    )


def _assign_by_dot_product(
    groups: pa.Table, capacity: np.ndarray, residual: np.ndarray
) -> pa.Table:
    """Assign groups by the dot-product heuristic, subtracting their loads from `residual` in place.

    A shard is eligible if the group's bytes fit, or if its free byte capacity is near the maximum.
    """
    groups = groups.sort_by("group")
    loads = _normalize_loads(groups, capacity)
    weighted_loads = loads * LOAD_WEIGHTS
    residual_bytes = residual[:, 0]
    tolerance = BYTE_TOLERANCE * residual_bytes.mean()
    shards = np.empty(len(loads), np.int32)
    for i in np.argsort(-weighted_loads.sum(axis=1), kind="stable"):
        is_eligible = residual_bytes >= min(
            loads[i, 0], residual_bytes.max() - tolerance
        )
        dot_products = np.maximum(residual, 0) @ weighted_loads[i]
        shards[i] = np.where(is_eligible, dot_products, -1).argmax()
        residual[shards[i]] -= loads[i]
    return pa.table({"group": groups["group"], "shard": shards})
