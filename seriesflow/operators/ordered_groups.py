"""Time-ordered window functions that stay parallel under data skew.

A standard window sends a whole group to one task, and adaptive query execution cannot split it.
This module range-partitions skewed groups into time blocks. Each block is windowed independently,
with a few carry-over or overlap rows representing the rest of its group, so the results match the
standard window. Other groups are not split, and without skew the plan is a standard window.

Hourly and daily rollups don't need this: their size is bounded by the time range they cover.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.session import cached
from seriesflow.sources.tables import materialize

# Groups with more rows than this threshold are treated as skewed.
SKEW_THRESHOLD_SETTING = "spark.seriesflow.crowdedRows"
DEFAULT_SKEW_THRESHOLD_ROWS = 100_000

# Blocks are much smaller than a skewed group, so hash partitioning balances them across tasks.
_SAMPLES_PER_SKEWED_GROUP = 100
_SAMPLES_PER_BLOCK = 5
_MAX_BLOCKS = 8_192
# All groups share the block boundaries. Skip splitting a group if it would yield tiny blocks.
_MAX_BLOCKS_PER_SAMPLE = 10
# Only the N largest groups are split. Each remaining group holds less than 1/N of all rows.
_MAX_SKEWED_GROUPS = 2_048


class RunningAggregate(NamedTuple):
    """`F.sum`, `F.min` or `F.max` of a column over either the preceding or the following rows."""

    aggregate: Callable[[str], Column]
    column: Column
    direction: int

    def over(
        self, name: str, partition_cols: Sequence[str], order_col: Column
    ) -> Column:
        """Aggregate `name`. A row with a null `order_col` is in every frame of its partition."""
        window = Window.partitionBy(*partition_cols).orderBy(
            F.asc_nulls_first(order_col * self.direction)
        )
        return self.aggregate(name).over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        )


def agg_preceding(
    aggregate: Callable[[str], Column], column: Column
) -> RunningAggregate:
    """Define an aggregate over strictly earlier rows, which is null if there are none."""
    return RunningAggregate(aggregate, column, 1)


def agg_following(
    aggregate: Callable[[str], Column], column: Column
) -> RunningAggregate:
    """Define an aggregate over strictly later rows, which is null if there are none."""
    return RunningAggregate(aggregate, column, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered by the non-null timestamp column `time`.

    `crowded` holds the key hashes of skewed groups, which are split at the boundaries in `cuts`.
    A hot timestamp gets its own block; its rows tie in the ordering, so they are salted. `lanes`
    holds each block's salt bucket count. These settings affect only partitioning, never results.
    """

    keys: tuple[str, ...]
    time: str
    crowded: tuple[int, ...] = ()
    cuts: tuple[int, ...] = ()
    lanes: tuple[int, ...] = (1,)

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        time_col: str,
        merged_by: Sequence[str] = (),
    ) -> OrderedGroups:
        """Detect skew and choose block boundaries from a sample, like a range partitioner.

        If rows will be merged before windowing, pass their key as `merged_by` to deduplicate the
        sample on it.
        """
        threshold = int(
            df.sparkSession.conf.get(
                SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD_ROWS)
            )
        )
        sample_threshold = min(_SAMPLES_PER_SKEWED_GROUP, threshold)
        raw_sample_df = df.sample(sample_threshold / threshold, seed=0)
        if merged_by:
            raw_sample_df = raw_sample_df.dropDuplicates(list(merged_by))
        hashed_df = raw_sample_df.select(
            F.xxhash64(*keys).alias("group"), F.unix_micros(time_col).alias("micros")
        )
        with cached(hashed_df) as sample_df:
            large_groups_df = (
                sample_df.groupBy("group")
                .count()
                .filter(F.col("count") > sample_threshold)
            )
            group_sizes = dict(
                large_groups_df.orderBy(F.desc("count"), "group").take(
                    _MAX_SKEWED_GROUPS
                )
            )
            if not group_sizes:
                return cls(tuple(keys), time_col)
            num_blocks = min(
                math.ceil(max(group_sizes.values()) / _SAMPLES_PER_BLOCK), _MAX_BLOCKS
            )
            skewed_groups = [
                group
                for group, n in group_sizes.items()
                if num_blocks <= n * _MAX_BLOCKS_PER_SAMPLE
            ]
            probabilities = [i / num_blocks for i in range(num_blocks + 1)]
            quantiles = F.percentile_approx("micros", probabilities, 10 * num_blocks)
            quantile_counts = Counter(
                sample_df.filter(F.col("group").isin(skewed_groups))
                .agg(quantiles)
                .first()[0]
            )
        boundaries = sorted(
            {
                *quantile_counts,
                *(micros + 1 for micros, n in quantile_counts.items() if n > 1),
            }
        )
        salt_counts = [1, *(quantile_counts.get(micros, 1) for micros in boundaries)]
        return cls(
            tuple(keys),
            time_col,
            tuple(skewed_groups),
            tuple(boundaries),
            tuple(salt_counts),
        )

    def running(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates defined with `agg_preceding` or `agg_following`."""
        df = self._computed_once(df)
        values_df = df.withColumns(
            {name: spec.column for name, spec in aggregates.items()}
        )
        # Materialized rows are read in a fixed order, so a retried task assigns the same salts.
        salt = self._lane(F.monotonically_increasing_id())
        blocks_df = values_df.withColumn("_block", self._block()).withColumn(
            "_lane", salt
        )
        if self.crowded:
            blocks_df = blocks_df.unionByName(
                self._carries(values_df, aggregates), allowMissingColumns=True
            )
        partition_cols = [*self.keys, "_block", "_lane"]
        order_col = F.unix_micros(self.time)
        agg_cols = [
            spec.over(name, partition_cols, order_col).alias(name)
            for name, spec in aggregates.items()
        ]
        return blocks_df.select(*df.columns, *agg_cols).filter(
            F.col(self.time).isNotNull()
        )

    def lags(self, df: DataFrame, column: str, lag_names: Sequence[str]) -> DataFrame:
        """Add lags 1, 2, ... of `column` as `lag_names`. Timestamps must be unique per group."""
        df = self._computed_once(df)
        blocks_df = df.withColumns({"_block": self._block(), "_own": F.lit(True)})
        if self.crowded:
            overlap_df = self._lead_ins(df, column, len(lag_names))
            blocks_df = blocks_df.unionByName(overlap_df, allowMissingColumns=True)
        window = Window.partitionBy(*self.keys, "_block").orderBy(self.time)
        lag_cols = {
            name: F.lag(column, offset).over(window)
            for offset, name in enumerate(lag_names, 1)
        }
        return blocks_df.withColumns(lag_cols).filter("_own").drop("_block", "_own")

    def with_parts(self, df: DataFrame) -> DataFrame:
        """Add a zero-based `part_no` that splits each group into small, time-ordered parts."""
        blocks_df = df.withColumn("_block", self._block())
        # Include the partition ID so that exact duplicates stay distributed as in the input.
        salt = self._lane(*df.columns, F.spark_partition_id())
        part_no = F.col("_block").cast("bigint") * max(self.lanes) + salt
        return blocks_df.select(*df.columns, part_no.alias("part_no"))

    def _computed_once(self, df: DataFrame) -> DataFrame:
        """Materialize skewed input to avoid recomputing it for the carry-over or overlap rows."""
        return materialize(df, "ordered-rows") if self.crowded else df

    def _is_crowded(self) -> Column:
        return F.xxhash64(*self.keys).isin(*self.crowded)

    def _block(self) -> Column:
        """Return a row's block index by binary search of the boundaries; 0 for unsplit groups."""
        if not self.crowded:
            return F.lit(0)
        boundaries = _array_literal(self.cuts)

        def advance_index(index: Column, step: Column) -> Column:
            can_advance = F.get(boundaries, index + step - 1) <= F.unix_micros(
                self.time
            )
            return F.when(can_advance, index + step).otherwise(index)

        steps = [2**power for power in reversed(range(len(self.cuts).bit_length()))]
        return F.when(
            self._is_crowded(), F.aggregate(F.lit(steps), F.lit(0), advance_index)
        ).otherwise(0)

    def _lane_count(self) -> Column:
        return F.get(_array_literal(self.lanes), "_block")

    def _lane(self, *hash_cols: Column | str) -> Column:
        if max(self.lanes) == 1:
            return F.lit(0)
        return F.pmod(F.hash(*hash_cols), self._lane_count())

    def _crowded_blocks(self, df: DataFrame) -> DataFrame:
        return df.filter(self._is_crowded()).withColumn("_block", self._block())

    def _carries(
        self, values_df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Summarize the other blocks in one null-timestamp carry-over row per block and salt."""
        block_aggs_df = (
            self._crowded_blocks(values_df)
            .groupBy(*self.keys, "_block")
            .agg(
                *[spec.aggregate(name).alias(name) for name, spec in aggregates.items()]
            )
        )
        carry_over_df = block_aggs_df.withColumns(
            {
                name: spec.over(name, self.keys, F.col("_block"))
                for name, spec in aggregates.items()
            }
        )
        return carry_over_df.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), self._lane_count() - 1))
        )

    def _lead_ins(self, df: DataFrame, column: str, num_rows: int) -> DataFrame:
        """Build overlap rows: copies of the `num_rows` rows before each block of a skewed group."""
        latest_first_window = Window.partitionBy(*self.keys, "_block").orderBy(
            F.desc(self.time)
        )
        block_tails_df = (
            self._crowded_blocks(df)
            .withColumn("_age", F.row_number().over(latest_first_window))
            .filter(F.col("_age") <= num_rows)
            .groupBy(*self.keys, "_block")
            .agg(F.collect_list(F.struct(self.time, column)).alias("tail"))
        )
        # Every block here is non-empty, so looking back `num_rows` blocks is always enough.
        lookback_window = (
            Window.partitionBy(*self.keys).orderBy("_block").rowsBetween(-num_rows, -1)
        )
        preceding_rows = F.sort_array(
            F.flatten(F.collect_list("tail").over(lookback_window)), asc=False
        )
        return block_tails_df.withColumn(
            "lead_in", F.slice(preceding_rows, 1, num_rows)
        ).select(*self.keys, "_block", F.inline("lead_in"))


def _array_literal(numbers: Sequence[int]) -> Column:
    """Build an array literal in a single JVM call; `F.lit` would make several per element."""
    return F.expr(f"array({', '.join(map(str, numbers))})")
